"""Dashboard reports over the cleaned trade table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktrail.operators import activity as A
from stocktrail.operators import issuers as I
from stocktrail.operators import outlook as O
from stocktrail.operators import politicians as P
from stocktrail.operators import tickers as TK
from stocktrail.operators import weekly as W
from stocktrail.sources.tables import read_table, trades_cleaned


def activity_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades, distinct politicians and trades per politician for each state."""
    return A.activity_by_state(trades_cleaned(spark, tables_dir))


ACTIVITY_BY_STATE_SQL = """
SELECT state, count(*) AS total_trade_count, count(DISTINCT politician) AS politician_count,
       count(*) // nullif(count(DISTINCT politician), 0) AS trade_count_scaled
FROM trades_cleaned GROUP BY state
"""


def activity_by_chamber(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades and trades per distinct politician for each chamber."""
    return A.activity_by_chamber(trades_cleaned(spark, tables_dir))


ACTIVITY_BY_CHAMBER_SQL = """
SELECT chamber, count(*) AS total_trade_count,
       count(*) // nullif(count(DISTINCT politician), 0) AS scaled_trade_count
FROM trades_cleaned GROUP BY chamber
"""


def activity_by_party(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades and trades per distinct politician for each party."""
    return A.activity_by_party(trades_cleaned(spark, tables_dir))


ACTIVITY_BY_PARTY_SQL = """
SELECT party, count(*) AS total_trade_count,
       count(*) // nullif(count(DISTINCT politician), 0) AS scaled_trade_count
FROM trades_cleaned GROUP BY party
"""


def activity_by_chamber_and_party(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chamber report and the party report as one result (not a cross)."""
    return A.activity_by_chamber_and_party(trades_cleaned(spark, tables_dir))


ACTIVITY_BY_CHAMBER_AND_PARTY_SQL = """
SELECT 'chamber' AS dimension, chamber AS member, count(*) AS total_trade_count,
       count(*) // nullif(count(DISTINCT politician), 0) AS scaled_trade_count
FROM trades_cleaned GROUP BY chamber
UNION ALL
SELECT 'party', party, count(*), count(*) // nullif(count(DISTINCT politician), 0)
FROM trades_cleaned GROUP BY party
"""


def chamber_party_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chamber and party report with each member's share of its dimension."""
    return A.chamber_party_shares(trades_cleaned(spark, tables_dir))


CHAMBER_PARTY_SHARES_SQL = f"""
WITH r AS ({ACTIVITY_BY_CHAMBER_AND_PARTY_SQL})
SELECT dimension, member, total_trade_count, scaled_trade_count,
       CASE WHEN sum(scaled_trade_count) OVER (PARTITION BY dimension) <> 0
            THEN scaled_trade_count::DOUBLE / sum(scaled_trade_count) OVER (PARTITION BY dimension)
       END AS share
FROM r
"""


def activity_by_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades per owner of the traded account."""
    return A.activity_by_owner(trades_cleaned(spark, tables_dir))


ACTIVITY_BY_OWNER_SQL = "SELECT owner, count(*) AS count FROM trades_cleaned GROUP BY owner"


def owner_by_chamber(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades per account owner and chamber."""
    return A.owner_by_chamber(trades_cleaned(spark, tables_dir))


OWNER_BY_CHAMBER_SQL = (
    "SELECT owner, chamber, count(*) AS count FROM trades_cleaned GROUP BY owner, chamber"
)


def size_band_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades per declared size band and transaction type."""
    return A.size_band_by_type(trades_cleaned(spark, tables_dir))


SIZE_BAND_BY_TYPE_SQL = "SELECT size, type, count(*) AS count FROM trades_cleaned GROUP BY size, type"


def filing_delay_by_chamber(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chamber: count, mean, minimum and maximum of the filing delay."""
    return A.filing_delay_by_chamber(trades_cleaned(spark, tables_dir))


FILING_DELAY_BY_CHAMBER_SQL = """
SELECT chamber, count(filed_after) AS filings, avg(filed_after)::DOUBLE AS avg_days,
       min(filed_after) AS min_days, max(filed_after) AS max_days
FROM trades_cleaned GROUP BY chamber
"""


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the cleaned table with all columns."""
    return A.preview(trades_cleaned(spark, tables_dir), n)


def latest_published(df: DataFrame):
    """The newest published day in the table, as a scalar subquery."""
    return df.select(F.max("published_date")).scalar()


def recent_trades(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7) -> DataFrame:
    """Trades published within ``days`` before ``as_of`` (no upper bound).

    Without ``as_of`` the newest published day in the table is taken, which is what the weekly
    run sees on the day of its latest data.
    """
    df = trades_cleaned(spark, tables_dir)
    return A.recent_trades(df, latest_published(df) if as_of is None else as_of, days)


RECENT_TRADES_SQL = """
SELECT * FROM trades_cleaned
WHERE published_date > (SELECT max(published_date) FROM trades_cleaned) - INTERVAL 7 DAY
"""


def weekly_buy_sell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buy and sell trades per trade week, newest week first."""
    return W.weekly_buy_sell(trades_cleaned(spark, tables_dir))


WEEKLY_BUY_SELL_SQL = """
SELECT CAST(date_trunc('week', traded_date) AS DATE) AS trade_week_start, type, count(*) AS count
FROM trades_cleaned WHERE type IN ('buy', 'sell') GROUP BY 1, 2 ORDER BY 1 DESC NULLS LAST
"""


def weekly_buy_sell_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly buy and sell counts as two series, one row per week."""
    return W.weekly_buy_sell_series(trades_cleaned(spark, tables_dir))


WEEKLY_BUY_SELL_SERIES_SQL = """
SELECT CAST(date_trunc('week', traded_date) AS DATE) AS trade_week_start,
       CAST(sum(CASE WHEN type = 'buy' THEN 1 END) AS BIGINT) AS buy,
       CAST(sum(CASE WHEN type = 'sell' THEN 1 END) AS BIGINT) AS sell
FROM trades_cleaned WHERE type IN ('buy', 'sell') GROUP BY 1
"""


def weekly_activity_by_party(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buy and sell trades per trade week and party."""
    return W.weekly_activity_by_party(trades_cleaned(spark, tables_dir))


WEEKLY_ACTIVITY_BY_PARTY_SQL = """
SELECT CAST(date_trunc('week', traded_date) AS DATE) AS trade_week_start, party, type,
       count(*) AS count
FROM trades_cleaned WHERE type IN ('buy', 'sell') GROUP BY 1, 2, 3
"""


def rolling_four_week_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly buy and sell counts with a moving four-week total."""
    return W.rolling_four_week_activity(trades_cleaned(spark, tables_dir))


ROLLING_FOUR_WEEK_ACTIVITY_SQL = f"""
WITH w AS ({WEEKLY_BUY_SELL_SQL.replace('ORDER BY 1 DESC NULLS LAST', '')})
SELECT trade_week_start, type, count,
       CAST(sum(count) OVER (PARTITION BY type ORDER BY (trade_week_start - DATE '1970-01-05')
            RANGE BETWEEN 21 PRECEDING AND CURRENT ROW) AS BIGINT) AS four_week_count
FROM w WHERE trade_week_start IS NOT NULL
"""


def publication_lag_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publication week: trades, mean and largest publication lag in days."""
    return W.publication_lag_by_week(trades_cleaned(spark, tables_dir))


PUBLICATION_LAG_BY_WEEK_SQL = """
SELECT CAST(date_trunc('week', published_date) AS DATE) AS published_week_start,
       count(*) AS trades, avg(published_date - traded_date)::DOUBLE AS avg_lag_days,
       CAST(max(published_date - traded_date) AS INTEGER) AS max_lag_days
FROM trades_cleaned WHERE published_date IS NOT NULL AND traded_date IS NOT NULL GROUP BY 1
"""


def new_tickers_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week, the number of tickers traded for the first time."""
    return W.new_tickers_by_week(trades_cleaned(spark, tables_dir))


NEW_TICKERS_BY_WEEK_SQL = """
SELECT CAST(date_trunc('week', first_traded) AS DATE) AS week_start, count(*) AS new_tickers
FROM (SELECT issuer_ticker, min(traded_date) AS first_traded FROM trades_cleaned
      WHERE issuer_ticker IS NOT NULL AND traded_date IS NOT NULL GROUP BY 1)
GROUP BY 1
"""


def distinct_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct ticker, sorted with NULL first, for the ticker picker."""
    return TK.distinct_tickers(trades_cleaned(spark, tables_dir))


DISTINCT_TICKERS_SQL = """
SELECT DISTINCT issuer_ticker AS ticker FROM trades_cleaned ORDER BY ticker NULLS FIRST
"""

# The ticker that the per-ticker jobs show when none is given.
_DEFAULT_TICKER_SQL = """(SELECT issuer_ticker FROM trades_cleaned WHERE issuer_ticker IS NOT NULL
  GROUP BY issuer_ticker ORDER BY issuer_ticker <> 'AAPL:US', count(*) DESC, issuer_ticker LIMIT 1)"""


def _ticker_or_default(df: DataFrame, ticker):
    return TK.default_ticker(df) if ticker is None else ticker


def ticker_daily_activity(spark: SparkSession, tables_dir: str, ticker=None) -> DataFrame:
    """One ticker's trades per trade day and type, newest day first.

    Without ``ticker`` the dashboard's default is shown, or the busiest ticker if the table lacks it.
    """
    df = trades_cleaned(spark, tables_dir)
    return TK.ticker_daily_activity(df, _ticker_or_default(df, ticker))


TICKER_DAILY_ACTIVITY_SQL = f"""
SELECT traded_date, type, count(*) AS count FROM trades_cleaned
WHERE issuer_ticker = {_DEFAULT_TICKER_SQL}
GROUP BY 1, 2 ORDER BY 1 DESC NULLS LAST
"""


def ticker_daily_activity_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades per ticker, trade day and type for every ticker at once."""
    return TK.ticker_daily_activity_all(trades_cleaned(spark, tables_dir))


TICKER_DAILY_ACTIVITY_ALL_SQL = """
SELECT issuer_ticker AS ticker, traded_date, type, count(*) AS count FROM trades_cleaned
WHERE issuer_ticker IS NOT NULL GROUP BY 1, 2, 3
"""


def ticker_daily_buy_sell_series(spark: SparkSession, tables_dir: str, ticker=None) -> DataFrame:
    """One ticker's daily buy and sell counts as two series."""
    df = trades_cleaned(spark, tables_dir)
    return TK.ticker_daily_buy_sell_series(df, _ticker_or_default(df, ticker))


TICKER_DAILY_BUY_SELL_SERIES_SQL = f"""
SELECT traded_date, CAST(sum(CASE WHEN type = 'buy' THEN 1 END) AS BIGINT) AS buy,
       CAST(sum(CASE WHEN type = 'sell' THEN 1 END) AS BIGINT) AS sell
FROM trades_cleaned
WHERE issuer_ticker = {_DEFAULT_TICKER_SQL} AND type IN ('buy', 'sell')
GROUP BY 1
"""


def ticker_histogram(
    spark: SparkSession, tables_dir: str, ticker=None, bin_days: int = 7
) -> DataFrame:
    """One ticker's dated buys and sells in fixed-width day bins."""
    df = trades_cleaned(spark, tables_dir)
    return TK.ticker_histogram(df, _ticker_or_default(df, ticker), bin_days)


TICKER_HISTOGRAM_SQL = f"""
SELECT CAST(traded_date - CAST((((traded_date - DATE '1970-01-05') % 7) + 7) % 7 AS INTEGER) AS DATE)
         AS bin_start,
       type, count(DISTINCT traded_date) AS active_days, count(*) AS trade_count
FROM trades_cleaned
WHERE issuer_ticker = {_DEFAULT_TICKER_SQL} AND type IN ('buy', 'sell') AND traded_date IS NOT NULL
GROUP BY 1, 2
"""


def issuer_ticker_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers recorded under more than one issuer name."""
    return TK.issuer_ticker_conflicts(trades_cleaned(spark, tables_dir))


ISSUER_TICKER_CONFLICTS_SQL = """
SELECT issuer_ticker, list_sort(list(DISTINCT issuer_name) FILTER (WHERE issuer_name IS NOT NULL))
         AS names,
       count(*) AS trades
FROM trades_cleaned WHERE issuer_ticker IS NOT NULL GROUP BY 1
HAVING count(DISTINCT issuer_name) >= 2
"""


def top_issuers(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` busiest issuers."""
    return I.top_issuers(trades_cleaned(spark, tables_dir), k)


TOP_ISSUERS_SQL = """
SELECT issuer_name, count(*) AS count FROM trades_cleaned GROUP BY 1
ORDER BY count DESC, issuer_name ASC NULLS LAST LIMIT 20
"""


def top_issuer_breakdown(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Trades per type for the ``k`` busiest issuers, ordered by issuer name."""
    return I.top_issuer_breakdown(trades_cleaned(spark, tables_dir), k)


TOP_ISSUER_BREAKDOWN_SQL = f"""
SELECT issuer_name, type, count(*) AS count FROM trades_cleaned
WHERE issuer_name IN (SELECT issuer_name FROM ({TOP_ISSUERS_SQL}))
GROUP BY 1, 2 ORDER BY issuer_name
"""


def top_issuer_trades(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Every trade row of the ``k`` busiest issuers."""
    return I.trades_of_top_issuers(trades_cleaned(spark, tables_dir), k)


TOP_ISSUER_TRADES_SQL = f"""
SELECT * FROM trades_cleaned WHERE issuer_name IN (SELECT issuer_name FROM ({TOP_ISSUERS_SQL}))
"""


def top_issuers_by_state(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` busiest issuers within each state."""
    return I.top_issuers_by_state(trades_cleaned(spark, tables_dir), k)


TOP_ISSUERS_BY_STATE_SQL = """
SELECT state, rank, issuer_name, count FROM (
  SELECT state, issuer_name, count(*) AS count,
         CAST(row_number() OVER (PARTITION BY state ORDER BY count(*) DESC,
                                 issuer_name ASC NULLS LAST) AS INTEGER) AS rank
  FROM trades_cleaned GROUP BY state, issuer_name)
WHERE rank <= 5
"""


def issuer_net_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buys, sells and their difference per issuer."""
    return I.issuer_net_activity(trades_cleaned(spark, tables_dir))


ISSUER_NET_ACTIVITY_SQL = """
SELECT issuer_name, count(*) FILTER (WHERE type = 'buy') AS buys,
       count(*) FILTER (WHERE type = 'sell') AS sells,
       count(*) FILTER (WHERE type = 'buy') - count(*) FILTER (WHERE type = 'sell') AS net
FROM trades_cleaned GROUP BY 1
"""


def top_politicians(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most active politicians."""
    return P.top_politicians(trades_cleaned(spark, tables_dir), k)


TOP_POLITICIANS_SQL = """
SELECT politician, count(*) AS count FROM trades_cleaned GROUP BY 1
ORDER BY count DESC, politician ASC NULLS LAST LIMIT 20
"""


def politician_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per politician: trades, buys, sells, distinct issuers, first and last trade day."""
    return P.politician_activity_summary(trades_cleaned(spark, tables_dir))


POLITICIAN_ACTIVITY_SUMMARY_SQL = """
SELECT politician, count(*) AS trades, count(*) FILTER (WHERE type = 'buy') AS buys,
       count(*) FILTER (WHERE type = 'sell') AS sells,
       count(DISTINCT issuer_name) AS distinct_issuers,
       min(traded_date) AS first_traded, max(traded_date) AS last_traded
FROM trades_cleaned GROUP BY 1
"""


def politician_rank_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every politician of each state ranked by trades."""
    return P.politician_rank_by_state(trades_cleaned(spark, tables_dir))


POLITICIAN_RANK_BY_STATE_SQL = """
SELECT state, politician, count(*) AS trades,
       CAST(rank() OVER (PARTITION BY state ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM trades_cleaned GROUP BY state, politician
"""


def politician_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Politicians recorded with more than one party, chamber or state."""
    return P.politician_attribute_conflicts(trades_cleaned(spark, tables_dir))


POLITICIAN_ATTRIBUTE_CONFLICTS_SQL = """
SELECT politician,
       list_sort(list(DISTINCT party) FILTER (WHERE party IS NOT NULL)) AS parties,
       list_sort(list(DISTINCT chamber) FILTER (WHERE chamber IS NOT NULL)) AS chambers,
       list_sort(list(DISTINCT state) FILTER (WHERE state IS NOT NULL)) AS states,
       count(*) AS trades
FROM trades_cleaned WHERE politician IS NOT NULL GROUP BY 1
HAVING count(DISTINCT party) >= 2 OR count(DISTINCT chamber) >= 2 OR count(DISTINCT state) >= 2
"""


def late_filings_by_politician(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per politician: filings past the 45-day deadline and their share."""
    return P.late_filings_by_politician(trades_cleaned(spark, tables_dir))


LATE_FILINGS_BY_POLITICIAN_SQL = """
SELECT politician, count(filed_after) AS filings,
       count(*) FILTER (WHERE filed_after > 45) AS late_filings,
       CASE WHEN count(filed_after) > 0
            THEN (count(*) FILTER (WHERE filed_after > 45))::DOUBLE / count(filed_after) END
         AS late_share,
       max(filed_after) AS max_days
FROM trades_cleaned GROUP BY politician
"""


def traded_amount_by_politician(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per politician: the range of traded amounts implied by the declared size bands."""
    return P.traded_amount_by_politician(trades_cleaned(spark, tables_dir))


_BAND_RE = "'^([0-9]+(\\.[0-9]+)?)([KM])–([0-9]+(\\.[0-9]+)?)([KM])$'"


def _band_bound(num_group: int, suffix_group: int) -> str:
    num = f"CAST(regexp_extract(size, {_BAND_RE}, {num_group}) AS DECIMAL(20,3))"
    scale = f"CASE regexp_extract(size, {_BAND_RE}, {suffix_group}) WHEN 'K' THEN 1000 ELSE 1000000 END"
    return f"CASE WHEN regexp_full_match(size, {_BAND_RE}) THEN CAST({num} * {scale} AS BIGINT) END"


TRADED_AMOUNT_BY_POLITICIAN_SQL = f"""
SELECT politician, count(*) AS trades, count({_band_bound(1, 3)}) AS sized_trades,
       CAST(sum({_band_bound(1, 3)}) AS BIGINT) AS amount_low,
       CAST(sum({_band_bound(4, 6)}) AS BIGINT) AS amount_high
FROM trades_cleaned GROUP BY politician
"""


def late_filing_share_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publication week: the share of filings made after the 45-day deadline."""
    return W.late_filing_share_by_week(trades_cleaned(spark, tables_dir))


LATE_FILING_SHARE_BY_WEEK_SQL = """
SELECT CAST(date_trunc('week', published_date) AS DATE) AS published_week_start,
       count(*) AS filings, count(*) FILTER (WHERE filed_after > 45) AS late_filings,
       (count(*) FILTER (WHERE filed_after > 45))::DOUBLE / count(*) AS late_share
FROM trades_cleaned WHERE filed_after IS NOT NULL AND published_date IS NOT NULL GROUP BY 1
"""


def repeat_issuer_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per politician and issuer: trades repeated within 30 days of an earlier one."""
    return P.repeat_issuer_trades(trades_cleaned(spark, tables_dir))


REPEAT_ISSUER_TRADES_SQL = """
WITH t AS (SELECT politician, issuer_name, traded_date FROM trades_cleaned
           WHERE politician IS NOT NULL AND issuer_name IS NOT NULL AND traded_date IS NOT NULL),
     r AS (SELECT a.politician, a.issuer_name,
                  EXISTS (SELECT 1 FROM t b WHERE b.politician = a.politician
                          AND b.issuer_name = a.issuer_name AND b.traded_date < a.traded_date
                          AND a.traded_date - b.traded_date <= 30) AS near_earlier,
                  row_number() OVER (PARTITION BY a.politician, a.issuer_name, a.traded_date) AS k
           FROM t a)
SELECT politician, issuer_name, count(*) AS trades,
       CAST(sum(CASE WHEN near_earlier OR k > 1 THEN 1 ELSE 0 END) AS BIGINT) AS repeat_trades
FROM r GROUP BY 1, 2
HAVING sum(CASE WHEN near_earlier OR k > 1 THEN 1 ELSE 0 END) > 0
"""


def holding_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every buy with the sell that closed it, the days held and the price change."""
    return P.holding_periods(trades_cleaned(spark, tables_dir))


def issuer_sector_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades per issuer sector and trade week."""
    return I.issuer_sector_activity(trades_cleaned(spark, tables_dir),
                                    read_table(spark, tables_dir, "issuer_sectors"))


ISSUER_SECTOR_ACTIVITY_SQL = """
WITH latest AS (
  SELECT issuer_ticker, sector FROM issuer_sectors
  QUALIFY row_number() OVER (PARTITION BY issuer_ticker ORDER BY classified_on DESC, entry_id DESC) = 1)
SELECT sector, CAST(date_trunc('week', traded_date) AS DATE) AS trade_week_start, count(*) AS count
FROM trades_cleaned LEFT JOIN latest USING (issuer_ticker) GROUP BY 1, 2
"""


def expected_weekly_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades per week as reported, and as expected once late filings are in."""
    return O.expected_weekly_trades(trades_cleaned(spark, tables_dir))


EXPECTED_WEEKLY_TRADES_SQL = """
WITH t AS (SELECT CAST(date_trunc('week', traded_date) AS DATE) AS week,
                  CAST(date_trunc('week', published_date) AS DATE) AS published
           FROM trades_cleaned WHERE traded_date IS NOT NULL AND published_date IS NOT NULL),
     span AS (SELECT min(published) AS first, max(published) AS last FROM t),
     c AS (SELECT week, (last - week) // 7 AS age, greatest((published - week) // 7, 0) AS delay
           FROM t, span WHERE week BETWEEN first AND last),
     steps AS (SELECT unnest(range(0, (SELECT max(age) + 1 FROM c))) AS step),
     growth AS (SELECT step, count(*) FILTER (WHERE delay <= step + 1) AS grown,
                       count(*) FILTER (WHERE delay <= step) AS base
                FROM steps JOIN c ON age > step GROUP BY step)
SELECT week AS trade_week_start, count(*) AS reported,
       count(*) * coalesce((SELECT product(CASE WHEN base = 0 THEN 1 ELSE grown / base END)
                            FROM growth WHERE step >= c.age), 1) AS expected
FROM c GROUP BY week, age
"""


def price_move_before_publication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far a ticker's price moved between each trade and its publication."""
    return O.price_move_before_publication(trades_cleaned(spark, tables_dir))


PRICE_MOVE_BEFORE_PUBLICATION_SQL = """
WITH t AS (SELECT * FROM trades_cleaned WHERE issuer_ticker IS NOT NULL AND traded_date IS NOT NULL
                                          AND isfinite(price) AND price > 0),
     p AS (SELECT issuer_ticker, traded_date AS priced_on, avg(CAST(price AS DOUBLE)) AS later_price
           FROM t GROUP BY ALL),
     j AS (SELECT t.*, CASE WHEN p.priced_on > t.traded_date THEN p.priced_on END AS priced_on,
                  CASE WHEN p.priced_on > t.traded_date THEN p.later_price END AS later_price
           FROM t ASOF LEFT JOIN p ON t.issuer_ticker = p.issuer_ticker AND t.published_date >= p.priced_on
           WHERE t.published_date IS NOT NULL)
SELECT politician, issuer_ticker, type, traded_date, published_date, price, priced_on, later_price,
       later_price / CAST(price AS DOUBLE) - 1 AS price_change
FROM j
"""
