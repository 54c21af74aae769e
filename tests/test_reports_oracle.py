"""Each report job against its DuckDB statement, on the stored tables and on the odd tables."""

from __future__ import annotations

import pytest

from stocktrail.plans import reports as R
from tests.oracle import assert_same_bag

PAIRS = [
    (R.activity_by_state, R.ACTIVITY_BY_STATE_SQL),
    (R.activity_by_chamber, R.ACTIVITY_BY_CHAMBER_SQL),
    (R.activity_by_party, R.ACTIVITY_BY_PARTY_SQL),
    (R.activity_by_chamber_and_party, R.ACTIVITY_BY_CHAMBER_AND_PARTY_SQL),
    (R.chamber_party_shares, R.CHAMBER_PARTY_SHARES_SQL),
    (R.activity_by_owner, R.ACTIVITY_BY_OWNER_SQL),
    (R.owner_by_chamber, R.OWNER_BY_CHAMBER_SQL),
    (R.size_band_by_type, R.SIZE_BAND_BY_TYPE_SQL),
    (R.filing_delay_by_chamber, R.FILING_DELAY_BY_CHAMBER_SQL),
    (R.recent_trades, R.RECENT_TRADES_SQL),
    (R.weekly_buy_sell, R.WEEKLY_BUY_SELL_SQL),
    (R.weekly_buy_sell_series, R.WEEKLY_BUY_SELL_SERIES_SQL),
    (R.weekly_activity_by_party, R.WEEKLY_ACTIVITY_BY_PARTY_SQL),
    (R.rolling_four_week_activity, R.ROLLING_FOUR_WEEK_ACTIVITY_SQL),
    (R.publication_lag_by_week, R.PUBLICATION_LAG_BY_WEEK_SQL),
    (R.new_tickers_by_week, R.NEW_TICKERS_BY_WEEK_SQL),
    (R.distinct_tickers, R.DISTINCT_TICKERS_SQL),
    (R.ticker_daily_activity, R.TICKER_DAILY_ACTIVITY_SQL),
    (R.ticker_daily_activity_all, R.TICKER_DAILY_ACTIVITY_ALL_SQL),
    (R.ticker_daily_buy_sell_series, R.TICKER_DAILY_BUY_SELL_SERIES_SQL),
    (R.ticker_histogram, R.TICKER_HISTOGRAM_SQL),
    (R.issuer_ticker_conflicts, R.ISSUER_TICKER_CONFLICTS_SQL),
    (R.top_issuers, R.TOP_ISSUERS_SQL),
    (R.top_issuer_breakdown, R.TOP_ISSUER_BREAKDOWN_SQL),
    (R.top_issuer_trades, R.TOP_ISSUER_TRADES_SQL),
    (R.top_issuers_by_state, R.TOP_ISSUERS_BY_STATE_SQL),
    (R.issuer_net_activity, R.ISSUER_NET_ACTIVITY_SQL),
    (R.top_politicians, R.TOP_POLITICIANS_SQL),
    (R.politician_activity_summary, R.POLITICIAN_ACTIVITY_SUMMARY_SQL),
    (R.politician_rank_by_state, R.POLITICIAN_RANK_BY_STATE_SQL),
    (R.politician_attribute_conflicts, R.POLITICIAN_ATTRIBUTE_CONFLICTS_SQL),
    (R.late_filings_by_politician, R.LATE_FILINGS_BY_POLITICIAN_SQL),
    (R.traded_amount_by_politician, R.TRADED_AMOUNT_BY_POLITICIAN_SQL),
    (R.late_filing_share_by_week, R.LATE_FILING_SHARE_BY_WEEK_SQL),
    (R.repeat_issuer_trades, R.REPEAT_ISSUER_TRADES_SQL),
    (R.issuer_sector_activity, R.ISSUER_SECTOR_ACTIVITY_SQL),
    (R.expected_weekly_trades, R.EXPECTED_WEEKLY_TRADES_SQL),
    (R.price_move_before_publication, R.PRICE_MOVE_BEFORE_PUBLICATION_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_report_matches_sql(spark, sf01, job, sql):
    assert_same_bag(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_report_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_bag(job(spark, odd), odd, sql)
