"""The cleaning job and the checks that watch raw input before and after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktrail.operators import quality as Q
from stocktrail.operators.cleaning import clean_trades as clean
from stocktrail.operators.issuers import top_by_count
from stocktrail.operators.merge import merged_trades
from stocktrail.operators.reconcile import reconciled_trades as reconcile
from stocktrail.schemas import CLEANED_COLUMNS, conform_schema
from stocktrail.sources.lake import DATABASE, publish_table
from stocktrail.sources.landed import landed_line_quarantine, read_landed_batches
from stocktrail.sources.tables import landed_lines, trades_cleaned, trades_raw

# Catalog name of the cleaned table.
CLEANED_TABLE = f"{DATABASE}.trades_cleaned"
# Catalog name under which an already cleaned table is published, for ad hoc queries.
PUBLISHED_TABLE = f"{DATABASE}.trades_published"


def clean_and_publish(
    spark: SparkSession,
    raw: DataFrame,
    repair: bool = False,
    table: str = CLEANED_TABLE,
    path: str | None = None,
) -> DataFrame:
    """Clean ``raw`` and publish it as ``table``, partitioned by state; returns it read back by name.

    The rules run after the shuffle that deals the rows out by state for writing.
    """
    cleaned = clean(raw.hint("rebalance", "state"), repair=repair)
    return publish_table(spark, cleaned, table, path, rebalance=False)


def clean_trades(spark: SparkSession, tables_dir: str, table: str = CLEANED_TABLE,
                 path: str | None = None) -> DataFrame:
    """Raw trades to the typed cleaned table, published by state and read back by name."""
    return clean_and_publish(spark, trades_raw(spark, tables_dir), False, table, path)


def clean_landed_batches(spark: SparkSession, tables_dir: str,
                         table: str = f"{DATABASE}.trades_landed",
                         path: str | None = None) -> DataFrame:
    """Every well-formed line of the current landed files, cleaned and published by state.

    Lines that are not one JSON object are published as ``<table>_quarantine``, by file.
    """
    lines = landed_lines(spark, tables_dir)
    bad = landed_line_quarantine(lines).select("line_no", "landed_at", "line", "file")
    publish_table(spark, bad, f"{table}_quarantine", path and f"{path}_quarantine", "file", bad.schema, {})
    return clean_and_publish(spark, read_landed_batches(lines).drop("file", "line_no"), False, table, path)


def clean_trades_repaired(spark: SparkSession, tables_dir: str,
                          table: str = f"{DATABASE}.trades_cleaned_repaired",
                          path: str | None = None) -> DataFrame:
    """As :func:`clean_trades`, with the repairs that recover dates, delays, prices and names."""
    return clean_and_publish(spark, trades_raw(spark, tables_dir), True, table, path)


def publish_cleaned_table(spark: SparkSession, tables_dir: str,
                          table: str = PUBLISHED_TABLE,
                          path: str | None = None) -> DataFrame:
    """Publish an already cleaned table by state under a catalog name and read it back."""
    df = conform_schema(trades_cleaned(spark, tables_dir))
    return publish_table(spark, df, table, path)


ROWS_OF_ISSUER = f"SELECT {', '.join(CLEANED_COLUMNS)} FROM {PUBLISHED_TABLE} WHERE issuer_name = :issuer"


def query_published_table(spark: SparkSession, tables_dir: str, statement: str = ROWS_OF_ISSUER,
                          values: dict | None = None) -> DataFrame:
    """Publish the cleaned table and run one SQL query on it by its name.

    ``statement`` names its values as ``:name``; ``values`` holds them. They are bound as literals and
    never become part of the text, whatever characters they contain. By default the rows of the busiest
    issuer whose name has an apostrophe are shown.
    """
    published = publish_cleaned_table(spark, tables_dir, PUBLISHED_TABLE)
    if values is None and statement == ROWS_OF_ISSUER:
        top = top_by_count(published.where(F.col("issuer_name").contains("'")), "issuer_name", 1).first()
        values = {"issuer": top and top["issuer_name"]}
    return spark.sql(statement, args=values or {})


QUERY_PUBLISHED_TABLE_SQL = """
SELECT * REPLACE (nullif(state, '') AS state) FROM trades_cleaned
WHERE issuer_name = (SELECT issuer_name FROM trades_cleaned WHERE contains(issuer_name, chr(39))
                     GROUP BY issuer_name ORDER BY count(*) DESC, issuer_name LIMIT 1)
"""


def merge_into_published(spark: SparkSession, tables_dir: str, table: str = f"{DATABASE}.trades_merged",
                         path: str | None = None) -> DataFrame:
    """Add the newly extracted trades to the table published earlier and publish the result."""
    return merge_and_publish(spark, trades_raw(spark, tables_dir), table, trades_cleaned(spark, tables_dir), path)


def merge_and_publish(spark: SparkSession, raw: DataFrame, table: str, earlier: DataFrame | None = None,
                      path: str | None = None) -> DataFrame:
    """Clean ``raw`` and merge it into ``earlier``, by default what ``table`` holds now.

    The earlier contents stay readable until the merged ones are complete.
    """
    earlier = spark.table(table) if earlier is None else earlier
    return publish_table(spark, merged_trades(earlier, clean(raw)), table, path)


def reconciled_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned table with one spelling for each politician and issuer."""
    return reconcile(trades_cleaned(spark, tables_dir))


def cleaning_null_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state, the NULLs that cleaning leaves in each derived column."""
    return Q.cleaning_null_report(trades_raw(spark, tables_dir))


def raw_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw column: placeholders, unparsable values and distinct values."""
    return Q.raw_value_profile(trades_raw(spark, tables_dir))


def duplicate_trade_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that occur more than once, with their number of copies."""
    return Q.duplicate_rows(trades_raw(spark, tables_dir))


# The cleaning rules written for DuckDB: a reference statement for the tests.
_NA = "CASE WHEN {c} = 'N/A' THEN NULL ELSE {c} END"
_TRIM = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
_DATE_RE = "'^ *([0-9]{4}) +([0-9]{1,2}) ([A-Za-z]{3})'"


def _sql_date(c: str) -> str:
    v = _NA.format(c=c)
    parts = (
        f"regexp_extract({v}, {_DATE_RE}, 1) || ' ' || regexp_extract({v}, {_DATE_RE}, 2) || ' ' || "
        f"regexp_extract({v}, {_DATE_RE}, 3)"
    )
    return (
        f"CASE WHEN regexp_matches({v}, {_DATE_RE}) "
        f"THEN CAST(try_strptime({parts}, '%Y %d %b') AS DATE) END"
    )


def _sql_delay(c: str) -> str:
    t = _TRIM.format(x=f"replace({_NA.format(c=c)}, 'days', '')")
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"


def _sql_price(c: str) -> str:
    t = _TRIM.format(x=_NA.format(c=c))
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN TRY_CAST({t} AS FLOAT) END"
    )


def _sql_token(i: int) -> str:
    return f"string_split({_NA.format(c='politician')}, ' ')[{i + 1}]"


_CLEANED_SELECT = f"""
SELECT {_NA.format(c='politician')} AS politician, {_NA.format(c='party')} AS party,
       {_NA.format(c='chamber')} AS chamber, {_NA.format(c='issuer_name')} AS issuer_name,
       {_NA.format(c='issuer_ticker')} AS issuer_ticker,
       {_sql_date('published_date')} AS published_date, {_sql_date('traded_date')} AS traded_date,
       {_sql_delay('filed_after')} AS filed_after, {_NA.format(c='owner')} AS owner,
       {_NA.format(c='type')} AS type, {_NA.format(c='size')} AS size,
       {_sql_price('price')} AS price,
       {_sql_token(0)} AS politician_first_name, {_sql_token(1)} AS politician_last_name,
       CASE WHEN state NOT IN ('N/A', '') THEN state END AS state
FROM trades_raw
"""

CLEAN_TRADES_SQL = _CLEANED_SELECT

MERGE_INTO_PUBLISHED_SQL = f"""
WITH both_tables AS (
    SELECT 1 AS old, 0 AS new, * REPLACE (nullif(state, '') AS state) FROM trades_cleaned
    UNION ALL BY NAME SELECT 0 AS old, 1 AS new, * FROM ({CLEAN_TRADES_SQL}))
SELECT * EXCLUDE (n, copy) FROM (
    SELECT *, unnest(range(n)) AS copy FROM (
        SELECT * EXCLUDE (old, new), CAST(greatest(sum(old), sum(new)) AS BIGINT) AS n
        FROM both_tables GROUP BY ALL))
"""

CLEANING_NULL_REPORT_SQL = f"""
SELECT state, count(*) AS rows,
       count(*) FILTER (WHERE published_date IS NULL) AS null_published_date,
       count(*) FILTER (WHERE traded_date IS NULL) AS null_traded_date,
       count(*) FILTER (WHERE filed_after IS NULL) AS null_filed_after,
       count(*) FILTER (WHERE price IS NULL) AS null_price,
       count(*) FILTER (WHERE politician_last_name IS NULL) AS null_last_name
FROM ({_CLEANED_SELECT}) GROUP BY state
"""

RAW_VALUE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE {c} = 'N/A') AS placeholder_count,
       {"count(*) FILTER (WHERE " + c + " IS NOT NULL AND " + c + " <> 'N/A' AND ("
        + {"published_date": _sql_date, "traded_date": _sql_date, "filed_after": _sql_delay,
           "price": _sql_price}[c](c) + ") IS NULL)"
        if c in ("published_date", "traded_date", "filed_after", "price") else "CAST(0 AS BIGINT)"}
         AS unparsed_count,
       count(DISTINCT {c}) AS distinct_values FROM trades_raw"""
    for c in (
        "politician", "party", "chamber", "state", "issuer_name", "issuer_ticker",
        "published_date", "traded_date", "filed_after", "owner", "type", "size", "price",
    )
)

DUPLICATE_TRADE_ROWS_SQL = """
SELECT politician, party, chamber, state, issuer_name, issuer_ticker, published_date, traded_date,
       filed_after, owner, type, size, price, count(*) AS copies
FROM trades_raw GROUP BY ALL HAVING count(*) >= 2
"""

_DATE_B_RE = "'^ *([0-9]{1,2}) ([A-Za-z]{3})([0-9]{4})'"


def _sql_date_repaired(c: str) -> str:
    v = _NA.format(c=c)
    parts = (
        f"regexp_extract({v}, {_DATE_B_RE}, 3) || ' ' || regexp_extract({v}, {_DATE_B_RE}, 1)"
        f" || ' ' || regexp_extract({v}, {_DATE_B_RE}, 2)"
    )
    layout_b = (
        f"CASE WHEN regexp_matches({v}, {_DATE_B_RE}) "
        f"THEN CAST(try_strptime({parts}, '%Y %d %b') AS DATE) END"
    )
    return f"coalesce({_sql_date(c)}, {layout_b})"


def _sql_delay_repaired(c: str) -> str:
    digits = f"regexp_extract({_NA.format(c=c)}, '([0-9]+)', 1)"
    return f"CASE WHEN {digits} <> '' THEN TRY_CAST({digits} AS INTEGER) END"


def _sql_price_repaired(c: str) -> str:
    t = _TRIM.format(x=f"regexp_replace({_NA.format(c=c)}, '[$,]', '', 'g')")
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN TRY_CAST({t} AS FLOAT) END"
    )


def _sql_last_repaired() -> str:
    tokens = f"list_filter(string_split({_NA.format(c='politician')}, ' '), lambda t: t <> '')"
    return f"CASE WHEN len({tokens}) >= 2 THEN {tokens}[-1] END"


CLEAN_TRADES_REPAIRED_SQL = f"""
SELECT c.* REPLACE (
    {_sql_date_repaired('r.published_date')} AS published_date,
    {_sql_date_repaired('r.traded_date')} AS traded_date,
    {_sql_delay_repaired('r.filed_after')} AS filed_after,
    {_sql_price_repaired('r.price')} AS price,
    {_sql_last_repaired().replace('politician', 'r.politician')} AS politician_last_name)
FROM ({CLEAN_TRADES_SQL}) c POSITIONAL JOIN trades_raw r
"""

PUBLISH_CLEANED_TABLE_SQL = """
SELECT * REPLACE (CASE WHEN state = '' THEN NULL ELSE state END AS state) FROM trades_cleaned
"""

RECONCILED_TRADES_SQL = r"""
WITH spaced AS (
    SELECT *, nullif(trim(regexp_replace(politician,
        '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), '') AS name
    FROM trades_cleaned),
spellings AS (
    SELECT issuer_ticker, issuer_name, row_number() OVER (
        PARTITION BY issuer_ticker ORDER BY count(*) DESC, issuer_name) AS place
    FROM trades_cleaned WHERE issuer_ticker IS NOT NULL AND issuer_name IS NOT NULL
    GROUP BY issuer_ticker, issuer_name)
SELECT name AS politician, party, chamber,
       CASE WHEN s.issuer_ticker IS NULL THEN s.issuer_name ELSE p.issuer_name END AS issuer_name,
       s.issuer_ticker, published_date, traded_date, filed_after, owner, type, size, price,
       string_split(name, ' ')[1] AS politician_first_name,
       string_split(name, ' ')[2] AS politician_last_name, state
FROM spaced s LEFT JOIN spellings p ON s.issuer_ticker = p.issuer_ticker AND p.place = 1
"""


def cleaned_sql_over(source_sql: str, keep: tuple[str, ...] = ()) -> str:
    """The cleaning rules in DuckDB SQL over any source with the 13 raw columns."""
    head = "SELECT " + "".join(f"{k}, " for k in keep)
    return _CLEANED_SELECT.replace("SELECT ", head, 1).replace(
        "FROM trades_raw", f"FROM ({source_sql})"
    )
