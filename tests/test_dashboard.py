"""The whole flow from pages to reports, against SQL over the latest crawl of each day."""

from __future__ import annotations

import duckdb
import pytest

from stocktrail.operators.reconcile import reconciled_trades
from stocktrail.plans import crawl, dashboard, reports
from stocktrail.plans.cleaning import cleaned_sql_over
from stocktrail.schemas import CLEANED_SCHEMA, RAW_COLUMNS
from stocktrail.sources.tables import listing_pages
from tests.oracle import normalized, spark_rows

EXPECTED = {
    "activity_by_state": ("state, NULL, NULL, total_trade_count, trade_count_scaled", reports.ACTIVITY_BY_STATE_SQL),
    "activity_by_chamber": ("chamber, NULL, NULL, total_trade_count, scaled_trade_count", reports.ACTIVITY_BY_CHAMBER_SQL),
    "activity_by_party": ("party, NULL, NULL, total_trade_count, scaled_trade_count", reports.ACTIVITY_BY_PARTY_SQL),
    "activity_by_owner": ("owner, NULL, NULL, count, NULL", reports.ACTIVITY_BY_OWNER_SQL),
    "distinct_tickers": ("ticker, NULL, NULL, NULL, NULL", reports.DISTINCT_TICKERS_SQL),
    "weekly_buy_sell": ("NULL, trade_week_start, type, count, NULL", reports.WEEKLY_BUY_SELL_SQL),
    "ticker_daily_activity_all": ("ticker, traded_date, type, count, NULL", reports.TICKER_DAILY_ACTIVITY_ALL_SQL),
    "top_issuer_breakdown": ("issuer_name, NULL, type, count, NULL", reports.TOP_ISSUER_BREAKDOWN_SQL),
}


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_reports_equal_sql_over_the_latest_crawls(spark, request, folder):
    tables = request.getfixturevalue(folder)
    last = {}
    for p in listing_pages(spark, tables).select("as_of", "fetched_at", "crawl_id").collect():
        last[p.as_of] = max(last.get(p.as_of, (p.fetched_at, p.crawl_id)), (p.fetched_at, p.crawl_id))
    kept = crawl.ingest_listing_pages(spark, tables)
    kept = kept.where(kept.crawl_id.isin([c for _, c in last.values()])).select(*RAW_COLUMNS).toPandas()
    con = duckdb.connect()
    con.register("kept_raw", kept)
    con.execute(f"""CREATE TABLE trades_cleaned AS
        SELECT * REPLACE (nullif(state, '') AS state) FROM ({cleaned_sql_over('SELECT * FROM kept_raw')})""")
    want = [(name, *row) for name, (columns, sql) in EXPECTED.items()
            for row in con.execute(f"SELECT {columns} FROM ({sql})").fetchall()]
    result = dashboard.pages_to_dashboard(spark, tables)
    assert result.columns == ["report", "member", "day", "type", "count", "scaled"]
    assert normalized(spark_rows(result)) == normalized(want) and len(kept)


def test_no_pages_give_empty_reports(spark, sf001, tmp_path):
    listing_pages(spark, sf001).limit(0).write.parquet(str(tmp_path / "listing_pages.parquet"))
    assert dashboard.pages_to_dashboard(spark, str(tmp_path)).count() == 0


def test_names_are_reconciled_once_and_for_all(spark):
    # Made-up trades: white space of several kinds, two spellings in equal number, no ticker.
    made = [(" Ann \t Lee ", "B Corp", "B:US"), ("Ann Lee", "B  corp", "B:US"), ("Ann", None, "B:US"),
            ("　", "Other", None), (None, None, "C:US")]
    rows = [tuple({"politician": p, "issuer_name": i, "issuer_ticker": t}.get(c) for c in CLEANED_SCHEMA.fieldNames())
            for p, i, t in made]
    once = reconciled_trades(spark.createDataFrame(rows, CLEANED_SCHEMA))
    found = once.select("politician", "politician_first_name", "politician_last_name", "issuer_name", "issuer_ticker")
    assert normalized(spark_rows(found)) == normalized([
        ("Ann Lee", "Ann", "Lee", "B  corp", "B:US"), ("Ann Lee", "Ann", "Lee", "B  corp", "B:US"),
        ("Ann", "Ann", None, "B  corp", "B:US"), (None, None, None, "Other", None),
        (None, None, None, None, "C:US")])
    assert normalized(spark_rows(reconciled_trades(once))) == normalized(spark_rows(once))
