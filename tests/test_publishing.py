"""Publishing by name: switching copies, ad hoc queries, merging, quarantines and refreshed reports."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stocktrail.operators.cleaning import clean_trades
from stocktrail.operators.summary import REPORTS, trade_summary
from stocktrail.plans import analytics, cleaning, crawl, dashboard, landing
from stocktrail.schemas import LANDED_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from stocktrail.session import fresh_dir
from stocktrail.sources.lake import publish_table, scan_raw_batches
from stocktrail.sources.tables import listing_pages, trades_cleaned, trades_raw
from tests.oracle import normalized, spark_rows

# A made-up trade.
TRADE = dict(zip(RAW_COLUMNS, ["Ada Stone", "Democrat", "House", "CA", "Acme", "ACM:US",
                               "2024 12 Jun", "2024 3 Jun", "9 days", "Self", "buy", "1K–15K", "10.25"]))


def test_a_stopped_run_leaves_the_published_table_readable(spark, sf001, tmp_path):
    df, name, path = trades_cleaned(spark, sf001), "disclosures.publish_stopped", str(tmp_path / "p")
    publish_table(spark, df, name, path)
    before = normalized(spark_rows(spark.table(name)))
    broken = df.withColumn("politician", F.when(F.col("politician").isNotNull(), F.raise_error(F.lit("stopped"))))
    with pytest.raises(Exception, match="stopped"):
        publish_table(spark, broken, name, path)
    assert normalized(spark_rows(spark.table(name))) == before


def test_many_runs_keep_two_copies(spark, sf001, tmp_path):
    df, name, path = trades_cleaned(spark, sf001), "disclosures.publish_twice", str(tmp_path / "p")
    for n in range(4):
        publish_table(spark, df.limit(n + 1), name, path)
        assert spark.table(name).count() == n + 1
    assert sorted(os.listdir(path)) == ["a", "b"]


def test_a_table_of_another_origin_is_not_replaced(spark, sf001, tmp_path):
    df = trades_cleaned(spark, sf001).limit(1)
    spark.sql("CREATE DATABASE IF NOT EXISTS disclosures")
    df.write.option("path", str(tmp_path / "own")).mode("overwrite").saveAsTable("disclosures.not_published")
    with pytest.raises(ValueError, match="not published here"):
        publish_table(spark, df, "disclosures.not_published", str(tmp_path / "p"))
    assert spark.table("disclosures.not_published").count() == 1


@pytest.mark.parametrize("value", ["O'Neil", "'; DROP TABLE x --", "a\\' OR 1=1 /*", ":issuer", None])
def test_values_of_a_query_are_plain_text(spark, tmp_path, value):
    # Made-up issuers with characters that mean something in SQL text.
    rows = [dict(TRADE, issuer_name=v) for v in ("O'Neil", "'; DROP TABLE x --", "a\\' OR 1=1 /*", ":issuer")]
    spark.createDataFrame(rows, RAW_SCHEMA).select(*RAW_COLUMNS).transform(clean_trades).write.parquet(
        str(tmp_path / "trades_cleaned.parquet"))
    got = cleaning.query_published_table(spark, str(tmp_path), values={"issuer": value})
    assert [r.issuer_name for r in got.collect()] == [value] * (value is not None)


def test_any_statement_runs_on_the_published_table(spark, sf001):
    got = cleaning.query_published_table(
        spark, sf001, f"SELECT count(*) AS n FROM {cleaning.PUBLISHED_TABLE} WHERE state = :s OR state = :t",
        {"s": "CA", "t": "TX"})
    assert got.first().n == trades_cleaned(spark, sf001).where("state IN ('CA', 'TX')").count()


def test_merging_the_same_trades_again_changes_nothing(spark, sf001):
    earlier = trades_cleaned(spark, sf001)
    merged = cleaning.merge_into_published(spark, sf001, "disclosures.merge_check")
    once = Counter(normalized(spark_rows(merged)))
    new = Counter(normalized(spark_rows(clean_trades(trades_raw(spark, sf001)))))
    old = Counter(normalized(spark_rows(earlier.withColumn("state", F.nullif("state", F.lit(""))))))
    assert once == old | new
    again = cleaning.merge_and_publish(spark, trades_raw(spark, sf001), "disclosures.merge_check")
    assert Counter(normalized(spark_rows(again))) == once


def test_an_empty_state_is_null_in_every_use_of_the_cleaning_rules(spark):
    raw = spark.createDataFrame([dict(TRADE, state=s) for s in ("", "N/A", None, " ")], RAW_SCHEMA)
    assert [r.state for r in clean_trades(raw).collect()] == [None, None, None, " "]


def test_quarantine_can_be_read_back_and_is_replaced_by_day(spark, odd):
    root = fresh_dir(spark, "quarantine-check")
    pages = listing_pages(spark, odd)
    crawl.ingest_pages(spark, pages, root)
    columns = ["page_id", "crawl_id", "page", "row_idx", "error"]
    want = normalized(spark_rows(crawl.listing_extraction_errors(spark, odd).select(*columns)))
    stored = crawl.read_quarantine(spark, f"{root}/quarantine")
    assert normalized(spark_rows(stored.select(*columns))) == want and want
    # A made-up rerun of one faulty day whose only page has an empty table: that day is clean now.
    day = stored.select("day").first().day
    rerun = pages.where(F.col("as_of") == F.lit(day)).limit(1).withColumns({
        "crawl_id": F.lit(10 ** 9).cast("long"), "fetched_at": F.expr("fetched_at + INTERVAL 1 DAY"),
        "html": F.lit('<table class="q-table trades-table"><tbody></tbody></table>')})
    left = stored.where(F.col("day") != F.lit(day)).count()
    crawl.ingest_pages(spark, rerun, root)
    assert crawl.read_quarantine(spark, f"{root}/quarantine").count() == left
    assert scan_raw_batches(spark, f"{root}/batches").where("politician IS NULL AND type IS NULL").count() == 0


def test_malformed_landed_lines_are_published_apart(spark, odd):
    cleaning.clean_landed_batches(spark, odd, "disclosures.landed_check")
    got = spark.table("disclosures.landed_check_quarantine").select("file", "line_no", "landed_at", "line")
    assert normalized(spark_rows(got)) == normalized(spark_rows(landing.landed_line_quarantine(spark, odd)))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reports_of_a_summary_equal_their_queries(spark, request, folder):
    df = trades_cleaned(spark, request.getfixturevalue(folder))
    # Summaries of parts add up, so the reports must not depend on how trades are split.
    summary = trade_summary(df.withColumn("part", F.col("traded_date") > "2024-06-01"), ["part"]).drop("part")
    for name, build in REPORTS.items():
        want = analytics.STORED_REPORTS[name](df)
        got = build(summary)
        assert got.dtypes == want.dtypes and normalized(spark_rows(got)) == normalized(spark_rows(want)), name


def test_refreshed_reports_take_back_a_replaced_landing(spark, tmp_path):
    source, out, root = (str(tmp_path / n) for n in ("landing", "out", "reports"))

    def land(hour: int, trades: list[dict], first_id: int, extra: str = "") -> dict:
        lines = [json.dumps(t) for t in trades] + [extra] * bool(extra)
        rows = [(first_id + n, "trades/f/trades_12-06-2024_05-06-2024.json", dt.datetime(2024, 6, 12, hour), n, line)
                for n, line in enumerate(lines)]
        spark.createDataFrame(rows, LANDED_SCHEMA).write.mode("append").parquet(source)
        dashboard.refresh_dashboard(spark, source, out, root, "refresh_check")
        return {(r.report, r.member, r["count"]) for r in dashboard.stacked_reports(spark, root)
                .collect()}

    first = land(6, [TRADE, dict(TRADE, politician="Bo", state="TX", issuer_ticker="B:US")], 0, "{cut off")
    assert {("activity_by_state", "TX", 1), ("distinct_tickers", "B:US", None)} <= first
    second = land(9, [TRADE, TRADE], 10)
    assert ("activity_by_state", "CA", 2) in second
    assert not {m for _, m, _ in second} & {"TX", "B:US"}
    assert spark.read.parquet(f"{out}/quarantine").count() == 1
