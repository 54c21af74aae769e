"""From listing pages to the dashboard: every stage in order, reports from the published table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktrail.plans.analytics import STORED_REPORTS, materialize_reports, store_reports
from stocktrail.plans.cleaning import clean_and_publish
from stocktrail.plans.crawl import ingest_pages
from stocktrail.session import fresh_dir
from stocktrail.sources.lake import DATABASE, scan_raw_batches
from stocktrail.sources.tables import listing_pages
from stocktrail.streaming import landing

# Per stored report, which of its columns fill the common ones.
MEMBER = {
    "activity_by_state": "state",
    "activity_by_chamber_and_party": "member",
    "activity_by_owner": "owner",
    "distinct_tickers": "ticker",
    "ticker_daily_activity_all": "ticker",
    "top_issuer_breakdown": "issuer_name",
}
DAY = {"weekly_buy_sell": "trade_week_start", "ticker_daily_activity_all": "traded_date"}
COUNT = {"activity_by_state": "total_trade_count", "activity_by_chamber_and_party": "total_trade_count"}
SCALED = {"activity_by_state": "trade_count_scaled", "activity_by_chamber_and_party": "scaled_trade_count"}


def common_rows(name: str, report: DataFrame) -> DataFrame:
    """A stored report as ``report, member, day, type, count, scaled``; what it lacks is NULL.

    The chamber and party report holds two reports, told apart by its dimension.
    """
    def column(source: str | None, alias: str, kind: str):
        found = F.col(source) if source in report.columns else F.lit(None)
        return found.cast(kind).alias(alias)

    label = F.concat(F.lit("activity_by_"), "dimension") if "dimension" in report.columns else F.lit(name)
    return report.select(
        label.alias("report"),
        column(MEMBER.get(name), "member", "string"),
        column(DAY.get(name), "day", "date"),
        column("type", "type", "string"),
        column(COUNT.get(name, "count"), "count", "bigint"),
        column(SCALED.get(name), "scaled", "bigint"),
    )


def pages_to_dashboard(spark: SparkSession, tables_dir: str, root: str | None = None,
                       table: str = f"{DATABASE}.trades_crawled", database: str = "crawl_dashboard") -> DataFrame:
    """Extract, land, clean, publish and report; returns all dashboard reports as one table.

    Below ``root`` (by default a new folder of this run) lie ``quarantine`` with what could not be
    extracted, ``batches`` with one batch per crawl day, ``cleaned`` and ``reports``. A regular
    run names a lasting ``root``: it replaces the batches of the days that it crawled and cleans
    everything that the batches hold.
    """
    work = fresh_dir(spark, "dashboard")
    root = root or work
    ingest_pages(spark, listing_pages(spark, tables_dir), root, work=work)

    landed = scan_raw_batches(spark, f"{root}/batches").drop("batch")
    clean_and_publish(spark, landed, table=table, path=f"{root}/cleaned")
    materialize_reports(spark, spark.table(table), f"{root}/reports", database)

    return stacked_reports(spark, f"{root}/reports")


def stacked_reports(spark: SparkSession, root: str) -> DataFrame:
    """All reports stored below ``root`` as one table; the files are read, whatever the tables' names show."""
    stored = [common_rows(name, spark.read.parquet(f"{root}/{name}")) for name in STORED_REPORTS]
    return reduce(DataFrame.unionByName, stored)


def refresh_dashboard(spark: SparkSession, source_dir: str, out_root: str, reports_root: str,
                      database: str = "dashboard") -> DataFrame:
    """Take in the batch files that landed since the last run and store all reports anew.

    A stream keeps a summary of each landing below ``out_root``, with its progress; only new files are
    read. The reports follow from the summaries of every file's latest landing, so a file that lands
    again takes its earlier trades out of every report. Returns one row per report with its row count.
    """
    landing.await_done([landing.start_landing_partials(spark, source_dir, out_root, landing.summary_partial)])
    return store_reports(spark, landing.current_partials(spark, out_root), reports_root, database)
