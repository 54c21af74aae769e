"""Approximate reports, co-trading analysis and the stored dashboard reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktrail.operators import activity as A
from stocktrail.operators import cotrading as CT
from stocktrail.operators import issuers as I
from stocktrail.operators import sketches as S
from stocktrail.operators import summary as SU
from stocktrail.operators import tickers as TK
from stocktrail.operators import weekly as W
from stocktrail.session import fresh_dir
from stocktrail.sources.tables import trades_cleaned


def approx_politicians_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades per state with a sketch estimate of distinct politicians."""
    return S.approx_politicians_by_state(trades_cleaned(spark, tables_dir))


def filing_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chamber: median, 90th and 99th percentile of the filing delay."""
    return S.filing_delay_quantiles(trades_cleaned(spark, tables_dir))


def heavy_hitter_tickers(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Tickers that make up at least ``share`` of all trades."""
    return S.heavy_hitter_tickers(trades_cleaned(spark, tables_dir), share)


def co_trading_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Politician pairs that traded the same issuer in the same week."""
    return CT.co_trading_pairs(trades_cleaned(spark, tables_dir))


CO_TRADING_PAIRS_SQL = """
WITH t AS (SELECT DISTINCT politician, issuer_name, CAST(date_trunc('week', traded_date) AS DATE) AS week
           FROM trades_cleaned
           WHERE politician IS NOT NULL AND issuer_name IS NOT NULL AND traded_date IS NOT NULL)
SELECT a.politician AS politician_a, b.politician AS politician_b, count(*) AS shared
FROM t a JOIN t b ON a.issuer_name = b.issuer_name AND a.week = b.week
                 AND a.politician < b.politician
GROUP BY 1, 2
"""


def cotrading_groups(spark: SparkSession, tables_dir: str, min_shared: int = 3) -> DataFrame:
    """Connected clusters of politicians who repeatedly trade the same issuers together."""
    work = fresh_dir(spark, "cotrading_groups")
    return CT.cotrading_groups(spark, trades_cleaned(spark, tables_dir), work, min_shared)


# The seven stored dashboard reports, each as the query over the whole cleaned table that it equals.
STORED_REPORTS = {
    "activity_by_state": A.activity_by_state,
    "activity_by_chamber_and_party": A.activity_by_chamber_and_party,
    "weekly_buy_sell": W.weekly_buy_sell,
    "activity_by_owner": A.activity_by_owner,
    "distinct_tickers": TK.distinct_tickers,
    "top_issuer_breakdown": I.top_issuer_breakdown,
    "ticker_daily_activity_all": TK.ticker_daily_activity_all,
}


def materialize_reports(spark: SparkSession, cleaned: DataFrame, root: str,
                        database: str = "dashboard") -> DataFrame:
    """Rebuild every stored report from ``cleaned`` and replace its earlier contents.

    The trades are scanned once, into a stored summary from which all reports follow. Returns one row
    per report with its row count.
    """
    path = f"{root}/summary"
    summary = SU.trade_summary(cleaned)
    summary.write.mode("overwrite").partitionBy("kind").parquet(path)
    return store_reports(spark, spark.read.schema(summary.schema).parquet(path), root, database)


def store_reports(spark: SparkSession, summary: DataFrame, root: str, database: str = "dashboard") -> DataFrame:
    """Write every report of a summary under ``root/<name>`` and declare it as ``<database>.<name>``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, build in SU.REPORTS.items():
        (
            build(summary)
            .write.mode("overwrite")
            .option("path", f"{root}/{name}")
            .saveAsTable(f"{database}.{name}")
        )
    counts = [
        spark.table(f"{database}.{name}").select(
            F.lit(name).alias("report"), F.count(F.lit(1)).alias("rows")
        )
        for name in SU.REPORTS
    ]
    return reduce(DataFrame.unionByName, counts)


def materialize_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the stored dashboard reports from the cleaned table."""
    root = fresh_dir(spark, "reports")
    return materialize_reports(spark, trades_cleaned(spark, tables_dir), root)


def stored_ticker_activity(spark: SparkSession, ticker: str, database: str = "dashboard") -> DataFrame:
    """One ticker's daily activity served from the stored all-ticker report.

    Reads the small stored table instead of the trade table, newest day first; equal to
    ``ticker_daily_activity`` over the cleaned table the reports were built from.
    """
    stored = spark.table(f"{database}.ticker_daily_activity_all")
    return (
        stored.where(F.col("ticker") == F.lit(ticker))
        .select("traded_date", "type", "count")
        .orderBy(F.desc_nulls_last("traded_date"))
    )
