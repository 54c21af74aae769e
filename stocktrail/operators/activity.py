"""Activity reports over the cleaned table: counts by state, chamber, party, owner and band.

Grouping keys keep NULL as a group of its own and compare values exactly. Distinct counts are
planned by Spark as a two-level aggregate (partial per task, then per key), so a politician who
holds a large share of the rows is collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktrail.functions.ratios import per_member_ratio


def _activity(df: DataFrame, key: str, ratio_name: str, with_members: bool) -> DataFrame:
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_trade_count"),
        F.count_distinct("politician").alias("politician_count"),
    )
    ratio = per_member_ratio("total_trade_count", "politician_count").alias(ratio_name)
    cols = [key, "total_trade_count"] + (["politician_count"] if with_members else []) + [ratio]
    return agg.select(*cols)


def activity_by_state(df: DataFrame) -> DataFrame:
    """Per state: trades, distinct politicians and trades per politician (truncated)."""
    return _activity(df, "state", "trade_count_scaled", with_members=True)


def activity_by_chamber(df: DataFrame) -> DataFrame:
    """Per chamber: trades and trades per distinct politician (truncated)."""
    return _activity(df, "chamber", "scaled_trade_count", with_members=False)


def activity_by_party(df: DataFrame) -> DataFrame:
    """Per party: trades and trades per distinct politician (truncated)."""
    return _activity(df, "party", "scaled_trade_count", with_members=False)


def activity_by_chamber_and_party(df: DataFrame) -> DataFrame:
    """The chamber report and the party report as one result, from a single scan.

    Grouping sets compute both groupings in one pass; ``grouping_id`` tells them apart
    (1: grouped by chamber, 2: grouped by party). It is not a chamber-by-party cross.
    """
    agg = df.groupingSets([["chamber"], ["party"]], "chamber", "party").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("total_trade_count"),
        F.count_distinct("politician").alias("politician_count"),
    )
    return agg.select(
        F.when(F.col("gid") == 1, F.lit("chamber")).otherwise(F.lit("party")).alias("dimension"),
        F.when(F.col("gid") == 1, F.col("chamber")).otherwise(F.col("party")).alias("member"),
        "total_trade_count",
        per_member_ratio("total_trade_count", "politician_count").alias("scaled_trade_count"),
    )


def share_of_total(report: DataFrame, value: str = "scaled_trade_count") -> DataFrame:
    """Add ``share``: the member's ``value`` over the sum of ``value`` within its dimension.

    NULL values are left out of the sum; the share is NULL for a NULL value or a zero sum.
    The window is partitioned by dimension, so each dimension's few members meet in one task.
    """
    total = F.sum(value).over(Window.partitionBy("dimension"))
    v = F.col(value).cast("double")
    return report.withColumn("share", F.when(total != 0, v / total.cast("double")))


def chamber_party_shares(df: DataFrame) -> DataFrame:
    """Chamber and party report with each member's share of its dimension."""
    return share_of_total(activity_by_chamber_and_party(df))


def activity_by_owner(df: DataFrame) -> DataFrame:
    """Trades per owner of the traded account."""
    return df.groupBy("owner").agg(F.count(F.lit(1)).alias("count"))


def owner_by_chamber(df: DataFrame) -> DataFrame:
    """Trades per (owner, chamber)."""
    return df.groupBy("owner", "chamber").agg(F.count(F.lit(1)).alias("count"))


def size_band_by_type(df: DataFrame) -> DataFrame:
    """Trades per (size band, transaction type); bands stay labels."""
    return df.groupBy("size", "type").agg(F.count(F.lit(1)).alias("count"))


def filing_delay_by_chamber(df: DataFrame) -> DataFrame:
    """Per chamber: filings with a known delay, and the mean, minimum and maximum delay."""
    return df.groupBy("chamber").agg(
        F.count("filed_after").alias("filings"),
        F.avg("filed_after").cast("double").alias("avg_days"),
        F.min("filed_after").alias("min_days"),
        F.max("filed_after").alias("max_days"),
    )


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows, all columns: a quick look at the data."""
    return df.limit(n)


def recent_trades(df: DataFrame, as_of, days: int = 7, date_col: str = "published_date") -> DataFrame:
    """Rows published strictly after ``as_of - days``; there is no upper bound.

    ``as_of`` is a date, a date string or a Column (for example a scalar subquery).
    """
    from pyspark.sql import Column

    d = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    return df.where(F.col(date_col) > F.date_sub(d, days))
