"""Politicians who trade the same issuer in the same week, and the clusters they form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktrail.functions.dates import week_start
from stocktrail.operators.components import connected_components


def issuer_weeks(df: DataFrame) -> DataFrame:
    """Distinct (politician, issuer_name, week) of rows with all three known."""
    return (
        df.where(
            F.col("politician").isNotNull()
            & F.col("issuer_name").isNotNull()
            & F.col("traded_date").isNotNull()
        )
        .select("politician", "issuer_name", week_start("traded_date").alias("week"))
        .distinct()
    )


def co_trading_pairs(df: DataFrame) -> DataFrame:
    """Unordered politician pairs with the number of (issuer, week) they both traded.

    Each pair is counted once per shared issuer-week, which is what ``shared`` means, so the
    join emits exactly the incidences that are summed. Rows are reduced to distinct triples
    before the join; a hot issuer-week is split by adaptive skew-join handling.
    """
    t = issuer_weeks(df)
    a = t.select(F.col("politician").alias("politician_a"), "issuer_name", "week")
    b = t.select(F.col("politician").alias("politician_b"), "issuer_name", "week")
    joined = a.join(b, on=["issuer_name", "week"]).where(
        F.col("politician_a") < F.col("politician_b")
    )
    return joined.groupBy("politician_a", "politician_b").agg(F.count(F.lit(1)).alias("shared"))


def cotrading_groups(spark: SparkSession, df: DataFrame, work: str, min_shared: int = 3) -> DataFrame:
    """Connected clusters of politicians linked by at least ``min_shared`` shared issuer-weeks."""
    edges = (
        co_trading_pairs(df)
        .where(F.col("shared") >= min_shared)
        .select(F.col("politician_a").alias("src"), F.col("politician_b").alias("dst"))
    )
    labels = connected_components(spark, edges, work)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("politician"), F.col("label").alias("group_id"), "group_size"
    )
