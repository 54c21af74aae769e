"""Issuer rankings: the busiest issuers, their breakdown and trades, and net buying."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktrail.functions.dates import week_start


def _ranked_counts(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def top_by_count(df: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` values of ``key`` with the most rows; ties by value, NULL last.

    Planned as a partial top-k per task followed by a final top-k (no full sort).
    """
    return (
        _ranked_counts(df, key)
        .orderBy(F.desc("count"), F.asc_nulls_last(key))
        .limit(k)
    )


def top_issuers(df: DataFrame, k: int = 20, repair: bool = False) -> DataFrame:
    """The ``k`` issuer names with the most trades of any type.

    NULL is a name that can rank (and then matches no trade, leaving fewer than ``k``
    issuers downstream); ``repair=True`` leaves NULL names out before ranking.
    """
    rows = df.where(F.col("issuer_name").isNotNull()) if repair else df
    return top_by_count(rows, "issuer_name", k)


def trades_of_top_issuers(df: DataFrame, k: int = 20, repair: bool = False) -> DataFrame:
    """Every row whose issuer is among the top ``k``; a NULL name in the top matches nothing.

    The top list has at most ``k`` rows, so broadcasting it to a semi join is bounded by ``k``.
    """
    top = top_issuers(df, k, repair).select("issuer_name")
    return df.join(F.broadcast(top), on="issuer_name", how="left_semi").select(*df.columns)


def top_issuer_breakdown(df: DataFrame, k: int = 20, repair: bool = False) -> DataFrame:
    """Trades per (issuer, type) for the ``k`` busiest issuers, ordered by issuer name."""
    return (
        trades_of_top_issuers(df, k, repair)
        .groupBy("issuer_name", "type")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.asc_nulls_last("issuer_name"))
    )


def top_issuers_by_state(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest issuers within each state, ranked from 1 (ties by issuer name).

    Counting happens before the window, and a row-number filter lets Spark keep only the
    top ``k`` per state inside each task before the window's shuffle.
    """
    counts = df.groupBy("state", "issuer_name").agg(F.count(F.lit(1)).alias("count"))
    order = Window.partitionBy("state").orderBy(F.desc("count"), F.asc_nulls_last("issuer_name"))
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("state", "rank", "issuer_name", "count")


def issuer_net_activity(df: DataFrame) -> DataFrame:
    """Per issuer: buys, sells and buys minus sells (counts of trades, not amounts)."""
    agg = df.groupBy("issuer_name").agg(
        F.count_if(F.col("type") == "buy").alias("buys"),
        F.count_if(F.col("type") == "sell").alias("sells"),
    )
    return agg.withColumn("net", F.col("buys") - F.col("sells"))


def issuer_sector_activity(df: DataFrame, sectors: DataFrame) -> DataFrame:
    """Trades per sector of the issuer and trade week.

    A ticker's sector is that of its latest classification, ties to the largest entry id, for all
    its trades. Trades without a ticker, an entry or a sector count under a NULL sector. Trades are
    summed per ticker and week before they meet the sectors, so a busy ticker moves as few rows.
    """
    latest = sectors.groupBy("issuer_ticker").agg(
        F.max_by(F.struct("sector"), F.struct("classified_on", "entry_id")).alias("entry"))
    weeks = df.groupBy("issuer_ticker", week_start("traded_date").alias("trade_week_start")).agg(
        F.count(F.lit(1)).alias("n"))
    return (
        weeks.join(latest, "issuer_ticker", "left")
        .groupBy(F.col("entry.sector").alias("sector"), "trade_week_start")
        .agg(F.sum("n").alias("count"))
    )
