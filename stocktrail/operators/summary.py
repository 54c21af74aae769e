"""One summary of the trades from which every dashboard report follows.

The summary counts trades per combination of values that some report groups by. It is found in one
scan, is far smaller than the trades and can be added up, so a report over many batches needs only
their summaries. Politicians stay in it by name, which keeps distinct counts exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktrail.functions.dates import week_start
from stocktrail.functions.ratios import per_member_ratio
from stocktrail.operators.weekly import filter_types

# What is counted together: the first column names the group and becomes its ``member``.
GROUPS = (
    ("state", "politician"),
    ("chamber", "politician"),
    ("party", "politician"),
    ("owner",),
    ("issuer_ticker", "traded_date", "type"),
    ("issuer_name", "type"),
)


def trade_summary(cleaned: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``kind, member, politician, traded_date, type, trades`` of the trades, per value of ``keep``.

    ``kind`` says which column ``member`` comes from; columns that a kind does not use are NULL.
    """
    columns = list(dict.fromkeys(c for group in GROUPS for c in group))
    grouped = cleaned.groupingSets([[*keep, *group] for group in GROUPS], *keep, *columns)

    def of_kind(value) -> Column:
        return F.coalesce(*[F.when(F.grouping(g[0]) == 0, value(g[0])) for g in GROUPS])

    return grouped.agg(
        of_kind(F.lit).alias("kind"), of_kind(F.col).alias("member"), F.count(F.lit(1)).alias("trades"),
    ).select(*keep, "kind", "member", "politician", "traded_date", "type", "trades")


def _kind(summary: DataFrame, kind: str) -> DataFrame:
    return summary.where(F.col("kind") == kind)


def _activity(summary: DataFrame, kind: str) -> DataFrame:
    """Trades, distinct politicians and their ratio per member of a kind."""
    counts = _kind(summary, kind).groupBy("member").agg(
        F.sum("trades").alias("total_trade_count"), F.count_distinct("politician").alias("politician_count"))
    return counts.withColumn("scaled", per_member_ratio("total_trade_count", "politician_count"))


def _trades(rows: DataFrame, *keys) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("trades").alias("count"))


def activity_by_state(summary: DataFrame) -> DataFrame:
    """The state report."""
    return _activity(summary, "state").select(
        F.col("member").alias("state"), "total_trade_count", "politician_count",
        F.col("scaled").alias("trade_count_scaled"))


def activity_by_chamber_and_party(summary: DataFrame) -> DataFrame:
    """The chamber report and the party report, told apart by their dimension."""
    both = [_activity(summary, kind).select(
        F.lit(kind).alias("dimension"), "member", "total_trade_count", F.col("scaled").alias("scaled_trade_count"))
        for kind in ("chamber", "party")]
    return both[0].unionByName(both[1])


def activity_by_owner(summary: DataFrame) -> DataFrame:
    """Trades per owner of the traded account."""
    return _trades(_kind(summary, "owner"), F.col("member").alias("owner"))


def weekly_buy_sell(summary: DataFrame) -> DataFrame:
    """Buy and sell trades per trade week, newest first; the tickers' days add up to all trades."""
    rows = filter_types(_kind(summary, "issuer_ticker"))
    return _trades(rows, week_start("traded_date").alias("trade_week_start"), "type").orderBy(
        F.desc_nulls_last("trade_week_start"))


def distinct_tickers(summary: DataFrame) -> DataFrame:
    """Every distinct ticker once, NULL first."""
    tickers = _kind(summary, "issuer_ticker").select(F.col("member").alias("ticker"))
    return tickers.distinct().orderBy(F.asc_nulls_first("ticker"))


def ticker_daily_activity_all(summary: DataFrame) -> DataFrame:
    """Trades per ticker, trade day and type."""
    rows = _kind(summary, "issuer_ticker").where(F.col("member").isNotNull())
    return _trades(rows, F.col("member").alias("ticker"), "traded_date", "type")


def top_issuer_breakdown(summary: DataFrame, k: int = 20) -> DataFrame:
    """Trades per type for the ``k`` busiest issuers; ties by name, a NULL name ranks but shows nothing."""
    rows = _kind(summary, "issuer_name").select(F.col("member").alias("issuer_name"), "type", "trades")
    top = _trades(rows, "issuer_name").orderBy(F.desc("count"), F.asc_nulls_last("issuer_name")).limit(k)
    # At most k names are broadcast.
    shown = rows.join(F.broadcast(top.select("issuer_name")), "issuer_name", "left_semi")
    return _trades(shown, "issuer_name", "type").orderBy(F.asc_nulls_last("issuer_name"))


# The stored dashboard reports, each built from a summary.
REPORTS = {
    "activity_by_state": activity_by_state,
    "activity_by_chamber_and_party": activity_by_chamber_and_party,
    "weekly_buy_sell": weekly_buy_sell,
    "activity_by_owner": activity_by_owner,
    "distinct_tickers": distinct_tickers,
    "top_issuer_breakdown": top_issuer_breakdown,
    "ticker_daily_activity_all": ticker_daily_activity_all,
}
