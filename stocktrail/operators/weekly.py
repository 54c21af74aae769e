"""Time series over the trade week: buy and sell trends, lags and first appearances."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktrail.functions.dates import BIN_ORIGIN, week_start

# Transaction types that the trend charts show, compared exactly.
BUY_SELL = ("buy", "sell")


def filter_types(df: DataFrame, types=BUY_SELL) -> DataFrame:
    """Rows whose type is exactly one of ``types``; NULL and other spellings are dropped."""
    return df.where(F.col("type").isin(*types))


def weekly_counts(df: DataFrame) -> DataFrame:
    """Buy and sell trades per (trade week, type), unordered."""
    return (
        filter_types(df)
        .groupBy(week_start("traded_date").alias("trade_week_start"), "type")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def weekly_buy_sell(df: DataFrame) -> DataFrame:
    """Buy and sell trades per week of the trade date, newest week first, NULL week last."""
    return weekly_counts(df).orderBy(F.desc_nulls_last("trade_week_start"))


def buy_sell_series(counts: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` with a buy and a sell column; a missing point is NULL, not 0."""
    return counts.groupBy(key).agg(
        F.sum(F.when(F.col("type") == "buy", F.col("count"))).alias("buy"),
        F.sum(F.when(F.col("type") == "sell", F.col("count"))).alias("sell"),
    )


def weekly_buy_sell_series(df: DataFrame) -> DataFrame:
    """Weekly buy and sell counts pivoted to one row per week, the NULL week included."""
    return buy_sell_series(weekly_counts(df), "trade_week_start")


def weekly_activity_by_party(df: DataFrame) -> DataFrame:
    """Buy and sell trades per (trade week, party, type)."""
    return (
        filter_types(df)
        .groupBy(week_start("traded_date").alias("trade_week_start"), "party", "type")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def rolling_four_week_activity(df: DataFrame, weeks: int = 4) -> DataFrame:
    """Weekly counts plus the total of the same type over this and the three previous weeks.

    The frame is a range over days since a Monday, so a missing week counts 0. The window is
    partitioned by type over the already aggregated weekly rows (two keys, one row per week).
    """
    counts = weekly_counts(df).where(F.col("trade_week_start").isNotNull())
    day = F.datediff("trade_week_start", F.lit(BIN_ORIGIN))
    frame = (
        Window.partitionBy("type").orderBy(day).rangeBetween(-7 * (weeks - 1), 0)
    )
    return counts.select(
        "trade_week_start", "type", "count", F.sum("count").over(frame).alias("four_week_count")
    )


def publication_lag_by_week(df: DataFrame) -> DataFrame:
    """Per publication week: dated trades, mean and largest days from trade to publication."""
    dated = df.where(F.col("published_date").isNotNull() & F.col("traded_date").isNotNull())
    lag = F.datediff("published_date", "traded_date")
    return dated.groupBy(week_start("published_date").alias("published_week_start")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.avg(lag).cast("double").alias("avg_lag_days"),
        F.max(lag).alias("max_lag_days"),
    )


def new_tickers_by_week(df: DataFrame) -> DataFrame:
    """Per week, the tickers whose earliest dated trade falls in it."""
    first = (
        df.where(F.col("issuer_ticker").isNotNull() & F.col("traded_date").isNotNull())
        .groupBy("issuer_ticker")
        .agg(F.min("traded_date").alias("first_traded"))
    )
    return first.groupBy(week_start("first_traded").alias("week_start")).agg(
        F.count(F.lit(1)).alias("new_tickers")
    )


def late_filing_share_by_week(df: DataFrame, deadline_days: int = 45) -> DataFrame:
    """Per publication week: filings with a known delay, late ones and their share."""
    known = df.where(F.col("filed_after").isNotNull() & F.col("published_date").isNotNull())
    agg = known.groupBy(week_start("published_date").alias("published_week_start")).agg(
        F.count(F.lit(1)).alias("filings"),
        F.count_if(F.col("filed_after") > deadline_days).alias("late_filings"),
    )
    return agg.withColumn("late_share", F.col("late_filings") / F.col("filings"))
