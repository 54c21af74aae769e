"""Per-ticker reports: the ticker picker, daily activity, histogram and spelling conflicts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktrail.functions.dates import day_bin_start
from stocktrail.operators.weekly import buy_sell_series, filter_types

# The ticker the dashboard shows before the user picks one.
DEFAULT_TICKER = "AAPL:US"


def _ticker_value(ticker) -> Column:
    # A literal (or a Column such as a scalar subquery), never pasted into SQL text.
    return ticker if isinstance(ticker, Column) else F.lit(ticker).cast("string")


def filter_ticker(df: DataFrame, ticker=DEFAULT_TICKER) -> DataFrame:
    """Rows whose ticker equals ``ticker`` exactly; NULL never matches."""
    return df.where(F.col("issuer_ticker") == _ticker_value(ticker))


def distinct_tickers(df: DataFrame) -> DataFrame:
    """Every distinct ticker once, NULL included, in binary order with NULL first."""
    return (
        df.select(F.col("issuer_ticker").alias("ticker"))
        .distinct()
        .orderBy(F.asc_nulls_first("ticker"))
    )


def ticker_daily_activity(df: DataFrame, ticker=DEFAULT_TICKER) -> DataFrame:
    """One ticker's trades per (trade day, type), newest day first, NULL day last."""
    return (
        filter_ticker(df, ticker)
        .groupBy("traded_date", "type")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc_nulls_last("traded_date"))
    )


def ticker_daily_activity_all(df: DataFrame) -> DataFrame:
    """Trades per (ticker, trade day, type) for every non-NULL ticker at once."""
    return (
        df.where(F.col("issuer_ticker").isNotNull())
        .groupBy(F.col("issuer_ticker").alias("ticker"), "traded_date", "type")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def ticker_daily_buy_sell_series(df: DataFrame, ticker=DEFAULT_TICKER) -> DataFrame:
    """One ticker's daily buy and sell counts as two series, one row per trade day."""
    counts = (
        filter_types(filter_ticker(df, ticker))
        .groupBy("traded_date", "type")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return buy_sell_series(counts, "traded_date")


def ticker_histogram(df: DataFrame, ticker=DEFAULT_TICKER, bin_days: int = 7) -> DataFrame:
    """One ticker's dated buys and sells in ``bin_days``-wide bins: active days and trades."""
    rows = filter_types(filter_ticker(df, ticker)).where(F.col("traded_date").isNotNull())
    return rows.groupBy(day_bin_start("traded_date", bin_days).alias("bin_start"), "type").agg(
        F.count_distinct("traded_date").alias("active_days"),
        F.count(F.lit(1)).alias("trade_count"),
    )


def default_ticker(df: DataFrame) -> Column:
    """:data:`DEFAULT_TICKER` if the table has it, else the ticker with the most rows, ties by name."""
    return (
        df.where(F.col("issuer_ticker").isNotNull())
        .groupBy("issuer_ticker")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("issuer_ticker") != DEFAULT_TICKER, F.desc("n"), "issuer_ticker")
        .limit(1)
        .select("issuer_ticker")
        .scalar()
    )


def issuer_ticker_conflicts(df: DataFrame) -> DataFrame:
    """Tickers recorded under two or more distinct issuer names, with the names and trades.

    Rows are first reduced to distinct (ticker, name) pairs with their counts, so the list
    built per ticker holds only its spellings, however many rows the ticker has.
    """
    pairs = (
        df.where(F.col("issuer_ticker").isNotNull())
        .groupBy("issuer_ticker", "issuer_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_ticker = pairs.groupBy("issuer_ticker").agg(
        F.array_sort(F.collect_list("issuer_name")).alias("names"),
        F.sum("n").alias("trades"),
    )
    return per_ticker.where(F.size("names") >= 2)
