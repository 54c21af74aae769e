"""What late filings hide: trades still to be reported, and price moves before publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktrail.functions.dates import week_start


def expected_weekly_trades(df: DataFrame) -> DataFrame:
    """Trades per trade week, and how many it will show once late filings are in.

    A trade's delay is the number of weeks from its trade week to its publication week. How much the
    counts grow from delay j to j + 1 is measured over all weeks old enough to show it; a week's
    count is multiplied by every step still ahead of it. Trades are counted per (age, delay) first,
    so all that follows works on at most one row per pair of weeks.
    """
    week, published = week_start("traded_date"), week_start("published_date")
    dated = df.where(F.col("traded_date").isNotNull() & F.col("published_date").isNotNull())
    counts = dated.groupBy(week.alias("week"), published.alias("published")).agg(F.count(F.lit(1)).alias("n"))
    span = counts.agg(F.min("published").alias("first"), F.max("published").alias("last"))
    ages = (
        # One row, so its broadcast is as small as can be.
        counts.join(F.broadcast(span), F.col("week").between(F.col("first"), F.col("last")))
        .withColumn("age", F.expr("datediff(last, week) div 7").cast("int"))
        .withColumn("delay", F.greatest(F.lit(0), F.expr("datediff(published, week) div 7").cast("int")))
    )
    # A count takes part in step j from its delay (in the grown sum one step earlier) up to its age.
    steps = ages.select(F.expr("""stack(3, delay, n, 0L,
                                            greatest(0, delay - 1), 0L, n,
                                            age, -n, -n) AS (step, base, grown)""")).groupBy("step").agg(F.sum("base").alias("base"), F.sum("grown").alias("grown"))
    every = ages.agg(F.max("age").alias("oldest")).where("oldest IS NOT NULL").select(
        F.explode(F.sequence(F.lit(0), "oldest")).alias("step"))
    # One row per week of history: small enough for one task.
    so_far = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    ahead = Window.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    base, grown = F.sum(F.coalesce("base", F.lit(0))).over(so_far), F.sum(F.coalesce("grown", F.lit(0))).over(so_far)
    growth = (
        every.join(steps, "step", "left")
        .select("step", F.when(base == 0, 1.0).otherwise(grown / base).alias("growth"))
        .select(F.col("step").alias("age"), F.product("growth").over(ahead).alias("factor"))
    )
    weeks = ages.groupBy("week", "age").agg(F.sum("n").alias("reported"))
    return weeks.join(growth, "age").select(
        F.col("week").alias("trade_week_start"), "reported", (F.col("reported") * F.col("factor")).alias("expected"))


def price_move_before_publication(df: DataFrame) -> DataFrame:
    """Per published trade, the ticker's last price up to its publication and the change since the trade.

    A ticker's price on a day is the mean over its trades of that day. The last priced day up to a
    publication day depends on nothing else, so it is looked up once per ticker and day: a busy
    ticker gives the window at most two rows per day, and the trades meet the result on ticker and
    day together. If that day is not after the trade, there is no later price.
    """
    priced = df.where(
        F.col("issuer_ticker").isNotNull() & F.col("traded_date").isNotNull()
        & (F.col("price") > 0) & (F.col("price") < float("inf")))
    means = priced.groupBy("issuer_ticker", F.col("traded_date").alias("day")).agg(
        F.avg(F.col("price").cast("double")).alias("mean"))
    asked = priced.where(F.col("published_date").isNotNull()).select(
        "issuer_ticker", F.col("published_date").alias("day")).distinct()
    up_to = Window.partitionBy("issuer_ticker").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    latest = asked.join(means, ["issuer_ticker", "day"], "full").select(
        "issuer_ticker", F.col("day").alias("published_date"),
        F.last(F.when(F.col("mean").isNotNull(), F.struct("day", "mean")), ignorenulls=True).over(up_to).alias("last"))
    later = F.col("last.day") > F.col("traded_date")
    return (
        priced.join(latest, ["issuer_ticker", "published_date"])
        .select("politician", "issuer_ticker", "type", "traded_date", "published_date", "price",
                F.when(later, F.col("last.day")).alias("priced_on"),
                F.when(later, F.col("last.mean")).alias("later_price"))
        .withColumn("price_change", F.col("later_price") / F.col("price").cast("double") - 1)
    )
