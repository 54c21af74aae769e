"""Per-politician reports: rankings, summaries and attribute conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktrail.operators.issuers import top_by_count


def top_politicians(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` politicians with the most trades; ties by name, NULL last."""
    return top_by_count(df, "politician", k)


def politician_activity_summary(df: DataFrame) -> DataFrame:
    """Per politician: trades, buys, sells, distinct issuers, first and last trade day."""
    return df.groupBy("politician").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(F.col("type") == "buy").alias("buys"),
        F.count_if(F.col("type") == "sell").alias("sells"),
        F.count_distinct("issuer_name").alias("distinct_issuers"),
        F.min("traded_date").alias("first_traded"),
        F.max("traded_date").alias("last_traded"),
    )


def politician_rank_by_state(df: DataFrame) -> DataFrame:
    """Every (state, politician) pair with its trades and its rank within the state.

    Ties share a rank and the next rank is skipped. The window sees one row per state and number
    of trades, not every politician of a state; the ranks are then joined back to the pairs.
    """
    counts = df.groupBy("state", "politician").agg(F.count(F.lit(1)).alias("trades"))
    ahead = Window.partitionBy("place").orderBy(F.desc("n_trades"))
    ranks = (
        counts.groupBy(F.col("state").alias("place"), F.col("trades").alias("n_trades"))
        .agg(F.count(F.lit(1)).alias("pairs"))
        .withColumn("rank", (F.sum("pairs").over(ahead) - F.col("pairs") + 1).cast("int"))
    )
    same = F.col("state").eqNullSafe(F.col("place")) & (F.col("trades") == F.col("n_trades"))
    return counts.join(ranks, same).select("state", "politician", "trades", "rank")


def holding_periods(df: DataFrame) -> DataFrame:
    """One row per buy with the later sell that closed it, if any, and how long it was held.

    Trades of a politician in an issuer are taken by day, on one day buys before sells and lower
    prices first (NULL last). Each sell closes the oldest open buy; a sell that finds none has no
    effect. Let the balance be buys less sells up to a trade. Sells without effect are those that
    take the balance to a new low below zero, so a running minimum counts them, and the n-th sell
    with effect closes the n-th buy.

    Equal trades are folded to one row with their number before any pair is ordered, so a pair
    that trades all day long costs one row per day, side and price. Folded buys and sells then cover
    ranges of numbers. Cut at every end of a range, each piece lies in one buy row and at most one
    sell row, and only the result is expanded to single buys.
    """
    pair = ["politician", "issuer_name"]
    sells = F.col("type") == "sell"
    trades = (
        df.where(F.col("type").isin("buy", "sell") & F.col("traded_date").isNotNull())
        .dropna(subset=pair)
        .groupBy(*pair, "traded_date", "price", sells.alias("sells"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    in_order = Window.partitionBy(*pair).orderBy("traded_date", "sells", F.asc_nulls_last("price"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sold = F.when(F.col("sells"), F.col("n")).otherwise(0)
    # The number of the last buy of a row, or of the last buy that its sells close.
    counted = (
        trades.withColumn("sold", F.sum(sold).over(so_far))
        .withColumn("bought", F.sum(F.col("n") - sold).over(so_far))
        .withColumn("unmatched", F.greatest(F.lit(0), F.max(F.col("sold") - F.col("bought")).over(so_far)))
        .withColumn("closed", F.col("sold") - F.col("unmatched"))
        .withColumn("closed_before", F.coalesce(F.lag("closed").over(in_order), F.lit(0)))
    )
    trade = F.struct("traded_date", "price")
    ends = (
        counted.where(~F.col("sells") | (F.col("closed") > F.col("closed_before")))
        .groupBy(*pair, F.when(F.col("sells"), F.col("closed")).otherwise(F.col("bought")).alias("end"))
        .agg(F.max(F.when(~F.col("sells"), trade)).alias("buy"), F.max(F.when(F.col("sells"), trade)).alias("sell"))
    )
    backwards = Window.partitionBy(*pair).orderBy(F.desc("end"))
    from_end = backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = ends.select(
        *pair,
        F.last("buy", ignorenulls=True).over(from_end).alias("buy"),
        F.last("sell", ignorenulls=True).over(from_end).alias("sell"),
        (F.col("end") - F.coalesce(F.lead("end").over(backwards), F.lit(0))).alias("buys"),
    )
    ratio = F.col("sell.price").cast("double") / F.nullif(F.col("buy.price").cast("double"), F.lit(0.0))
    return pieces.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "buys"))).select(
        *pair, F.col("buy.traded_date").alias("bought_on"), F.col("buy.price").alias("buy_price"),
        F.col("sell.traded_date").alias("sold_on"), F.col("sell.price").alias("sell_price"),
        F.datediff("sell.traded_date", "buy.traded_date").alias("days_held"), ratio.alias("price_ratio"))


def politician_attribute_conflicts(df: DataFrame) -> DataFrame:
    """Politicians with two or more distinct parties, chambers or states.

    Rows are first reduced to distinct (politician, party, chamber, state) combinations, so the
    sets built per politician stay as small as their distinct attributes.
    """
    combos = (
        df.where(F.col("politician").isNotNull())
        .groupBy("politician", "party", "chamber", "state")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_name = combos.groupBy("politician").agg(
        F.array_sort(F.collect_set("party")).alias("parties"),
        F.array_sort(F.collect_set("chamber")).alias("chambers"),
        F.array_sort(F.collect_set("state")).alias("states"),
        F.sum("n").alias("trades"),
    )
    return per_name.where(
        (F.size("parties") >= 2) | (F.size("chambers") >= 2) | (F.size("states") >= 2)
    )


# Days after a trade by which a disclosure is due; later filings are late.
FILING_DEADLINE_DAYS = 45


def late_filings_by_politician(df: DataFrame, deadline_days: int = FILING_DEADLINE_DAYS) -> DataFrame:
    """Per politician: filings with a known delay, late ones, their share and the longest delay."""
    known = F.col("filed_after").isNotNull()
    agg = df.groupBy("politician").agg(
        F.count_if(known).alias("filings"),
        F.count_if(F.col("filed_after") > deadline_days).alias("late_filings"),
        F.max("filed_after").alias("max_days"),
    )
    share = F.when(F.col("filings") > 0, F.col("late_filings") / F.col("filings"))
    return agg.select("politician", "filings", "late_filings", share.alias("late_share"), "max_days")


def traded_amount_by_politician(df: DataFrame) -> DataFrame:
    """Per politician: trades, trades with a readable size band, and the summed band bounds.

    Bands are ranges, so the traded amount is known only between the sum of the lower bounds
    and the sum of the upper bounds.
    """
    from stocktrail.functions.amounts import band_bounds

    low, high = band_bounds("size")
    return df.groupBy("politician").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count(low).alias("sized_trades"),
        F.sum(low).alias("amount_low"),
        F.sum(high).alias("amount_high"),
    )


def repeat_issuer_trades(df: DataFrame, within_days: int = 30) -> DataFrame:
    """Per politician and issuer: dated trades and those within ``within_days`` of an earlier one.

    A trade repeats when the same politician traded the same issuer on the same day or on an
    earlier day at most ``within_days`` before. Rows are first folded to one row per trading
    day, so the window orders days, not trades. Only pairs with a repeat are returned.
    """
    days = (
        df.where(
            F.col("politician").isNotNull()
            & F.col("issuer_name").isNotNull()
            & F.col("traded_date").isNotNull()
        )
        .groupBy("politician", "issuer_name", "traded_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    previous = F.lag("traded_date").over(
        Window.partitionBy("politician", "issuer_name").orderBy("traded_date")
    )
    near = previous.isNotNull() & (F.datediff("traded_date", previous) <= within_days)
    repeats = F.when(near, F.col("n")).otherwise(F.col("n") - 1)
    per_pair = days.withColumn("repeats", repeats).groupBy("politician", "issuer_name").agg(
        F.sum("n").alias("trades"), F.sum("repeats").alias("repeat_trades")
    )
    return per_pair.where(F.col("repeat_trades") > 0)
