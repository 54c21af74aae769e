"""Adding new trades to those published earlier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktrail.schemas import CLEANED_COLUMNS


def merged_trades(earlier: DataFrame, new: DataFrame) -> DataFrame:
    """Each distinct row as often as the table that has it more often.

    Equal trades within one table stay separate trades; a trade in both is one trade seen again.
    Merging the same trades again changes nothing. Most rows differ, so they are dealt out before they are
    counted: a task that reads a large file never holds all its rows.
    """
    both = earlier.select(*CLEANED_COLUMNS, F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        new.select(*CLEANED_COLUMNS, F.lit(0).alias("old"), F.lit(1).alias("new")))
    # Not by price: grouping evens out its NaN and zeros, and Spark would then shuffle again.
    dealt = both.withColumn("state", F.nullif("state", F.lit(""))).repartition(
        *[c for c in CLEANED_COLUMNS if c != "price"])
    counted = dealt.groupBy(*CLEANED_COLUMNS).agg(
        F.greatest(F.sum("old"), F.sum("new")).cast("int").alias("copies"))
    return counted.select(*CLEANED_COLUMNS, F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy")
