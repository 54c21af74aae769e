"""Data-quality reports over raw and cleaned trades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktrail.functions import cleaning as C
from stocktrail.operators.cleaning import clean_trades
from stocktrail.schemas import RAW_COLUMNS

# Raw columns that cleaning parses, with the rule that parses each.
_PARSED = {
    "published_date": C.trade_date,
    "traded_date": C.trade_date,
    "filed_after": C.filing_delay,
    "price": C.price,
}


def raw_value_profile(raw: DataFrame) -> DataFrame:
    """Per raw column: rows, 'N/A' placeholders, values cleaning cannot parse, distinct values.

    The 13 columns are unpivoted and reduced to distinct (column, value) pairs with their
    counts first; the parse rules then run once per distinct value, not once per row.
    """
    long = raw.select(*RAW_COLUMNS).unpivot(
        ids=[], values=list(RAW_COLUMNS), variableColumnName="column_name", valueColumnName="value"
    )
    values = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    unparsed = F.lit(False)
    for name, rule in _PARSED.items():
        unparsed = F.when(F.col("column_name") == name, rule(v).isNull()).otherwise(unparsed)
    bad = v.isNotNull() & (v != C.PLACEHOLDER) & unparsed
    found = values.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(v == C.PLACEHOLDER, F.col("n"))), F.lit(0)).alias(
            "placeholder_count"
        ),
        F.coalesce(F.sum(F.when(bad, F.col("n"))), F.lit(0)).alias("unparsed_count"),
        F.count(v).alias("distinct_values"),
    )
    # A table without rows still has all its columns.
    names = raw.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, RAW_COLUMNS))).alias("column_name"))
    return names.join(found, "column_name", "left").na.fill(0)


def cleaning_null_report(raw: DataFrame) -> DataFrame:
    """Per state, how many cleaned values are NULL in each derived column."""
    cleaned = clean_trades(raw)
    return cleaned.groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"),
        *[
            F.count_if(F.col(c).isNull()).alias(f"null_{alias}")
            for c, alias in [
                ("published_date", "published_date"),
                ("traded_date", "traded_date"),
                ("filed_after", "filed_after"),
                ("price", "price"),
                ("politician_last_name", "last_name"),
            ]
        ],
    )


def duplicate_rows(df: DataFrame, columns=RAW_COLUMNS) -> DataFrame:
    """Each distinct full row that occurs at least twice, with its number of copies.

    Grouping treats NULL as equal to NULL. Most rows have no copy, so folding them before the shuffle
    would only fill the memory of the tasks that read large files; they are dealt out first.
    """
    return (
        df.repartition(*columns)
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )
