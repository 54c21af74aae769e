"""One spelling per politician and issuer, so that their trades are counted together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def single_spaced(name: Column) -> Column:
    """A name with each run of white space as one space and none at its ends; NULL if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")), F.lit(""))


def prevailing_issuer_names(df: DataFrame) -> DataFrame:
    """Per ticker the issuer name that most of its trades carry; ties go to the smallest name.

    Trades are counted per spelling first, so a busy ticker reaches its task as a few rows.
    """
    spellings = (
        df.where("issuer_ticker is not null and issuer_name is not null")
        .groupBy("issuer_ticker", "issuer_name")
        .agg(F.count(F.lit(1)).alias("trades"))
    )
    first = F.min(F.struct((-F.col("trades")).alias("rank"), "issuer_name"))
    return spellings.groupBy("issuer_ticker").agg(first["issuer_name"].alias("prevailing_name"))


def reconciled_trades(df: DataFrame) -> DataFrame:
    """Every trade with reconciled politician and issuer names; all else passes unchanged.

    Case and accents still tell politicians apart. Trades without a ticker keep their issuer name.
    """
    names = prevailing_issuer_names(df)
    tokens = F.split("politician", " ")
    return (
        df.withColumn("politician", single_spaced(F.col("politician")))
        .withColumn("politician_first_name", F.get(tokens, F.lit(0)))
        .withColumn("politician_last_name", F.get(tokens, F.lit(1)))
        .join(names, "issuer_ticker", "left")
        .withColumn("issuer_name", F.when(F.col("issuer_ticker").isNull(), F.col("issuer_name"))
                    .otherwise(F.col("prevailing_name")))
        .select(*df.columns)
    )
