"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a word budget. Whole passes over the source (epochs) come first; the rest of the
budget is filled in the order of Efraimidis-Spirakis keys: exponential draws divided by the weight of
a document, smallest first, where the weight is its quality. Only DataFrame operations are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocktrail.llm.common import WORD, named, stored

MAX_EPOCHS = 3
CYCLE = 3


def quality_weight(text: Column, size: Column) -> Column:
    """Between 0.1 and 1: lower for texts with many symbols per word."""
    symbols = F.regexp_count(text, F.lit("[#*$%&|<>!]"))
    return F.greatest(F.lit(0.1), 1 / (1 + symbols / F.greatest(size, F.lit(1))))


def row_hash(docs: DataFrame) -> Column:
    """A hash of all columns of a row; those that hold maps, which have no hash, count as JSON."""
    def holds_map(kind: T.DataType) -> bool:
        if isinstance(kind, T.StructType):
            return any(holds_map(f.dataType) for f in kind.fields)
        return isinstance(kind, T.MapType) or isinstance(kind, T.ArrayType) and holds_map(kind.elementType)

    return F.xxhash64(*(F.to_json(F.struct(named(f.name))) if holds_map(f.dataType) else named(f.name)
                        for f in docs.schema.fields))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Word budgets per source from ``source_key, source, source_size``, one row per source.

    Sources in code-point order (null last) weigh 1, 2, 3, 1, ... and share all words by weight.
    A budget stops at three times its source's size; the excess is shared again by weight until no
    budget is above. That is one water level: sources are sorted by the level at which they fill
    up, and the level that uses up all words is the largest one left after each.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    fills = Window.orderBy("fills_at", F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("cap").over(fills.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(fills.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumn("weight", (F.row_number().over(by_name) - 1) % CYCLE + 1)
        .withColumn("cap", MAX_EPOCHS * F.col("source_size"))
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) - before) / rest)
        .withColumn("level", F.max("level").over(everything))
        .select("source_key", "source_size",
                F.least(F.col("cap").cast("double"), F.col("weight") * F.col("level")).alias("target"))
    )


def key_range(draw: Column, rows: int) -> Column:
    """The number of the range a key falls into, in a table of so many rows.

    Ranges are equally wide in the logarithm of the key. A weight only shifts that logarithm, so at
    any weight a range holds at most a share of about ``3 / sqrt(rows)`` of a source.
    """
    return F.floor(F.ln(draw) * (math.isqrt(rows) // 8 + 1))


def mix(docs: DataFrame, seed: int = 17, with_rows: bool = False) -> DataFrame:
    """How many words the mix takes of each document.

    Reads ``doc_id``, ``text`` and ``source``; returns ``doc_id, size, source_size, target, taken,
    copies``, one row per input row. The last document of a budget is taken in part, so each
    source meets its budget to the word; ``copies`` rounds that to whole documents. A null or
    empty text has size 0 and is never taken. Keys depend only on the seed, id and size, so
    reruns agree; rows equal in all three are interchangeable. ``with_rows`` adds the input row,
    whatever its columns are, as the struct ``document``, and orders such rows by its hash.

    No source is sorted in one task: keys fall into ranges, of which each source has its own; word
    sums give every range its place in the budget, and only ranges are sorted.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("size"))
    uniform = (F.shiftrightunsigned(draw, 11) + 1) / F.lit(float(2 ** 53))
    # Never zero, as its logarithm is taken.
    exponential = F.greatest(-F.ln(uniform), F.lit(2.0 ** -54))
    carried = ["document"] if with_rows else []
    ties = ["row_hash"] if with_rows else []
    row = [F.struct(*map(named, docs.columns)).alias("document"), row_hash(docs).alias("row_hash")]
    keyed = stored(
        docs.select("doc_id", "source", *(row if with_rows else []), size.alias("size"),
                    F.coalesce(quality_weight(F.col("text"), size), F.lit(1.0)).alias("quality"))
        .select("doc_id", "source", *carried, *ties, "size", (exponential / F.col("quality")).alias("draw"),
                F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key")),
        "mix-keys")

    sources = keyed.groupBy("source_key").agg(
        F.first("source").alias("source"), F.sum("size").alias("source_size"))
    targets = source_targets(sources)
    ranged = keyed.withColumn("range", key_range(F.col("draw"), keyed.count()))

    order = Window.partitionBy("source_key").orderBy("range")
    starts = (
        ranged.groupBy("source_key", "range").agg(F.sum("size").alias("words"))
        .withColumn("start", F.sum("words").over(order) - F.col("words"))
        .join(targets, "source_key")
    )
    inside = Window.partitionBy("source_key", "range").orderBy(
        "draw", "doc_id", "size", *ties).rowsBetween(Window.unboundedPreceding, 0)
    place = F.col("start") + F.sum("size").over(inside) - F.col("size")
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    left = F.round("target").cast("long") - epochs * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), left - F.col("place")))
    taken = (epochs * F.col("size") + part).cast("long")
    return (
        ranged.join(starts, ["source_key", "range"])
        .withColumn("place", place)
        .select("doc_id", "size", "source_size", "target", taken.alias("taken"), *carried)
        .withColumn("copies", F.coalesce(
            F.round(F.col("taken") / F.nullif("size", F.lit(0))), F.lit(0)).cast("int"))
    )
