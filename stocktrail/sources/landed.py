"""Landed JSON-lines batch files: current landings, parsed records and malformed lines.

A landing is one (file, landed_at). A same-day rerun lands a file again and replaces it, so
only the latest landing of each file is current. Lines are parsed with the declared 13-string
schema; a line that is not one JSON object is kept aside instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocktrail.schemas import RAW_COLUMNS, RAW_SCHEMA

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_parsed(lines: DataFrame) -> DataFrame:
    """Add ``record`` (the 13 raw string fields) and ``malformed`` (not one JSON object).

    A line is read as the contents of a JSON array, so a second object, a trailing comma or other
    text behind the object shows as anything but one element. Only a stray ``]`` could end that
    array early; such a line must also read as the value of a key. Missing keys and JSON nulls give
    NULL, extra keys are ignored, keys are case-sensitive.

    The parse is produced by a generator (one element per line), so later filters on
    ``malformed`` stay above it and every line is parsed exactly once.
    """
    line = F.col("line")
    array = F.from_json(F.concat(F.lit("["), line, F.lit("]")), T.ArrayType(RAW_SCHEMA), _STRICT)
    value = F.from_json(F.concat(F.lit('{"value":'), line, F.lit("}")),
                        T.StructType([T.StructField("value", RAW_SCHEMA)]), _STRICT)
    whole = ~line.contains("]") | value["value"].isNotNull()
    parsed = F.explode(F.array(F.struct(array.alias("found"), whole.alias("whole"))))
    one = (F.size("parsed.found") == 1) & F.col("parsed.whole")
    return (
        lines.withColumn("parsed", parsed)
        .withColumn("record", F.when(one, F.get("parsed.found", F.lit(0))))
        .withColumn("malformed", F.col("record").isNull())
        .drop("parsed")
    )


def latest_landings(lines: DataFrame) -> DataFrame:
    """One row per file: its latest ``landed_at``."""
    return lines.groupBy("file").agg(F.max("landed_at").alias("landed_at"))


def current_lines(lines: DataFrame) -> DataFrame:
    """Lines of the latest landing of each file.

    The per-file maximum is one small row per file; the semi join lets adaptive execution
    broadcast it when it is small and shuffle-join it otherwise.
    """
    return lines.join(latest_landings(lines), on=["file", "landed_at"], how="left_semi")


def records(parsed: DataFrame) -> DataFrame:
    """The well-formed parsed lines as ``file, line_no`` and the 13 raw fields."""
    return parsed.where(~F.col("malformed")).select(
        "file", "line_no", *[F.col(f"record.{c}").alias(c) for c in RAW_COLUMNS]
    )


def read_landed_batches(lines: DataFrame) -> DataFrame:
    """The raw trade table: every well-formed line of each file's latest landing."""
    return records(with_parsed(current_lines(lines)))


def landed_line_quarantine(lines: DataFrame) -> DataFrame:
    """Lines of current landings that are not one JSON object, text unchanged."""
    parsed = with_parsed(current_lines(lines))
    return parsed.where(F.col("malformed")).select("file", "line_no", "landed_at", "line")
