"""Audits of landed batch files: repeats across files, reruns and late landings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktrail.functions.dates import FILE_DATE_LAYOUT, utc_day
from stocktrail.schemas import RAW_COLUMNS

# Base name of a batch file: trades_<run dd-MM-yyyy>_<cutoff dd-MM-yyyy>.json
BATCH_NAME = r"^trades_([0-9]{2}-[0-9]{2}-[0-9]{4})_([0-9]{2}-[0-9]{2}-[0-9]{4})\.json$"


def _per_file_counts(records: DataFrame) -> DataFrame:
    # Fold the copies of a record within one file first; a record is the 13 raw fields.
    return records.groupBy(*RAW_COLUMNS, "file").agg(F.count(F.lit(1)).alias("in_file"))


def dedupe_overlapping_batches(records: DataFrame) -> DataFrame:
    """One row per distinct record with the most copies it has within any single file.

    Equal records within one file are separate trades; the same record in other files is the
    same trade seen again by an overlapping run.
    """
    return _per_file_counts(records).groupBy(*RAW_COLUMNS).agg(F.max("in_file").alias("copies"))


def cross_file_duplicates(records: DataFrame) -> DataFrame:
    """Records found in two or more files, with the number of files and of copies."""
    per_record = _per_file_counts(records).groupBy(*RAW_COLUMNS).agg(
        F.count(F.lit(1)).alias("files"), F.sum("in_file").alias("copies")
    )
    return per_record.where(F.col("files") >= 2)


def _landings(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file", "landed_at").agg(F.count(F.lit(1)).alias("lines"))


def replaced_landings(lines: DataFrame) -> DataFrame:
    """Files that landed more than once: landings, first and last time, lines of each."""
    per_file = _landings(lines).groupBy("file").agg(
        F.count(F.lit(1)).alias("landings"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.max_by("lines", "landed_at").alias("last_lines"),
        F.sum("lines").alias("all_lines"),
    )
    return per_file.where(F.col("landings") >= 2).select(
        "file",
        "landings",
        "first_landed_at",
        "last_landed_at",
        "last_lines",
        (F.col("all_lines") - F.col("last_lines")).alias("earlier_lines"),
    )


def landing_delay_by_file(lines: DataFrame) -> DataFrame:
    """Per file: run and cutoff day from its name, latest landing, days late, lines."""
    latest = _landings(lines).groupBy("file").agg(
        F.max("landed_at").alias("landed_at"), F.max_by("lines", "landed_at").alias("lines")
    )
    base = F.regexp_extract("file", r"[^/]*$", 0)
    matched = base.rlike(BATCH_NAME)
    run = F.when(matched, F.try_to_date(F.regexp_extract(base, BATCH_NAME, 1), FILE_DATE_LAYOUT))
    cutoff = F.when(
        matched, F.try_to_date(F.regexp_extract(base, BATCH_NAME, 2), FILE_DATE_LAYOUT)
    )
    return latest.select(
        "file",
        run.alias("run_date"),
        cutoff.alias("cutoff_date"),
        "landed_at",
        F.datediff(utc_day("landed_at"), run).alias("delay_days"),
        "lines",
    )


def uncollected_days(lines: DataFrame) -> DataFrame:
    """Stretches of publication days that no crawl of a folder has fully collected.

    A file named ``trades_<run>_<cutoff>.json`` covers the days strictly between the two. Looked at
    are the days from a folder's first run to the day before its last. Sorted by their first day,
    the covered stretches leave a gap wherever one starts later than a day after all before it ended.
    """
    name = r"^(?:(.*)/)?trades_([0-9]{2}-[0-9]{2}-[0-9]{4})_([0-9]{2}-[0-9]{2}-[0-9]{4})\.json\z"
    day = [F.try_to_date(F.regexp_extract("file", name, i), "dd-MM-yyyy") for i in (2, 3)]
    files = lines.select("file").distinct().where(F.col("file").rlike(name)).select(
        F.regexp_extract("file", name, 1).alias("folder"), day[0].alias("run"), day[1].alias("cutoff"),
    ).dropna()
    ends = files.groupBy("folder").agg(F.min("run").alias("first_run"), F.max("run").alias("last_run"))
    covered = files.select("folder", F.date_add("cutoff", 1).alias("start"), F.date_sub("run", 1).alias("stop"))
    covered = covered.where("start <= stop").unionByName(
        ends.select("folder", F.col("last_run").alias("start"), F.col("last_run").alias("stop")))
    before = Window.partitionBy("folder").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    gaps = covered.withColumn("seen", F.max("stop").over(before)).join(ends, "folder").select(
        "folder", F.greatest("first_run", F.date_add("seen", 1)).alias("first_day"),
        F.date_sub("start", 1).alias("last_day"))
    return gaps.where("first_day <= last_day").withColumn("days", F.datediff("last_day", "first_day") + 1)
