"""Streams over landed batch files: incremental cleaning and reports that follow re-landings.

A file that lands again replaces its earlier landing. A stream cannot take back rows it has
written, so every output here keeps the ``(file, landed_at)`` of its rows and results are read
through each file's latest landing. Reports keep small per-landing partial aggregates instead
of rows: a re-landing retracts the old landing's contribution by no longer being current, and
a late trade still counts in the week it was traded, since no week is ever closed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stocktrail.functions.dates import utc_day, week_start
from stocktrail.functions.ratios import per_member_ratio
from stocktrail.operators.cleaning import clean_trades
from stocktrail.operators.summary import trade_summary
from stocktrail.operators.weekly import filter_types
from stocktrail.schemas import CLEANED_COLUMNS, CLEANED_SCHEMA, LANDED_SCHEMA, RAW_COLUMNS
from stocktrail.sources.landed import with_parsed

_KEYS = ("file", "line_no", "landed_at")

# What the incremental clean writes: source keys and the cleaned columns (state partitions).
TRADES_OUT_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
    + CLEANED_SCHEMA.fields
)
QUARANTINE_OUT_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)


def landed_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed lines as a stream, files oldest first; a micro-batch takes all that wait unless limited."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def clean_landed(parsed: DataFrame) -> DataFrame:
    """``file, line_no, landed_at`` and the 15 cleaned columns of the well-formed lines."""
    rows = parsed.where(~F.col("malformed"))
    keyed = rows.select(*_KEYS, *[F.col(f"record.{c}").alias(c) for c in RAW_COLUMNS])
    return clean_trades(keyed, keep=_KEYS)


def await_done(queries: list[StreamingQuery]) -> None:
    """Wait until every query has processed what is available, raising a query's error."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name} failed: {q.exception()}")


def start_incremental_clean(spark: SparkSession, source_dir: str, out_root: str,
                            max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Clean landed lines as they arrive, reading and parsing each once.

    Well-formed lines go to ``out_root/trades``, lines that are not one JSON object to
    ``out_root/quarantine``, each micro-batch below ``batch_id=<id>`` with overwrite, so one that is
    replayed after a stop replaces its own output. Trades are dealt out by state before they are
    written, so the number of files follows the data. Progress lives in ``out_root/_checkpoints``.
    Runs what is available now and stops; start it again when more files have landed.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        cached = batch.persist()
        try:
            (clean_landed(cached).hint("rebalance", "state").write.mode("overwrite")
             .partitionBy("state").parquet(f"{out_root}/trades/batch_id={batch_id}"))
            (cached.where(F.col("malformed")).select("file", "line_no", "landed_at", "line")
             .write.mode("overwrite").parquet(f"{out_root}/quarantine/batch_id={batch_id}"))
        finally:
            cached.unpersist()

    return [
        with_parsed(landed_stream(spark, source_dir, max_files_per_trigger))
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{out_root}/_checkpoints/clean")
        .trigger(availableNow=True)
        .start()
    ]


def current_cleaned(spark: SparkSession, out_root: str) -> DataFrame:
    """The cleaned rows of each file's latest landing, read from the incremental output.

    A landing is known from its well-formed and its quarantined lines alike, so a re-landing
    that holds only malformed lines still replaces the earlier rows.
    """
    trades, quarantine = _incremental_outputs(spark, out_root)
    current = trades.join(_latest(trades, quarantine), ["file", "landed_at"], "left_semi")
    return current.select("file", "line_no", *CLEANED_COLUMNS)


def _incremental_outputs(spark: SparkSession, out_root: str) -> tuple[DataFrame, DataFrame]:
    # Declared schemas: an output with no committed file yet still reads as empty.
    trades = spark.read.schema(TRADES_OUT_SCHEMA).parquet(f"{out_root}/trades")
    quarantine = spark.read.schema(QUARANTINE_OUT_SCHEMA).parquet(f"{out_root}/quarantine")
    return trades, quarantine


def _latest(trades: DataFrame, quarantine: DataFrame) -> DataFrame:
    landings = trades.select("file", "landed_at").unionByName(quarantine.select("file", "landed_at"))
    return landings.groupBy("file").agg(F.max("landed_at").alias("landed_at"))


def quarantined_lines(spark: SparkSession, out_root: str) -> DataFrame:
    """Quarantined lines of each file's latest landing."""
    trades, quarantine = _incremental_outputs(spark, out_root)
    return quarantine.join(_latest(trades, quarantine), ["file", "landed_at"], "left_semi")


def start_landing_partials(
    spark: SparkSession,
    source_dir: str,
    out_root: str,
    partial: Callable[[DataFrame], DataFrame],
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep per-landing partial aggregates of each micro-batch under ``out_root``.

    ``partial`` maps the parsed lines of a micro-batch to rows that carry ``file`` and
    ``landed_at``. Each micro-batch writes ``partials/batch_id=<id>`` and the landings it saw
    to ``landings/batch_id=<id>`` with overwrite, so a micro-batch replayed after a restart
    replaces its own output instead of adding to it. Lines that are not one JSON object go to
    ``quarantine/batch_id=<id>``.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        cached = batch.persist()
        try:
            partial(cached).write.mode("overwrite").parquet(
                f"{out_root}/partials/batch_id={batch_id}"
            )
            cached.select("file", "landed_at").distinct().write.mode("overwrite").parquet(
                f"{out_root}/landings/batch_id={batch_id}"
            )
            (cached.where("malformed").select("file", "line_no", "landed_at", "line")
             .write.mode("overwrite").parquet(f"{out_root}/quarantine/batch_id={batch_id}"))
        finally:
            cached.unpersist()

    return (
        with_parsed(landed_stream(spark, source_dir, max_files_per_trigger))
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{out_root}/_checkpoints/partials")
        .trigger(availableNow=True)
        .start()
    )


def current_partials(spark: SparkSession, out_root: str) -> DataFrame:
    """Partial aggregates of each file's latest landing."""
    partials = spark.read.parquet(f"{out_root}/partials")
    landings = spark.read.parquet(f"{out_root}/landings")
    latest = landings.groupBy("file").agg(F.max("landed_at").alias("landed_at"))
    return partials.join(latest, ["file", "landed_at"], "left_semi")


def weekly_partial(parsed: DataFrame) -> DataFrame:
    """Buy and sell trades per landing, trade week and type."""
    cleaned = filter_types(clean_landed(parsed))
    return cleaned.groupBy(
        "file", "landed_at", week_start("traded_date").alias("trade_week_start"), "type"
    ).agg(F.count(F.lit(1)).alias("count"))


def weekly_from_partials(partials: DataFrame) -> DataFrame:
    """Weekly buy and sell counts over current landings, newest week first."""
    return (
        partials.groupBy("trade_week_start", "type")
        .agg(F.sum("count").alias("count"))
        .orderBy(F.desc_nulls_last("trade_week_start"))
    )


def state_partial(parsed: DataFrame) -> DataFrame:
    """Trades per landing, state and politician (the politician kept for exact distincts)."""
    cleaned = clean_landed(parsed)
    return cleaned.groupBy("file", "landed_at", "state", "politician").agg(
        F.count(F.lit(1)).alias("trades")
    )


def state_activity_from_partials(partials: DataFrame) -> DataFrame:
    """The state report over current landings with exact distinct politicians."""
    agg = partials.groupBy("state").agg(
        F.sum("trades").alias("total_trade_count"),
        F.count_distinct("politician").alias("politician_count"),
    )
    return agg.select(
        "state",
        "total_trade_count",
        "politician_count",
        per_member_ratio("total_trade_count", "politician_count").alias("trade_count_scaled"),
    )


def summary_partial(parsed: DataFrame) -> DataFrame:
    """The trade summary of each landing, from which all dashboard reports follow."""
    return trade_summary(clean_landed(parsed), keep=("file", "landed_at"))


def monitor_partial(parsed: DataFrame) -> DataFrame:
    """Lines and malformed lines per landing."""
    return parsed.groupBy("file", "landed_at").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("malformed")).alias("malformed_lines")
    )


def landing_monitor_from_partials(partials: DataFrame) -> DataFrame:
    """Per UTC landing day: landings, lines and malformed lines, replaced landings included."""
    per_landing = partials.groupBy("file", "landed_at").agg(
        F.sum("lines").alias("lines"), F.sum("malformed_lines").alias("malformed_lines")
    )
    return per_landing.groupBy(utc_day("landed_at").alias("landed_day")).agg(
        F.count(F.lit(1)).alias("landings"),
        F.sum("lines").alias("lines"),
        F.sum("malformed_lines").alias("malformed_lines"),
    )


def publish_current(spark: SparkSession, out_root: str, table: str, path: str) -> DataFrame:
    """Publish the current rows of the incremental clean as a table partitioned by state.

    The stream's own output only grows; this writes a new dataset at ``path`` holding just the
    rows of each file's latest landing (with their file and line number), declares ``table``
    over it and syncs its partitions, so readers of the table never see replaced rows.
    """
    from stocktrail.sources.lake import publish_table
    from stocktrail.schemas import CLEANED_COMMENTS

    current = current_cleaned(spark, out_root)
    schema = T.StructType(
        [T.StructField("file", T.StringType()), T.StructField("line_no", T.IntegerType())]
        + CLEANED_SCHEMA.fields
    )
    comments = {**CLEANED_COMMENTS, "file": "landed batch file", "line_no": "line in that file"}
    return publish_table(spark, current, table, path, schema=schema, comments=comments)
