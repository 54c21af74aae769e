"""Raw batches: JSON encoding round trip and replacement of a rewritten batch."""

from __future__ import annotations

from pyspark.sql import functions as F

from stocktrail.schemas import RAW_COLUMNS, RAW_SCHEMA
from stocktrail.sources.lake import json_records, scan_raw_batches, write_raw_batches
from stocktrail.sources.landed import with_parsed
from tests.oracle import normalized, spark_rows


def test_json_records_round_trip(spark, odd):
    from stocktrail.sources.tables import trades_raw

    raw = trades_raw(spark, odd)
    back = with_parsed(json_records(raw).withColumnRenamed("value", "line")).select(
        *[F.col(f"record.{c}").alias(c) for c in RAW_COLUMNS]
    )
    assert normalized(spark_rows(back)) == normalized(spark_rows(raw))


def test_rewritten_batch_replaces_only_itself(spark, tmp_path):
    # Made-up trades in two batches; the second write of batch "b" holds fewer rows.
    row = ("Ada Stone", "Democrat", "House", "CA", "Acme", "ACM:US", "2024 12 Jun", "2024 3 Jun",
           "9 days", "Self", "buy", "1K–15K", "10.25")
    df = spark.createDataFrame([row, row, row], RAW_SCHEMA)
    root = str(tmp_path / "batches")
    write_raw_batches(df.withColumn("batch", F.lit("a")), root)
    write_raw_batches(df.withColumn("batch", F.lit("b")), root)
    write_raw_batches(df.limit(1).withColumn("batch", F.lit("b")), root)
    counts = {r.batch: r.n for r in scan_raw_batches(spark, root).groupBy("batch").agg(F.count("*").alias("n")).collect()}
    assert counts == {"a": 3, "b": 1}
