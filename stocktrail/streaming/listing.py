"""Extract trades from listing pages as a stream; the ordered stop is applied when reading.

Whether a row is kept depends on the rows shown before it in its crawl, and the pages of a
crawl may arrive in any order and in different micro-batches. The stream therefore keeps no state:
it writes every extracted row with a flag that says whether the row is old, and a reader drops what
comes at or after the first old row of each crawl, as the batch job does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stocktrail.functions.dates import PUBLISHED_LAYOUT
from stocktrail.functions.text import strip_text
from stocktrail.operators.ingest import LOOKBACK_DAYS, WHOLE_CELLS, row_error, with_day
from stocktrail.schemas import LISTING_SCHEMA, RAW_COLUMNS
from stocktrail.sources.listing import extract_listing_rows
from stocktrail.sources.listing_html import CLASS_FIELDS

# What the stream writes: extracted trades and quarantined rows or pages, told apart by ``kind``.
OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("crawl_id", T.LongType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("old", T.BooleanType()),
    ]
    + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
    + [T.StructField("kind", T.StringType())]
)
TRADE, QUARANTINE = "trade", "quarantine"


def pages_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Listing pages as a stream, files oldest first; a micro-batch takes all that wait unless limited."""
    reader = spark.readStream.schema(LISTING_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def prepared_rows(extracted: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Every extracted row or page error with its reason, age flag and raw trade fields."""
    published = F.col("published")
    fields = {
        **{c: F.col(c) for c in CLASS_FIELDS},
        "published_date": F.date_format(published, PUBLISHED_LAYOUT),
        **{c: strip_text(F.get("cells", i)) for c, i in WHOLE_CELLS.items()},
    }
    return with_day(extracted).select(
        "crawl_id",
        "page_id",
        "page",
        "row_idx",
        row_error().alias("error"),
        (published <= F.date_sub("as_of", days)).alias("old"),
        *[fields[c].alias(c) for c in RAW_COLUMNS],
    ).withColumn("kind", F.when(F.col("error").isNull(), TRADE).otherwise(QUARANTINE))


def start_stream_ingest(spark: SparkSession, source_dir: str, out_root: str,
                        days: int = LOOKBACK_DAYS, max_files_per_trigger: int | None = None
                        ) -> list[StreamingQuery]:
    """Start the page stream over a pages landing folder; each page is read once.

    All rows go to one exactly-once Parquet sink at ``out_root/rows``, partitioned by ``kind``.
    Progress lives in ``out_root/_checkpoints``. Runs what is available now and stops.
    """
    pages = pages_stream(spark, source_dir, max_files_per_trigger)
    query = (
        prepared_rows(extract_listing_rows(pages), days)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("kind")
        .option("checkpointLocation", f"{out_root}/_checkpoints/rows")
        .trigger(availableNow=True)
        .start(f"{out_root}/rows")
    )
    return [query]


def kept_trades(spark: SparkSession, out_root: str) -> DataFrame:
    """The trades before the first old row of their crawl, as far as pages have arrived."""
    rows = spark.read.schema(OUTPUT_SCHEMA).parquet(f"{out_root}/rows").where(F.col("kind") == TRADE)
    place = F.struct("page", "row_idx")
    stops = rows.where("old").groupBy("crawl_id").agg(F.min(place).alias("stop"))
    return (
        rows.join(stops, "crawl_id", "left")
        .where(F.col("stop").isNull() | (place < F.col("stop")))
        .select("crawl_id", "page", "row_idx", *RAW_COLUMNS)
    )


def quarantined_rows(spark: SparkSession, out_root: str) -> DataFrame:
    """Rows and pages the stream could not extract, with the reason."""
    rows = spark.read.schema(OUTPUT_SCHEMA).parquet(f"{out_root}/rows")
    return rows.where(F.col("kind") == QUARANTINE).select(
        "page_id", "crawl_id", "page", "row_idx", "error"
    )
