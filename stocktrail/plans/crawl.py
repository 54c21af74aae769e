"""Jobs over stored listing pages: extraction, its errors, the ordered stop and landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktrail.operators import activity as A
from stocktrail.operators import ingest as G
from stocktrail.operators.cleaning import clean_trades
from stocktrail.schemas import RAW_COLUMNS
from stocktrail.session import fresh_dir
from stocktrail.sources import listing
from stocktrail.sources.lake import DATABASE, publish_table, write_batches
from stocktrail.sources.tables import listing_pages


def extracted_rows(spark: SparkSession, pages: DataFrame, work: str | None = None) -> DataFrame:
    """Extract every page once and keep the result as a table below the checkpoint root.

    Parsing HTML and dates is costly; writing the result cuts the lineage, so later steps and
    retried tasks read rows and published days instead of parsing again.
    """
    path = f"{work or fresh_dir(spark, 'listing')}/extracted"
    G.with_day(listing.extract_listing_rows(pages)).write.parquet(path)
    return spark.read.parquet(path)


def listing_table_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and cell texts of each page's trades table."""
    return listing.listing_table_cells(listing.extract_listing_rows(listing_pages(spark, tables_dir)))


def listing_extraction_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page and table row that cannot be extracted, with a reason."""
    extracted = listing.extract_listing_rows(listing_pages(spark, tables_dir))
    return G.extraction_errors(extracted)


def ordered_stop_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent rows that a crawl's ordered stop drops.

    The stop is a per-crawl aggregate joined back to the rows, so the extracted rows are
    written once and both sides read them.
    """
    extracted = extracted_rows(spark, listing_pages(spark, tables_dir))
    return G.ordered_stop_losses(G.with_published(extracted))


def crawl_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl: pages, errors, table rows, kept trades and whether the cutoff was reached."""
    pages = listing_pages(spark, tables_dir)
    extracted = extracted_rows(spark, pages)
    return G.crawl_summary(pages.drop("html"), extracted)


# What a quarantined page or row holds; a page-level error has no ``row_idx``.
QUARANTINE_FIELDS = "page_id bigint, crawl_id bigint, page int, row_idx int, error string"


def land_batches(kept_raw: DataFrame, pages: DataFrame, root: str,
                 days: int = G.LOOKBACK_DAYS) -> None:
    """Write the kept rows of the latest crawl of each day as one JSON-lines batch.

    Batches are named ``trades_<as_of>_<cutoff>``; writing a day again replaces its batch, also
    when its latest crawl kept nothing: the batch is then empty.
    """
    latest = G.latest_crawls(pages).select("crawl_id", G.batch_label("as_of", days).alias("batch"))
    write_batches(kept_raw.join(latest, "crawl_id").select(*RAW_COLUMNS, "batch"), root, latest.select("batch"))


def quarantine_errors(extracted: DataFrame, pages: DataFrame, root: str) -> None:
    """Store what could not be extracted, with a reason, as one JSON-lines file set per crawl day.

    A day that is crawled again replaces its quarantine, also when nothing is wrong any more.
    """
    days = pages.select("crawl_id", F.col("as_of").cast("string").alias("day")).distinct()
    write_batches(G.extraction_errors(extracted).join(days, "crawl_id"), root, days.select("day").distinct(), "day")


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The stored pages and rows that could not be extracted, with their crawl day."""
    return spark.read.schema(f"{QUARANTINE_FIELDS}, day date").json(root)


def ingest_pages(spark: SparkSession, pages: DataFrame, root: str,
                 days: int = G.LOOKBACK_DAYS, work: str | None = None) -> DataFrame:
    """Extract, apply the cutoff with the ordered stop and land raw batches.

    ``root/batches`` gets one batch per crawl day, ``root/quarantine`` the pages and rows that could not
    be extracted. Returns the kept rows of every crawl (reruns included) keyed by crawl, page and
    row.
    """
    work = work or fresh_dir(spark, "ingest")
    extracted = extracted_rows(spark, pages, work)
    kept = G.to_raw_trades(G.kept_rows(G.with_published(extracted, days)))
    kept.write.parquet(f"{work}/kept")
    kept = spark.read.parquet(f"{work}/kept")
    land_batches(kept, pages, f"{root}/batches", days)
    quarantine_errors(extracted, pages, f"{root}/quarantine")
    return kept


def ingest_listing_pages(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stored listing pages to kept raw trades, landed as one JSON-lines batch per crawl day.

    Without ``root``, batches and quarantine lie in a new folder of this run.
    """
    work = fresh_dir(spark, "ingest")
    return ingest_pages(spark, listing_pages(spark, tables_dir), root or work, work=work)


def crawl_to_state_activity(spark: SparkSession, tables_dir: str,
                            table: str = f"{DATABASE}.trades_from_pages") -> DataFrame:
    """Pages to the state report: extract with the cutoff, land, clean, publish, count."""
    work = fresh_dir(spark, "crawl_to_state")
    kept = ingest_pages(spark, listing_pages(spark, tables_dir), work, work=work)
    published = publish_table(spark, clean_trades(kept.select(*RAW_COLUMNS)), table)
    return A.activity_by_state(published)


def recent_rows_by_date(extracted: DataFrame, days: int = G.LOOKBACK_DAYS) -> DataFrame:
    """Extractable rows kept by a plain date filter (no ordered stop), for comparison."""
    rows = G.with_published(extracted, days).where(F.col("row_error").isNull())
    return rows.where(F.col("published") > F.col("cutoff"))
