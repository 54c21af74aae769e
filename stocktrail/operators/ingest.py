"""From extracted listing rows to raw trades: published dates, errors and the ordered stop.

A crawl lists trades newest first and ends at the first row published on or before its cutoff
(``as_of - days``): that row and every later one are dropped, even a recent row shown out of
order. Rows that cannot be extracted are kept aside with a reason and never end a crawl.

The stop is found without sorting a crawl in one task: the first old row of each crawl is a
``min`` over ``(page, row_idx)``, one small row per crawl, joined back on ``crawl_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktrail.functions.dates import PUBLISHED_LAYOUT, resolve_published
from stocktrail.functions.text import strip_text
from stocktrail.schemas import RAW_COLUMNS
from stocktrail.sources.listing_html import CLASS_FIELDS

# Days a weekly run looks back.
LOOKBACK_DAYS = 7
# Cells (by position) that a trade takes whole, after stripping.
WHOLE_CELLS = {"traded_date": 3, "filed_after": 4, "owner": 5, "type": 6, "size": 7, "price": 8}
UNREADABLE_DATE = "unreadable published date"


def with_day(extracted: DataFrame) -> DataFrame:
    """Extracted rows with their resolved ``published`` day (cell 2, stripped), unless they hold it already.

    Reading dates is the costly part of every later step, so stored rows should hold it.
    """
    if "published" in extracted.columns:
        return extracted
    # The text is a column of its own, to be stripped once for all tries.
    shown = extracted.withColumn("published_text", strip_text(F.get("cells", 2)))
    return shown.withColumn("published", resolve_published("published_text", "as_of")).drop("published_text")


def row_error() -> F.Column:
    """Why a row of :func:`with_day` cannot be used, or NULL; page-level errors pass through."""
    unreadable = F.col("row_idx").isNotNull() & F.col("published").isNull()
    return F.coalesce(F.col("error"), F.when(unreadable, F.lit(UNREADABLE_DATE)))


def with_published(extracted: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Table rows with the resolved published day, the crawl's cutoff and the row's error."""
    rows = with_day(extracted).where(F.col("row_idx").isNotNull())
    return rows.select(
        "*",
        F.date_sub("as_of", days).alias("cutoff"),
        row_error().alias("row_error"),
    )


def _position() -> F.Column:
    return F.struct(F.col("page"), F.col("row_idx"))


def crawl_stops(rows: DataFrame) -> DataFrame:
    """Per crawl that reaches its cutoff: the position of its first old extractable row."""
    old = rows.where(F.col("row_error").isNull() & (F.col("published") <= F.col("cutoff")))
    return old.groupBy("crawl_id").agg(F.min(_position()).alias("stop"))


def with_stop(rows: DataFrame) -> DataFrame:
    """Extractable rows with their crawl's stop position (NULL when the crawl never stops)."""
    good = rows.where(F.col("row_error").isNull())
    return good.join(crawl_stops(rows), on="crawl_id", how="left")


def kept_rows(rows: DataFrame) -> DataFrame:
    """Extractable rows that come before their crawl's stop."""
    s = with_stop(rows)
    return s.where(F.col("stop").isNull() | (_position() < F.col("stop")))


def ordered_stop_losses(rows: DataFrame) -> DataFrame:
    """Recent rows dropped only because an older row was shown before them."""
    s = with_stop(rows)
    lost = (F.col("published") > F.col("cutoff")) & (_position() > F.col("stop"))
    return s.where(lost).select(
        "crawl_id", "page", "row_idx", F.col("published").alias("published_date")
    )


def to_raw_trades(kept: DataFrame) -> DataFrame:
    """The 13 raw fields of kept rows, keyed by ``crawl_id, page, row_idx``.

    Class fields stay as found; the published day is written 'yyyy dd MMM'; cells 3 to 8 are
    stripped and left unparsed.
    """
    whole = {c: strip_text(F.get("cells", i)) for c, i in WHOLE_CELLS.items()}
    values = {
        **{c: F.col(c) for c in CLASS_FIELDS},
        "published_date": F.date_format("published", PUBLISHED_LAYOUT),
        **whole,
    }
    return kept.select("crawl_id", "page", "row_idx", *[values[c].alias(c) for c in RAW_COLUMNS])


def extraction_errors(extracted: DataFrame) -> DataFrame:
    """Page-level errors (``row_idx`` NULL) and rows that cannot be extracted, with a reason.

    One projection over the extracted rows, so the pages are read once.
    """
    return with_day(extracted).select(
        "page_id", "crawl_id", "page", "row_idx", row_error().alias("error")
    ).where(F.col("error").isNotNull())


def crawl_summary(pages: DataFrame, extracted: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per crawl: pages, error pages, table rows, error rows, kept trades, whether it stopped.

    ``extracted`` is read several times, so it should be a stored table.
    """
    per_pages = pages.groupBy("crawl_id").agg(
        F.first("as_of").alias("as_of"), F.count(F.lit(1)).alias("pages")
    )
    has_row = F.col("row_idx").isNotNull()
    old = has_row & row_error().isNull() & (F.col("published") <= F.date_sub("as_of", days))
    per_rows = with_day(extracted).groupBy("crawl_id").agg(
        F.count_if(~has_row).alias("error_pages"),
        F.count_if(has_row).alias("table_rows"),
        F.count_if(has_row & row_error().isNotNull()).alias("error_rows"),
        F.bool_or(old).alias("stopped"),
    )
    kept = kept_rows(with_published(extracted, days)).groupBy("crawl_id").agg(F.count(F.lit(1)).alias("kept"))
    out = per_pages.join(per_rows, "crawl_id", "left").join(kept, "crawl_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "crawl_id",
        "as_of",
        "pages",
        F.coalesce("error_pages", zero).alias("error_pages"),
        F.coalesce("table_rows", zero).alias("table_rows"),
        F.coalesce("error_rows", zero).alias("error_rows"),
        F.coalesce("kept", zero).alias("kept"),
        F.coalesce("stopped", F.lit(False)).alias("stopped"),
    )


def batch_label(as_of: str, days: int = LOOKBACK_DAYS) -> F.Column:
    """Batch name ``trades_<as_of dd-MM-yyyy>_<cutoff dd-MM-yyyy>`` of a crawl."""
    d = F.col(as_of)
    return F.concat(
        F.lit("trades_"),
        F.date_format(d, "dd-MM-yyyy"),
        F.lit("_"),
        F.date_format(F.date_sub(d, days), "dd-MM-yyyy"),
    )


def latest_crawls(pages: DataFrame) -> DataFrame:
    """Per ``as_of``, the crawl fetched last (a rerun replaces the earlier crawl's batch)."""
    per_crawl = pages.groupBy("as_of", "crawl_id").agg(F.max("fetched_at").alias("fetched"))
    return per_crawl.groupBy("as_of").agg(
        F.max_by("crawl_id", F.struct("fetched", "crawl_id")).alias("crawl_id")
    )
