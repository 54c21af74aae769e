"""Extract trade rows from stored listing pages, in parallel over pages.

A function on each page's HTML runs the reader of :mod:`stocktrail.sources.listing_html`; everything after that (stripping, dates, the cutoff,
errors) is built-in Spark expressions. A page yields either one page-level error row
(``row_idx`` NULL) or one row per ``tr`` of its trades table.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocktrail.sources import listing_html
from stocktrail.sources.listing_html import (
    CLASS_FIELDS,
    PAGE_COLUMNS,
    TRADES_TABLE_CLASS,
    page_rows,
)

# Ship the page reader with each task by value, so executors need not have the package
# installed.
cloudpickle.register_pickle_by_value(listing_html)

# Into how many tasks per core pages are dealt out, so that cores end at about the same time.
TASKS_PER_CORE = 4

# What a page's reader returns per table row.
ROW_SCHEMA = T.StructType(
    [
        T.StructField("row_idx", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
    + [T.StructField(c, T.StringType()) for c in CLASS_FIELDS]
    + [T.StructField("error", T.StringType())]
)


def extract_listing_rows(pages: DataFrame, table_class: str = TRADES_TABLE_CLASS,
                         page_markers: bool = False) -> DataFrame:
    """Page-level errors and table rows (cells, class fields, structural error) of each page.

    With ``page_markers`` a page with an empty table also yields one row with ``row_idx``
    and ``error`` NULL. Works on batch and streaming DataFrames alike.

    Pages are dealt out by id first: moving one costs far less than parsing it, and a small table
    is one file that a single task would read. The number of tasks is fixed, since adaptive execution would
    merge them to one or two more than there are cores, and the cores would wait for the last. Pages are
    large, so they go to Python in Spark's small pickled batches; an Arrow batch would hold thousands.
    """
    read = F.udf(
        partial(page_rows, table_class=table_class, page_markers=page_markers),
        T.ArrayType(ROW_SCHEMA),
        useArrow=False,
    )
    tasks = TASKS_PER_CORE * pages.sparkSession.sparkContext.defaultParallelism
    # Called nondeterministic, the reader is never copied into a filter, where it would run again.
    parsed = pages.select(*PAGE_COLUMNS, "html").repartition(tasks, "page_id").select(
        *PAGE_COLUMNS, read.asNondeterministic()("html").alias("rows"))
    return parsed.select(*PAGE_COLUMNS, F.inline("rows"))


def listing_table_cells(extracted: DataFrame) -> DataFrame:
    """One row per table row: ``page_id``, ``row_idx`` and the unstripped cell texts."""
    return extracted.where(F.col("row_idx").isNotNull()).select("page_id", "row_idx", "cells")
