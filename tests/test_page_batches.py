"""Pages are large: jobs must hand them to Python a few at a time, and each only once."""

from __future__ import annotations

import pytest

from stocktrail.plans import crawl, dashboard
from stocktrail.session import fresh_dir
from stocktrail.sources import listing
from stocktrail.sources.tables import listing_pages
from stocktrail.streaming import listing as stream


def stream_pages(spark, tables):
    folder = fresh_dir(spark, "pages")
    listing_pages(spark, tables).write.parquet(f"{folder}/in")
    for query in stream.start_stream_ingest(spark, f"{folder}/in", f"{folder}/out"):
        query.awaitTermination()


READERS = {
    "listing_table_cells": crawl.listing_table_cells,
    "listing_extraction_errors": crawl.listing_extraction_errors,
}


@pytest.mark.parametrize("name", READERS)
def test_pages_reach_python_in_small_batches_and_once(spark, sf001, name):
    plan = READERS[name](spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" not in plan and "ArrowEvalPython" not in plan
    # The adaptive plan is shown once before it runs.
    assert plan.count("BatchEvalPython") == 1


# Jobs that store what they extract and return what follows from it.
JOBS = {
    "pages_to_dashboard": dashboard.pages_to_dashboard,
    "crawl_to_state_activity": crawl.crawl_to_state_activity,
    "ingest_listing_pages": crawl.ingest_listing_pages,
    "stream_ingest_listing_pages": stream_pages,
    "ordered_stop_losses": crawl.ordered_stop_losses,
    "crawl_summary": crawl.crawl_summary,
}


@pytest.mark.parametrize("name", JOBS)
def test_jobs_extract_once_and_in_small_batches(spark, sf001, name, monkeypatch):
    plans, extract = [], listing.extract_listing_rows

    def watched(*args, **kwargs):
        rows = extract(*args, **kwargs)
        plans.append(rows._jdf.queryExecution().analyzed().toString())
        return rows

    monkeypatch.setattr(listing, "extract_listing_rows", watched)
    monkeypatch.setattr(stream, "extract_listing_rows", watched)
    JOBS[name](spark, sf001)
    (plan,) = plans
    assert "MapInArrow" not in plan


def test_pages_are_dealt_out_to_more_tasks_than_cores(spark, sf001):
    rows = listing.extract_listing_rows(listing_pages(spark, sf001))
    # Adaptive execution would merge so few pages into fewer tasks.
    assert rows.rdd.getNumPartitions() == 4 * spark.sparkContext.defaultParallelism


def test_steps_after_extraction_read_stored_days_instead_of_cells(spark, sf001):
    plan = crawl.ordered_stop_losses(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "published:date" in plan and "cells" not in plan


def test_crawl_summary_reads_the_extracted_rows_three_times(spark, sf001):
    plan = crawl.crawl_summary(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # Once for the counts, once for the stops and once for the rows before them; the pages are read as well.
    assert plan.count("FileScan parquet") == 4 and "cells" not in plan
