"""Results and batches when a job runs again."""

from __future__ import annotations

from pyspark.sql import functions as F

from stocktrail.plans import cleaning, crawl
from stocktrail.session import fresh_dir
from stocktrail.sources.lake import scan_raw_batches
from stocktrail.sources.tables import landed_lines, listing_pages
from stocktrail.sources.landed import read_landed_batches
from tests.oracle import normalized, spark_rows


def test_a_cleaned_result_keeps_its_rows_after_a_later_run(spark, sf001, sf01):
    first = cleaning.clean_trades(spark, sf001, table="reruns.cleaned")
    before = first.count()
    later = cleaning.clean_trades(spark, sf01, table="reruns.cleaned")
    assert first.count() == before < later.count() == spark.table("reruns.cleaned").count()


def test_landed_batches_are_cleaned_whole(spark, odd):
    got = cleaning.clean_landed_batches(spark, odd)
    assert got.count() == read_landed_batches(landed_lines(spark, odd)).count()


def test_a_later_crawl_without_rows_empties_the_batch(spark, sf001):
    pages = listing_pages(spark, sf001)
    day = pages.agg(F.max("as_of")).first()[0]
    pages = pages.where(F.col("as_of") == F.lit(day))
    root = fresh_dir(spark, "rerun")
    crawl.ingest_pages(spark, pages, root)
    assert scan_raw_batches(spark, f"{root}/batches").count() > 0
    # A made-up rerun of the day whose only page has an empty table.
    rerun = pages.limit(1).withColumns({
        "crawl_id": F.lit(10 ** 9).cast("long"), "fetched_at": F.expr("fetched_at + INTERVAL 1 DAY"),
        "html": F.lit('<table class="q-table trades-table"><tbody></tbody></table>')})
    crawl.ingest_pages(spark, rerun, root)
    assert scan_raw_batches(spark, f"{root}/batches").count() == 0


def test_page_stream_equals_batch_with_a_missing_page(spark, sf001):
    from stocktrail.streaming import landing, listing

    pages = listing_pages(spark, sf001).where("page != 2")
    work = fresh_dir(spark, "missing-page")
    pages.write.parquet(f"{work}/landing")
    landing.await_done(listing.start_stream_ingest(spark, f"{work}/landing", f"{work}/out"))
    want = crawl.ingest_pages(spark, pages, work)
    got = normalized(spark_rows(listing.kept_trades(spark, f"{work}/out")))
    assert got == normalized(spark_rows(want)) and got
