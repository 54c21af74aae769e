"""Crawl jobs against a sequential walk over the pages, and the landed batches they write."""

from __future__ import annotations

import datetime as dt

import pytest

from stocktrail.sources.listing_html import read_page
from tests.test_listing import _strptime_published


@pytest.fixture(scope="module")
def walk(spark, sf01):
    """Per crawl, a page-by-page walk the way a crawler reads the listing."""
    from stocktrail.sources.tables import listing_pages

    pages = [r.asDict() for r in listing_pages(spark, sf01).collect()]
    crawls: dict = {}
    for p in pages:
        crawls.setdefault(p["crawl_id"], []).append(p)
    out = {"errors": set(), "summary": {}, "losses": set(), "kept": {}}
    for crawl_id, cps in crawls.items():
        stopped = False
        s = dict(as_of=cps[0]["as_of"], pages=len(cps), error_pages=0, table_rows=0,
                 error_rows=0, kept=0, stopped=False)
        for p in sorted(cps, key=lambda x: x["page"]):
            result = read_page(p["html"])
            if isinstance(result, str):
                s["error_pages"] += 1
                out["errors"].add((p["page_id"], None))
                continue
            s["table_rows"] += len(result)
            for i, row in enumerate(result):
                pub = None
                if row["error"] is None:
                    pub = _strptime_published(row["cells"][2].strip(), p["as_of"])
                if row["error"] is not None or pub is None:
                    s["error_rows"] += 1
                    out["errors"].add((p["page_id"], i))
                    continue
                old = pub <= p["as_of"] - dt.timedelta(days=7)
                if stopped:
                    if not old:
                        out["losses"].add((crawl_id, p["page"], i, pub))
                    continue
                if old:
                    stopped = True
                    s["stopped"] = True
                    continue
                s["kept"] += 1
                out["kept"][(crawl_id, p["page"], i)] = row
        out["summary"][crawl_id] = s
    return out


def test_extraction_errors(spark, sf01, walk):
    from stocktrail.plans import crawl

    got = {(r.page_id, r.row_idx) for r in crawl.listing_extraction_errors(spark, sf01).collect()}
    assert got == walk["errors"] and len(got) > 0


def test_crawl_summary(spark, sf01, walk):
    from stocktrail.plans import crawl

    got = {r.crawl_id: {k: v for k, v in r.asDict().items() if k != "crawl_id"}
           for r in crawl.crawl_summary(spark, sf01).collect()}
    assert got == walk["summary"]


def test_ordered_stop_losses(spark, sf01, walk):
    from stocktrail.plans import crawl

    got = {tuple(r) for r in crawl.ordered_stop_losses(spark, sf01).collect()}
    assert got == walk["losses"] and len(got) > 0


def test_kept_fields_and_landed_batches(spark, sf01, walk, tmp_path):
    from pyspark.sql import functions as F

    from stocktrail.plans import crawl
    from stocktrail.sources.lake import scan_raw_batches

    root = str(tmp_path / "batches")
    kept = crawl.ingest_listing_pages(spark, sf01, root=str(tmp_path)).collect()
    assert {(r.crawl_id, r.page, r.row_idx) for r in kept} == set(walk["kept"])
    for r in kept:
        found = walk["kept"][(r.crawl_id, r.page, r.row_idx)]
        assert r.politician == found["politician"] and r.issuer_ticker == found["issuer_ticker"]
        assert r.traded_date == found["cells"][3].strip() and r.price == found["cells"][8].strip()
        assert dt.datetime.strptime(r.published_date, "%Y %d %b")
    # One batch per crawl day, holding the rows of that day's latest crawl.
    summary = walk["summary"]
    by_day: dict = {}
    for crawl_id, s in summary.items():
        by_day.setdefault(s["as_of"], []).append(crawl_id)
    batches = scan_raw_batches(spark, root)
    labels = {r.batch: r.n for r in batches.groupBy("batch").agg(F.count("*").alias("n")).collect()}
    assert len(labels) == len([d for d, ids in by_day.items() if any(summary[i]["kept"] for i in ids)])
    for label in labels:
        assert label.startswith("trades_") and len(label) == len("trades_05-04-2024_29-03-2024")


def test_crawl_to_state_activity_equals_sql_over_kept_rows(spark, sf01):
    import duckdb

    from stocktrail.plans import crawl
    from stocktrail.plans.cleaning import cleaned_sql_over
    from stocktrail.plans.reports import ACTIVITY_BY_STATE_SQL
    from stocktrail.schemas import RAW_COLUMNS
    from tests.oracle import normalized, spark_rows

    kept = crawl.ingest_listing_pages(spark, sf01).select(*RAW_COLUMNS).toPandas()
    con = duckdb.connect()
    con.register("kept_raw", kept)
    published = f"""SELECT * REPLACE (CASE WHEN state = '' THEN NULL ELSE state END AS state)
                    FROM ({cleaned_sql_over('SELECT * FROM kept_raw')})"""
    want = con.execute(ACTIVITY_BY_STATE_SQL.replace("FROM trades_cleaned", f"FROM ({published})")).fetchall()
    got = spark_rows(crawl.crawl_to_state_activity(spark, sf01))
    assert normalized(got) == normalized(want) and len(got) > 0
