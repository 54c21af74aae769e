"""Physical plans: filters reach the Parquet scan, scans read only the needed columns."""

from __future__ import annotations

import contextlib
import io
import re

from stocktrail.operators import issuers as I
from stocktrail.operators import tickers as TK
from stocktrail.operators import weekly as W
from stocktrail.plans import reports as R
from stocktrail.sources.tables import trades_cleaned


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _read_schemas(plan: str) -> list[set[str]]:
    return [set(re.findall(r"(\w+):", m)) for m in re.findall(r"ReadSchema: struct<(.*)>", plan)]


def test_ticker_filter_is_pushed_to_the_scan(spark, sf01):
    plan = _plan(TK.ticker_daily_activity(trades_cleaned(spark, sf01), "T0:US"))
    assert re.search(r"PushedFilters: \[.*EqualTo\(issuer_ticker,T0:US\)", plan)
    assert _read_schemas(plan) == [{"issuer_ticker", "traded_date", "type"}]


def test_type_filter_is_pushed_to_the_scan(spark, sf01):
    plan = _plan(W.weekly_buy_sell(trades_cleaned(spark, sf01)))
    assert re.search(r"PushedFilters: \[.*In\(type, \[buy,sell\]\)", plan)
    assert _read_schemas(plan) == [{"traded_date", "type"}]


def test_state_report_reads_two_columns(spark, sf01):
    assert _read_schemas(_plan(R.activity_by_state(spark, sf01))) == [{"state", "politician"}]


def test_top_k_needs_no_full_sort(spark, sf01):
    plan = _plan(I.top_issuers(trades_cleaned(spark, sf01), 20))
    assert "TakeOrderedAndProject" in plan


def test_chamber_and_party_report_scans_once(spark, sf01):
    plan = _plan(R.activity_by_chamber_and_party(spark, sf01))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1 and "Expand" in plan


def test_page_jobs_read_each_page_once(spark, sf01):
    from stocktrail.plans import crawl

    for job in (crawl.listing_table_cells, crawl.listing_extraction_errors):
        plan = _plan(job(spark, sf01))
        assert len(re.findall(r"^\(\d+\) BatchEvalPython", plan, re.M)) == 1, job.__name__

