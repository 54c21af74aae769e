"""Properties: sums, subsets, partition independence, plan shape and cleaning rules."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stocktrail.plans import reports as R
from tests.oracle import normalized, spark_rows


def _plan(df) -> str:
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize(
    "job,col",
    [
        (R.activity_by_state, "total_trade_count"),
        (R.activity_by_chamber, "total_trade_count"),
        (R.activity_by_party, "total_trade_count"),
        (R.activity_by_owner, "count"),
        (R.size_band_by_type, "count"),
    ],
)
def test_reports_sum_to_row_count(spark, odd, job, col):
    from stocktrail.sources.tables import trades_cleaned

    total = sum(r[col] for r in job(spark, odd).collect())
    assert total == trades_cleaned(spark, odd).count()


def test_results_do_not_depend_on_partitioning(spark, sf01):
    from stocktrail.operators import activity as A
    from stocktrail.operators import politicians as P
    from stocktrail.sources.tables import trades_cleaned

    df = trades_cleaned(spark, sf01)
    for op in (A.activity_by_state, A.activity_by_chamber_and_party, P.politician_rank_by_state):
        one = normalized(spark_rows(op(df.coalesce(1))))
        many = normalized(spark_rows(op(df.repartition(13))))
        assert one == many


def test_ordered_stop_is_a_subset_of_the_date_filter(spark, sf01):
    from stocktrail.operators import ingest as G
    from stocktrail.plans.crawl import recent_rows_by_date
    from stocktrail.sources.listing import extract_listing_rows
    from stocktrail.sources.tables import listing_pages

    extracted = extract_listing_rows(listing_pages(spark, sf01))
    kept = G.kept_rows(G.with_published(extracted)).select("crawl_id", "page", "row_idx")
    by_date = recent_rows_by_date(extracted).select("crawl_id", "page", "row_idx")
    assert kept.subtract(by_date).count() == 0
    assert by_date.count() >= kept.count()


def test_reports_run_without_python_and_windows_are_keyed(spark, sf01):
    for job in (R.activity_by_state, R.weekly_buy_sell, R.top_issuers_by_state,
                R.politician_rank_by_state, R.rolling_four_week_activity, R.chamber_party_shares,
                R.ticker_histogram, R.issuer_ticker_conflicts, R.repeat_issuer_trades,
                R.late_filing_share_by_week):
        plan = _plan(job(spark, sf01))
        assert not re.search(r"Python|MapInArrow|ArrowEval", plan), job.__name__
        for m in re.finditer(r"Window \[.*?\], \[(.*?)\], \[", plan):
            assert m.group(1).strip(), f"window without partition key in {job.__name__}"


def test_top_issuer_semi_join_is_broadcast(spark, sf01):
    plan = _plan(R.top_issuer_trades(spark, sf01))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


# Plain-Python versions of the cleaning rules, written from their descriptions.
def py_filing_delay(text):
    if text is None or text == "N/A":
        return None
    t = text.replace("days", "").strip("".join(chr(i) for i in range(0x21)))
    if re.fullmatch(r"[+-]?[0-9]+", t) and -(2**31) <= int(t) < 2**31:
        return int(t)
    return None


def py_trade_date(text):
    if text is None or text == "N/A":
        return None
    m = re.match(r" *([0-9]{4}) +([0-9]{1,2}) ([A-Za-z]{3})", text)
    if not m:
        return None
    try:
        return dt.datetime.strptime(f"{m.group(1)} {m.group(2)} {m.group(3).title()}", "%Y %d %b").date()
    except ValueError:
        return None


delay_text = st.lists(
    st.sampled_from(["1", "2", "12", "0", " ", "days", "day", "-", "+", ".", "\t", "x"]), max_size=6
).map("".join)
date_text = st.lists(
    st.sampled_from(["2024", "1999", " ", "5", "05", "31", "29", "Jun", "jun", "Feb", "Sept", "x", "2"]),
    max_size=6,
).map("".join)


@settings(max_examples=60, deadline=None)
@given(st.lists(delay_text, min_size=1, max_size=30))
def test_filing_delay_rule(spark, texts):
    from stocktrail.functions.cleaning import filing_delay, null_placeholder

    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(filing_delay(null_placeholder("v"))).collect()]
    assert got == [py_filing_delay(t) for t in texts]


@settings(max_examples=60, deadline=None)
@given(st.lists(date_text, min_size=1, max_size=30))
def test_trade_date_rule(spark, texts):
    from stocktrail.functions.cleaning import null_placeholder, trade_date

    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(trade_date(null_placeholder("v"))).collect()]
    assert got == [py_trade_date(t) for t in texts]


def test_size_band_bounds(spark):
    from stocktrail.functions.amounts import band_bounds

    cases = [
        ("1K–15K", 1_000, 15_000),
        ("1M–5M", 1_000_000, 5_000_000),
        ("500K–1M", 500_000, 1_000_000),
        ("1.5K–2K", 1_500, 2_000),
        ("1K-15K", None, None),  # hyphen, not the en dash of a band
        ("N/A", None, None),
        (None, None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _, _ in cases], "size string")
    low, high = band_bounds("size")
    got = [tuple(r) for r in df.select(low, high).collect()]
    assert got == [(lo, hi) for _, lo, hi in cases]


def py_price(text):
    if text is None or text == "N/A":
        return None
    t = text.strip("".join(chr(i) for i in range(0x21)))
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return float(t)
    return None


price_text = st.lists(
    st.sampled_from(["1", "23", "0", ".", "5", "$", ",", " ", "-", "+", "e", "N/A", "x"]), max_size=6
).map("".join)


@settings(max_examples=60, deadline=None)
@given(st.lists(price_text, min_size=1, max_size=30))
def test_price_rule(spark, texts):
    import struct

    from stocktrail.functions.cleaning import null_placeholder, price

    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(price(null_placeholder("v"))).collect()]

    def f32(x):
        return None if x is None else struct.unpack("f", struct.pack("f", x))[0]

    assert got == [f32(py_price(t)) for t in texts]
