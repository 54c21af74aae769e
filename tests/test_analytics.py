"""Approximate reports, co-trading and stored reports, each against an exact brute force."""

from __future__ import annotations

import math

import pytest

from stocktrail.plans import analytics as AN
from stocktrail.plans import reports as R
from tests.oracle import assert_same_bag, normalized, spark_rows


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_approx_distinct_within_ten_percent(spark, request, folder):
    tables = request.getfixturevalue(folder)
    exact = {r.state: (r.total_trade_count, r.politician_count) for r in R.activity_by_state(spark, tables).collect()}
    approx = AN.approx_politicians_by_state(spark, tables).collect()
    assert len(approx) == len(exact)
    for r in approx:
        total, distinct = exact[r.state]
        assert r.total_trade_count == total
        assert abs(r.approx_politician_count - distinct) <= 0.1 * distinct


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_quantiles_within_rank_error(spark, request, folder):
    from stocktrail.sources.tables import trades_cleaned

    tables = request.getfixturevalue(folder)
    values: dict = {}
    for r in trades_cleaned(spark, tables).select("chamber", "filed_after").collect():
        values.setdefault(r.chamber, [])
        if r.filed_after is not None:
            values[r.chamber].append(r.filed_after)
    got = AN.filing_delay_quantiles(spark, tables).collect()
    assert {r.chamber for r in got} == set(values)
    for r in got:
        xs = sorted(values[r.chamber])
        n = len(xs)
        assert r.filings == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if n == 0:
                assert v is None
                continue
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(xs) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


@pytest.mark.parametrize("share", [0.002, 0.01, 0.04])
def test_heavy_hitters_stay_within_their_band(spark, sf01, share):
    from stocktrail.sources.tables import trades_cleaned

    df = trades_cleaned(spark, sf01)
    exact = {r.issuer_ticker: r["count"] for r in df.groupBy("issuer_ticker").count().collect()}
    total = sum(exact.values())
    got = {r.issuer_ticker: r["count"] for r in AN.heavy_hitter_tickers(spark, sf01, share).collect()}
    assert {t for t, n in exact.items() if t is not None and n >= share * total} <= set(got)
    for ticker, count in got.items():
        assert exact[ticker] >= (share - 0.001) * total
        assert abs(exact[ticker] - count) <= 0.001 * total


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_co_trading_pairs_match_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same_bag(AN.co_trading_pairs(spark, tables), tables, AN.CO_TRADING_PAIRS_SQL)


def _union_find_groups(pairs, min_shared):
    parent: dict = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, shared in pairs:
        if shared < min_shared:
            continue
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members: dict = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    out = []
    for group in members.values():
        gid = min(group)
        out += [(node, gid, len(group)) for node in group]
    return out


@pytest.mark.parametrize("min_shared", [1, 3])
def test_cotrading_groups_match_union_find(spark, sf01, min_shared):
    from stocktrail.operators import cotrading as CT
    from stocktrail.session import fresh_dir
    from stocktrail.sources.tables import trades_cleaned

    df = trades_cleaned(spark, sf01)
    pairs = [tuple(r) for r in CT.co_trading_pairs(df).collect()]
    want = _union_find_groups(pairs, min_shared)
    got = CT.cotrading_groups(spark, df, fresh_dir(spark, "cc-test"), min_shared)
    assert normalized(spark_rows(got)) == normalized(want)


def test_connected_components_on_a_chain(spark):
    from stocktrail.operators.components import connected_components
    from stocktrail.session import fresh_dir

    # A long chain whose smallest node is its last, and a separate pair.
    names = [f"n{i:03d}" for i in range(1, 500)] + ["n000"]
    chain = list(zip(names, names[1:])) + [("x", "y")]
    edges = spark.createDataFrame(chain, "src string, dst string")
    labels = {r.node: r.label for r in connected_components(spark, edges, fresh_dir(spark, "chain")).collect()}
    assert all(labels[f"n{i:03d}"] == "n000" for i in range(500))
    assert labels["x"] == labels["y"] == "x"


def test_stored_reports_equal_their_queries_and_are_replaced(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from stocktrail.sources.tables import trades_cleaned

    df = trades_cleaned(spark, sf001)
    root = str(tmp_path / "reports")
    counts = {r.report: r.rows for r in AN.materialize_reports(spark, df, root, "dash_test").collect()}
    assert set(counts) == set(AN.STORED_REPORTS)
    for name, build in AN.STORED_REPORTS.items():
        stored = spark.table(f"dash_test.{name}")
        assert normalized(spark_rows(stored)) == normalized(spark_rows(build(df)))
        assert counts[name] == stored.count()
    # A rebuild from fewer rows replaces every report's earlier contents.
    small = df.where(F.col("state") == "TX")
    AN.materialize_reports(spark, small, root, "dash_test")
    for name, build in AN.STORED_REPORTS.items():
        assert normalized(spark_rows(spark.table(f"dash_test.{name}"))) == normalized(spark_rows(build(small)))


def test_stored_ticker_activity_equals_the_direct_query(spark, sf001, tmp_path):
    from stocktrail.operators import tickers as TK
    from stocktrail.sources.tables import trades_cleaned

    df = trades_cleaned(spark, sf001)
    AN.materialize_reports(spark, df, str(tmp_path / "reports"), "dash_serve")
    tickers = [r[0] for r in df.where("issuer_ticker IS NOT NULL").select("issuer_ticker").distinct().limit(5).collect()]
    for t in tickers + ["no such ticker"]:
        served = [tuple(r) for r in AN.stored_ticker_activity(spark, t, "dash_serve").collect()]
        direct = [tuple(r) for r in TK.ticker_daily_activity(df, t).collect()]
        assert sorted(served, key=repr) == sorted(direct, key=repr)


def test_stored_reports_rebuilt_in_a_new_folder(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from stocktrail.sources.tables import trades_cleaned

    df = trades_cleaned(spark, sf001)
    AN.materialize_reports(spark, df, str(tmp_path / "a"), "dash_move")
    small = df.where(F.col("state") == "CA")
    AN.materialize_reports(spark, small, str(tmp_path / "b"), "dash_move")
    for name, build in AN.STORED_REPORTS.items():
        assert normalized(spark_rows(spark.table(f"dash_move.{name}"))) == normalized(spark_rows(build(small)))
