"""Every dashboard report over a handful of made-up edge trades, with hand-worked results."""

from __future__ import annotations

import datetime as dt

import pytest

from stocktrail.operators import activity as A
from stocktrail.operators import issuers as I
from stocktrail.operators import tickers as TK
from stocktrail.operators import weekly as W
from stocktrail.operators.cleaning import clean_trades
from stocktrail.schemas import RAW_SCHEMA
from tests.test_cleaning import EDGE_ROWS

D = dt.date


@pytest.fixture(scope="module")
def cleaned(spark):
    return clean_trades(spark.createDataFrame(EDGE_ROWS[:8], RAW_SCHEMA)).cache()


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_state_report(cleaned):
    assert rows(A.activity_by_state(cleaned)) == sorted(
        [("CA", 5, 2, 2), ("TX", 2, 1, 2), (None, 1, 0, None)], key=repr
    )


def test_chamber_and_party_reports(cleaned):
    assert rows(A.activity_by_chamber(cleaned)) == sorted([("House", 5, 2), ("Senate", 3, 3)], key=repr)
    assert rows(A.activity_by_party(cleaned)) == sorted(
        [("Democrat", 3, 3), ("Republican", 4, 2), ("Other", 1, None)], key=repr
    )
    shares = {(r.dimension, r.member): r.share for r in A.chamber_party_shares(cleaned).collect()}
    assert shares[("chamber", "House")] == pytest.approx(0.4)
    assert shares[("chamber", "Senate")] == pytest.approx(0.6)
    assert shares[("party", "Other")] is None


def test_weekly_report_and_its_order(cleaned):
    got = [tuple(r) for r in W.weekly_buy_sell(cleaned).collect()]
    assert sorted(got, key=repr) == sorted(
        [(D(2024, 12, 30), "buy", 1), (D(2024, 6, 10), "sell", 1), (D(2024, 6, 3), "buy", 3), (None, "sell", 1)],
        key=repr,
    )
    assert [r[0] for r in got] == [D(2024, 12, 30), D(2024, 6, 10), D(2024, 6, 3), None]


def test_owner_and_ticker_reports(cleaned):
    assert rows(A.activity_by_owner(cleaned)) == sorted(
        [("Self", 4), ("Spouse", 1), ("Joint", 1), ("Child", 1), (None, 1)], key=repr
    )
    assert [r[0] for r in TK.distinct_tickers(cleaned).collect()] == [None, "ACM:US", "BIR:US", "C'D:US"]
    acm = [tuple(r) for r in TK.ticker_daily_activity(cleaned, "ACM:US").collect()]
    assert acm == [(D(2024, 6, 10), "sell", 1), (D(2024, 6, 9), "buy", 1), (D(2024, 6, 3), "buy", 2)]
    assert rows(TK.ticker_daily_activity(cleaned, "C'D:US")) == [(None, "Buy", 1)]
    assert rows(TK.ticker_histogram(cleaned, "ACM:US")) == sorted(
        [(D(2024, 6, 3), "buy", 2, 3), (D(2024, 6, 10), "sell", 1, 1)], key=repr
    )


def test_top_issuers_with_a_null_name(cleaned):
    assert [tuple(r) for r in I.top_issuers(cleaned, 2).collect()] == [("Acme Corp", 4), (None, 2)]
    assert rows(I.top_issuer_breakdown(cleaned, 2)) == [("Acme Corp", "buy", 3), ("Acme Corp", "sell", 1)]
    repaired = [tuple(r) for r in I.top_issuers(cleaned, 2, repair=True).collect()]
    assert repaired == [("Acme Corp", 4), ("Birch & Co", 1)]


def test_default_ticker_gives_way_only_where_it_is_missing(spark):
    # Made-up tickers: the default is rarer than another one, then absent.
    trades = spark.createDataFrame([("B:US",), ("B:US",), ("A:US",), ("A:US",), (None,), ("AAPL:US",)], "issuer_ticker string")
    for table, ticker in ((trades, "AAPL:US"), (trades.where("issuer_ticker <> 'AAPL:US'"), "A:US")):
        assert {r[0] for r in TK.filter_ticker(table, TK.default_ticker(table)).collect()} == {ticker}
