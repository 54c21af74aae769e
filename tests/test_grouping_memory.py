"""Rows that mostly differ are dealt out before they are grouped, not held by the tasks that read them."""

from __future__ import annotations

from stocktrail.operators.cleaning import clean_trades
from stocktrail.operators.merge import merged_trades
from stocktrail.operators.quality import duplicate_rows
from stocktrail.schemas import RAW_SCHEMA


def assert_dealt_out_first(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    grouped, read = plan.split("Exchange hashpartitioning")
    assert "Aggregate" in grouped and "Aggregate" not in read


def test_duplicate_rows_group_after_the_shuffle(spark):
    row = tuple("abcdefghijklm")
    raw = spark.createDataFrame([row, row, (None, *row[1:]), (None, *row[1:]), row[::-1]], RAW_SCHEMA)
    found = duplicate_rows(raw)
    assert_dealt_out_first(found)
    assert sorted(r["copies"] for r in found.collect()) == [2, 2]


def test_merged_trades_group_after_the_shuffle(spark):
    row = tuple("abcdefghijklm")
    raw = spark.createDataFrame([row, row, row[::-1]], RAW_SCHEMA)
    merged = merged_trades(clean_trades(raw.limit(1)), clean_trades(raw))
    assert merged.count() == 3
    assert_dealt_out_first(merged_trades(clean_trades(raw), clean_trades(raw)))
