"""Cleaning rules on hand-written edge rows, default and repaired."""

from __future__ import annotations

import datetime as dt

import pytest

from stocktrail.operators.cleaning import clean_trades
from stocktrail.schemas import RAW_SCHEMA

# Made-up trades covering the odd spellings the cleaner must handle.
EDGE_ROWS = [
    ("Ada Stone", "Democrat", "House", "CA", "Acme Corp", "ACM:US", "2024 12 Jun", "2024 3 Jun", "days 9", "Self", "buy", "1K–15K", "10.25"),
    ("Ada Stone", "Democrat", "House", "CA", "Acme Corp", "ACM:US", "2024 12 Jun", "2024 3 Jun", "days 9", "Self", "buy", "1K–15K", "10.25"),
    ("Ada Stone", "Democrat", "House", "CA", "Acme Corp", "ACM:US", "2024 12 Jun", "2024 9 Jun", "3 days", "Spouse", "buy", "15K–50K", "1,234.50"),
    ("Bo J. Reed", "Republican", "House", "CA", "Acme Corp", "ACM:US", "2024 11 Jun", "2024 10 Jun", "1 day", "Joint", "sell", "1K–15K", "N/A"),
    ("Bo J. Reed", "Republican", "House", "CA", "Birch & Co", "BIR:US", "2024 11 Jun", "5 Jun2024", "6days", "Self", "sell", "1K–15K", "$12.50"),
    ("Solo", "Republican", "Senate", "TX", "N/A", "N/A", "2024 10 Jun", "2024 4 Jun", "days 6", "N/A", "exchange", "N/A", "N/A"),
    ("Solo", "Republican", "Senate", "TX", "N/A", "N/A", "2025 02 Jan", "2025 1 Jan", "N/A", "Child", "buy", "1K–15K", "7.5"),
    ("N/A", "Other", "Senate", "N/A", "Cedar's", "C'D:US", "2024 10 Jun", "2024 31 Feb", "days 0", "Self", "Buy", "1K–15K", "3"),
    ("Ada  Stone", "Other", "House", "NY", "X", "X:US", " 2024  7 June", "2024 7 Sept x", "12.7 days", "n/a", "sell ", "", "1e2"),
]

D = dt.date
# (published_date, traded_date, filed_after, price, first, last) per edge row, default rules.
EXPECTED_DEFAULT = [
    (D(2024, 6, 12), D(2024, 6, 3), 9, 10.25, "Ada", "Stone"),
    (D(2024, 6, 12), D(2024, 6, 3), 9, 10.25, "Ada", "Stone"),
    (D(2024, 6, 12), D(2024, 6, 9), 3, None, "Ada", "Stone"),
    (D(2024, 6, 11), D(2024, 6, 10), None, None, "Bo", "J."),
    (D(2024, 6, 11), None, 6, None, "Bo", "J."),
    (D(2024, 6, 10), D(2024, 6, 4), 6, None, "Solo", None),
    (D(2025, 1, 2), D(2025, 1, 1), None, 7.5, "Solo", None),
    (D(2024, 6, 10), None, 0, 3.0, None, None),
    (D(2024, 6, 7), D(2024, 9, 7), None, None, "Ada", ""),
]
# The same rows with the repairs.
EXPECTED_REPAIRED = [
    (D(2024, 6, 12), D(2024, 6, 3), 9, 10.25, "Ada", "Stone"),
    (D(2024, 6, 12), D(2024, 6, 3), 9, 10.25, "Ada", "Stone"),
    (D(2024, 6, 12), D(2024, 6, 9), 3, 1234.5, "Ada", "Stone"),
    (D(2024, 6, 11), D(2024, 6, 10), 1, None, "Bo", "Reed"),
    (D(2024, 6, 11), D(2024, 6, 5), 6, 12.5, "Bo", "Reed"),
    (D(2024, 6, 10), D(2024, 6, 4), 6, None, "Solo", None),
    (D(2025, 1, 2), D(2025, 1, 1), None, 7.5, "Solo", None),
    (D(2024, 6, 10), None, 0, 3.0, None, None),
    (D(2024, 6, 7), D(2024, 9, 7), 12, None, "Ada", "Stone"),
]


@pytest.fixture(scope="module")
def raw(spark):
    # A row id keeps the order stable through the projection.
    rows = [r + (i,) for i, r in enumerate(EDGE_ROWS)]
    from pyspark.sql import types as T

    schema = T.StructType(RAW_SCHEMA.fields + [T.StructField("rid", T.IntegerType())])
    return spark.createDataFrame(rows, schema)


def _derived(df):
    out = df.orderBy("rid").collect()
    return [
        (r.published_date, r.traded_date, r.filed_after, r.price, r.politician_first_name,
         r.politician_last_name)
        for r in out
    ]


@pytest.mark.parametrize("repair,expected", [(False, EXPECTED_DEFAULT), (True, EXPECTED_REPAIRED)])
def test_edge_rows(spark, raw, repair, expected):
    from stocktrail.operators.cleaning import placeholder_to_null
    from stocktrail.functions import cleaning as C
    base = placeholder_to_null(raw)
    date = C.repaired_trade_date if repair else C.trade_date
    delay = C.repaired_filing_delay if repair else C.filing_delay
    price = C.repaired_price if repair else C.price
    last = C.repaired_last_name("politician") if repair else C.name_token("politician", 1)
    got = base.select(
        "rid",
        date("published_date").alias("published_date"),
        date("traded_date").alias("traded_date"),
        delay("filed_after").alias("filed_after"),
        price("price").alias("price"),
        C.name_token("politician", 0).alias("politician_first_name"),
        last.alias("politician_last_name"),
    )
    assert _derived(got) == expected
    # The whole job keeps every row, duplicates included, and never throws.
    assert clean_trades(raw.drop("rid"), repair=repair).count() == len(EDGE_ROWS)


def test_placeholder_is_exact(spark, raw):
    cleaned = clean_trades(raw.drop("rid")).collect()
    assert cleaned[5].issuer_name is None and cleaned[5].owner is None
    assert cleaned[8].owner == "n/a"  # only the exact token becomes NULL
    assert cleaned[8].size == ""
    assert cleaned[7].state is None and cleaned[7].politician is None
