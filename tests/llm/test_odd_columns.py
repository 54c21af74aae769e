"""Columns beside those an operator reads pass through it, whatever their names and types."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from stocktrail.llm import mixing

ODD = ("`document` string, `value` int, `__value__` int, `a.b` string, `tick``s` int, `tags` map<string,int>, "
       "`copies` int, `copy` int, `row_hash` int, `size` int, `range` int")


@pytest.fixture(scope="module")
def odd_columns(spark):
    rng = random.Random(7)
    words = ["the", "of"] + ["".join(rng.choices("aeinorst", k=6)) for _ in range(300)]
    rows = [(i, " ".join(["the", *rng.choices(words, k=40)]), f"s{i % 2}", "d", 1, 2, f"dot{i}", 3, {"k": i}, 4, 5, 6, 7, 8)
            for i in range(30)]
    rows += [rows[3], (None, None, None) + (None,) * 11]
    return spark.createDataFrame(rows, f"doc_id bigint, text string, source string, {ODD}")


@pytest.mark.parametrize("number", range(5))
def test_stages_pass_columns_with_clashing_names(spark, odd_columns, number):
    import corpus_pipeline

    name, stage = corpus_pipeline.STAGES[number]
    out = stage(spark, odd_columns, "")
    assert out.columns[:len(odd_columns.columns)] == odd_columns.columns, name
    given = {r[0]: tuple(r)[3:] for r in odd_columns.collect()}
    rows = out.collect()
    assert len(rows) >= 20 and all(tuple(r)[3:14] == given[r[0]] for r in rows)


def test_low_weights_do_not_crowd_one_range(spark):
    rows = 40_000
    for weight in (0.1, 0.3, 1.0):
        keys = spark.range(rows).select(mixing.key_range(-F.ln(1 - F.rand(5)) / weight, rows).alias("range"))
        assert keys.groupBy("range").count().agg(F.max("count")).first()[0] < 4 * rows ** 0.5
