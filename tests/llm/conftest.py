"""Rows that the corpus tests share; the session is the library's."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, key string, span int"


@pytest.fixture(scope="package")
def rows() -> list[tuple]:
    """Made-up documents: prose, copies, near copies, a shared passage, blanks, one very long text."""
    rng = random.Random(3)
    words = ["".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    text = [" ".join(rng.choices(words, k=rng.randint(5, 120))) for _ in range(40)]
    passage = " ".join(rng.choices(words, k=20))
    text += [text[0], text[1], text[2] + " extra", text[3].replace(" ", "\n", 3)]
    text += [f"{t} {passage} {u}" for t, u in zip(text[4:9], text[9:14])]
    text += [None, "", "  \n ", "Éa ß İ 中文 \U0001F600 a@b.co", "x" * 9000, " ".join(words * 30), "la la " * 60]
    docs = [(i, t, None, None if i % 7 == 3 else f"s{i % 4}", "clash", 1) for i, t in enumerate(text)]
    return docs + [docs[5]]


@pytest.fixture(scope="package")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="package")
def none(spark):
    return spark.createDataFrame([], SCHEMA)
