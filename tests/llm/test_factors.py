"""Longest matches with earlier documents against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from stocktrail.llm.passages import LENGTH, longest_previous_factors


@pytest.mark.parametrize("seed", range(6))
def test_factors_equal_all_pairs(seed):
    rng = random.Random(seed)
    parts = ["".join(rng.choices("ab", k=rng.choice((30, 60, 90)))) for _ in range(5)]
    data = "".join(rng.choices(parts, k=25)).encode()
    starts = np.array(rng.sample(range(len(data) - LENGTH), 400))
    doc = np.array([rng.randrange(30) for _ in starts])
    got = longest_previous_factors(data, starts, doc)
    heads = [data[s:s + LENGTH] for s in starts]
    for i, (head, own) in enumerate(zip(heads, doc)):
        whole = any(h == head and d < own for h, d in zip(heads, doc))
        assert (got[i] >= LENGTH) == whole
    assert (got >= LENGTH).any() and (got < LENGTH).any()


def test_many_copies_of_one_string_take_few_steps():
    copies = 50_000
    data = b"x" * (LENGTH + 10)
    doc = np.random.default_rng(1).permutation(copies)
    got = longest_previous_factors(data, np.zeros(copies, np.int64), doc)
    assert (got >= LENGTH).sum() == copies - 1 and got[doc.argmin()] < LENGTH
