"""Packing: every id in exactly one piece, ids as the tokenizers library gives them, no padding."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stocktrail.llm import jobs, packing

SIZE = 64


def check(rows, documents: list[tuple]) -> int:
    """Pieces rebuild every document and every sequence; returns the padding."""
    tokenizer = Tokenizer.from_file(jobs.word_tokenizer())
    want = defaultdict(int)
    for doc_id, text, *_ in documents:
        want[doc_id, tuple(tokenizer.encode(text or "", add_special_tokens=False).ids + [1])] += 1
    pieces, sequences = defaultdict(set), defaultdict(list)
    for r in rows:
        pieces[r.doc_id, r.doc_tokens].add((r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(len(ids) * n for (_, ids), n in want.items())
    for (doc_id, ids), copies in want.items():
        found = [r for r in rows if r.doc_id == doc_id and r.doc_tokens == len(ids)]
        covered = np.zeros(len(ids), int)
        for r in found:
            covered[r.start: r.start + r.length] += 1
            part = np.array(ids[r.start: r.start + r.length], "<u4")
            assert r.ids_crc32 == zlib.crc32(part.tobytes())
        assert (covered == copies).all()
    padding = 0
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at <= SIZE
        padding += 0 if at & (at - 1) == 0 else SIZE - at
    return padding


def test_packed_documents(docs, none, rows):
    got = packing.pack_documents(docs, jobs.word_tokenizer(), size=SIZE)
    assert check(got.collect(), rows) == 0
    assert packing.pack_documents(none, jobs.word_tokenizer()).collect() == []


def test_level_is_the_one_with_the_smallest_sum_of_squares():
    rng = random.Random(5)
    packer = packing.Packer(size=16)
    for n in range(3000):
        length = rng.choice([1, 2, 3, 5, 7, 11, 15])
        open_before = packer.levels.copy()

        def cost(level: int) -> int:
            after = open_before.copy()
            after[level] -= level > 0
            after[level + length] += level + length < 16
            return int((after[1:16] ** 2).sum())

        choices = [h for h in range(17 - length) if h == 0 or open_before[h]]
        best = min(cost(h) for h in choices)
        assert packer.level_for(length) == max(h for h in choices if cost(h) == best)
        list(packer.add(n, bytes(4 * length)))


def test_many_open_windows_are_closed_without_padding():
    packer = packing.Packer(size=64, most_open=3)
    rows = [row for n in range(200) for row in packer.add(n, bytes(4 * (33 + n % 7)))] + list(packer.finish())
    filled = defaultdict(int)
    for row in rows:
        filled[row[5]] += row[2]
    assert sum(filled.values()) == sum(33 + n % 7 for n in range(200))
    assert all(n == 64 or n & (n - 1) == 0 for n in filled.values())


@pytest.mark.parametrize("text", [
    "it's DON'T we'll 'S", "GAZİ! İ. ǅ, ǆ; ß? ſ:", "é. É! ́x", "<|endoftext|> <|ENDOFTEXT|>. a<|startoftext|>b",
    "x\x1cy\x85z　w \x1c ", "½² a1b2 ..., ,.a .é. Σας ΣΑΣ.", "ﬁ ŉ. ŉ", "中文。 中文, \U0001F600!", "Ā̄. ȺȾ, Ɏ",
])
def test_ids_equal_the_tokenizers_library(text):
    path = jobs.word_tokenizer()
    want = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packing.TokenBytes(path).text(text), "<u4").tolist() == want


def test_ids_of_random_text_equal_the_tokenizers_library():
    path, rng = jobs.word_tokenizer(), random.Random(9)
    tokenizer, tokens = Tokenizer.from_file(path), packing.TokenBytes(path)
    letters = "abcABC.,;:!?' \n\t\r1é́İıßΣσςǅ̇ ​中ŉ<|>½İ\x1f\x00"
    for _ in range(5000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 12)))
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(tokens.text(text), "<u4").tolist() == want, repr(text)
