"""Token alignment against whole-text tokens of both libraries and a plain count of all pairs."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from stocktrail.llm import alignment
from stocktrail.llm.bpe import byte_symbols

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Plain:
    """Both tokenizers over whole texts; overlaps are found by comparing byte ranges."""

    def __init__(self):
        self.a = Tokenizer.from_file(BYTES)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=PIECES)

    def tokens(self, text):
        """Ids of both sides with their byte ranges, or nothing."""
        if not text:
            return [], []
        symbols = byte_symbols()
        ids = self.a.encode(" " + text, add_special_tokens=False).ids
        a = [(i, bytes(symbols[c] for c in self.a.id_to_token(i))) for i in ids]
        b = []
        for i in self.b.encode(text):
            name = self.b.id_to_piece(i)
            b.append((i, bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()))
        want = (" " + text).encode()
        if b"".join(t for _, t in a) != want or b"".join(t for _, t in b) != want:
            return [], []
        return self.ranges(a), self.ranges(b)

    @staticmethod
    def ranges(tokens):
        ends = np.cumsum([len(t) for _, t in tokens]).tolist()
        return [(i, end - len(t), end) for (i, t), end in zip(tokens, ends)]

    def report(self, documents):
        found, pairs = [], Counter()
        for doc_id, text in documents:
            a, b = self.tokens(text)
            links, first = [], 0
            for i, start, end in a:
                while first < len(b) and b[first][2] <= start:
                    first += 1
                n = first
                while n < len(b) and b[n][1] < end:
                    links.append((i, b[n][0]))
                    n += 1
            cuts = sorted({t[2] for t in a} & {t[2] for t in b})
            groups, at_a, at_b = [], 0, 0
            for cut in cuts:
                to_a = next(n for n in range(at_a, len(a)) if a[n][2] == cut) + 1
                to_b = next(n for n in range(at_b, len(b)) if b[n][2] == cut) + 1
                groups.append(",".join(str(t[0]) for t in a[at_a:to_a]) + "|"
                              + ",".join(str(t[0]) for t in b[at_b:to_b]))
                at_a, at_b = to_a, to_b
            pairs.update(set(links))
            found.append((doc_id, len(a), len(b), groups, links))
        best = {}
        for (i, _), count in pairs.items():
            best[i] = max(best.get(i, 0), count)
        return sorted((doc_id, n_a, n_b, len(groups), len(links), sum(pairs[p] == best[p[0]] for p in links),
                       sum(pairs[p] for p in links),
                       hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
                      for doc_id, n_a, n_b, groups, links in found)


def odd_texts() -> list[str]:
    rng = random.Random(8)
    letters = ["a", "the", "ing", "A", ".", ",", "'s", "'", " ", "  ", "\n", "\t", "\r", "\r\n", "é", "é", " ",
               "▁", "中", "1", "23", ";", ");", "<s>", "<|endoftext|>", "\x00", "\x1c", "　", "½", "\U0001F600", "_", "ﬁ"]
    return ["".join(rng.choices(letters, k=rng.randint(1, 14))) for _ in range(1500)]


def test_alignment_equals_whole_text_tokens(spark, docs, none, rows):
    want = Plain().report([(doc_id, text) for doc_id, text, *_ in rows])
    assert sorted(map(tuple, alignment.alignment_report(docs, BYTES, PIECES).collect())) == want
    assert alignment.alignment_report(none, BYTES, PIECES).collect() == []


def test_odd_texts_and_several_slices_of_pairs(spark):
    documents = list(enumerate(odd_texts()))
    df = spark.createDataFrame(documents, "doc_id int, text string").repartition(4)
    want = Plain().report(documents)
    assert sorted(map(tuple, alignment.alignment_report(df, BYTES, PIECES).collect())) == want
    assert sorted(map(tuple, alignment.alignment_report(df, BYTES, PIECES, at_once=1000).collect())) == want


def test_perfect_hash_gives_every_key_its_own_place():
    rng = np.random.default_rng(2)
    keys = np.unique(rng.integers(0, 1 << 48, 50_000))
    places = alignment.PairPlaces(keys)
    assert sorted(places.find(keys).tolist()) == list(range(len(keys)))
    others = np.setdiff1d(rng.integers(0, 1 << 48, 50_000), keys)
    assert (places.find(others) == -1).all()
    assert (alignment.PairPlaces(np.zeros(0, np.int64)).find(keys[:5]) == -1).all()
