"""Language of a text from a linear-chain conditional random field over its words.

Every word is labelled with a language by forward-backward, so text that switches between
languages is seen as such; the language of most of the words is that of the text. Words are
described by their affixes, letter trigrams and the word itself, with learned transitions.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import defaultdict
from itertools import chain, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktrail.llm.common import map_texts

# A word is a row of letters. One of over 40, as in scripts without spaces, counts as several words.
LETTERS = re.compile(r"[^\W\d_]{1,40}")
BUCKETS = 1 << 16
# Documents that the model is fitted on; each is used whole.
TRAINING_ROWS = 400
REMEMBERED = 200_000
BLOCK = 64
UNKNOWN = "und"


def letter_words(text: str | None) -> list[str]:
    """Lower-case words with at least one letter."""
    found = LETTERS.findall((text or "").lower())
    return [w for w in found if w.isalpha() or any(map(str.isalpha, w))]


class Columns(dict):
    """The column of every feature name; short names recur in many words and are remembered."""

    def __missing__(self, name: str) -> int:
        column = zlib.crc32(name.encode("utf-8", "replace")) % BUCKETS
        if len(name) <= 4 and len(self) < REMEMBERED:
            self[name] = column
        return column


COLUMNS = Columns()


def features(word: str) -> list[int]:
    """Columns of a word: lexicon entry, prefixes and suffixes up to 3 letters, trigrams."""
    edged = f"<{word}>"
    names = {"=" + word, *(edged[i:i + 3] for i in range(len(edged) - 2))}
    names.update("^" + word[:n] for n in (1, 2, 3))
    names.update("$" + word[-n:] for n in (1, 2, 3))
    return list(map(COLUMNS.__getitem__, names))


def passes(emission: np.ndarray, starts: np.ndarray, transition: np.ndarray
           ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The forward and backward passes over all words, up to a factor per word, and the step into each word.

    All texts form one chain: ``starts`` marks their first words, where the step forgets what came
    before. The chain is cut into blocks whose step matrices are multiplied side by side; the
    blocks are then linked one after the other, which gives the same result as word by word.
    """
    n, labels = emission.shape
    blocks = -(-n // BLOCK)
    rest = blocks * BLOCK - n

    def side_by_side(values: np.ndarray, filler: float | bool) -> np.ndarray:
        """Place in the block first and block last, so that one operation serves all blocks."""
        full = np.concatenate([values, np.full((rest, *values.shape[1:]), filler)])
        return np.ascontiguousarray(np.moveaxis(full.reshape(blocks, BLOCK, *values.shape[1:]), 0, -1))

    weight = side_by_side(np.exp(emission - emission.max(axis=1, keepdims=True)), 1.0)
    move = np.exp(transition - transition.max())[:, :, None]
    steps = np.where(side_by_side(starts, True)[:, None, None, :], 1.0, move) * weight[:, None]
    if rest:
        steps[BLOCK - rest:, :, :, -1] = np.eye(labels)

    whole = steps[0]
    for t in range(1, BLOCK):
        whole = sum(whole[:, k, None] * steps[t, k] for k in range(labels))
        whole /= whole.max(axis=(0, 1))
    whole = np.ascontiguousarray(np.moveaxis(whole, -1, 0))
    ahead, behind = np.ones((blocks, labels)), np.ones((blocks, labels))
    for k in range(1, blocks):
        row = ahead[k - 1] @ whole[k - 1]
        ahead[k] = row / row.sum()
        row = whole[-k] @ behind[-k]
        behind[-k - 1] = row / row.sum()

    forward, backward = np.empty((BLOCK, labels, blocks)), np.empty((BLOCK, labels, blocks))
    a, b = np.ascontiguousarray(ahead.T), np.ascontiguousarray(behind.T)
    for t in range(BLOCK):
        a = (a[:, None] * steps[t]).sum(axis=0)
        a /= a.sum(axis=0)
        forward[t], backward[-1 - t] = a, b
        b = (steps[-1 - t] * b).sum(axis=1)
        b /= b.sum(axis=0)
    return (np.moveaxis(forward, -1, 0).reshape(-1, labels)[:n],
            np.moveaxis(backward, -1, 0).reshape(-1, labels)[:n], np.moveaxis(steps, -1, 0))


def marginals(emission: np.ndarray, starts: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Probability of each label at each word, by forward-backward."""
    forward, backward, _ = passes(emission, starts, transition)
    return _shares(forward * backward)


def _shares(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=tuple(range(1, weights.ndim)), keepdims=True)


def expected_transitions(forward: np.ndarray, backward: np.ndarray, steps: np.ndarray,
                         starts: np.ndarray) -> np.ndarray:
    """How often each label is expected to follow each other one within a text."""
    steps = steps.reshape(-1, *steps.shape[2:])
    inner = np.flatnonzero(~starts)
    inner = inner[inner > 0]
    return _shares(forward[inner - 1, :, None] * steps[inner] * backward[inner, None, :]).sum(axis=0)


def code_switched(snippets: list[tuple[list[str], int]]) -> list[list[tuple[str, int]]]:
    """Training sequences: every snippet followed by another one, often of another language."""
    half = len(snippets) // 2
    return [[(w, label) for words, label in pair for w in words]
            for pair in zip(snippets, snippets[half:] + snippets[:half])]


def fit(snippets: list[tuple[list[str], int]], labels: int, steps: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Weights per column and label, and transitions, by gradient steps on the log-likelihood."""
    weights, transition = np.zeros((BUCKETS, labels)), np.zeros((labels, labels))
    sequences = [s for s in code_switched(snippets) if s]
    if not sequences or labels < 2:
        return weights, transition
    index = {w: i for i, w in enumerate(dict.fromkeys(w for s in sequences for w, _ in s))}
    columns = [features(w) for w in index]
    owner, flat = np.repeat(np.arange(len(columns)), list(map(len, columns))), np.concatenate(columns)
    word = np.array([index[w] for s in sequences for w, _ in s])
    truth = np.array([label for s in sequences for _, label in s])
    starts = np.zeros(len(word), bool)
    starts[np.cumsum([0] + [len(s) for s in sequences[:-1]])] = True
    inner = np.flatnonzero(~starts)
    seen = np.bincount(truth[inner - 1] * labels + truth[inner], minlength=labels * labels).reshape(labels, labels)
    size, squares, moves = len(word), np.full((BUCKETS, labels), 1e-8), np.full((labels, labels), 1e-8)
    for _ in range(steps):
        table = np.stack([np.bincount(owner, weights[flat, k], minlength=len(index)) for k in range(labels)], 1)
        forward, backward, moved = passes(table[word], starts, transition)
        expected = expected_transitions(forward, backward, moved, starts)
        error = _shares(forward * backward)
        error[np.arange(size), truth] -= 1
        by_word = np.stack([np.bincount(word, error[:, k], minlength=len(index)) for k in range(labels)], 1)
        slope = np.stack([np.bincount(flat, by_word[owner, k], minlength=BUCKETS) for k in range(labels)], 1)
        slope = slope / size + 1e-6 * weights
        squares += slope * slope
        weights -= 0.5 * slope / np.sqrt(squares)
        slope = (expected - seen) / size
        moves += slope * slope
        transition -= 0.2 * slope / np.sqrt(moves)
    return weights, transition


def even_shares(sizes: dict[str, int], limit: int) -> dict[str, int]:
    """``limit`` rows dealt evenly to languages, as far as each has them, and at least one to each."""
    shares: dict[str, int] = {}
    for lang in sorted(sizes, key=lambda name: (sizes[name], name)):
        even = (limit - sum(shares.values())) // (len(sizes) - len(shares))
        shares[lang] = max(1, min(sizes[lang], even))
    return shares


def train(known: DataFrame, limit: int = TRAINING_ROWS) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, weights and transitions from about ``limit`` rows of ``doc_id, text, lang``.

    Every language with a row is learned, however rare it is: see :func:`even_shares`. Rows are
    drawn by a hash, with a few to spare so that no share falls short; equal rows count once.
    """
    def start():
        def work(texts):
            for text in texts:
                yield (letter_words(text),)
        return work

    drawn = known.withColumn("draw", F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11))
    found = drawn.groupBy("lang").agg(F.count("*").alias("size"), F.min("draw").alias("first")).collect()
    shares = even_shares({r["lang"]: r["size"] for r in found}, limit)
    bounds = []
    for r in found:
        spare = shares[r["lang"]] + 6 * math.sqrt(shares[r["lang"]]) + 12
        bounds.append((r["lang"], max(r["first"], int(2 ** 53 * min(1.0, spare / r["size"])))))
    bounds = known.sparkSession.createDataFrame(bounds, "lang string, bound bigint")
    sample = drawn.join(F.broadcast(bounds), "lang").where("draw <= bound")
    rows = (map_texts(sample, "text", ["doc_id", "lang", "draw"], "words array<string>", start)
            .dropDuplicates(["lang", "draw"]).orderBy("doc_id", "lang", "draw").collect())
    draws = defaultdict(list)
    for r in rows:
        draws[r["lang"]].append(r["draw"])
    last = {lang: sorted(values)[:shares[lang]][-1] for lang, values in draws.items()}
    rows = [r for r in rows if r["draw"] <= last[r["lang"]]]
    languages = sorted(last)
    order = {lang: i for i, lang in enumerate(languages)}
    return languages, *fit([(r["words"], order[r["lang"]]) for r in rows], len(languages))


def label_texts(docs: DataFrame, keep: list[str], languages: list[str], weights: np.ndarray,
                transition: np.ndarray) -> DataFrame:
    """``keep`` columns with ``lang_pred`` and ``score``, the share of the text's words in it."""
    light = weights.astype(np.float32)

    def start():
        rows: dict[str, int] = {}
        table = np.zeros((REMEMBERED, max(1, len(languages))))

        def look_up(words: list[str]) -> np.ndarray:
            """The summed weights of every word; each distinct word is worked out once while remembered."""
            places = np.fromiter(map(rows.get, words, repeat(-1)), np.int64, len(words))
            new = np.flatnonzero(places < 0).tolist()
            if len(rows) + len(new) > REMEMBERED:
                rows.clear()
                half = len(words) // 2 if len(words) > REMEMBERED else 0
                return np.concatenate([look_up(words[:half]), look_up(words[half:])]) if half else look_up(words)
            distinct = dict.fromkeys(words[i] for i in new)
            if distinct:
                first = len(rows)
                rows.update(zip(distinct, range(first, first + len(distinct))))
                columns = [features(word) for word in distinct]
                begins = np.cumsum([0, *map(len, columns[:-1])])
                table[first: len(rows)] = np.add.reduceat(light[np.fromiter(chain(*columns), np.int64)], begins)
                places[new] = [rows[words[i]] for i in new]
            return table[places]

        def work(texts):
            pending, size = [], 0
            for text in texts:
                words = letter_words(text)
                pending.append(words)
                size += len(words)
                if size > 50_000:
                    yield from answer(pending)
                    pending, size = [], 0
            yield from answer(pending)

        def answer(texts):
            counts = np.array([len(t) for t in texts], dtype=np.int64)
            if not counts.sum() or not languages:
                return [(UNKNOWN, 0.0)] * len(texts)
            ends = np.cumsum(counts)
            starts = np.zeros(ends[-1], bool)
            starts[(ends - counts)[counts > 0]] = True
            chance = marginals(look_up([w for t in texts for w in t]), starts, transition)
            sums = np.diff(np.concatenate([np.zeros((1, chance.shape[1])), np.cumsum(chance, 0)])[
                np.concatenate([[0], ends])], axis=0)
            best = sums.argmax(axis=1)
            return [(languages[b], float(min(1.0, max(0.0, s[b] / n)))) if n else (UNKNOWN, 0.0)
                    for b, s, n in zip(best, sums, counts)]
        return work
    return map_texts(docs, "text", keep, "lang_pred string, score double", start)


def language_report(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every document.

    The model learns from documents with a known language whose ``crc32`` of the id leaves no 1
    when divided by 3; the others are held out. A text that is null or has no letter is ``und`` with
    score 0, as is every text when no language is known. Rows with a null id are not held out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    known = docs.select("doc_id", "text", "lang").where(~held_out & F.col("lang").isNotNull())
    return label_texts(docs, ["doc_id"], *train(known)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
