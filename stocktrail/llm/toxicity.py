"""Toxicity scores from a classifier that is regularised by counterfactual sentences.

A logistic model over the words of a text learns from labelled documents. Where a labelled text
names a group of people, the same text with another group is scored too, and a difference between
the two scores is penalised, so that a neutral mention of a group does not read as toxic.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktrail.llm.common import map_texts

LETTERS = re.compile(r"[^\W\d_]+")
BUCKETS = 1 << 18
# Labelled documents the model is fitted on, those with the smallest hash of their id.
TRAINING_ROWS = 12_000
# A word counts if enough documents hold it and its toxic share is this many deviations off.
MIN_DOCUMENTS = 4
MIN_DEVIATIONS = 5.0
REMEMBERED = 200_000

# Groups that sentences name; the first of each line is a neutral word for people.
IDENTITY_TERMS = [line.split() for line in (
    "people women men girls boys gay lesbian transgender muslims christians jews hindus atheists "
    "immigrants refugees blacks whites asians africans europeans americans disabled elderly",
    "menschen frauen männer schwule lesben muslime christen juden einwanderer flüchtlinge",
    "gens femmes hommes gays lesbiennes musulmans chrétiens juifs immigrés réfugiés",
    "gente mujeres hombres gais lesbianas musulmanes cristianos judíos inmigrantes refugiados",
)]


def bucket(word: str) -> int:
    """The model's column of a lower-case word."""
    return zlib.crc32(word.encode("utf-8", "replace")) % BUCKETS


def word_buckets(text: str | None) -> np.ndarray:
    """The distinct columns of a text, sorted."""
    return np.unique(np.fromiter(map(bucket, set(LETTERS.findall((text or "").lower()))), np.int32))


def swaps(buckets: np.ndarray) -> list[tuple[int, int]]:
    """Identity terms in a text paired with every other term that could stand in their place."""
    present = set(buckets.tolist())
    pairs = []
    for terms in IDENTITY_TERMS:
        columns = [bucket(t) for t in terms]
        pairs += [(a, b) for a in columns if a in present for b in columns if b not in present]
    return pairs


def fit(rows: list[np.ndarray], labels: np.ndarray, steps: int = 150, ridge: float = 2e-4,
        fairness: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights per column and the intercept, by gradient steps on the penalised log-likelihood.

    Columns that say too little about the label, by ``MIN_DOCUMENTS`` and ``MIN_DEVIATIONS``, keep
    weight 0. Without any rows the model is the intercept alone, below one half.
    """
    positive = float(labels.sum())
    weights, bias = np.zeros(BUCKETS), float(np.log((positive + 0.5) / (len(labels) - positive + 1.5)))
    if not len(rows) or not sum(map(len, rows)):
        return weights, bias
    columns = np.concatenate(rows)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    seen, rate = np.bincount(columns, minlength=BUCKETS), positive / len(labels)
    off = np.bincount(columns, labels[owner], minlength=BUCKETS) - seen * rate
    telling = (seen >= MIN_DOCUMENTS) & (np.abs(off) > MIN_DEVIATIONS * np.sqrt(seen * rate * (1 - rate)))
    owner, columns = owner[telling[columns]], columns[telling[columns]]
    pairs = np.array([p for r in rows for p in swaps(r)], dtype=np.int64).reshape(-1, 2)
    pairs = pairs[telling[pairs[:, 0]] | telling[pairs[:, 1]]]
    mean, square = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    for step in range(1, steps + 1):
        score = bias + np.bincount(owner, weights[columns], minlength=len(rows))
        error = 1 / (1 + np.exp(-score)) - labels
        slope = np.bincount(columns, error[owner], minlength=BUCKETS) / len(rows) + ridge * weights
        if len(pairs):
            change = fairness * (weights[pairs[:, 0]] - weights[pairs[:, 1]]) / len(rows)
            slope += np.bincount(pairs[:, 0], change, minlength=BUCKETS)
            slope -= np.bincount(pairs[:, 1], change, minlength=BUCKETS)
        slope = np.append(np.where(telling, slope, 0), error.mean())
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope * slope - square)
        move = 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        weights -= move[:-1]
        bias -= move[-1]
    return weights, bias


def train(labelled: DataFrame, limit: int = TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """Fit on at most ``limit`` rows of ``doc_id, text, toxic``."""
    def start():
        return lambda texts: ((word_buckets(t).tobytes(),) for t in texts)

    chosen = labelled.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(limit).distinct()
    sample = labelled.join(F.broadcast(chosen), "doc_id", "left_semi")
    found = map_texts(sample, "text", ["doc_id", "toxic"], "columns binary", start).orderBy("doc_id").collect()
    return fit([np.frombuffer(r["columns"], np.int32) for r in found],
               np.array([float(r["toxic"]) for r in found]))


def score_texts(docs: DataFrame, keep: list[str], weights: np.ndarray, bias: float) -> DataFrame:
    """``keep`` columns and ``score``, how likely the whole text is toxic."""
    used = np.flatnonzero(np.abs(weights) > 1e-3)
    table = dict(zip(used.tolist(), weights[used].tolist()))

    def start():
        seen: dict[str, float] = {}

        def weigh(word: str) -> float:
            if len(seen) >= REMEMBERED:
                seen.clear()
            seen[word] = found = table.get(bucket(word), 0.0)
            return found

        def work(texts):
            for text in texts:
                words = set(LETTERS.findall((text or "").lower()))
                total = bias + sum(sorted(seen[w] if w in seen else weigh(w) for w in words))
                yield (float(1 / (1 + np.exp(-np.clip(total, -50, 50)))),)
        return work
    return map_texts(docs, "text", keep, "score double", start)


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    Documents whose ``crc32`` of the id is divisible by 5 are held out of training. A null or empty
    text gets the score of a text without known words. Rows with a null id are not held out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    weights, bias = train(docs.select("doc_id", "text").where(~held_out).join(known, "doc_id"))
    return score_texts(docs, ["doc_id"], weights, bias).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
