"""Exact top-k inner products with an impact-ordered, score-at-a-time index.

Vectors are dealt into slices. In each slice the postings of a dimension are cut into segments of
similar components, at even steps between the smallest and the largest. A few queries at a time take
segments in the order of what they can add to a score, add one quantised impact for the whole segment,
and stop once the rest cannot change the answer. What may still belong to it is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
TOP = 10
SLICE_ROWS = 8192
LEVELS = 32
STEPS = 4
TOGETHER = 16


class ImpactIndex:
    """Posting segments of one slice of integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors, self.postings = ids, vectors, []
        starts, low, high = [], [], []
        for column in vectors.T:
            order = np.argsort(column, kind="stable")
            edges = np.linspace(column[order[0]], column[order[-1]], LEVELS + 1)[1:-1]
            parts = [p for p in np.split(order, np.searchsorted(column, edges, sorter=order)) if len(p)]
            starts.append(len(self.postings))
            self.postings += parts
            low += [column[p[0]] for p in parts]
            high += [column[p[-1]] for p in parts]
        self.starts, self.low, self.high = np.array(starts, int), np.array(low), np.array(high)
        self.dims = np.repeat(np.arange(len(starts)), np.diff([*starts, len(self.postings)]))
        self.reach = np.maximum(-vectors.min(axis=0).astype(float), vectors.max(axis=0))

    def top(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, int, int]]:
        """``(query_id, vec_id, score)`` of the ``k`` best of each query but its own, ties to the smaller id.

        All queries take a segment together, so its postings are read once for all of them.
        """
        possible = self.ids != query_ids[:, None]
        # Sums of whole numbers below this are exact in floating point; larger vectors are all scored.
        if (np.abs(queries.astype(float)) @ self.reach).max() < 1 << 52:
            possible &= self._candidates(possible, queries, min(k, len(self.ids)))
        hits = []
        for query_id, query, row in zip(query_ids.tolist(), queries, possible):
            places = np.flatnonzero(row)
            ids, scores = self.ids[places], self.vectors[places] @ query
            rank = np.lexsort((ids, -scores))[:k]
            hits += [(query_id, *hit) for hit in zip(ids[rank].tolist(), scores[rank].tolist())]
        return hits

    def _candidates(self, others: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Which vectors may be among the ``k`` best ``others`` of each query."""
        q = queries[:, self.dims]
        least, most = np.minimum(q * self.low, q * self.high), np.maximum(q * self.low, q * self.high)
        order = np.argsort(-np.maximum(-least, most).max(axis=0), kind="stable")
        impacts = np.zeros(len(order))
        taken = np.zeros(self.vectors.shape[::-1])
        for step in np.array_split(order, STEPS):
            impacts[step] = self.low[step]
            for at in step.tolist():
                taken[self.dims[at], self.postings[at]] = impacts[at]
            found = queries.astype(float) @ taken
            # By how much scores may still move apart: in each dimension a vector is in one segment.
            missing = (np.maximum.reduceat(most - q * impacts, self.starts, axis=1)
                       - np.minimum.reduceat(least - q * impacts, self.starts, axis=1)).sum(axis=1)
            found[~others] = -np.inf
            bar = np.partition(found, -k, axis=1)[:, -k]
            possible = found >= (bar - missing)[:, None]
            if possible.sum(axis=1).max() <= 4 * k:
                break
        return possible


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Components as ``floor(1024 * x)``; shorter vectors end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    flat = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(float)).astype(np.int64)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def top_matches(vectors: DataFrame, k: int = TOP, every: int = 100) -> DataFrame:
    """``query_id, rank, vec_id, score``: the best matches of each vector whose id ``every`` divides.

    Vectors that are null, or hold a null or a value that is not finite, take no part, nor do rows
    without an id. Vectors are dealt by id, so a common vector is spread like any other. The
    queries travel to every slice and meet it batch by batch, after its index is built; a task holds
    one slice and one batch of queries.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False)))
    size = valid.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    slices, width = max(1, -(-size[0] // SLICE_ROWS)), size[1] or 0
    rows = valid.select(F.pmod(F.xxhash64("vec_id"), F.lit(slices)).alias("slice"), F.lit(0).alias("asks"), "*")
    queries = valid.where(F.col("vec_id") % every == 0).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("slice"),
        F.lit(1).alias("asks"), "*")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, index, current = [], None, None
        for batch in batches:
            part, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            edges = np.flatnonzero((np.diff(part) != 0) | (np.diff(asks) != 0)) + 1
            for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(part)]):
                if a == b:
                    continue
                if part[a] != current:
                    held, index, current = [], None, part[a]
                ids, values = batch.column(2).slice(a, b - a).to_numpy(), _matrix(batch.column(3).slice(a, b - a), width)
                if not asks[a]:
                    held.append((ids, values))
                    continue
                if index is None and held:
                    index, held = ImpactIndex(*map(np.concatenate, zip(*held))), []
                if index is not None:
                    found = [hit for at in range(0, len(ids), TOGETHER)
                             for hit in index.top(ids[at:at + TOGETHER], values[at:at + TOGETHER], k)]
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)],
                                                         ["query_id", "vec_id", "score"])

    best = (
        rows.unionByName(queries).repartition("slice").sortWithinPartitions("slice", "asks")
        .mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
