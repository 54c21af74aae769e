"""Exact k-means over integer vectors, in which most vectors are not looked at again.

A vector's gap is how much farther its second nearest centroid is than its nearest. Centroids
that move eat it up: by the way the own one moved plus the longest way of any other. Each cluster
adds up that drift and keeps its vectors in a heap ordered by gap plus the drift when the gap was
measured. Only vectors at the top whose value the drift has reached can have changed cluster; they
are popped and measured again.

Vectors are stored in blocks with the heaps of their vectors, one row each. A round maps every
block to its successor, so no vector is ever shuffled, and a lost executor costs the blocks it was
working on.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stocktrail.llm.common import stored

DIMENSIONS = 64
CLUSTERS = 16
ROUNDS = 3
SCALE = 64
# Components are held within these bounds, so that every squared distance fits 64 bits.
LARGEST = 1 << 27
# Sums of distances end here.
MOST = (1 << 63) - 1
# Distances are rounded to about 16 digits; gaps are taken as smaller by this part of them.
ROUNDING = 1e-12

BLOCK_FIELDS = """vectors binary, clusters binary, heap_keys binary, heap_places binary,
    totals array<bigint>"""


def whole_numbers(values: np.ndarray) -> np.ndarray:
    """``floor(SCALE * x)`` of every component as 64-bit integers."""
    return np.clip(np.floor(SCALE * values.astype(np.float64)), -LARGEST, LARGEST).astype(np.int64)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances, one column per centroid."""
    return ((vectors * vectors).sum(1)[:, None] - 2 * (vectors @ centroids.T)
            + (centroids * centroids).sum(1)[None, :])


class Block:
    """The vectors of one block with the cluster of each and one heap per cluster.

    Heap entries are ``(gap + drift when measured, place in the block)``.
    """

    def __init__(self, vectors: np.ndarray, clusters: np.ndarray, heaps: list[list[tuple[float, int]]]):
        self.vectors, self.clusters, self.heaps = vectors, clusters, heaps

    @classmethod
    def start(cls, vectors: np.ndarray, centroids: np.ndarray) -> Block:
        """Every vector in the cluster of its nearest centroid."""
        block = cls(vectors, np.zeros(len(vectors), np.uint8), [[] for _ in centroids])
        block.measure(np.arange(len(vectors)), centroids, np.zeros(len(centroids)))
        return block

    def measure(self, places: np.ndarray, centroids: np.ndarray, drift: np.ndarray) -> None:
        """Find the nearest centroid of the vectors at ``places`` (ties: the first) and their gaps."""
        squares = squared_distances(self.vectors[places], centroids)
        nearest = squares.argmin(1)
        self.clusters[places] = nearest
        if len(centroids) == 1:
            return
        two = np.sqrt(np.partition(squares, 1, axis=1)[:, :2].astype(np.float64))
        keys = two[:, 1] - two[:, 0] - ROUNDING * two[:, 1] + drift[nearest]
        for cluster, key, place in zip(nearest.tolist(), keys.tolist(), places.tolist()):
            heapq.heappush(self.heaps[cluster], (key, place))

    def update(self, centroids: np.ndarray, drift: np.ndarray) -> int:
        """Follow the moved centroids; returns how many vectors had to be measured."""
        expired = []
        for heap, reached in zip(self.heaps, drift.tolist()):
            while heap and heap[0][0] <= reached:
                expired.append(heapq.heappop(heap)[1])
        if expired:
            self.measure(np.array(expired), centroids, drift)
        return len(expired)

    def totals(self, centroids: np.ndarray) -> list[int]:
        """Per cluster the number of vectors, the sum of their distances and that of each component."""
        table = np.zeros((len(centroids), 2 + self.vectors.shape[1]), np.int64)
        away = self.distances(centroids)
        for cluster in np.unique(self.clusters):
            members = self.clusters == cluster
            table[cluster] = [members.sum(), away[members].sum(), *self.vectors[members].sum(0)]
        return table.ravel().tolist()

    def distances(self, centroids: np.ndarray) -> np.ndarray:
        """The exact squared distance of every vector to its own centroid."""
        apart = self.vectors - centroids[self.clusters]
        return (apart * apart).sum(1)

    def row(self, centroids: np.ndarray) -> tuple:
        """The block as stored, heaps in cluster order; sizes follow from the clusters."""
        entries = [entry for heap in self.heaps for entry in heap]
        return (self.vectors.astype("<i4").tobytes(), self.clusters.tobytes(),
                np.array([key for key, _ in entries], "<f8").tobytes(),
                np.array([place for _, place in entries], "<i4").tobytes(), self.totals(centroids))

    @classmethod
    def read(cls, row: dict, dimensions: int, clusters: int) -> Block:
        vectors = np.frombuffer(row["vectors"], "<i4").reshape(-1, dimensions).astype(np.int64)
        own = np.frombuffer(row["clusters"], np.uint8).copy()
        entries = list(zip(np.frombuffer(row["heap_keys"], "<f8").tolist(),
                           np.frombuffer(row["heap_places"], "<i4").tolist()))
        ends = np.cumsum(np.bincount(own, minlength=clusters)).tolist()
        return cls(vectors, own, [entries[a:b] for a, b in zip([0] + ends, ends)])


def _map_rows(df: DataFrame, schema: T.StructType,
              work: Callable[[pa.RecordBatch], list[tuple]]) -> DataFrame:
    """``df`` with every Arrow batch turned into rows of ``schema``."""
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(zip(*work(batch))) or [[]] * len(arrow)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return df.mapInArrow(run, schema)


def usable_vectors(df: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id, embedding`` of the rows with exactly ``dimensions`` finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return df.select("vec_id", "embedding").where((F.size("embedding") == dimensions) & finite)


def first_centroids(kept: DataFrame, clusters: int = CLUSTERS, seed: int = 1) -> np.ndarray:
    """The vectors whose ids have the smallest digests, in that order; rows without an id come last."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = kept.orderBy(digest.asc_nulls_last(), "embedding").limit(clusters).collect()
    width = len(rows[0]["embedding"]) if rows else 0
    return whole_numbers(np.array([row["embedding"] for row in rows], np.float64).reshape(-1, width or 1))


def moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of each cluster, rounded down; an empty cluster keeps its centroid."""
    table = cluster_totals(blocks, centroids)
    means = [[total // count for total in totals] if count else old
             for (count, _, *totals), old in zip(table, centroids.tolist())]
    return np.array(means, np.int64)


def cluster_totals(blocks: DataFrame, centroids: np.ndarray) -> list[list[int]]:
    """The blocks' totals added up: one short list per cluster, whatever the number of vectors."""
    width = 2 + centroids.shape[1]
    sums = (blocks.select(F.posexplode("totals").alias("place", "value"))
            .groupBy("place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect())
    flat = {row["place"]: int(row["value"]) for row in sums}
    return [[flat.get(c * width + i, 0) for i in range(width)] for c in range(len(centroids))]


def cluster_vectors(df: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    dimensions: int = DIMENSIONS, seed: int = 1) -> DataFrame:
    """The cluster of every usable vector after ``rounds`` rounds of k-means and a last assignment.

    Components become whole numbers first, and all distances and means are exact, so the result is that of
    comparing every vector with every centroid. Returns ``vec_id, cluster``, the squared
    ``distance`` to the centroid, its sum over the cluster and over all vectors, and a digest of the
    centroid. Vectors that are null, of another length or not finite take no part; repeated rows count
    each; fewer vectors than ``clusters`` make fewer clusters; an empty table gives no row.
    Components beyond 2,097,152 count as that value. Other columns are ignored.
    """
    kept = usable_vectors(df, dimensions)
    centroids = first_centroids(kept, clusters, seed)
    ids = T.StructField("vec_ids", T.ArrayType(df.schema["vec_id"].dataType))
    schema = T.StructType([ids] + T.StructType.fromDDL(BLOCK_FIELDS).fields)

    def start(batch: pa.RecordBatch) -> list[tuple]:
        if not batch.num_rows:
            return []
        values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
        block = Block.start(whole_numbers(values), centroids)
        return [(batch.column(0).to_pylist(), *block.row(centroids))]

    # Without a vector there is no centroid either, and no batch reaches the function.
    blocks = stored(_map_rows(kept, schema, start), "blocks")
    drift = np.zeros(len(centroids))
    for _ in range(rounds if len(centroids) else 0):
        before, centroids = centroids, moved(blocks, centroids)
        drift = drift + drifts(before, centroids)
        blocks = stored(_map_rows(blocks, schema, _follow(centroids, drift, dimensions)), "blocks")
    return _assignments(blocks, centroids, df.schema["vec_id"], dimensions)


def drifts(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """By how much a move of the centroids can shrink the gaps of each cluster."""
    ways = np.sqrt(((after - before).astype(np.float64) ** 2).sum(1)) * (1 + ROUNDING)
    others = [max(np.delete(ways, c), default=0.0) for c in range(len(ways))]
    return ways + np.array(others)


def _follow(centroids: np.ndarray, drift: np.ndarray, dimensions: int):
    def follow(batch: pa.RecordBatch) -> list[tuple]:
        rows = []
        for row in batch.to_pylist():
            block = Block.read(row, dimensions, len(centroids))
            block.update(centroids, drift)
            rows.append((row["vec_ids"], *block.row(centroids)))
        return rows
    return follow


def _assignments(blocks: DataFrame, centroids: np.ndarray, vec_id: T.StructField, dimensions: int) -> DataFrame:
    inertias = [total[1] for total in cluster_totals(blocks, centroids)]
    inertias, inertia = [min(i, MOST) for i in inertias], min(sum(inertias), MOST)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    schema = T.StructType([vec_id] + T.StructType.fromDDL(
        "cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string").fields)

    def spread(batch: pa.RecordBatch) -> list[tuple]:
        rows = []
        for row in batch.to_pylist():
            block = Block.read(row, dimensions, len(centroids))
            for id_, cluster, away in zip(row["vec_ids"], block.clusters.tolist(),
                                          block.distances(centroids).tolist()):
                rows.append((id_, cluster, away, inertias[cluster], inertia, digests[cluster]))
        return rows

    return _map_rows(blocks.drop("totals"), schema, spread)
