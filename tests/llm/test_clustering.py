"""Clusters equal those of k-means that compares every vector with every centroid."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from stocktrail.llm import clustering

SCHEMA = "vec_id bigint, embedding array<float>, cluster string, vectors int"


def plain_k_means(rows, clusters, rounds, dimensions) -> set:
    """The contract in plain loops over exact integers."""
    kept = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v, *_ in rows
            if v and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:clusters]]

    def nearest(v):
        away = [sum((x - y) ** 2 for x, y in zip(v, c)) for c in centroids]
        return away.index(min(away)), min(away)

    for _ in range(rounds):
        own = [nearest(v)[0] for _, v in kept]
        for c in range(len(centroids)):
            members = [v for (_, v), o in zip(kept, own) if o == c]
            if members:
                centroids[c] = [sum(column) // len(members) for column in zip(*members)]
    result = [(i, *nearest(v)) for i, v in kept]
    inertia = [sum(d for _, o, d in result if o == c) for c in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, inertia[c], sum(inertia), digests[c]) for i, c, d in result)


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors in loose groups, with repeated, equal, broken and very large ones."""
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(7, 8))
    rows = [(n, (centers[n % 7] + rng.normal(scale=0.4, size=8)).tolist(), "x", 1) for n in range(600)]
    rows += [(1000 + n, [0.5] * 8, None, None) for n in range(30)] + [(2000, [1e4] * 8, "", 0)]
    odd = [None, [], [1.0] * 7, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] + [0.0] * 7]
    return rows + [(3000 + n, v, "x", 1) for n, v in enumerate(odd)]


@pytest.mark.parametrize("clusters,rounds", [(16, 3), (5, 8), (1, 2), (3, 0)])
def test_clusters_equal_plain_k_means(spark, vectors, clusters, rounds):
    df = spark.createDataFrame(vectors, SCHEMA).repartition(3)
    got = clustering.cluster_vectors(df, clusters, rounds, dimensions=8)
    assert sorted(map(tuple, got.collect())) == plain_k_means(vectors, clusters, rounds, 8)


def test_fewer_vectors_than_clusters_and_none(spark, vectors):
    few = spark.createDataFrame(vectors[:3], SCHEMA)
    got = clustering.cluster_vectors(few, dimensions=8).collect()
    assert sorted(map(tuple, got)) == plain_k_means(vectors[:3], 16, 3, 8)
    assert clustering.cluster_vectors(few, dimensions=9).collect() == []
    assert clustering.cluster_vectors(few.limit(0), dimensions=8).collect() == []


def test_stored_clusters_equal_plain_k_means(spark, odd):
    df = spark.read.parquet(f"{odd}/embeddings.parquet").where("vec_id is not null").dropDuplicates(["vec_id"])
    rows = [(r.vec_id, r.embedding) for r in df.collect()]
    assert sorted(map(tuple, clustering.cluster_vectors(df).collect())) == plain_k_means(rows, 16, 3, 64)


def test_components_beyond_the_bound_count_as_the_bound(spark):
    df = spark.createDataFrame([(1, [3e38] * 8, "", 0), (2, [-3e38] * 8, "", 0)], SCHEMA)
    assert {r.distance for r in clustering.cluster_vectors(df, dimensions=8).collect()} == {0}


def test_most_vectors_are_not_measured_again():
    rng = np.random.default_rng(6)
    centroids = rng.integers(-1000, 1000, (4, 8))
    vectors = np.repeat(centroids, 500, axis=0) + rng.integers(-20, 20, (2000, 8))
    block = clustering.Block.start(vectors, centroids)
    moved = centroids + rng.integers(-3, 3, (4, 8))
    assert block.update(moved, clustering.drifts(centroids, moved)) < 20
    assert (block.clusters == clustering.squared_distances(vectors, moved).argmin(1)).all()
