"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def connected_components(spark: SparkSession, edges: DataFrame, work: str) -> DataFrame:
    """Label every node of an undirected graph with the smallest node of its component.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type; returns ``node, label``.
    Rows with equal or null ends link nothing. Each round first hangs a node's larger neighbours
    below its smallest neighbour, then its smaller ones, so that trees fold into stars; the number
    of rounds grows with the logarithm of the longest chain. A node with very many neighbours is
    folded by partial aggregation and its join can be split. Every round is written below
    ``work``, which cuts the lineage; the loop ends when a round changes no link.
    """
    links = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("up")).distinct()
    links, before = _written(spark, links, f"{work}/links-0")
    done, rnd = before[0] == 0, 0
    while not done:
        rnd += 1
        links, after = _written(spark, _fold(links), f"{work}/links-{rnd}")
        done, before = after == before, after
    roots = links.select(F.col("up").alias("node"), F.col("up").alias("label")).distinct()
    return links.select("node", F.col("up").alias("label")).unionByName(roots)


def _fold(links: DataFrame) -> DataFrame:
    """One round over ``node, up`` links, in which ``up`` is the smaller end."""
    both = links.unionByName(links.select(F.col("up").alias("node"), F.col("node").alias("up")))
    smallest = both.groupBy("node").agg(F.min("up").alias("low"))
    larger = (
        both.join(smallest, "node").where(F.col("up") > F.col("node"))
        .select(F.col("up").alias("node"), F.least("node", "low").alias("up"))
        .distinct()
    )
    lowest = larger.groupBy("node").agg(F.min("up").alias("low"))
    smaller = (
        larger.join(lowest, "node").where(F.col("up") != F.col("low"))
        .select(F.col("up").alias("node"), F.col("low").alias("up"))
    )
    return smaller.unionByName(lowest.select("node", F.col("low").alias("up"))).distinct()


def _written(spark: SparkSession, links: DataFrame, path: str) -> tuple[DataFrame, tuple]:
    """The stored links with their number and a checksum of their contents."""
    links.write.parquet(path)
    stored = spark.read.schema(links.schema).parquet(path)
    row = stored.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "up"))).first()
    return stored, tuple(row)
