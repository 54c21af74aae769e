"""SimHash near-duplicates: fingerprints of word shingles, compared bit-sliced.

Fingerprints within a few bits of each other agree on some whole blocks of bits, which serve as
join keys. Rows that share a key are compared in vertical layout: plane ``k`` is one integer that
holds bit ``k`` of every fingerprint, so one integer operation works on thousands of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktrail.llm.common import map_texts, stored
from stocktrail.operators.components import connected_components
from stocktrail.session import fresh_dir

SHINGLE_WORDS = 3
RADIUS = 3
BITS = 64
# Members of one key that are compared in one piece; larger keys are split into pairs of slots.
SLOT_ROWS = 2048


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased (A-Z) word shingles; 0 for a text without words."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    if len(found) < words:
        shingles = [b" ".join(found)]
    else:
        shingles = map(b" ".join, zip(*(found[i:] for i in range(words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, 42) for s in shingles], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, keep: list[str], words: int = SHINGLE_WORDS) -> DataFrame:
    """``keep`` columns and ``bits``, the fingerprint of ``text`` as a signed 64-bit integer."""
    def start():
        def work(texts):
            for text in texts:
                value = fingerprint(text, words)
                yield (value - (1 << BITS) if value >> (BITS - 1) else value,)
        return work
    return map_texts(docs, "text", keep, "bits bigint", start)


def close_pairs(same: list[int], planes: list[int], lanes: int, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each offset, the lanes whose fingerprint is within ``radius`` bits of the one that far on.

    ``same[i]`` is the number of the key of lane ``i`` (equal keys are neighbours), ``planes`` the
    bit planes. Distances are counted by carry-save adders that start at such a value that they
    overflow beyond the radius; an offset is abandoned once every pair has overflowed.
    """
    width = max(1, radius.bit_length())
    bias = (1 << width) - 1 - radius
    keys = np.asarray(same)
    offset, full = 0, (1 << lanes) - 1
    while True:
        offset += 1
        pairs = keys[:-offset] == keys[offset:]
        if not pairs.any():
            return
        live = int.from_bytes(np.packbits(pairs, bitorder="little").tobytes(), "little")
        count = [full if bias >> b & 1 else 0 for b in range(width)]
        for k in range(0, len(planes), 2):
            a = planes[k] ^ (planes[k] >> offset)
            b = planes[k + 1] ^ (planes[k + 1] >> offset)
            half = count[0] ^ a
            carry = (count[0] & a) | (half & b)
            count[0] = half ^ b
            for level in range(1, width):
                count[level], carry = count[level] ^ carry, count[level] & carry
            live &= ~carry
            if not live:
                break
        if live:
            packed = np.frombuffer(live.to_bytes((lanes + 7) // 8, "little"), np.uint8)
            yield offset, np.flatnonzero(np.unpackbits(packed, bitorder="little"))


def spanning_links(keys: np.ndarray, values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect what close pairs connect, at most one fewer than there are rows."""
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = [int.from_bytes(np.packbits(bits[:, k], bitorder="little").tobytes(), "little")
              for k in range(BITS)]
    root = list(range(len(values)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    for offset, lanes in close_pairs(keys, planes, len(values), radius):
        for i in lanes.tolist():
            a, b = top(i), top(i + offset)
            if a != b:
                root[b] = a
                links.append((i, i + offset))
    return links


def shared_blocks(bits: Column, radius: int) -> Column:
    """Keys of which two fingerprints within ``radius`` bits share at least one.

    Of ``radius + 2`` blocks of bits at least two are equal, so every pair of blocks makes a key.
    """
    edges = np.linspace(0, BITS, radius + 3).round().astype(int).tolist()
    blocks = [F.shiftrightunsigned(bits, lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1))
              for lo, hi in zip(edges, edges[1:])]
    return F.array(*(F.xxhash64(F.lit(n), blocks[i], blocks[j])
                     for n, (i, j) in enumerate(combinations(range(radius + 2), 2))))


def fingerprint_links(distinct: DataFrame, radius: int = RADIUS, slot_rows: int = SLOT_ROWS) -> DataFrame:
    """Links ``src, dst`` between distinct fingerprints ``bits`` that join all close ones.

    A key with many fingerprints is dealt into slots, and each pair of slots is compared in a
    task of its own, so no task holds a whole hot key and no pair is lost.
    """
    keyed = distinct.select("bits", F.explode(shared_blocks(F.col("bits"), radius)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "key", F.ceil(F.col("n") / slot_rows).alias("slots"))
    own = F.pmod(F.xxhash64("bits"), F.col("slots"))
    cells = keyed.join(sizes, "key").select("bits", "key", F.explode(F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("slots") - 1),
        lambda other: F.least(own, other) * F.col("slots") + F.greatest(own, other))).alias("cell"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
        if not rows:
            return
        group, values = map(np.concatenate, zip(*rows))
        order = np.argsort(group, kind="stable")
        group, values = group[order], values[order]
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        begin = 0
        for end in [*starts[1:].tolist(), len(group)]:
            if end - begin >= slot_rows or end == len(group):
                links = spanning_links(group[begin:end], values[begin:end], radius)
                if links:
                    part = values[begin:end]
                    i, j = np.array(links).T
                    yield pa.RecordBatch.from_arrays([pa.array(part[i]), pa.array(part[j])], ["src", "dst"])
                begin = end

    grouped = cells.select(F.xxhash64("key", "cell").alias("group"), "bits").repartition("group")
    return grouped.mapInArrow(compare, "src bigint, dst bigint")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most ``radius`` bits.
    Texts without words (null, empty, blank) share fingerprint zero, which links like any other.
    Equal texts fold into one fingerprint before anything is compared. Repeated rows stay.
    """
    spark = docs.sparkSession
    prints = stored(fingerprints(docs, ["doc_id"], words), "simhash-fingerprints")
    first = prints.groupBy("bits").agg(F.min("doc_id").alias("first"))
    labels = connected_components(spark, fingerprint_links(first.select("bits"), radius),
                                  fresh_dir(spark, "simhash-components"))
    classes = first.join(labels.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "label", F.coalesce("label", "bits"))
    lowest = classes.groupBy("label").agg(F.min("first").alias("component_id"))
    named = classes.join(lowest, "label").select("bits", "component_id")
    return prints.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
