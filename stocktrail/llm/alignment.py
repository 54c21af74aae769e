"""How the tokens of two tokenizers line up, and how often each pair of them meets.

Every text is tokenized once by either side and its ids are stored. A first pass aligns them and
finds the distinct pairs of linked tokens with the number of documents of each task that hold them.
A minimal perfect hash gives every distinct pair a place of its own, so the counts of a task become
a dense vector, and vectors are summed in a tree. A second pass aligns the documents again and looks
the corpus-wide counts up. A pair's own key is stored at its place, which tells apart pairs that
were never counted.
"""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stocktrail.llm.bpe import byte_symbols
from stocktrail.llm.common import stored

# How the byte-level tokenizer splits a text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Packed ids aligned at once; a longer document is aligned alone.
BYTES_AT_ONCE = 400_000
# Distinct pairs that a task counts before it writes them out.
COUNTED = 1_000_000
# Pairs whose counts every task holds at once: 16 bytes each. More are looked up in several passes.
PAIRS_AT_ONCE = 2_000_000
# Places per stretch of a count vector.
STRETCH = 16_384

REPORT_FIELDS = """n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint,
    count_sum bigint, groups_sha256 string"""


class Tokenizers:
    """A byte-level BPE file and a SentencePiece model, with the length in bytes of every token."""

    def __init__(self, byte_path: str, piece_path: str):
        with open(byte_path, encoding="utf-8") as f:
            spec = json.load(f)
        special, symbols = {t["content"] for t in spec["added_tokens"]}, byte_symbols()
        ranks = {bytes(symbols[c] for c in token): i
                 for token, i in spec["model"]["vocab"].items() if token not in special}
        self.bytes = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        byte_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        byte_lengths[list(ranks.values())] = [len(token) for token in ranks]
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.piece_bytes = [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i)
                            else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        self.lengths = byte_lengths, np.array([len(piece) for piece in self.piece_bytes])

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of a text by both, after one blank; none if it is empty or the pieces do not spell it."""
        pieces = self.pieces.encode(text or "")
        spelled = b"".join(map(self.piece_bytes.__getitem__, pieces))
        if not text or spelled != b" " + text.encode():
            return [], []
        return self.bytes.encode_ordinary(" " + text), pieces


class Aligned:
    """Some documents aligned together, as arrays over all their tokens, links and groups.

    Both sides of a document cover the same bytes, so the documents can be laid end to end. A link
    lies between any two neighbouring token ends of either side, a group between two common ones.
    """

    def __init__(self, a: list[bytes], b: list[bytes], lengths: tuple[np.ndarray, np.ndarray]):
        """``a`` and ``b`` hold the packed ids of each document, ``lengths`` the bytes of every token."""
        (self.a, self.sizes_a), (self.b, self.sizes_b) = map(unpacked, (a, b), lengths)
        self.ends_a, self.ends_b = np.cumsum(lengths[0][self.a]), np.cumsum(lengths[1][self.b])
        ends = np.append(0, self.ends_a)[np.cumsum(self.sizes_a)]
        is_end = np.zeros((2, int(ends[-1]) + 1), bool)
        is_end[0, self.ends_a], is_end[1, self.ends_b] = True, True
        links, self.common = np.flatnonzero(is_end.any(0)), np.flatnonzero(is_end.all(0))
        self.links = (self.a[np.searchsorted(self.ends_a, links)] << 32
                      | self.b[np.searchsorted(self.ends_b, links)])
        self.link_ends = np.searchsorted(links, ends, "right")
        self.group_ends = np.searchsorted(self.common, ends, "right")

    def pair_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs and how many of the documents hold each."""
        owners = np.repeat(np.arange(len(self.link_ends)), np.diff(self.link_ends, prepend=0))
        order = np.argsort(self.links, kind="stable")
        links, owners = self.links[order], owners[order]
        first = np.append(True, (links[1:] != links[:-1]) | (owners[1:] != owners[:-1]))[: len(links)]
        return np.unique(links[first], return_counts=True)

    def group_texts(self) -> list[str]:
        """Per document its groups, ``a1,a2|b1;a3|b2``, with a ``;`` behind each."""
        group_a, group_b = np.searchsorted(self.common, self.ends_a), np.searchsorted(self.common, self.ends_b)
        ids, marks = np.empty((2, len(self.a) + len(self.b)), np.int64)
        for tokens, own, other, side, mark in ((self.a, group_a, group_b, "left", 1),
                                               (self.b, group_b, group_a, "right", 2)):
            at = np.arange(len(tokens)) + np.searchsorted(other, own, side)
            ids[at] = tokens
            marks[at] = np.where(np.append(own[1:] != own[:-1], True)[: len(own)], mark, 0)
        words = pc.binary_join_element_wise(pa.array(ids).cast(pa.string()),
                                            pa.array([",", "|", ";"]).take(pa.array(marks)), "")
        ends = np.append(0, np.cumsum(self.sizes_a + self.sizes_b)).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), words), "").to_pylist()


def packed(ids: list[int], lengths: np.ndarray) -> bytes:
    """Ids as numbers just wide enough for the vocabulary that ``lengths`` describes."""
    return np.array(ids, np.min_scalar_type(len(lengths))).tobytes()


def unpacked(rows: list[bytes], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all rows, one after the other, and how many each row has."""
    kind = np.min_scalar_type(len(lengths))
    return (np.frombuffer(b"".join(rows), kind).astype(np.int64),
            np.array([len(row) for row in rows], np.int64) // kind.itemsize)


def aligned_parts(batch: pa.RecordBatch, lengths: tuple[np.ndarray, np.ndarray]
                  ) -> Iterator[tuple[pa.RecordBatch, Aligned]]:
    """The rows of a batch with columns ``a`` and ``b``, some at a time, and their alignment."""
    ends = np.cumsum(pc.binary_length(batch.column("a")).to_numpy().astype(np.int64))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + BYTES_AT_ONCE, "right")))
        part = batch.slice(start, end - start)
        yield part, Aligned(part.column("a").to_pylist(), part.column("b").to_pylist(), lengths)
        start = end


class PairPlaces:
    """A minimal perfect hash: gives n distinct keys the places 0 to n - 1.

    Every level hashes the keys left over to slots. A key alone in its slot keeps it; the others go
    to the next level. The place is the number of taken slots before the key's own.
    """

    def __init__(self, keys: np.ndarray):
        keys = left = np.unique(np.asarray(keys, np.int64))
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        taken_before = 0
        while len(left):
            size = 2 * len(left)
            slots = self.slots(left, len(self.levels), size)
            alone = np.bincount(slots, minlength=size) == 1
            bits = np.packbits(alone)
            ends = taken_before + np.cumsum(np.bitwise_count(bits), dtype=np.int64)
            self.levels.append((size, bits, ends - np.bitwise_count(bits)))
            taken_before += int(alone.sum())
            left = left[~alone[slots]]
        self.keys = np.zeros(len(keys), np.int64)
        self.keys[self.places(keys)] = keys

    @staticmethod
    def slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        """The slot of each key on a level: its bits mixed by shifts and odd factors."""
        mixed = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
            mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
        return (mixed % np.uint64(size)).astype(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of every known key; any place, or -1, for another."""
        found, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (size, bits, before) in enumerate(self.levels):
            slots = self.slots(keys[left], level, size)
            byte, bit = bits[slots >> 3], slots & 7
            here = (byte & (0x80 >> bit)) > 0
            earlier = np.bitwise_count(byte & (0xFF00 >> bit & 0xFF))
            found[left[here]] = (before[slots >> 3] + earlier)[here]
            left = left[~here]
        return found

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of every key, or -1 if it was not given one."""
        if not len(self.keys):
            return np.full(len(keys), -1, np.int64)
        places = self.places(keys)
        return np.where(self.keys[places] == keys, places, -1)


class PairCounts:
    """The number of documents of every pair, and the highest of each first token."""

    def __init__(self, places: PairPlaces, counts: np.ndarray):
        self.places, self.counts = places, np.append(counts, 0)
        first = places.keys >> 32
        self.highest = np.zeros(int(first.max(initial=0)) + 1, np.int64)
        np.maximum.at(self.highest, first, counts)

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per pair its count (0 if it has none here) and whether no pair of its first token has more."""
        places = self.places.find(pairs)
        counts = self.counts[places]
        first = np.minimum(pairs >> 32, len(self.highest) - 1)
        return counts, (places >= 0) & (counts == self.highest[first])


def _map_batches(df: DataFrame, schema: T.StructType, start: Callable[[], Callable]) -> DataFrame:
    """``df`` through ``start()``, called once per task, which turns batches into lists of columns."""
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in start()(batches):
            arrays = [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, arrow)]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return df.mapInArrow(run, schema)


def both_tokens(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """``doc_id`` and the packed ids ``a`` and ``b`` that the two tokenizers give the whole text."""
    schema = T.StructType([docs.schema["doc_id"]] + T.StructType.fromDDL("a binary, b binary").fields)

    def start():
        tokenizers = Tokenizers(byte_path, piece_path)

        def work(batches):
            for batch in batches:
                both = [tuple(map(packed, tokenizers.encode(text.as_py()), tokenizers.lengths))
                        for text in batch.column(1)]
                yield batch.column(0), [a for a, _ in both], [b for _, b in both]
        return work

    return _map_batches(docs.select("doc_id", "text"), schema, start)


def found_pairs(tokens: DataFrame, lengths: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Distinct linked pairs of each task with the number of its documents that hold them."""
    def start():
        def work(batches):
            counts: Counter = Counter()
            for batch in batches:
                for _, aligned in aligned_parts(batch, lengths):
                    pairs, documents = aligned.pair_counts()
                    counts.update(dict(zip(pairs.tolist(), documents.tolist())))
                    if len(counts) >= COUNTED:
                        yield list(counts), list(counts.values())
                        counts.clear()
            yield list(counts), list(counts.values())
        return work

    return _map_batches(tokens.select("a", "b"), T.StructType.fromDDL("pair bigint, documents bigint"), start)


def summed_counts(found: DataFrame, places: PairPlaces) -> np.ndarray:
    """The counts of all tasks at their pairs' places.

    Each task makes one dense vector, dealt out in stretches. Vectors are added 256 at a time, then
    the sums of up to 256 such groups.
    """
    schema = T.StructType.fromDDL("branch int, stretch int, counts binary")
    arrow = to_arrow_schema(schema)

    def start():
        def work(batches):
            counts = np.zeros(len(places.keys), np.int64)
            for batch in batches:
                pairs, documents = (column.to_numpy() for column in batch.columns)
                np.add.at(counts, places.find(pairs), documents)
            branch = TaskContext.get().partitionId() // 256
            stretches = [counts[at: at + STRETCH] for at in range(0, len(counts), STRETCH)]
            full = [(branch, n, part.tobytes()) for n, part in enumerate(stretches) if part.any()]
            yield list(zip(*full)) or [[], [], []]
        return work

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part, np.int64) for part in table.column("counts").to_pylist())
        return pa.Table.from_arrays([pa.array([0], pa.int32()), table.column("stretch").slice(0, 1),
                                     pa.array([total.tobytes()], arrow.field("counts").type)], schema=arrow)

    vectors = _map_batches(found, schema, start)
    for _ in range(2):
        vectors = vectors.groupBy("branch", "stretch").applyInArrow(add, schema)
    whole = np.zeros(len(places.keys), np.int64)
    for row in vectors.collect():
        part = np.frombuffer(row["counts"], np.int64)
        whole[row["stretch"] * STRETCH:][: len(part)] = part
    return whole


def _look_up(tokens: DataFrame, lengths: tuple[np.ndarray, np.ndarray], counts: PairCounts,
             keep: list[str]) -> DataFrame:
    """Align every document again and add what its links have in ``counts`` to ``n_best`` and ``count_sum``.

    The columns ``keep`` pass through.
    """
    fields = [tokens.schema[c] for c in keep]
    schema = T.StructType(fields + T.StructType.fromDDL(REPORT_FIELDS).fields)

    def start():
        def per_document(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(values))[ends], prepend=0)

        def work(batches):
            for batch in batches:
                for part, aligned in aligned_parts(batch, lengths):
                    found, best = counts.look_up(aligned.links)
                    digests = [hashlib.sha256(text[:-1].encode()).hexdigest() if text else ""
                               for text in aligned.group_texts()]
                    yield [*[part.column(f.name) for f in fields], aligned.sizes_a, aligned.sizes_b,
                           np.diff(aligned.group_ends, prepend=0), np.diff(aligned.link_ends, prepend=0),
                           per_document(best, aligned.link_ends) + part.column("n_best").to_numpy(),
                           per_document(found, aligned.link_ends) + part.column("count_sum").to_numpy(), digests]
        return work

    return _map_batches(tokens, schema, start)


def alignment_report(docs: DataFrame, byte_path: str, piece_path: str,
                     at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """How the tokens of two tokenizers line up in every text.

    Per document: tokens of either side, groups between common token ends, links (pairs of tokens that
    share bytes), links whose pair is in as many documents as any of its first token, the sum of all
    links' document counts, and a digest of the groups. The files must be readable by every
    executor. Null and empty texts, and texts that a tokenizer does not spell byte by byte, have no
    tokens: zeros and an empty digest. Repeated rows count as documents of their own; other columns
    are ignored; an empty table gives no row.
    """
    tokens = stored(both_tokens(docs, byte_path, piece_path), "tokens")
    lengths = Tokenizers(byte_path, piece_path).lengths
    found = stored(found_pairs(tokens, lengths), "pairs")
    slices = 1 + found.select("pair").distinct().count() * 3 // 2 // at_once
    report = tokens.withColumns({c: F.lit(0).cast("bigint") for c in ("n_best", "count_sum")})
    for n in range(slices):
        # All pairs of one first token lie in one slice, which holds no more than a task can.
        part = found.where(F.pmod(F.xxhash64(F.shiftright("pair", 32)), F.lit(slices)) == n)
        places = PairPlaces(part.select("pair").distinct().toArrow().column(0).to_numpy())
        counts, last = PairCounts(places, summed_counts(part, places)), n == slices - 1
        report = _look_up(report, lengths, counts, ["doc_id"] if last else ["doc_id", "a", "b"])
        report = report if last else stored(report, "counted")
    return report
