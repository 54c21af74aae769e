"""Remove passages that an earlier document already holds, by suffix order.

A byte goes if it lies in a string of 50 bytes that also starts in a document with a smaller id.
Sorting all suffixes of a corpus would move every byte fifty times, so suffixes are first sifted:

1. Each 50-byte string is filed under the smallest of its 20-byte grams (by hash). Neighbouring
   strings mostly share it, so a document becomes a list of short stretches, each with one gram.
   Equal strings share their gram, so stretches whose gram no other document has are done.
2. The other stretches travel, with their text, to where their gram is gathered. There their
   suffixes are put in order, and the previous and the next suffix from a smaller document give the
   longest match with earlier text. Where it reaches 50 bytes, the suffix starts a copy.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktrail.llm.common import map_texts, stored

LENGTH = 50
GRAM = 20
WINDOW = LENGTH - GRAM + 1
# Where the last 8-byte word of a gram starts.
LAST = GRAM - 8
# Texts are worked on together up to this many bytes; the work takes some fifty times as much memory.
PIECE_BYTES = 1 << 19

# Odd multipliers for hashes of 8-byte words.
FACTORS = (0x9E3779B97F4A7C15 * np.arange(1, 15, 2, dtype=object) % (1 << 64)).astype(np.uint64) | np.uint64(1)
LOW = np.uint64(0xFFFFFFFF)


def words_in_place(data: bytes) -> np.ndarray:
    """A view of the 8-byte word that starts at every byte, big-endian, so that words sort like text."""
    return np.ndarray(max(0, len(data) - 7), ">u8", data, strides=(1,))


def word_at_each_byte(data: bytes) -> np.ndarray:
    return words_in_place(data).astype(np.uint64)


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * FACTORS[3]
    return hashes ^ (hashes >> np.uint64(29))


def gram_hashes(words: np.ndarray, at: np.ndarray | slice) -> np.ndarray:
    """Hashes of the 20-byte grams that start ``at`` these bytes."""
    if isinstance(at, slice):
        count = max(0, len(words) - LAST)
        return mixed(words[:count] * FACTORS[0] + words[8:8 + count] * FACTORS[1] + words[LAST:] * FACTORS[2])
    return mixed(words[at] * FACTORS[0] + words[at + 8] * FACTORS[1] + words[at + LAST] * FACTORS[2])


def stretches(data: bytes, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of string starts that share their smallest gram.

    ``ends`` are the ends of the texts in ``data``. Returns the text's number, the first start, the
    number of starts, how far behind the first start the gram lies, and the gram's hash.
    """
    count = len(data) - LENGTH + 1
    if count <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(4)) + (np.zeros(0, np.uint64),)
    hashes = gram_hashes(word_at_each_byte(data), slice(None))
    # The place breaks ties, to the left, and comes back with the minimum.
    least = (hashes & ~LOW) | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while size < WINDOW:
        step = min(size, WINDOW - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    gram = (least & LOW).astype(np.int64)
    inside = np.ones(count + 1, bool)
    for end in ends.tolist():
        inside[max(0, end - LENGTH + 1):end] = False
    inside[count:] = False
    change = np.concatenate([[True], gram[1:] != gram[:-1], [True]])
    first = np.flatnonzero(inside[:-1] & (change[:-1] | ~np.concatenate([[False], inside[:-2]])))
    last = np.flatnonzero(inside[:-1] & (change[1:] | ~inside[1:]))
    return (np.searchsorted(ends, first, "right"), first, last - first + 1, gram[first] - first,
            hashes[gram[first]])


def pack(start, tag, offset, run) -> np.ndarray:
    """One integer per stretch; ``tag`` tells apart texts that share an id.

    What stays the same within a text comes first, so that neighbouring rows compress well.
    """
    return (tag << 48) | (start << 10) | (offset << 5) | run


def unpack(spans: np.ndarray) -> tuple[np.ndarray, ...]:
    return spans >> 10 & (1 << 38) - 1, spans >> 48, spans >> 5 & 31, spans & 31


def all_starts(spans: np.ndarray) -> np.ndarray:
    """A bit for every start in each stretch."""
    return (np.int64(1) << unpack(spans)[3]) - 1


def tag_of(text: bytes) -> int:
    return zlib.crc32(text) & 0x3FFF


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, bytes, np.ndarray]]:
    """Rows (text first) of about half a megabyte of text, the joined text and the texts' ends."""
    rows, size = [], 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            row = ((row[0] or "").encode("utf-8", "replace"), *row[1:])
            rows.append(row)
            size += len(row[0])
            if size >= PIECE_BYTES:
                yield rows, b"".join(r[0] for r in rows), np.cumsum([len(r[0]) for r in rows])
                rows, size = [], 0
    if rows:
        yield rows, b"".join(r[0] for r in rows), np.cumsum([len(r[0]) for r in rows])


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of every run of equal keys in sorted arrays."""
    change = np.zeros(len(keys[0]) + 1, bool)
    change[[0, -1]] = True
    for key in keys:
        change[1:-1] |= key[1:] != key[:-1]
    edges = np.flatnonzero(change)
    return edges[:-1], edges[1:] - 1


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def content_hashes(words: np.ndarray, start: np.ndarray, run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first and the last 50 bytes of stretches, which together cover them."""
    parts = (0, 8, 16, 24, 32, 40, 42)
    return (mixed(sum(words[start + p] * f for p, f in zip(parts, FACTORS))),
            mixed(sum(words[start + run - 1 + p] * f for p, f in zip(parts, FACTORS[::-1]))))


# Stretches travel in lots: one lot per part of the range of gram hashes, out of so many stretches.
LOTS = 1 << 15
HELD = 1 << 18
# Bytes of each number of a stretch: the rest of its gram's hash, its content's hash, document and span.
WIDTHS = (3, 7, 8, 8)


def lot(numbers: np.ndarray) -> bytes:
    """Rows of bytes column by column: the same byte of all stretches lies together and takes little room."""
    return numbers.T.tobytes()


def unlot(lots: list[bytes]) -> list[np.ndarray]:
    """The numbers of all stretches in ``lots``, one array for each of ``WIDTHS``."""
    data = np.concatenate([np.frombuffer(b, np.uint8).reshape(sum(WIDTHS), -1) for b in lots], axis=1)
    columns = []
    for end, width in zip(np.cumsum(WIDTHS), WIDTHS):
        wide = np.zeros((data.shape[1], 8), np.uint8)
        wide[:, :width] = data[end - width:end].T
        columns.append(wide.view("<i8")[:, 0])
    return columns


def in_lots(key: np.ndarray, content: np.ndarray, doc: np.ndarray, span: np.ndarray) -> pa.RecordBatch:
    """Stretches by their gram; copies of a smaller document's stretch are known and only passed on.

    Those are spread, so a very common passage sends few stretches to one place.
    """
    order = np.argsort(content)
    a, b = runs(content[order])
    earliest = np.empty(len(doc), np.int64)
    earliest[order] = np.repeat(np.minimum.reduceat(doc[order], a), b - a + 1)
    numbers = (key >> np.uint64(25), content, doc, span)
    numbers = np.concatenate([n.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :w]
                              for n, w in zip(numbers, WIDTHS)], axis=1)
    part = (key >> np.uint64(49)).astype(np.uint16)
    speaking = np.flatnonzero(doc == earliest)
    speaking = speaking[np.argsort(part[speaking], kind="stable")]
    a, b = runs(part[speaking])
    lots = [lot(numbers[speaking[i:j + 1]]) for i, j in zip(a.tolist(), b.tolist())]
    copies = np.flatnonzero(doc != earliest)
    numbers[copies, :sum(WIDTHS[:2])] = 0
    passed = [lot(numbers[copies[i:i + 256]]) for i in range(0, len(copies), 256)]
    return _batch(part=np.concatenate([part[speaking[a]], part[copies[::256]]]).astype(np.int32),
                  copied=np.arange(len(lots) + len(passed)) >= len(lots),
                  stretches=pa.array(lots + passed, pa.binary()))


def list_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of every document, in lots by the hash of their gram."""
    held, size = [], 0
    for rows, data, ends in pieces(batches):
        text, first, run, offset, key = stretches(data, ends)
        if not len(key):
            continue
        head, tail = content_hashes(word_at_each_byte(data), first, run)
        content = mixed(head * FACTORS[1] + tail * FACTORS[2] + run.astype(np.uint64))
        starts = ends - np.array([len(r[0]) for r in rows])
        tag = np.array([tag_of(r[0]) for r in rows], np.int64)[text]
        doc = np.array([r[1] for r in rows], np.int64)[text]
        held.append((key, content, doc, pack(first - starts[text], tag, offset, run)))
        size += len(key)
        if size >= HELD:
            yield in_lots(*map(np.concatenate, zip(*held)))
            held, size = [], 0
    if held:
        yield in_lots(*map(np.concatenate, zip(*held)))


def repeated_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches that are copies as a whole, with all their bits, and those that need their text.

    The latter have no bit yet. They are the first of their kind and share their gram with a different
    stretch of another document.
    """
    lots = [row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))]
    found = []
    passed = [entries for _, copied, entries in lots if copied]
    if passed:
        _, _, doc, span = unlot(passed)
        found.append((doc, span, all_starts(span)))
    spoken = [(part, entries) for part, copied, entries in lots if not copied]
    del lots, passed
    if spoken:
        key, content, doc, span = unlot([entries for _, entries in spoken])
        sizes = [len(entries) // sum(WIDTHS) for _, entries in spoken]
        key |= np.repeat(np.array([part for part, _ in spoken], np.int64) << 24, sizes)
        order = np.lexsort((doc, content, key))
        key, content, doc, span = key[order], content[order], doc[order], span[order]
        a, b = runs(key, content)
        earliest = doc[a]
        group, last = runs(key[a])
        mixed_up = np.minimum.reduceat(earliest, group) != np.maximum.reduceat(earliest, group)
        unsettled = np.repeat(np.repeat(mixed_up, last - group + 1), b - a + 1)
        copied = doc != np.repeat(earliest, b - a + 1)
        keep = copied | unsettled
        found.append((doc[keep], span[keep], np.where(copied, all_starts(span), 0)[keep]))
    if found:
        doc, span, mask = map(np.concatenate, zip(*found))
        # In document order the rows take less room.
        order = np.lexsort((span, doc))
        yield _batch(doc_id=doc[order], span=span[order], mask=mask[order])


def cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of repeated stretches under the hash of their gram.

    Of equal stretches in one piece of text only that of the smallest document travels with its
    text; the others are known to be copies. Equality is that of two 64-bit hashes of 50 bytes each,
    which together cover a stretch.
    """
    for rows, data, ends in pieces(batches):
        sizes = [len(r[2]) for r in rows]
        span = np.concatenate([np.asarray(r[2], np.int64) for r in rows])
        text = np.repeat(np.arange(len(rows)), sizes)
        start, tag, offset, run = unpack(span)
        own = tag == np.array([tag_of(r[0]) for r in rows])[text]
        text, span, start, offset, run = text[own], span[own], start[own], offset[own], run[own]
        if not len(span):
            continue
        doc = np.array([r[1] for r in rows], np.int64)[text]
        start = start + (ends - np.array([len(r[0]) for r in rows]))[text]
        words = word_at_each_byte(data)
        key = gram_hashes(words, start + offset).view(np.int64)
        head, tail = content_hashes(words, start, run)
        order = np.lexsort((doc, run, tail, head))
        a, b = runs(head[order], tail[order], run[order])
        earliest = np.empty(len(order), np.int64)
        earliest[order] = np.repeat(doc[order][a], b - a + 1)
        speaks = np.zeros(len(order), bool)
        speaks[order[a]] = True
        sent = speaks | (doc == earliest)
        size = np.where(sent, run + LENGTH - 1, 0)
        offsets = np.concatenate([[0], np.cumsum(size)])
        flat = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)
        body = np.frombuffer(data, np.uint8)[flat]
        column = pa.Array.from_buffers(
            pa.binary(), len(size), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(body)])
        yield _batch(key=np.where(sent, key, span * 31 + doc), doc_id=doc, span=span, body=column)


def nearest_smaller(shared: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """What each suffix shares with the nearest suffix before it that is from a smaller document.

    ``shared`` holds what neighbours in suffix order share: element ``i`` is for ``i - 1`` and ``i``.
    All suffixes look back at once, and each goes on from where the one it looks at has got to.
    Matches under ``LENGTH`` are not followed to their end, since nothing depends on them.
    """
    found = shared.copy()
    found[:1] = 0
    at = np.arange(-1, len(doc) - 1)
    seeking = np.flatnonzero((found >= LENGTH) & (doc[at] >= doc))
    while len(seeking):
        via = at[seeking]
        found[seeking], at[seeking] = np.minimum(found[seeking], found[via]), at[via]
        seeking = seeking[(found[seeking] >= LENGTH) & (doc[at[seeking]] >= doc[seeking])]
    return found


def longest_previous_factors(data: bytes, starts: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For suffixes of ``data``, how many bytes each shares with one of a smaller document.

    Suffixes are put in order by their first 50 bytes. The longest earlier match of a suffix is then
    with the previous or the next one that is from a smaller document. Lengths stop at 50; where
    they are less, they are rounded down to a multiple of eight and may be short.
    """
    # Only the words at the suffixes are copied; the text itself may be much longer.
    words = words_in_place(data)
    keys = [words[starts + p].astype(np.uint64) for p in (42, 40, 32, 24, 16, 8, 0)]
    order = np.lexsort((doc, *keys))
    shared = np.zeros(len(order), np.int8)
    equal = np.ones(max(0, len(order) - 1), bool)
    # One key at a time is put in order and let go.
    for length in (8, 16, 24, 32, 40, 48, LENGTH):
        key = keys.pop()[order]
        equal &= key[1:] == key[:-1]
        shared[1:][equal] = length
    doc = doc[order]
    before = nearest_smaller(shared, doc)
    after = nearest_smaller(np.roll(shared, -1)[::-1], doc[::-1])[::-1]
    factors = np.empty(len(order), np.int8)
    factors[order] = np.maximum(before, after)
    return factors


def copied_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per stretch, a bit for each start whose 50 bytes an earlier document holds."""
    filled = [b for b in batches if b.num_rows]
    if not filled:
        return
    table = pa.Table.from_batches(filled)
    doc, span = table.column("doc_id").to_numpy(), table.column("span").to_numpy()
    body = table.column("body").combine_chunks().dictionary_encode()
    body = body.combine_chunks() if isinstance(body, pa.ChunkedArray) else body
    which = body.indices.to_numpy()
    size = np.diff(np.frombuffer(body.dictionary.buffers()[1], np.int32)[:len(body.dictionary) + 1])
    offsets = np.concatenate([[0], np.cumsum(size)])[:-1]
    counts = np.maximum(size - LENGTH + 1, 0)

    order = np.lexsort((doc, which))
    a, _ = runs(which[order])
    earliest = np.zeros(len(size), np.int64)
    earliest[which[order][a]] = doc[order][a]

    segment = np.repeat(np.arange(len(size)), counts)
    inner = np.arange(len(segment)) - np.repeat(np.cumsum(counts) - counts, counts)
    data = body.dictionary.buffers()[2].to_pybytes() if len(segment) else b""
    copied = longest_previous_factors(data, offsets[segment] + inner, earliest[segment]) >= LENGTH if len(segment) else []
    own = np.zeros(len(size), np.int64)
    np.bitwise_or.at(own, segment[copied], np.int64(1) << inner[copied])
    mask = np.where((size[which] == 0) | (doc != earliest[which]), all_starts(span), own[which])
    # In document order the rows take less room.
    found = np.flatnonzero(mask)
    found = found[np.lexsort((span[found], doc[found]))]
    yield _batch(doc_id=doc[found], span=span[found], mask=mask[found])


def _remove():
    def work(values):
        for value in values:
            text = (value["text"] or "").encode("utf-8", "replace")
            if not value["spans"]:
                yield len(text), 0, 0, hashlib.sha256(text).hexdigest()
                continue
            start, tag, _, _ = unpack(np.array(value["spans"], np.int64))
            mask = np.array(value["masks"], np.int64)
            own = tag == tag_of(text)
            bits = mask[own][:, None] >> np.arange(WINDOW) & 1
            at = (start[own][:, None] + np.arange(WINDOW))[bits == 1]
            edge = np.bincount(at, minlength=len(text) + 1) - np.bincount(at + LENGTH, minlength=len(text) + 1)
            gone = np.cumsum(edge)[:-1] > 0
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            begins = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            yield len(text), int(gone.sum()), begins, hashlib.sha256(kept).hexdigest()
    return work


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for every row of ``docs``.

    Strings are judged on the texts as they came in, in UTF-8 (null: empty), and never cross
    documents. The first document with a passage keeps it; texts under 50 bytes lose nothing. Rows
    with the same id do not clear each other, and rows without an id neither lose nor cause anything.
    """
    known = docs.select("text", "doc_id").where("doc_id is not null and length(text) > 0")
    listed = known.mapInArrow(list_stretches, "part int, copied boolean, stretches binary")
    repeated = stored(
        listed.repartition("part").mapInArrow(repeated_stretches, "doc_id bigint, span bigint, mask bigint"),
        "passages-repeated")
    spans = repeated.where("mask = 0").groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    texts = known.join(spans, "doc_id").select("text", "doc_id", "spans")
    cut = texts.mapInArrow(cut_stretches, "key bigint, doc_id bigint, span bigint, body binary")
    settled = stored(
        cut.repartition("key").mapInArrow(copied_starts, "doc_id bigint, span bigint, mask bigint"),
        "passages-copied")
    copied = repeated.where("mask <> 0").unionByName(settled)
    marks = copied.groupBy("doc_id").agg(F.collect_list("span").alias("spans"), F.collect_list("mask").alias("masks"))
    marked = docs.select("doc_id", "text").join(marks, "doc_id", "left").select(
        "doc_id", F.struct("text", "spans", "masks").alias("value"))
    return map_texts(marked, "value", ["doc_id"],
                     "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string", _remove)
