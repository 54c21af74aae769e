"""Packing token sequences into training windows by the sum-of-squares rule.

Documents come one by one, and each goes to the fill level that keeps the sum of squares of the
numbers of partly filled windows per level smallest. No level then piles up, so later documents
find a window that they fill exactly. Every task packs the documents that it reads, so nothing is
shuffled and no task sees more than its share.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from stocktrail.llm.bpe import MARKS, between_spaces, byte_symbols

WINDOW = 2048
# Closes every document.
END_ID = 1
# Beyond this many partly filled windows (8 KB each) a task closes them all and starts anew.
MOST_OPEN = 4096
# Pieces of text whose ids are remembered per task.
REMEMBERED = 800_000
# Latin letters: every one is a letter for the tokenizer too.
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ɏ]+")

PIECE_FIELDS = """start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint,
    sequence_id bigint, offset bigint"""


class TokenBytes(dict):
    """The ids of pieces of text between blanks, as little-endian 32-bit numbers.

    Each distinct piece is encoded once. Words of Latin letters go straight to the merge model,
    which spares them the tokenizer's general rules; the result is the same.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.normal = self.tokenizer.normalizer.normalize_str
        self.merge = self.tokenizer.model.tokenize
        self.symbols = {byte: symbol for symbol, byte in byte_symbols().items()}
        self[""] = b""

    def __missing__(self, piece: str) -> bytes:
        word = piece.rstrip(MARKS)
        plain = word.isascii() and word.isalpha()
        letters = word.lower() if plain else self.normal(word)
        if not plain and not LETTERS.fullmatch(letters):
            found = self.packed(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        elif letters != piece:
            found = self[letters] + (self[piece[len(word):]] if word != piece else b"")
        else:
            symbols = word if plain else "".join(map(self.symbols.get, word.encode()))
            found = self.packed([t.id for t in self.merge(symbols)])
        if len(self) >= REMEMBERED:
            self.clear()
            self[""] = b""
        if len(piece) <= 64:
            self[piece] = found
        return found

    @staticmethod
    def packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def text(self, text: str | None) -> bytes:
        """The ids of a whole text; a null text has none."""
        return b"".join(map(self.__getitem__, between_spaces(text)))


class Packer:
    """Places documents one by one and hands out windows as they fill up.

    ``levels[n]`` is the number of open windows that hold ``n`` ids. A window is a list of pieces
    ``(doc_id, start, ids, doc_tokens)``.
    """

    def __init__(self, first_id: int = 0, size: int = WINDOW, most_open: int = MOST_OPEN):
        self.size, self.most_open, self.next_id = size, most_open, first_id
        self.levels = np.zeros(size + 1, np.int64)
        self.open: list[list] = [[] for _ in range(size + 1)]

    def level_for(self, length: int) -> int:
        """The fill level at which ``length`` more ids add least to the sum of squares.

        Moving a window from level a to level b changes the sum by 2 (n[b] - n[a] + 1); a new
        window and a window that becomes full count at one of the two levels only. Of equal
        choices the fullest window is taken.
        """
        here, there = self.levels[: self.size - length + 1], self.levels[length:]
        change = 2 * (there - here) + 2
        change[0] -= 1
        change[-1] -= 1
        change[1:][here[1:] == 0] = np.iinfo(np.int64).max
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def add(self, doc_id, ids: bytes) -> Iterator[tuple]:
        """Pack one document, cut only where it is longer than a window."""
        total, start = len(ids) // 4, 0
        while total - start >= self.size:
            yield from self.close([(doc_id, start, ids[4 * start: 4 * (start + self.size)], total)])
            start += self.size
        length = total - start
        if not length:
            return
        level = self.level_for(length)
        window = self.open[level].pop() if level else []
        self.levels[level] -= bool(level)
        window.append((doc_id, start, ids[4 * start:], total))
        if level + length == self.size:
            yield from self.close(window)
            return
        self.levels[level + length] += 1
        self.open[level + length].append(window)
        if self.levels.sum() > self.most_open:
            yield from self.finish()

    def close(self, window: list) -> Iterator[tuple]:
        """The rows of a finished window."""
        offset = 0
        for doc_id, start, ids, total in window:
            length = len(ids) // 4
            yield doc_id, start, length, zlib.crc32(ids), total, self.next_id, offset
            offset += length
        self.next_id += 1

    def finish(self) -> Iterator[tuple]:
        """Close all open windows: the emptiest are cut up to fill the fullest.

        What is left in the end becomes sequences whose lengths are powers of two, which need no
        padding.
        """
        left = [window for level in self.open for window in level]
        self.levels[:] = 0
        self.open = [[] for _ in range(self.size + 1)]
        while left:
            window = left.pop()
            room = self.size - sum(len(p[2]) // 4 for p in window)
            while room and left:
                room -= self.move(left[0], window, room)
                if not left[0]:
                    left.pop(0)
            rest = self.size - room
            while rest:
                part: list = []
                want = 1 << (rest.bit_length() - 1)
                rest -= want
                while want:
                    want -= self.move(window, part, want, first=True)
                yield from self.close(part)

    @staticmethod
    def move(source: list, target: list, most: int, first: bool = False) -> int:
        """Move up to ``most`` ids of one piece of ``source`` to ``target``; return their number."""
        doc_id, start, ids, total = source.pop(0 if first else -1)
        taken = ids[: 4 * most]
        target.append((doc_id, start, taken, total))
        if len(taken) < len(ids):
            source.insert(0 if first else len(source), (doc_id, start + most, ids[4 * most:], total))
        return len(taken) // 4


def pack_documents(docs: DataFrame, path: str, size: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Where the ids of every document lie in sequences of at most ``size`` ids.

    One row per piece: ``doc_id``, its ``start`` in the document, ``length``, a checksum of its ids,
    the document's number of ids, and the sequence with the ``offset`` in it. ``path`` is a tokenizer
    file that every executor can open; ``end_id`` ends each document, so a null or empty text has one
    id. Repeated rows are separate documents; other columns are ignored; an empty table gives no
    row. Ids of sequences differ between tasks and depend on how the table is split.
    """
    schema = T.StructType([docs.schema["doc_id"]] + T.StructType.fromDDL(PIECE_FIELDS).fields)
    arrow = to_arrow_schema(schema)
    end = TokenBytes.packed([end_id])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(rows) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[]] * len(arrow)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

        tokens, packer = TokenBytes(path), Packer(TaskContext.get().partitionId() << 36, size)
        for batch in batches:
            ids, texts = (column.to_pylist() for column in batch.columns)
            yield table([row for doc_id, text in zip(ids, texts)
                         for row in packer.add(doc_id, tokens.text(text) + end)])
        yield table(packer.finish())

    return docs.select("doc_id", "text").mapInArrow(run, schema)
