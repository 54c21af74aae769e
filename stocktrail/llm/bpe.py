"""BPE encoding as a streaming transducer with bounded lookahead, and decoding as a state machine.

A merge that depends on later input can only change tokens within a fixed distance of it. That
distance follows from the merge list, so tokens further back are final and can be emitted while
the input still runs. Text is normalised and split by the tokenizer file's own rules.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from itertools import repeat

from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from stocktrail.llm.common import map_texts

# Pieces between white space repeat; this many are remembered per task.
REMEMBERED = 400_000
# Pieces whose ids and names are put together before they go into the digests.
AT_ONCE = 4096
# Punctuation behind a letter is always a word of its own.
MARKS = ".,;:!?"
# Letters up to U+00FF: ASCII, then the accented ones.
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


def between_spaces(text: str | None) -> list[str]:
    """The pieces of a text (null: none) between white space, some of them empty."""
    return (text or "").replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")


def sufficient_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """How many symbols behind the end of the input a later symbol can still change a token.

    With and without the later input the token borders agree up to some place. A merge ``(u, v)``
    moves that place to the left by ``len(u)`` only if ``v`` begins there, and what begins there
    since an earlier move starts with that move's ``u``. So the longest chain of merges, in order,
    in which each right part starts with the previous left part, bounds the distance.
    """
    reach: dict[str, int] = {}
    longest = 0
    for left, right in merges:
        before = max((reach.get(right[:n], 0) for n in range(1, len(right) + 1)), default=0)
        reach[left] = max(reach.get(left, 0), before + len(left))
        longest = max(longest, reach[left])
    return longest


class Encoder:
    """Encodes symbols of one word at a time; holds the merge list and its lookahead."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.end = model.get("end_of_word_suffix") or ""
        self.vocab: dict[str, int] = model["vocab"]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.lookahead = sufficient_lookahead(
            (a, b.removesuffix(self.end) if self.end else b) for a, b in merges) + 1
        tokenizer = Tokenizer.from_file(path)
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in self.vocab.items()} | {i: t for t, i in self.special.items()}
        self.special_pattern = re.compile(
            "(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")"
        ) if self.special else None
        self.letters = self.letter_symbols()

    def letter_symbols(self) -> dict[int, str]:
        """The symbols of each letter, or nothing if the file's rules do not keep a row of letters whole."""
        every = "".join(filter(LETTERS.match, map(chr, range(256))))
        alone = {ord(c): "".join(self.words(c)) for c in every}
        return alone if self.words(every) == [every.translate(alone)] else {}

    def words(self, text: str) -> list[str]:
        """The words, as symbols, that the file's rules make of a text."""
        return [word for word, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))]

    def merge(self, parts: list[str]) -> list[str]:
        """Apply the merges to ``parts``, lowest rank first, from left to right."""
        rank_of, none = self.ranks.get, len(self.ranks)
        ranks = list(map(rank_of, zip(parts, parts[1:]), repeat(none)))
        while ranks:
            best = min(ranks)
            if best == none:
                break
            at = ranks.index(best)
            parts[at] += parts.pop(at + 1)
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((parts[at - 1], parts[at]), none)
            if at < len(ranks):
                ranks[at] = rank_of((parts[at], parts[at + 1]), none)
        return parts

    def tokens(self, symbols: Iterable[str]) -> Iterator[str]:
        """The tokens of one word, each emitted as soon as no later symbol can change it.

        Holds at most three lookaheads of symbols, however long the word.
        """
        room, held = 3 * self.lookahead, []
        if isinstance(symbols, str) and len(symbols) <= room:
            held, symbols = list(symbols), ""
        for symbol in symbols:
            if len(held) >= room:
                parts, size = self.merge(held[:]), 0
                for n, part in enumerate(parts):
                    size += len(part)
                    if size > len(held) - self.lookahead:
                        held = held[size - len(part):]
                        break
                    yield part
            held.append(symbol)
        if held:
            yield from self.merge(held[:-1] + [held[-1] + self.end])

    def piece(self, text: str) -> list[int]:
        """Ids of a piece of text that begins and ends at white space.

        A short row of letters is one word whose symbols are known, which spares it the general rules.
        """
        if self.letters and len(text) <= self.lookahead and LETTERS.fullmatch(text):
            symbols = list(text.translate(self.letters))
            symbols[-1] += self.end
            return [self.vocab[t] for t in self.merge(symbols)]
        parts = self.special_pattern.split(text) if self.special_pattern else [text]
        ids = []
        for n, part in enumerate(parts):
            if n % 2:
                ids.append(self.special[part])
            elif part:
                for word in self.words(part):
                    ids += [self.vocab[t] for t in self.tokens(word)]
        return ids

    def encode(self, text: str | None) -> Iterator[int]:
        """Ids of a whole text (null: none), piece by piece."""
        for piece in between_spaces(text):
            if piece:
                yield from self.piece(piece)


class TokenText:
    """Decodes ids one by one; keeps only the separator still owed between two tokens.

    This is the text of a tokenizer file without a decoder: token names, one space between.
    """

    def __init__(self, names: dict[int, str]):
        self.names, self.gap = names, ""

    def feed(self, token: int) -> str:
        return self.feed_all((token,))

    def feed_all(self, tokens: Sequence[int]) -> str:
        """The text of several ids at once."""
        if not tokens:
            return ""
        text, self.gap = self.gap + " ".join([self.names[t] for t in tokens]), " "
        return text


def byte_symbols() -> dict[str, int]:
    """Byte-level symbols: printable Latin-1 stands for itself, other bytes for code points from 256."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class ByteText:
    """Decodes ids one by one into readable text; holds the bytes of an unfinished character."""

    def __init__(self, names: dict[int, str], end: str):
        self.names, self.end, self.symbols = names, end, byte_symbols()
        self.state = codecs.getincrementaldecoder("utf-8")("replace")
        self.gap = b""

    def feed(self, token: int) -> str:
        name = self.names[token]
        whole = bool(self.end) and name.endswith(self.end)
        data = self.gap + bytes(self.symbols[c] for c in (name.removesuffix(self.end) if whole else name))
        self.gap = b" " if whole else b""
        return self.state.decode(data)


def split_marks(piece: str) -> list[str]:
    """A piece cut into parts that can be encoded alone and recur more often than it does.

    A mark is a word of its own only behind a letter, and some letters end in an accent once they are
    in lower case and composed.
    """
    word = piece.rstrip(MARKS)
    if not word or not unicodedata.normalize("NFC", word[-1]).lower()[-1].isalpha():
        return [piece]
    parts = [word.lower() if word.isascii() and word.isalpha() else word, piece[len(word):]]
    return parts if parts[1] else parts[:1]


def remembering(encode):
    """``encode`` for the pieces of a text, which remembers what recurs and adds up parts."""
    seen: dict = {}

    def find(piece: str):
        parts = split_marks(piece)
        if parts == [piece]:
            found = encode(piece)
        elif len(parts) == 1:
            found = seen.get(parts[0]) or find(parts[0])
        else:
            found = encode.add([seen.get(p) or find(p) for p in parts])
        if len(seen) >= REMEMBERED:
            seen.clear()
        if len(piece) <= 64:
            seen[piece] = found
        return found

    return lambda text: [seen.get(p) or find(p) for p in between_spaces(text) if p]


class PieceIds:
    """Ids of a piece as a list."""

    def __init__(self, encoder: Encoder):
        self.encoder = encoder

    def __call__(self, piece: str) -> list[int]:
        return self.encoder.piece(piece)

    def add(self, parts: list[list[int]]) -> list[int]:
        return [i for part in parts for i in part]


class PieceTexts(PieceIds):
    """Ids of a piece as text, and the text they decode to, each with their number."""

    def __call__(self, piece: str) -> tuple[int, str, str]:
        ids = self.encoder.piece(piece)
        return len(ids), " ".join(map(str, ids)), TokenText(self.encoder.names).feed_all(ids)

    def add(self, parts: list[tuple[int, str, str]]) -> tuple[int, str, str]:
        full = [p for p in parts if p[0]]
        return sum([p[0] for p in full]), " ".join([p[1] for p in full]), " ".join([p[2] for p in full])


def _start_digest(path: str):
    def start():
        encode = PieceTexts(Encoder(path))
        pieces = remembering(encode)

        def work(texts):
            for text in texts:
                total, gap, ids, names = 0, "", hashlib.sha256(), hashlib.sha256()
                found = pieces(text)
                for at in range(0, len(found), AT_ONCE):
                    count, some_ids, some_names = encode.add(found[at: at + AT_ONCE])
                    if count:
                        ids.update((gap + some_ids).encode())
                        names.update((gap + some_names).encode())
                        total, gap = total + count, " "
                yield total, ids.hexdigest(), names.hexdigest()
        return work
    return start


def token_report(docs: DataFrame, path: str) -> DataFrame:
    """Per document the number of tokens and digests of the ids and of the decoded text.

    ``path`` is a tokenizer file that every executor can open. A null or empty text has no
    tokens. Rows are encoded one by one, so repeated rows agree.
    """
    return map_texts(docs, "text", ["doc_id"],
                     "n_tokens bigint, ids_sha256 string, decoded_sha256 string", _start_digest(path))


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of the whole ``text``; a column of that name is replaced."""
    def start():
        encode = PieceIds(Encoder(path))
        pieces = remembering(encode)
        return lambda texts: ((encode.add(pieces(text)),) for text in texts)

    keep = [c for c in docs.columns if c != "token_ids"]
    return map_texts(docs, "text", keep, "token_ids array<int>", start)
