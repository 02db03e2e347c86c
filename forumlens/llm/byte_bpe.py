"""Byte-level BPE: texts to token ids and back.

A text is split into pieces by ``SPLIT``, and each piece is encoded on its own.
Encodings form a monoid: a long piece is encoded in halves, recursively, and two
neighbours are joined by encoding anew a window of bytes around their border.  The
window grows until the tokens outside it cannot change.  That is certain once its
outermost tokens are stable next to their neighbours: a sequence of tokens is the
encoding of its bytes exactly if every two neighbours are the encoding of theirs, as
the first merge across a border would also take place with these two alone.  Decoding
concatenates the tokens' bytes up the same kind of tree.

Ids are packed as little-endian unsigned 32-bit integers, the usual form of files to
train from.  A null text is encoded like an empty one, to no bytes; null ids stay null.
There are no special tokens: their names are ordinary text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable
from functools import cache, cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The split pattern that the vocabularies' publishers state.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LEAF_BYTES = 4
PLAIN_BYTES = 128  # longer stretches are merged with a heap
DECODED_TOKENS = 4096
REMEMBERED = 200_000
_NO_RANK = 1 << 62


@cache
def _quick_split() -> re.Pattern:
    """``SPLIT`` for texts without characters above U+FFFF, with its classes written out.

    Python's own module splits such texts in half the time, but knows no letter or number classes.
    """
    characters = "".join(chr(c) for c in range(0x10000) if not 0xD800 <= c < 0xE000)

    def members(named: str) -> str:
        return "".join(f"\\u{ord(run[0]):04x}-\\u{ord(run[-1]):04x}" for run in regex.findall(f"{named}+", characters))

    letters, numbers, blanks = members(r"\p{L}"), members(r"\p{N}"), members(r"\s")
    split = SPLIT.replace(r"[^\s\p{L}\p{N}]", f"[^{blanks}{letters}{numbers}]")
    for named, listed in ((r"\p{L}", letters), (r"\p{N}", numbers), (r"\s", blanks)):
        split = split.replace(named, f"[{listed}]")
    return re.compile(split.replace(r"\S", f"[^{blanks}]"))


def pieces(text: str) -> list[str]:
    """The pieces of a text that are encoded on their own."""
    low = len(text.encode("utf-16-le")) == 2 * len(text)
    return _quick_split().findall(text) if low else regex.findall(SPLIT, text)


class _Memory(dict):
    """Results of ``work`` by its argument.  When full, those that were not asked for lately are forgotten."""

    def __init__(self, work: Callable) -> None:
        super().__init__()
        self.work, self.older = work, {}

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.older = self.copy()
            self.clear()
        found = self.older.get(key)
        self[key] = found = self.work(key) if found is None else found
        return found


class ByteBpe:
    """A vocabulary: the tokens' bytes and their ranks, which are their ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.packed = _Memory(self._packed)
        self.short = _Memory(self._merged_plainly)

    def __reduce__(self):
        return ByteBpe, (self.ranks,)

    @cached_property
    def _by_rank(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All tokens' bytes in one row, and by rank where a token starts and how long it is (-1: no such rank)."""
        tokens = sorted((rank, token) for token, rank in self.ranks.items())
        lengths = np.full(max(self.ranks.values(), default=-1) + 1, -1)
        lengths[[rank for rank, _ in tokens]] = [len(token) for _, token in tokens]
        ends = np.cumsum(np.maximum(lengths, 0))
        return np.frombuffer(b"".join([token for _, token in tokens]), np.uint8), ends - lengths, lengths

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.packed.__getitem__, pieces(text)))

    def _packed(self, piece: str) -> bytes:
        raw = piece.encode()
        tokens = [raw] if raw in self.ranks else self.tokens(raw)
        return b"".join([self.ranks[t].to_bytes(4, "little") for t in tokens])

    def tokens(self, raw: bytes) -> list[bytes]:
        """The encoding of one piece, as the bytes of its tokens."""
        if len(raw) <= LEAF_BYTES:
            return self.short[raw]
        # Halves of 2^n bytes keep long runs of one character in step, and short ones recur.
        middle = 1 << (len(raw) - 1).bit_length() - 1
        return self.joined(self.tokens(raw[:middle]), self.tokens(raw[middle:]))

    def joined(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The encoding of two encoded neighbours' bytes."""
        if self._stable(left[-1], right[0]):
            return left + right
        width = 1
        while True:
            low, high = max(0, len(left) - width), min(len(right), width)
            window = self.merged(b"".join(left[low:] + right[:high]))
            if (low == 0 or self._stable(left[low - 1], window[0])) and (
                high == len(right) or self._stable(window[-1], right[high])
            ):
                return left[:low] + window + right[high:]
            width *= 2

    def _stable(self, left: bytes, right: bytes) -> bool:
        return self.merged(left + right) == [left, right]

    def merged(self, raw: bytes) -> list[bytes]:
        """Bytes merged pair by pair: always the pair of least rank, of equal ones the first."""
        return self.short[raw] if len(raw) <= PLAIN_BYTES else self._merged_by_heap(raw)

    def _merged_plainly(self, raw: bytes) -> list[bytes]:
        rank = self.ranks.get
        parts = [raw[i : i + 1] for i in range(len(raw))]
        ranks = [rank(raw[i : i + 2], _NO_RANK) for i in range(len(raw) - 1)]
        while ranks and (least := min(ranks)) != _NO_RANK:
            at = ranks.index(least)
            parts[at] += parts.pop(at + 1)
            del ranks[at]
            if at:
                ranks[at - 1] = rank(parts[at - 1] + parts[at], _NO_RANK)
            if at < len(ranks):
                ranks[at] = rank(parts[at] + parts[at + 1], _NO_RANK)
        return parts

    def _merged_by_heap(self, raw: bytes) -> list[bytes]:
        """The same, in time that hardly grows faster than the length."""
        end = list(range(1, len(raw) + 1))  # end of the part that starts here; 0 once it is merged away
        before = list(range(-1, len(raw)))
        rank = self.ranks.get
        heap = [(r, i, i + 2) for i in range(len(raw) - 1) if (r := rank(raw[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            _, start, stop = heappop(heap)
            middle = end[start]
            if not middle or middle >= len(raw) or end[middle] != stop:
                continue  # one of the two has been merged since
            end[start], end[middle] = stop, 0
            before[stop] = start
            if start and (r := rank(raw[before[start] : stop])) is not None:
                heappush(heap, (r, before[start], stop))
            if stop < len(raw) and (r := rank(raw[start : end[stop]])) is not None:
                heappush(heap, (r, start, end[stop]))
        return [raw[start:stop] for start, stop in enumerate(end) if stop]

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) > DECODED_TOKENS:
            middle = len(ids) // 2
            return self.decode(ids[:middle]) + self.decode(ids[middle:])
        row, starts, lengths = self._by_rank
        size = lengths[ids]
        if (size < 0).any():
            raise ValueError("an id stands for no token")
        shift = starts[ids] - np.cumsum(size) + size  # from a byte's place in the text to its place in the row
        return row[np.repeat(shift, size) + np.arange(size.sum())].tobytes()


def read_vocabulary(path: str | Path) -> ByteBpe:
    """Read a rank file: per line a token's bytes in base 64 and its rank, which is its id."""
    lines = Path(path).read_bytes().splitlines()
    return ByteBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))})


def encoded(spark: SparkSession, text: str | Column, vocabulary: ByteBpe) -> Column:
    """Packed token ids of each text.  Every task receives the vocabulary, some megabytes."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array((shared.value.encode(t.as_py() or "") for t in texts), pa.binary())

    return encode(text)


def decoded(spark: SparkSession, ids: str | Column, vocabulary: ByteBpe) -> Column:
    """The bytes that packed token ids stand for.  An id outside the vocabulary is an error."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        def text(ids: bytes | None) -> bytes | None:
            return None if ids is None else shared.value.decode(np.frombuffer(ids, dtype="<u4"))

        return pa.array((text(p.as_py()) for p in packed), pa.binary())

    return decode(ids)
