"""Words of whole Arrow text columns as numpy arrays.

Arrow keeps a column of texts as one byte buffer with offsets, so words can be
found and hashed for a whole batch at once, without a Python object per word.
Batches are cut into chunks of about a megabyte; a longer text is a chunk of
its own.  Hashes are 64 bits, the same in every process, and depend on the
word's bytes alone.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class _Powers:
    """Powers of the hash base and of its inverse, grown when a longer chunk needs them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << max(12, (n - 1).bit_length())
            steps = np.full(size, _BASE, dtype=np.uint64)
            steps[0] = 1
            self.up = np.multiply.accumulate(steps)
            steps[1:] = _INVERSE
            self.down = np.multiply.accumulate(steps)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()

# Byte classes.  A word is a run of bytes of one class other than 0.
WHITESPACE_CLASSES = np.ones(256, dtype=np.uint8)
WHITESPACE_CLASSES[[0x20, *range(0x09, 0x0E)]] = 0

# Letters, digits and non-ASCII bytes form words; runs of ASCII punctuation form their own.
WORD_AND_SYMBOL_CLASSES = WHITESPACE_CLASSES.copy()
for _c in range(0x21, 0x7F):
    if not chr(_c).isalnum():
        WORD_AND_SYMBOL_CLASSES[_c] = 2

# ASCII punctuation and control bytes separate words like blanks do.
WORD_ONLY_CLASSES = (WORD_AND_SYMBOL_CLASSES == 1).astype(np.uint8)
WORD_ONLY_CLASSES[:0x20] = 0

# Scripts that put no blanks between words: each of their characters is a word.
_UNSPACED = (
    (0x0E00, 0x0EFF),  # Thai, Lao
    (0x1000, 0x109F),  # Burmese
    (0x1780, 0x17FF),  # Khmer
    (0x1950, 0x19DF),  # Tai Le, New Tai Lue
    (0x1A20, 0x1AAF),  # Tai Tham
    (0x2E80, 0x2FDF),  # radicals
    (0x3005, 0x3007),
    (0x3021, 0x312F),  # kana, Bopomofo
    (0x31A0, 0x31BF),
    (0x31F0, 0x31FF),
    (0x3400, 0x4DBF),  # Chinese characters
    (0x4E00, 0xA4CF),  # Chinese characters, Yi
    (0xA9E0, 0xA9FF),
    (0xAA60, 0xAADF),
    (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F),  # halfwidth kana
    (0x1AFF0, 0x1B16F),
    (0x20000, 0x3FFFF),
)


@cache
def _character_classes() -> np.ndarray:
    """0 for code points that separate words (punctuation, blanks, controls), 2 for those of unspaced scripts, else 1."""
    classes = np.ones(0x110000, dtype=np.uint8)
    for low, high in _UNSPACED:
        classes[low : high + 1] = 2
    # All separators lie in the first planes; the rest is Chinese characters, tags and private use.
    classes[[c for c in range(0x20000) if unicodedata.category(chr(c)) in _SEPARATORS]] = 0
    return classes


_SEPARATORS = {"Pc", "Pd", "Ps", "Pe", "Pi", "Pf", "Po", "Zs", "Zl", "Zp", "Cc", "Cf"}

LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[0x41:0x5B] += 0x20


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into (first row, bytes, bounds) pieces of whole texts.

    ``bounds`` has one more entry than the piece has rows: text ``i`` of the
    piece is ``bytes[bounds[i]:bounds[i + 1]]``.  A null counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("" if not pa.types.is_binary(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(
    data: np.ndarray, bounds: np.ndarray, classes: np.ndarray = WHITESPACE_CLASSES
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end bytes of every word, and the word range of every text.

    Words never cross texts.  The words of text ``i`` are
    ``ranges[i]:ranges[i + 1]``.
    """
    return _runs(classes[data], bounds)


def language_word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``word_spans`` for words of any script, without punctuation.

    Each character of a script that is written without blanks is a word.
    """
    kind = WORD_ONLY_CLASSES[data]
    at = np.flatnonzero(data >= 0xC0)
    if len(at):
        lead = data[at]
        size = 2 + (lead >= 0xE0) + (lead >= 0xF0).astype(np.int64)
        code = (lead & (0x7F >> size)).astype(np.int64)
        for k in range(1, 4):
            more = size > k
            code[more] = code[more] << 6 | data[np.minimum(at[more] + k, len(data) - 1)] & 0x3F
        own = _character_classes()[np.minimum(code, 0x10FFFF)]  # broken characters count as letters
        # Neighbouring characters of unspaced scripts get different classes, 2 and 3.
        own[own == 2] += (np.flatnonzero(own == 2) & 1).astype(np.uint8)
        for k in range(4):
            more = size > k
            kind[np.minimum(at[more] + k, len(data) - 1)] = own[more]
    return _runs(kind, bounds)


def _runs(kind: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    change = np.empty(len(kind) + 1, dtype=bool)
    change[0] = change[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    change[bounds] = True
    edges = np.flatnonzero(change)
    starts, ends = edges[:-1], edges[1:]
    words = kind[starts] != 0
    starts, ends = starts[words], ends[words]
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word's bytes."""
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    up, down = _POWERS.upto(len(data))
    sums = np.empty(len(data) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(_BYTE_VALUES[data] * up, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from every position that has so many."""
    starts = np.arange(max(0, len(data) - size + 1))
    return word_hashes(data, starts, starts + size)


def ngrams(hashes: np.ndarray, ranges: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``n`` words that lies within one text."""
    if len(hashes) < n:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    count = len(hashes) - n + 1
    joined = hashes[:count].copy()
    for k in range(1, n):
        joined *= np.uint64(_BASE)
        joined += hashes[k : k + count]
    inside = np.ones(count, dtype=bool)
    for k in range(1, n):
        cut = ranges[1:-1] - k
        inside[cut[(cut >= 0) & (cut < count)]] = False
    # A text border at word b rules out runs that start in b-n+1 .. b-1.
    first = np.flatnonzero(inside)
    return first, mix(joined[first])


def text_of_word(ranges: np.ndarray) -> np.ndarray:
    """For every word, the text that it belongs to."""
    return np.repeat(np.arange(len(ranges) - 1), np.diff(ranges))


def per_text_sums(values: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Sum of the words' values in every text; 0 for a text without words."""
    sums = np.zeros(len(values) + 1, dtype=np.float64)
    np.cumsum(values, out=sums[1:])
    return sums[ranges[1:]] - sums[ranges[:-1]]
