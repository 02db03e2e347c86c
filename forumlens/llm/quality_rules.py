"""Quality rules: a cascade that drops a text at the first rule that it breaks.

The rules run one after another, each only on the texts that all before it kept.
Before the run every rule is tried on a small sample; the rule that rejects most
texts per second of work goes first.  The order changes what the run costs, never
which texts it keeps.

Words are runs of bytes other than ASCII whitespace.  A null text counts as empty.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.llm import textarrays as ta

WINDOW = 8  # words in the windows that are looked for again in the same text

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
_LINE_CLASSES = (np.arange(256) != 0x0A).astype(np.uint8)
_UPPER = np.isin(np.arange(256), np.arange(0x41, 0x5B))
_LOWER = np.isin(np.arange(256), np.arange(0x61, 0x7B))


class Texts:
    """A chunk of texts and what the rules measure in them, each worked out once when first asked for."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def only(self, rows: np.ndarray) -> Texts:
        """The texts at ``rows``, with nothing measured yet."""
        sizes = np.diff(self.bounds)
        mask = np.zeros(len(self), dtype=bool)
        mask[rows] = True
        return Texts(self.data[np.repeat(mask, sizes)], np.concatenate([[0], np.cumsum(sizes[rows])]))

    def _bytes_that(self, are: np.ndarray) -> np.ndarray:
        """Number of bytes of every text for which the mask ``are`` is true."""
        return np.diff(np.concatenate([[0], np.cumsum(are)])[self.bounds])

    @cached_property
    def _words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return ta.word_spans(self.data, self.bounds)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self._words[2])

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Code points in words: every byte that is no whitespace and begins a character."""
        return self._bytes_that((ta.WHITESPACE_CLASSES[self.data] != 0) & ((self.data & 0xC0) != 0x80))

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self._bytes_that(_SYMBOLS[self.data])

    @cached_property
    def _lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Text and hash of every line that has a word."""
        starts, ends, ranges = ta.word_spans(self.data, self.bounds, _LINE_CLASSES)
        words = np.concatenate([[0], np.cumsum(ta.WHITESPACE_CLASSES[self.data], dtype=np.int64)])
        full = words[ends] > words[starts]
        return ta.text_of_word(ranges)[full], ta.word_hashes(self.data, starts[full], ends[full])

    @cached_property
    def n_lines(self) -> np.ndarray:
        return np.bincount(self._lines[0], minlength=len(self))

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line of the text."""
        text, line = self._lines
        _, first = np.unique(_within(text, line), return_index=True)
        return self.n_lines - np.bincount(text[first], minlength=len(self))

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words that lie in a window of ``WINDOW`` words found twice or more in the text."""
        starts, ends, ranges = self._words
        first, window = ta.ngrams(ta.word_hashes(self.data, starts, ends), ranges, WINDOW)
        key = _within(ta.text_of_word(ranges)[first], window)
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        again = first[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(first) else first
        open_windows = np.zeros(len(starts) + 1, dtype=np.int64)
        np.add.at(open_windows, again, 1)
        np.subtract.at(open_windows, again + WINDOW, 1)
        return ta.per_text_sums(np.cumsum(open_windows)[:-1] > 0, ranges).astype(np.int64)

    @cached_property
    def n_shouted_words(self) -> np.ndarray:
        """Words with two or more ASCII capitals and no lower-case ASCII letter."""
        starts, ends, ranges = self._words
        upper = np.concatenate([[0], np.cumsum(_UPPER[self.data])])
        lower = np.concatenate([[0], np.cumsum(_LOWER[self.data])])
        shouted = (upper[ends] - upper[starts] >= 2) & (lower[ends] == lower[starts])
        return ta.per_text_sums(shouted, ranges).astype(np.int64)


def _within(text: np.ndarray, value: np.ndarray) -> np.ndarray:
    """A key that is the same only for equal values of one text."""
    return value ^ ta.mix(text.astype(np.uint64) + np.uint64(1))


@dataclass(frozen=True)
class Rule:
    """``breaks`` tells for each text whether it breaks the rule."""

    name: str
    breaks: Callable[[Texts], np.ndarray]


# The limits leave ordinary prose in any language alone.
BASE_RULES = (
    Rule("few_words", lambda t: t.n_words < 20),
    Rule("repeated_words", lambda t: 100 * t.n_repeat_words > 30 * t.n_words),
)
RULES = (
    Rule("symbols", lambda t: 100 * t.n_symbols > 30 * t.n_words),
    Rule("word_length", lambda t: (t.word_chars < 2 * t.n_words) | (t.word_chars > 20 * t.n_words)),
    Rule("repeated_lines", lambda t: 100 * t.n_dup_lines > 30 * t.n_lines),
    Rule("shouting", lambda t: 100 * t.n_shouted_words > 30 * t.n_words),
)
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def order_rules(docs: DataFrame, rules: Sequence[Rule], text: str = "text", sample_rows: int = 500) -> list[Rule]:
    """``rules`` by how many texts they reject per second, tried on the first ``sample_rows`` rows of ``docs``.

    Spark reads no more partitions than it takes to find so many rows.
    """
    sample = pa.array([row[0] for row in docs.select(text).take(sample_rows)], pa.string())
    rates = []
    for rule in rules:
        began = time.perf_counter()
        rejected = sum(int(np.count_nonzero(rule.breaks(Texts(data, bounds)))) for _, data, bounds in ta.chunks(sample))
        rates.append(rejected / max(time.perf_counter() - began, 1e-9))
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -rates[i])]


def quality_verdict(
    rules: Sequence[Rule], always: Sequence[Rule] = (), measures: Sequence[str] = (), text: str = "text"
) -> Column:
    """struct(measures..., always_failed, broken): how each text fares.

    ``measures`` and the rules in ``always`` are worked out for every text;
    ``always_failed`` tells whether it breaks one of the latter.  The others then go
    through ``rules`` in the given order; ``broken`` names the first that they
    break, null if there is none or ``always_failed``.
    """

    def assess(texts: pa.Array) -> pa.Array:
        parts = []
        for _, data, bounds in ta.chunks(texts):
            chunk = Texts(data, bounds)
            failed = np.zeros(len(chunk), dtype=bool)
            for rule in always:
                failed |= rule.breaks(chunk)
            broken = np.full(len(chunk), None, dtype=object)
            alive = np.flatnonzero(~failed)
            rest = chunk if len(alive) == len(chunk) else chunk.only(alive)
            for rule in rules:
                if not len(alive):
                    break
                breaks = rule.breaks(rest)
                if breaks.any():
                    broken[alive[breaks]] = rule.name
                    alive, rest = alive[~breaks], rest.only(np.flatnonzero(~breaks))
            columns = [pa.array(getattr(chunk, m), pa.int64()) for m in measures]
            columns += [pa.array(failed), pa.array(broken, pa.string())]
            parts.append(pa.StructArray.from_arrays(columns, [*measures, "always_failed", "broken"]))
        return pa.concat_arrays(parts)

    fields = [f"{m}: bigint" for m in measures] + ["always_failed: boolean", "broken: string"]
    return F.arrow_udf(assess, f"struct<{', '.join(fields)}>")(F.coalesce(F.col(text), F.lit("")))


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + RULES, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text breaks none of ``rules``, with their columns unchanged."""
    return docs.where(quality_verdict(order_rules(docs, rules, text), text=text)["broken"].isNull())
