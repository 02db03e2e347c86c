"""Benchmark decontamination: documents that hold a test item, word for word or edited.

Every item gives word n-grams as seeds, the rarest in the corpus first and just as
many as it takes for any copy within the allowed edits to keep at least one: an edit
spoils no more n-grams than an n-gram has words.  Where a document has a seed, the
item is aligned with the words around it by the Smith-Waterman recurrence, in which a
word that matches counts 1 and one that is changed, added or missing costs 1/2.

The benchmark is the query set.  It is held against all documents in blocks of
bounded size; a block's seeds go to every task, so documents are never shuffled.

Words are compared without case (A-Z) and punctuation.  In scripts that put no blanks
between words, such as Chinese, each character counts as a word.  Items of fewer than
``SEED_WORDS`` words match only as they are; items without words, and null texts, match
nothing.  Items need no id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.llm import textarrays as ta
from forumlens.llm.storage import stored

SEED_WORDS = 3
LEAST_KEPT = 0.8  # share of an item's words that a copy keeps
EDIT_COST = 0.5
BLOCK_BYTES = 16 << 20  # of item texts that tasks hold at a time
ALIGNED_CELLS = 1 << 21  # cells of the alignment tables that a task fills at a time

_FILTER_BITS = 20
_MATCHES = "array<struct<item_id: long, similarity: double, last_word: long>>"


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = ta.LOWER_CASE[data]
    starts, ends, ranges = ta.language_word_spans(data, bounds)
    return ta.word_hashes(data, starts, ends), ranges


class _GramSet:
    """Sorted n-grams with a small table that rules most others out at once."""

    def __init__(self, grams: np.ndarray):
        self.grams = np.unique(grams)
        self.maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.maybe[self.grams >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``grams`` of those in the set, and their places in the set."""
        likely = np.flatnonzero(self.maybe[grams >> np.uint64(64 - _FILTER_BITS)])
        place = np.searchsorted(self.grams, grams[likely])
        place[place == len(self.grams)] = 0
        found = self.grams[place] == grams[likely] if len(self.grams) else np.zeros(len(likely), dtype=bool)
        return likely[found], place[found]


class ShortItems:
    """Items of exactly ``size`` words, too few for a seed."""

    def __init__(self, size: int, words: np.ndarray, ranges: np.ndarray):
        self.size = size
        item = np.flatnonzero(np.diff(ranges) == size)
        at, grams = ta.ngrams(words, ranges, size)
        grams = grams[np.searchsorted(at, ranges[item])]
        order = np.argsort(grams, kind="stable")
        self.grams, self.items = _GramSet(grams), item[order]
        self.ranges = np.append(np.searchsorted(grams[order], self.grams.grams), len(order))

    def find(self, words: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, item, last word) of the first place of each item in each text."""
        at, grams = ta.ngrams(words, ranges, self.size)
        hit, gram = self.grams.find(grams)
        text = np.searchsorted(ranges, at[hit], side="right") - 1
        _, once = np.unique(np.stack([text, gram]), axis=1, return_index=True)
        text, gram, last = text[once], gram[once], at[hit][once] + self.size - 1 - ranges[text[once]]
        many = np.diff(self.ranges)[gram]
        own = np.repeat(self.ranges[gram] - np.cumsum(many) + many, many) + np.arange(many.sum())
        return np.repeat(text, many), self.items[own], np.repeat(last, many)


@dataclass(frozen=True)
class BenchmarkBlock:
    """Items of one block: their ids and words, and where each seed stands in which item."""

    ids: pa.Array
    words: np.ndarray
    ranges: np.ndarray
    seeds: _GramSet
    seed_ranges: np.ndarray  # of each seed, in the two arrays below
    seed_item: np.ndarray
    seed_word: np.ndarray
    short: tuple[ShortItems, ...]

    def matches(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(text, item, similarity, last word) of every item found in a text."""
        out = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0), np.empty(0, dtype=np.int64))]
        for first, data, bounds in ta.chunks(texts):
            words, ranges = _words(data, bounds)
            at, grams = ta.ngrams(words, ranges, SEED_WORDS)
            hit, seed = self.seeds.find(grams)
            many = np.diff(self.seed_ranges)[seed]
            own = np.repeat(self.seed_ranges[seed] - np.concatenate([[0], np.cumsum(many)[:-1]]), many) + np.arange(many.sum())
            word, item = np.repeat(at[hit], many), self.seed_item[own]
            text = np.searchsorted(ranges, word, side="right") - 1
            # Where the item would begin, in steps of the item's length.
            size = np.diff(self.ranges)[item]
            step = (word - self.seed_word[own] - ranges[text] + size) // size
            places = np.unique(np.stack([text, item, step]), axis=1)
            text, item, similarity, last = self._aligned(words, ranges, *places)
            for items in self.short:
                found = items.find(words, ranges)
                text, item, last = (np.concatenate(x) for x in zip((text, item, last), found))
                similarity = np.append(similarity, np.ones(len(found[0])))
            order = np.lexsort((item, text))
            out.append((first + text[order], item[order], similarity[order], last[order]))
        return tuple(np.concatenate(x) for x in zip(*out))

    def _aligned(self, words, ranges, text, item, step):
        """The best alignment of each (text, item) if it is good enough."""
        size = np.diff(self.ranges)[item]
        slack = np.ceil(size * (1 - LEAST_KEPT)).astype(np.int64)
        begin = np.maximum(ranges[text] + (step - 1) * size - slack, ranges[text])
        end = np.minimum(ranges[text] + (step + 1) * size + slack, ranges[text + 1])
        order = np.argsort(size, kind="stable")
        scores, lasts = np.zeros(len(text)), np.zeros(len(text), dtype=np.int64)
        done = 0
        while done < len(order):
            largest = int(size[order[done]])
            rows = order[done : done + max(1, ALIGNED_CELLS // (5 * largest * largest))]
            rows = rows[size[rows] <= 2 * largest]
            scores[rows], lasts[rows] = _smith_waterman(
                _padded(self.words, self.ranges[item[rows]], self.ranges[item[rows] + 1], 0),
                _padded(words, begin[rows], end[rows], 1),
            )
            done += len(rows)
        similarity = scores / np.maximum(size, 1)
        good = similarity >= LEAST_KEPT - EDIT_COST * (1 - LEAST_KEPT) - 1e-9
        text, item, similarity = text[good], item[good], similarity[good]
        last = (begin + lasts)[good] - ranges[text]
        best = np.lexsort((last, -similarity, item, text))
        new = np.ones(len(best), dtype=bool)
        new[1:] = (text[best][1:] != text[best][:-1]) | (item[best][1:] != item[best][:-1])
        best = best[new]
        return text[best], item[best], similarity[best], last[best]


def _padded(words: np.ndarray, begin: np.ndarray, end: np.ndarray, filler: int) -> np.ndarray:
    at = begin[:, None] + np.arange(max(1, int((end - begin).max())))
    return np.where(at < end[:, None], words[np.minimum(at, len(words) - 1)], np.uint64(filler))


def _smith_waterman(items: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each row's item with its passage, and the passage word where it ends."""
    columns = passages.shape[1]
    slope = EDIT_COST * np.arange(columns + 1)
    above = np.zeros((len(items), columns + 1))
    best, last = np.zeros(len(items)), np.zeros(len(items), dtype=np.int64)
    for i in range(items.shape[1]):
        now = np.zeros_like(above)
        step = np.where(passages == items[:, i, None], 1.0, -EDIT_COST)
        now[:, 1:] = np.maximum(np.maximum(above[:, :-1] + step, above[:, 1:] - EDIT_COST), 0)
        # A run of added words costs the same for each, so the best start is a running maximum.
        above = np.maximum.accumulate(now + slope, axis=1) - slope
        end = above.argmax(axis=1)
        score = above[np.arange(len(items)), end]
        last = np.where(score > best, end - 1, last)
        best = np.maximum(best, score)
    return best, last


def benchmark_blocks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> Iterator[BenchmarkBlock]:
    """The items of ``benchmark`` (item_id, text) in blocks, with the seeds that are rare in ``docs``."""
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-size // BLOCK_BYTES)
    for k in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).orderBy("item_id", "text").toArrow()
        parts = [(*_words(d, b), f) for f, d, b in ta.chunks(own["text"], 2 * BLOCK_BYTES)]
        words = np.concatenate([w for w, _, _ in parts])
        sizes = np.concatenate([np.diff(r) for _, r, _ in parts])
        ranges = np.concatenate([[0], np.cumsum(sizes)])
        at, grams = ta.ngrams(words, ranges, SEED_WORDS)
        known = _GramSet(grams)
        seen = np.zeros(len(known.grams), dtype=np.int64)
        counted = _occurrences(docs, known, text).toArrow()
        seen[counted["gram"].to_numpy()] = counted["n"].to_numpy()

        item = np.searchsorted(ranges, at, side="right") - 1
        place = np.searchsorted(known.grams, grams)
        order = np.lexsort((at, seen[place], item))
        rank = np.arange(len(order)) - np.searchsorted(item[order], item[order])
        edits = np.floor(sizes * (1 - LEAST_KEPT) + 1e-9)
        chosen = order[rank <= SEED_WORDS * edits[item[order]]]
        chosen = chosen[np.argsort(grams[chosen], kind="stable")]
        seeds = _GramSet(grams[chosen])
        seed_ranges = np.searchsorted(grams[chosen], np.append(seeds.grams, np.uint64(2**64 - 1)))
        seed_ranges[-1] = len(chosen)
        yield BenchmarkBlock(
            own["item_id"].combine_chunks(),
            words,
            ranges,
            seeds,
            seed_ranges,
            item[chosen],
            at[chosen] - ranges[item[chosen]],
            tuple(ShortItems(size, words, ranges) for size in range(1, SEED_WORDS)),
        )


def _occurrences(docs: DataFrame, known: _GramSet, text: str) -> DataFrame:
    """(gram, n): how often each of the known n-grams stands in ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(shared.value.grams), dtype=np.int64)
        for batch in batches:
            for _, data, bounds in ta.chunks(batch[0]):
                _, place = shared.value.find(ta.ngrams(*_words(data, bounds), SEED_WORDS)[1])
                seen += np.bincount(place, minlength=len(seen))
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"gram": at, "n": seen[at]})

    return docs.select(text).mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def benchmark_matches(docs: DataFrame, block: BenchmarkBlock, text: str = "text") -> Column:
    """array<struct<item_id, similarity, last_word>>: the block's items found in each text.

    ``similarity`` is the alignment's score divided by the item's number of words;
    ``last_word`` is the place in the text of the last word aligned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(block)

    @F.arrow_udf(_MATCHES)
    def find(texts: pa.Array) -> pa.Array:
        row, item, similarity, last = shared.value.matches(texts)
        found = pa.StructArray.from_arrays(
            [shared.value.ids.take(pa.array(item)), pa.array(similarity), pa.array(last)], ["item_id", "similarity", "last_word"]
        )
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32()), found)

    return find(F.coalesce(F.col(text), F.lit("")))


def contaminated_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, similarity, last_word) for every item of ``benchmark`` found in a document."""
    found = docs.select("doc_id", F.array().cast(_MATCHES).alias("found")).limit(0)
    for block in benchmark_blocks(docs, benchmark):
        found = found.unionAll(docs.select("doc_id", benchmark_matches(docs, block)))
    return found.select("doc_id", F.inline("found"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no item of ``benchmark``, columns unchanged."""
    for i, block in enumerate(benchmark_blocks(docs, benchmark)):
        docs = stored(docs, "decontaminated") if i else docs
        docs = docs.where(F.size(benchmark_matches(docs, block)) == 0)
    return docs
