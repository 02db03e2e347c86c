"""Toxicity scores from two class-conditional Kneser-Ney language models.

One model is learned from toxic documents and one from ordinary ones.  A word's
probability depends on the word before it.  Pairs of words, and single words, count by
how many different words precede them, which copies of a text cannot inflate.  A discount
is taken off every count.  What that leaves over is shared out by the shorter context:
from the pair to the single word, and from the single word to its frequency in all
documents, of whatever class.  So an expression that is rare in a class is judged by
what the classes share, and tells nothing.

A text is read in windows of ``WINDOW`` words.  A window's value is the difference
of the two log-likelihoods divided by its length, and the text counts as its worst
window, so one insult in a long text is not averaged away.  A logistic curve,
fitted to labelled documents that the counts never saw, turns the value into a
probability.

Words are told apart by their full 64-bit hash.  The model holds those words and pairs
that have a count above the discount; it grows with the vocabulary of the labelled
documents, and every other word or pair follows from the shares left over.  A null text
scores like an empty one.  Without any labelled document every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.llm import textarrays as ta
from forumlens.llm.labelled import fold, with_labels
from forumlens.llm.storage import stored
from forumlens.workspace import shuffles_deleted

WINDOW = 2
DISCOUNT = 2
PAIR_DISCOUNT = 8  # pairs are rarer and judged by fewer counts, so it takes more to set a class apart
CLASSES = 2  # 0 is ordinary, 1 toxic
PARTS = 2  # in which word pairs are counted
STEP = 0.01  # width of the steps in which calibration counts documents


@dataclass(frozen=True)
class _Table:
    """Values by 64-bit key; a key that is missing has the last row's values."""

    keys: np.ndarray  # sorted
    values: np.ndarray  # one row more than there are keys

    @staticmethod
    def of(keys: np.ndarray, values: np.ndarray, missing: tuple[float, ...]) -> _Table:
        order = np.argsort(keys)
        return _Table(keys[order], np.concatenate([values[order], [missing]]))

    def rows(self, keys: np.ndarray) -> np.ndarray:
        """Row of each key."""
        if not len(self.keys):
            return np.zeros(len(keys), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, len(self.keys))


@dataclass(frozen=True)
class ToxicityModel:
    """``words``: a word's probability without context, with a column per class.

    ``pairs``: what a pair's own count adds, with a column per class.  ``left``: the share
    that a word leaves to its successors' probability without context.
    """

    words: _Table
    pairs: _Table
    left: _Table
    slope: float = 1.0
    intercept: float = 0.0

    def values(self, texts: pa.Array) -> np.ndarray:
        """The worst window's length-normalised log-likelihood difference of every text; 0 without words."""
        out = np.zeros(len(texts))
        for first, data, bounds in ta.chunks(texts):
            words, before, _, ranges = _words(data, bounds)
            sums = np.concatenate([[0.0], np.cumsum(self._evidence(words, before))])
            sizes = np.diff(ranges)
            length = np.repeat(np.minimum(sizes, WINDOW), sizes)
            # A window near the end of its text is moved back to lie within it.
            start = np.minimum(np.arange(len(words)), np.repeat(ranges[1:], sizes) - length)
            full = np.flatnonzero(sizes)
            if len(full):
                value = (sums[start + length] - sums[start]) / length
                out[first + full] = np.maximum.reduceat(value, ranges[full])
        return out

    def _evidence(self, words: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Log-likelihood of each word in toxic text less that in ordinary text."""
        single, left = self.words.rows(words), self.left.rows(before)
        # A pair has a count of its own only after a word that leaves less than everything.
        own = np.full(len(words), len(self.pairs.keys))
        some = np.flatnonzero(left < len(self.left.keys))
        own[some] = self.pairs.rows(_pair(before[some], words[some]))
        ordinary, toxic = (self.pairs.values[own, c] + self.left.values[left, 0] * self.words.values[single, c] for c in range(CLASSES))
        return np.log(toxic) - np.log(ordinary)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.values(texts) + self.intercept, -30, 30)))


def _pair(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return ta.mix(before * np.uint64(3) + words)


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hash of every word, of the one before it and of the one before that (0 at the start of a text), and the texts' ranges."""
    data = ta.LOWER_CASE[data]
    starts, ends, ranges = ta.word_spans(data, bounds, ta.WORD_ONLY_CLASSES)
    words = ta.word_hashes(data, starts, ends)
    begins = ranges[:-1][np.diff(ranges) > 0]
    before = np.concatenate([np.zeros(1, dtype=np.uint64), words])[: len(words)]
    before[begins] = 0
    further = np.concatenate([np.zeros(1, dtype=np.uint64), before])[: len(words)]
    further[begins] = 0
    return words, before, further, ranges


def _triples(part: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each word with the two words before it, once per chunk and class, where the hash of the word before falls to ``part``.

    Rows with the same words before and after stand side by side, which compresses well.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy()
            for first, data, bounds in ta.chunks(batch["text"], 4 * ta.CHUNK_BYTES):
                words, before, further, ranges = _words(data, bounds)
                label = np.repeat(labels[first : first + len(bounds) - 1], np.diff(ranges))
                own = before % np.uint64(PARTS) == part
                if not own.any():
                    continue
                label, before, words, further = (c[own] for c in (label, before, words, further))
                # 1 bit of the class, 23 of the word before, 20 of the word and 20 of the further one.
                key = label.astype(np.uint64) << np.uint64(63)
                for column, bits, at in ((before, 23, 40), (words, 20, 20), (further, 20, 0)):
                    key |= column >> np.uint64(64 - bits) << np.uint64(at)
                order = np.argsort(key)
                columns = [c[order] for c in (label, before, words, further)]
                new = np.concatenate([[True], np.any([c[1:] != c[:-1] for c in columns], axis=0)])
                label, before, words, further = (c[new] for c in columns)
                yield pa.RecordBatch.from_pydict(
                    {
                        "label": label.astype(np.int8),
                        "before": before.view(np.int64),
                        "word": words.view(np.int64),
                        "further": further.view(np.int64),
                    }
                )

    return read


def _counted_pairs(learned: DataFrame) -> DataFrame:
    """Per class, each word with the word before it, and ``n``, how many different words stand before both."""
    texts = learned.select(F.col("label").cast("long").alias("label"), "text")
    counted = []
    # What the triples shuffle is larger than the texts.  So they are counted in parts, and each part's shuffle is deleted.
    with shuffles_deleted(learned.sparkSession):
        for part in range(PARTS):
            triples = texts.mapInArrow(_triples(part), "label byte, before long, word long, further long")
            pairs = triples.repartition("before", "word").distinct().groupBy("label", "before", "word")
            counted.append(stored(pairs.agg(F.count(F.lit(1)).alias("n")), "word_pairs"))
    return reduce(DataFrame.unionByName, counted)


def _frequencies(docs: DataFrame, words: np.ndarray) -> tuple[np.ndarray, int]:
    """How often each of ``words`` (sorted hashes) stands in ``docs``, and the number of all words."""
    shared = docs.sparkSession.sparkContext.broadcast(_Table(words, np.empty(0)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words) + 1, dtype=np.int64)
        for batch in batches:
            for _, data, bounds in ta.chunks(batch["text"]):
                total += np.bincount(shared.value.rows(_words(data, bounds)[0]), minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"at": at, "n": total[at]})

    found = docs.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(words) + 1, dtype=np.int64)
    total[found["at"].to_numpy()] = found["n"].to_numpy()
    return total[:-1], int(total.sum())


def _by_class(table: pa.Table, key: str, value: str) -> tuple[np.ndarray, np.ndarray]:
    """The different keys (unsigned, sorted), and their values with a column per class."""
    keys, at = np.unique(table[key].to_numpy().view(np.uint64), return_inverse=True)
    values = np.zeros((len(keys), CLASSES))
    values[at, table["label"].to_numpy()] = table[value].to_numpy()
    return keys, values


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, label, one row per id).

    A fifth of the labelled documents, by id, is kept from the counts to fit the
    logistic curve.
    """
    learned = with_labels(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), labels)
    aside = fold(F.concat(F.lit("aside "), F.col("doc_id").cast("string")), 5) == 0
    pairs = _counted_pairs(learned.where(~aside))
    above = lambda count: F.greatest(count - PAIR_DISCOUNT, F.lit(0))

    counted = pairs.groupBy("label", "word").agg(F.count(F.lit(1)).alias("n"))
    everything = np.ones(CLASSES)
    for row in counted.groupBy("label").agg(F.sum("n").alias("n")).collect():
        everything[row["label"]] = row["n"]
    words, kept = _by_class(counted.where(F.col("n") > DISCOUNT).toArrow(), "word", "n")
    kept = np.maximum(kept - DISCOUNT, 0) / everything
    spare = 1 - kept.sum(axis=0)
    frequency, total = _frequencies(docs, words)
    anywhere = (frequency[:, None] + 1) / (total + len(words) + 1)
    single = _Table.of(words, kept + spare * anywhere, tuple(spare / (total + len(words) + 1)))

    # What a word leaves to the shorter context is the same for both classes.  Otherwise any rare
    # successor would look like the class with fewer documents, whose counts leave over more.
    # Only words with a successor above the discount leave less than everything.
    sums = [F.sum("n").alias("all"), F.sum(above(F.col("n"))).alias("kept")]
    after = pairs.groupBy("before").agg(*sums).where("kept > 0").select("before", (1 - F.col("kept") / F.col("all")).alias("left")).toArrow()
    left = _Table.of(after["before"].to_numpy().view(np.uint64), after["left"].to_numpy()[:, None], (1.0,))
    own = pairs.where(F.col("n") > PAIR_DISCOUNT).join(pairs.groupBy("label", "before").agg(F.sum("n").alias("all")), ["label", "before"])
    own = own.select("label", "before", "word", (above(F.col("n")) / F.col("all")).alias("share")).toArrow()
    key = _pair(own["before"].to_numpy().view(np.uint64), own["word"].to_numpy().view(np.uint64))
    own = _by_class(own.append_column("pair", pa.array(key.view(np.int64))), "pair", "share")
    model = ToxicityModel(single, _Table.of(*own, (0.0, 0.0)), left)

    step = F.round(toxicity(docs, model, "values") / STEP).cast("int").alias("step")
    tried = learned.where(aside).groupBy(step, "label").count().toArrow()
    slope, intercept = _fit_logistic(tried["step"].to_numpy() * STEP, tried["label"].to_numpy(), tried["count"].to_numpy())
    return replace(model, slope=slope, intercept=intercept)


def _fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope (never negative) and intercept of the likeliest logistic curve, slightly held back."""
    at = np.zeros(2)
    rows = np.stack([x, np.ones(len(x))])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(at @ rows, -30, 30)))
        slope = rows @ (weight * (p - y)) + 1e-2 * at
        curve = (rows * (weight * p * (1 - p))) @ rows.T + 1e-2 * np.eye(2)
        at = at - np.clip(np.linalg.solve(curve, slope), -5, 5)
    return max(float(at[0]), 0.0), float(at[1])


def toxicity(docs: DataFrame, model: ToxicityModel, what: str = "scores", text: str = "text") -> Column:
    """Probability that each text of ``docs`` is toxic (``what='values'``: the uncalibrated value)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(getattr(shared.value, what)(texts))

    return score(F.col(text))
