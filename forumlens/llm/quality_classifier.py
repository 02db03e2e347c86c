"""Quality classifier: logistic regression on hashed word n-grams.

Words, runs of punctuation and pairs of neighbours are hashed into a fixed
number of slots; a word that follows itself shares one slot with all others that
do.  The weights are learned with follow-the-regularised-leader
updates and a text's score is the sigmoid of one sparse dot product, so the
model is a vector of a few megabytes however large the corpus is.

Training takes at most ``max_rows`` labelled documents, chosen by the hashes of
their ids.  They are dealt to ``shards`` tasks by hash; each runs over
its share in hash order and the weights are averaged, so a rerun gives the same
model.  Without any labelled document every score is 0.5.  A null text scores
like an empty one: by the intercept alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.llm import textarrays as ta


@dataclass(frozen=True)
class QualityModel:
    """``weights[0]`` is the intercept; the other slots belong to n-grams."""

    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        out = np.empty(len(texts))
        for first, data, bounds in ta.chunks(texts):
            total = np.zeros(len(bounds) - 1)
            size = np.zeros(len(bounds) - 1)
            for slots, ranges in _slots(data, bounds, len(self.weights)):
                total += ta.per_text_sums(self.weights[slots], ranges)
                size += np.diff(ranges)
            raw = self.weights[0] + total / np.sqrt(np.maximum(size, 1))
            out[first : first + len(raw)] = 1 / (1 + np.exp(-np.clip(raw, -30, 30)))
        return out


def _slots(data: np.ndarray, bounds: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slots of all words, then of all word pairs, each with its range per text."""
    starts, ends, ranges = ta.word_spans(data, bounds, ta.WORD_AND_SYMBOL_CLASSES)
    hashes = ta.word_hashes(data, starts, ends)
    for n in (1, 2):
        first, joined = ta.ngrams(hashes, ranges, n)
        if n == 2:  # stuttering counts as such, whatever the word
            joined[hashes[first] == hashes[first + 1]] = 0
        yield (joined % np.uint64(size - 1)).astype(np.int64) + 1, np.searchsorted(first, ranges)


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    slots: int = 1 << 20,
    shards: int = 4,
    epochs: int = 2,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.05,
    l2: float = 0.1,
) -> QualityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, label 0 or 1, one row per id)."""
    order = F.xxhash64("doc_id")
    sample = labels.select(F.col("doc_id").alias("_id"), "label", order.alias("_order"))
    # Cut to about twice the rows first, so that no partition puts forward more than its share.
    place = F.pmod("_order", F.lit(1 << 30)) / float(1 << 30)
    sample = sample.where(place * labels.count() < 2 * max_rows).orderBy("_order", "_id").limit(max_rows)
    rows = docs.join(F.broadcast(sample), F.col("doc_id") == F.col("_id")).select(
        F.pmod("_order", F.lit(shards)).alias("shard"), "_order", "label", F.coalesce("text", F.lit("")).alias("text")
    )

    def train(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("_order", "ascending"), ("text", "ascending")])
        z, n = np.zeros(slots), np.zeros(slots)

        def weights(at: np.ndarray | slice) -> np.ndarray:
            pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
            return -pull / ((beta + np.sqrt(n[at])) / alpha + l2)

        labels_of = shard["label"].to_numpy()
        for _ in range(epochs):
            for first, data, bounds in ta.chunks(shard["text"]):
                parts = list(_slots(data, bounds, slots))
                for i in range(len(bounds) - 1):
                    own = np.concatenate([s[r[i] : r[i + 1]] for s, r in parts])
                    at, counts = np.unique(own, return_counts=True)
                    at = np.append(at, 0)
                    x = np.append(counts / np.sqrt(max(len(own), 1)), 1.0)
                    w = weights(at)
                    g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - labels_of[first + i]) * x
                    z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
                    n[at] += g * g
        return pa.table({"weights": [weights(slice(None)).astype(np.float32).tobytes()]})

    learned = rows.groupBy("shard").applyInArrow(train, "weights binary").toArrow()["weights"].to_pylist()
    if not learned:
        return QualityModel(np.zeros(slots, dtype=np.float32))
    # Sorted, as a sum of floats depends on its order.
    return QualityModel(np.mean([np.frombuffer(w, dtype=np.float32) for w in sorted(learned)], axis=0))


def quality_score(docs: DataFrame, model: QualityModel, text: str = "text") -> Column:
    """Score of each text of ``docs``, 0 to 1: the higher, the likelier it is of good quality."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts))

    return score(F.col(text))
