"""Language identification: multinomial naive Bayes over hashed character n-grams.

A text's letters, lower-cased, with one blank between words, give its runs of
one to three characters.  Training counts them per language in a fixed number
of slots; the smoothed log probabilities form one small matrix that every task
receives, and a batch of texts is scored by adding up its rows.

Training takes about ``docs_per_language`` documents of each language, chosen by
the hash of their ids, so common and rare languages weigh alike and the work
does not grow with the corpus.  A text that is null or has no letter is ``und``
with score 0.  With no document to learn from, every text is ``und``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.llm import textarrays as ta

UNDETERMINED = "und"
LONGEST_NGRAM = 3
CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_probabilities: np.ndarray  # slots x languages

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        names, scores = [], np.zeros(len(texts))
        for first, slots, ranges, lettered in _ngram_slots(texts, len(self.log_probabilities)):
            likelihood = np.zeros((len(ranges) - 1, len(self.languages)))
            for k in range(len(self.languages)):
                likelihood[:, k] = ta.per_text_sums(self.log_probabilities[slots, k], ranges)
            if not self.languages:
                names += [UNDETERMINED] * len(lettered)
                continue
            best = likelihood.argmax(axis=1)
            share = 1 / np.exp(likelihood - likelihood.max(axis=1, keepdims=True)).sum(axis=1)
            scores[first : first + len(best)] = np.where(lettered, share, 0)
            names += [self.languages[b] if has else UNDETERMINED for b, has in zip(best, lettered)]
        return names, scores


@cache
def _letter_table() -> np.ndarray:
    """For every code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(sys.maxunicode + 1, dtype=np.uint32)
    for point in range(sys.maxunicode + 1):
        if chr(point).isalpha():
            table[point] = ord(chr(point).lower()[0])
    return table


def _ngram_slots(texts: pa.Array, slots: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, slot of every n-gram, its range per text, whether the text has a letter), chunk by chunk."""
    for first, data, bounds in ta.chunks(texts, CHUNK_BYTES):
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
        begun = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # code points before each byte
        letters = _letter_table()[points]
        kept = letters != 0
        kept[1:] |= kept[:-1].copy()  # the first of the other characters after a word stands for all of them
        before = np.concatenate([[0], np.cumsum(kept)])
        lettered = np.concatenate([[0], np.cumsum(letters != 0)])[begun[bounds]]
        borders = before[begun[bounds]]
        hashes = ta.mix(letters[kept].astype(np.uint64) + np.uint64(1))
        found = [ta.ngrams(hashes, borders, n) for n in range(1, LONGEST_NGRAM + 1)]
        at = np.concatenate([f for f, _ in found])
        order = np.argsort(at, kind="stable")
        slot = (np.concatenate([h for _, h in found])[order] & np.uint64(slots - 1)).astype(np.int64)
        yield first, slot, np.searchsorted(at[order], borders), np.diff(lettered) > 0


def fit_language_model(
    docs: DataFrame,
    docs_per_language: int = 3_000,
    slots: int = 1 << 15,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Learn from the texts of ``docs`` (doc_id, text, lang) whose ``lang`` is not null.

    The model has a column for every language, so it grows with their number alone.
    ``slots`` is a power of two.
    """
    known = docs.where("lang is not null and text is not null")
    sizes = known.groupBy("lang").agg(F.count("*").alias("_size"))
    # The hash of the id, as a number from 0 to 1, keeps each language's share of documents.
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = known.join(F.broadcast(sizes), "lang").where(place * F.col("_size") < docs_per_language)  # a row per language

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                own = batch["text"].filter(pc.equal(batch["lang"], lang))
                counts = seen.setdefault(lang, np.zeros(slots, dtype=np.int64))
                for _, slot, _, _ in _ngram_slots(own, slots):
                    counts += np.bincount(slot, minlength=slots)
        for lang, counts in seen.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(at), "slot": at, "n": counts[at]})

    counted = chosen.select("lang", "text").mapInArrow(count, "lang string, slot long, n long")
    table = counted.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(pc.unique(table["lang"]).to_pylist())
    counts = np.zeros((slots, len(languages)))
    column = {lang: k for k, lang in enumerate(languages)}
    if languages:
        counts[table["slot"].to_numpy(), [column[x] for x in table["lang"].to_pylist()]] = table["n"].to_numpy()
    counts += smoothing
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def language(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """struct(lang, score): each text's likeliest language and its posterior probability."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        names, scores = shared.value.predict(texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])

    return identify(F.col(text))
