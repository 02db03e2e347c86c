"""Learning from labels, and the jobs that do, on made-up documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from forumlens.llm import jobs
from forumlens.llm.labelled import agreed_labels, fold, with_labels
from forumlens.llm.toxicity import fit_toxicity_model, toxicity

WORDS = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]


def test_labels_that_disagree_or_lack_a_value_teach_nothing(spark):
    rows = [(1, 0), (1, 0), (2, 1), (3, 0), (3, 1), (4, None), (4, 1), (None, 1), (5, 7)]
    labels = agreed_labels(spark.createDataFrame(rows, "doc_id long, toxic int"), "toxic")
    docs = spark.createDataFrame([(i, "x") for i in (1, 2, 3, 4, 5, None)], "doc_id long, text string")
    assert sorted((r.doc_id, r.label) for r in with_labels(docs, labels).collect()) == [(1, 0), (2, 1), (4, 1)]


def test_a_word_is_judged_by_the_word_before_it(spark):
    """In toxic texts "red" comes right before "blue"; in ordinary ones both are as frequent, but apart."""
    rnd = random.Random(9)
    texts, labels = [], []
    for i in range(1_200):
        words = rnd.choices(WORDS, k=30)
        words[10:12] = ["red", "blue"] if i % 4 == 0 else ["red", rnd.choice(WORDS)]
        words[20:21] = [rnd.choice(WORDS)] if i % 4 == 0 else ["blue"]
        texts.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame(labels, "doc_id long, label int")
    model = fit_toxicity_model(docs, labels.where("doc_id < 900"))
    found = docs.where("doc_id >= 900").select("doc_id", toxicity(docs, model).alias("s")).collect()
    right = sum((r.s >= 0.5) == (r.doc_id % 4 == 0) for r in found)
    assert right >= 0.95 * len(found)


def exported(spark, scratch, docs, labels):
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")


@pytest.mark.parametrize("job", [jobs.toxicity_scores, jobs.quality_scores, jobs.document_languages])
def test_odd_and_missing_documents(spark, scratch, job):
    """A text over 4 MB, empty ones and repeated rows get a score each; no documents give no rows."""
    texts = [None, "", "...", "one", "one", "plain words " * 400_000] + [" ".join(WORDS[i : i + 9]) for i in range(60)]
    docs = [(i, t, None if i % 5 else "en", "s") for i, t in enumerate(texts)] + [(3, "one", "en", None)]
    exported(spark, f"{scratch}/a", docs, [(i, i % 2, i % 2) for i in range(0, 66, 2)] + [(1, 0, 1), (1, 1, 0)])
    found = job(spark, f"{scratch}/a").collect()
    assert sorted(r.doc_id for r in found) == sorted(d[0] for d in docs)
    assert all(0 <= r.score <= 1 for r in found)
    exported(spark, f"{scratch}/none", [], [])
    assert job(spark, f"{scratch}/none").collect() == []
    held_out = dict(spark.range(66).select("id", fold(F.col("id"), 5) == 0).collect())
    if job is not jobs.document_languages:
        assert all(r.held_out == held_out[r.doc_id] for r in found)
