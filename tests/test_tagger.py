"""The tag classifier: split, labels, vocabulary, quality and saved model."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import forumlens.jobs as jobs
from forumlens.plans import tagger as tg
from tests.conftest import data_dir


def test_keyed_split_is_repeatable_and_partition_free(spark):
    posts = spark.read.parquet(data_dir("sf0.01") + "/tagged_posts.parquet")
    a = tg.split_posts(posts).select("post_id", "bucket", "is_train")
    b = tg.split_posts(posts.repartition(7)).select("post_id", "bucket", "is_train")
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.groupBy("post_id").agg(F.countDistinct("is_train").alias("n")).where("n > 1").count() == 0
    share = a.where("is_train").count() / a.count()
    assert 0.6 < share < 0.9


def test_label_index_orders_by_count_then_tag(spark):
    train = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "tags string")
    got = [tuple(r) for r in tg.tag_label_index(train).orderBy("label_index").collect()]
    assert got == [("c", 2, 0.0), ("a", 1, 1.0), ("b", 1, 2.0)]


def test_weighted_f1_example(spark):
    pred = spark.createDataFrame([(0, 0), (0, 0), (0, 1), (1, 1), (2, 1)], "tags int, predicted_tag int")
    got = tg.weighted_f1(pred).first()
    assert got.held_out_rows == 5
    assert abs(got.weighted_f1 - 0.5800) < 1e-4


def test_weighted_f1_matches_spark_evaluator(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    rows = [(float(i % 3), float((i * 7) % 4 % 3)) for i in range(40)]
    pred = spark.createDataFrame(rows, "tags double, predicted_tag double")
    ours = tg.weighted_f1(pred).first().weighted_f1
    theirs = MulticlassClassificationEvaluator(
        labelCol="tags", predictionCol="predicted_tag", metricName="f1"
    ).evaluate(pred)
    assert abs(ours - theirs) < 1e-12


@pytest.fixture(scope="module")
def fitted(spark):
    base = data_dir("sf0.01")
    return base, jobs.predict_tags(spark, base).collect()


def test_tagger_beats_twice_the_majority_baseline(spark, fitted):
    base, predictions = fitted
    train_labels = {r.tags for r in jobs.tag_label_index(spark, base).collect()}
    assert predictions and all(p.predicted_tag in train_labels for p in predictions)
    f1 = jobs.tagger_weighted_f1(spark, base).first()
    baseline = jobs.tagger_baseline_f1(spark, base).first()
    assert f1.held_out_rows == baseline.held_out_rows == len(predictions)
    assert f1.weighted_f1 >= 2 * baseline.baseline_f1
    confusion = jobs.tagger_confusion_counts(spark, base).collect()
    assert sum(r.rows for r in confusion) == len(predictions)


def test_vocabulary_comes_from_training_rows_only(spark, fitted):
    base, _ = fitted
    split = tg.split_posts(spark.read.parquet(base + "/tagged_posts.parquet"))
    vocab = {r.term for r in jobs.tagger_vocabulary(spark, base).collect()}
    train_tokens = {
        r.token
        for r in jobs.post_filtered_tokens(spark, base)
        .join(split.where("is_train").select("post_id").distinct(), "post_id", "left_semi")
        .collect()
    }
    assert vocab and vocab <= train_tokens


def test_saved_model_scores_untagged_posts(spark, fitted):
    base, _ = fitted
    untagged = spark.read.parquet(base + "/tagged_posts.parquet").where("tags IS NULL").count()
    scored = jobs.score_untagged_posts(spark, base).collect()
    assert len(scored) == untagged
    summary = dict(jobs.tagger_forest_model(spark, base).collect())
    assert sum(part.startswith("term ") for part in summary) == int(summary["vocabulary_size"]) > 0
    assert sum(part.startswith("tree ") for part in summary) == int(summary["trees"])
    assert summary["trees"] == "100" and summary["max_depth"] == "4"


def test_train_test_split_is_disjoint_and_covers(spark):
    posts = spark.read.parquet(data_dir("sf0.01") + "/tagged_posts.parquet")
    for key in (None, "post_id"):
        train, test = tg.train_test_split(posts, 0.75, 100, key)
        a, b = train.count(), test.count()
        assert a + b == posts.count()
        assert 0.6 < a / (a + b) < 0.9
    keyed_train, _ = tg.train_test_split(posts, 0.75, 100, "post_id")
    split = tg.split_posts(posts).where("is_train")
    assert sorted(r.post_id for r in keyed_train.where("tags IS NOT NULL").collect()) == sorted(
        r.post_id for r in split.collect()
    )


def test_command_line_runs_a_job(spark, scratch):
    from forumlens.__main__ import job_names, main

    assert "acceptance_rate" in job_names()
    assert main(["spam_posts_ranked", data_dir("sf0.001"), scratch + "/out"]) == 0
    assert spark.read.parquet(scratch + "/out").count() == jobs.spam_posts_ranked(spark, data_dir("sf0.001")).count()


def test_label_index_matches_string_indexer_and_decodes_back(spark):
    from pyspark.ml.feature import IndexToString, StringIndexer

    posts = spark.read.parquet(data_dir("sf0.01") + "/tagged_posts.parquet")
    train = tg.split_posts(posts).where("is_train")
    ours = [r.tags for r in tg.tag_label_index(train).orderBy("label_index").collect()]
    indexer = StringIndexer(inputCol="tags", outputCol="label", stringOrderType="frequencyDesc").fit(train)
    assert ours == list(indexer.labels)
    decoded = IndexToString(inputCol="label", outputCol="back", labels=indexer.labels).transform(
        indexer.transform(train)
    )
    assert decoded.where(F.col("back") != F.col("tags")).count() == 0


def test_classifiers_read_partitions_sized_by_posts_and_vocabulary(spark, scratch, monkeypatch):
    class Reader:
        """Stands in for a classifier and notes how its input is divided."""

        def fit(self, features):
            self.rows = features.rdd.glom().map(len).collect()
            return self

    monkeypatch.setattr(tg, "BINNED_PARTITION_BYTES", 100)
    posts = spark.createDataFrame([("alpha beta gamma delta epsilon", "x")] * 100, "post string, tags string")
    posts.write.parquet(scratch)
    reader = Reader()
    tg.fit_taggers(spark.read.parquet(scratch), [reader], min_df=1)
    assert len(reader.rows) == 100 * 5 * 4 // 100 and sum(reader.rows) == 100 and max(reader.rows) < 40
