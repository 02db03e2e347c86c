"""Stored tables across batches, streams and runs, and jobs that name their outputs."""

from __future__ import annotations

import datetime
import os
import subprocess
import sys

from pyspark.sql import functions as F

import forumlens.jobs as jobs
from forumlens.operators.validation import check_answers
from forumlens.plans import reports, tagger
from forumlens.sources.csvfiles import write_csv
from forumlens.sources.folders import new_version_folder
from forumlens.sources.tables import read_export
from forumlens.streaming import jobs as streams
from tests.conftest import data_dir


def test_a_second_feed_with_a_new_checkpoint_keeps_what_is_stored(spark, scratch):
    schema = "id bigint, text string, creation_date timestamp"
    asked = datetime.datetime(2024, 5, 1)
    for feed, ids in enumerate([range(1, 6), range(4, 11)]):
        spark.createDataFrame([(i, f"feed {feed}", asked) for i in ids], schema).write.parquet(f"{scratch}/feed{feed}")
        arriving = spark.readStream.schema(schema).parquet(f"{scratch}/feed{feed}")
        streams.run_available(streams.start_comments_ingest(arriving, f"{scratch}/table", f"{scratch}/checkpoint{feed}"))
    rows = streams.read_comments_table(spark, f"{scratch}/table", ["id", "text"]).collect()
    assert sorted((r.id, r.text) for r in rows) == [(i, "feed 0" if i < 6 else "feed 1") for i in range(1, 11)]


def test_profiles_merge_into_a_named_store(spark, scratch):
    first = jobs.latest_user_profiles(spark, data_dir("sf0.001"), store=scratch).count()
    both = jobs.latest_user_profiles(spark, data_dir("sf0.01"), store=scratch)
    wanted = read_export(spark, data_dir("sf0.001"), "site_users").select("id").unionAll(
        read_export(spark, data_dir("sf0.01"), "site_users").select("id")
    )
    assert first < both.count() == wanted.dropna().distinct().count()


def test_tag_cells_that_are_all_numbers_stay_text(spark, scratch):
    write_csv(spark.createDataFrame([("007", 3), ("12", 2)], "tags string, counts bigint"), new_version_folder(scratch))
    top = reports.top_tags_from_csv(spark, scratch)
    assert top.schema["tags"].dataType.simpleString() == "string"
    assert [r.tags for r in top.collect()] == ["007", "12"]


def test_a_parent_of_many_digits_is_not_malformed(spark):
    rows = [(1, "12345678901234567890", 2, 1), (1, " 7 ", 2, 1), (1, "7x", 2, 1), (1, None, 2, 1)]
    answers = spark.createDataFrame(rows, "owner_user_id int, parent_id string, post_type_id int, score int")
    assert [r.reason for r in check_answers(answers).collect()] == ["ok", "ok", "bad_parent", "bad_parent"]


def test_the_tagger_does_not_depend_on_how_rows_arrive(spark):
    split = tagger.split_posts(read_export(spark, data_dir("sf0.01"), "tagged_posts"))
    train, held = split.where("is_train").select("post", "tags"), split.where("not is_train")
    found = []
    for rows in (train, train.repartition(3).orderBy(F.desc("post"))):
        model = tagger.fit_tagger(rows, num_trees=5)
        found.append(sorted(map(tuple, tagger.predict(model, held, ["post_id"]).collect()), key=str))
    assert found[0] == found[1]


def test_site_exports_load_by_name_and_count_from_the_command_line(spark, scratch):
    folder = scratch.removeprefix("file:")
    os.makedirs(f"{folder}/exports")
    # An export made up for the test: id, accepted answer, title, tags.
    with open(f"{folder}/exports/post_questions.csv", "w", encoding="latin-1") as out:
        out.write('1,,"A title",caf\xe9\n2,,"Another",caf\xe9\n3,,"Third",spark\n')
    run = [sys.executable, "-m", "forumlens", "tag_counts", f"{folder}/exports", f"{folder}/result", "--set", f"output={folder}/counts"]
    subprocess.run(run, check=True, capture_output=True, timeout=120)
    assert {(r.tags, r.counts) for r in spark.read.parquet(f"{folder}/result").collect()} == {("café", 2), ("spark", 1)}
    assert [r.tags for r in jobs.top_tags(spark, "", output=f"{folder}/counts").collect()] == ["café", "spark"]


def test_checkpointing_jobs_run_without_a_checkpoint_folder():
    code = f"""
from pyspark.sql import SparkSession
import forumlens.jobs as jobs
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
for job in (jobs.post_term_counts, jobs.post_tfidf, jobs.question_top_terms_by_tag, jobs.spam_commenter_profiles):
    assert job(spark, {data_dir("sf0.001")!r}).columns
"""
    subprocess.run([sys.executable, "-c", code], check=True, capture_output=True, timeout=200)
