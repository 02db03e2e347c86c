"""Stored reports and the nightly run."""

from __future__ import annotations

import forumlens.jobs as jobs
from tests.conftest import data_dir


def test_nightly_run_writes_every_report(spark):
    base = data_dir("sf0.01")
    got = {r.report: r.rows for r in jobs.nightly_site_reports(spark, base).collect()}
    assert got["most_viewed_users"] == 100 and got["most_valuable_users"] == 100
    assert got["acceptance_rate"] == jobs.acceptance_rate_rows(spark, base).count()
    assert got["spam_vote_commenters"] == jobs.spam_vote_commenters(spark, base).count()
    assert got["tag_counts"] == jobs.tag_counts_distinct_questions(spark, base).count()


def test_validation_counts_cover_every_row(spark):
    base = data_dir("odd")
    got = {r.reason: r.rows for r in jobs.validate_answers_export(spark, base).collect()}
    assert sum(got.values()) == spark.read.parquet(base + "/post_answers.parquet").count()
    assert set(got) <= {"ok", "no_owner", "bad_parent", "wrong_type", "no_score"}


def test_question_text_table_is_bucketed_by_id(spark):
    base = data_dir("sf0.001")
    table = jobs.question_plain_text(spark, base)
    plan = table.groupBy("id").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
