"""Plan shapes that keep large, skewed exports cheap.

With broadcasts off (the plan a large cluster gets), rows read from an
export must not reach a shuffle before a map-side aggregate has collapsed
them, so a group of copies that holds a large share of all rows costs one
row per partition.  Filters must reach the parquet scans.
"""

from __future__ import annotations

import re

import pytest

import forumlens.jobs as jobs
from forumlens.operators.users import most_viewed_users
from forumlens.sources.tables import read_export
from tests.conftest import data_dir

COLLAPSE_FIRST = [
    "acceptance_rate_rows",
    "answer_rows_per_owner",
    "spam_vote_commenters",
    "spam_post_commenters",
    "spam_posts_ranked",
    "spam_commenters_ranked",
    "tag_counts_distinct_questions",
    "vote_type_counts",
    "vote_type_daily_trend",
    "most_viewed_users_distinct",
    "answers_per_question",
    "question_vocabulary",
    "latest_user_profiles",
    "user_activity_summary",
    "orphan_accepted_answers",
    "question_top_terms_by_tag",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def raw_shuffles(plan: str) -> list[str]:
    """Exchanges whose input reaches a file scan with no aggregate in between."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Exchange" not in line or "BroadcastExchange" in line:
            continue
        depth = len(line) - len(line.lstrip(" :+-"))
        for below in lines[i + 1:]:
            d = len(below) - len(below.lstrip(" :+-"))
            if d <= depth:
                break
            if "Aggregate" in below or "Exchange" in below:
                break
            if "FileScan" in below:
                found.append(re.sub(r"\s+", " ", below.strip()))
                break
    return found


@pytest.fixture(scope="module")
def no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


@pytest.mark.parametrize("name", COLLAPSE_FIRST)
def test_rows_are_collapsed_before_every_shuffle(no_broadcast, name):
    plan = _plan(getattr(jobs, name)(no_broadcast, data_dir("sf0.01")))
    # The fixed list of vote types has one row per type; nothing could be collapsed.
    assert [s for s in raw_shuffles(plan) if "vote_types.parquet" not in s] == [], plan


def test_top_k_reports_never_sort_everything(spark):
    plan = _plan(most_viewed_users(read_export(spark, data_dir("sf0.01"), "site_users")))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(jobs.spam_votes(spark, data_dir("sf0.01")).select("post_id"))
    assert "PushedFilters: [IsNotNull(vote_type_id), EqualTo(vote_type_id,12)]" in plan
    assert "ReadSchema: struct<post_id:bigint,vote_type_id:int>" in plan


def test_the_check_sees_raw_shuffles(no_broadcast):
    # Every pair row is output, so the answer rows themselves must be shuffled.
    plan = _plan(jobs.accepted_answer_pairs(no_broadcast, data_dir("sf0.01")))
    assert any("post_answers" in s for s in raw_shuffles(plan))
