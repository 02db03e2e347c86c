"""Contributors of any period against exact counts; the risk of staying unanswered against what happened."""

from __future__ import annotations

import pytest

import forumlens.jobs as jobs
from forumlens.operators.periods import contributors_in_periods, daily_contributors, open_questions_hourly
from forumlens.plans.question_risk import HELD_OUT_FROM
from tests.conftest import data_dir, duck_for

EXACT = """
WITH made AS (
    SELECT DISTINCT creation_date::DATE AS day, user_id FROM (
        SELECT creation_date, owner_user_id AS user_id FROM post_questions
        UNION ALL SELECT creation_date, owner_user_id FROM post_answers
        UNION ALL SELECT creation_date, user_id FROM post_comments)
    WHERE user_id <> 0 AND creation_date IS NOT NULL),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM made)
SELECT d.day, n, count(DISTINCT user_id)
FROM days d CROSS JOIN (VALUES (1), (7), (30), (365)) lengths(n) LEFT JOIN made m ON m.day <= d.day AND m.day > d.day - n
GROUP BY ALL
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_contributors_of_any_period(spark, scale):
    exact = {(day, n): users for day, n, users in duck_for(data_dir(scale)).execute(EXACT).fetchall()}
    found = {(r.day, r.days): r.contributors for r in jobs.contributors_any_period(spark, data_dir(scale)).collect()}
    assert found.keys() == exact.keys()
    off = [(abs(found[k] - e), e) for k, e in exact.items()]
    assert all(o <= max(1, 0.1 * e) and (e or not o) for o, e in off)
    assert sum(o <= 0.05 * e for o, e in off) >= 0.95 * len(off)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_questions_likely_to_stay_unanswered_are_ranked_first(spark, scale):
    rows = jobs.unanswered_question_risk(spark, data_dir(scale)).collect()
    held_out = f"SELECT count(DISTINCT id) FROM post_questions WHERE creation_date >= '{HELD_OUT_FROM}'"
    assert len({r.question_id for r in rows}) == len(rows) == duck_for(data_dir(scale)).execute(held_out).fetchone()[0]
    without, answered = ([r.risk for r in rows if r.unanswered is is_open] for is_open in (True, False))
    right = sum((a > b) + (a == b) / 2 for a in without for b in answered)
    assert right >= 0.65 * len(without) * len(answered)
    assert abs(sum(r.risk for r in rows) - len(without)) <= 0.1 * len(rows)


def test_no_rows(spark):
    posts = spark.createDataFrame([], "id long, parent_id string, owner_user_id long, user_id long, creation_date timestamp")
    assert open_questions_hourly(posts, posts).collect() == []
    assert contributors_in_periods(daily_contributors(posts, posts, posts)).collect() == []
