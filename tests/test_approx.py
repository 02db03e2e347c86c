"""Approximate counts stay within their stated error bounds."""

from __future__ import annotations

import math

import pytest

import forumlens.jobs as jobs
from tests.conftest import data_dir, duck_for


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_answers_per_owner_within_bounds(spark, scale):
    base = data_dir(scale)
    est = {r.owner_user_id: r.approx_answers for r in jobs.approx_answers_per_owner(spark, base).collect()}
    exact = dict(
        duck_for(base)
        .execute(
            "SELECT owner_user_id, count(DISTINCT id) FROM post_answers WHERE owner_user_id IS NOT NULL GROUP BY 1"
        )
        .fetchall()
    )
    assert est.keys() == exact.keys()
    rel = []
    for k, e in exact.items():
        assert abs(est[k] - e) <= 0.15 * e + 1
        if e:
            rel.append(((est[k] - e) / e) ** 2)
    assert math.sqrt(sum(rel) / len(rel)) <= 0.05


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_commenters_per_post_within_bounds(spark, scale):
    base = data_dir(scale)
    est = {r.post_id: r.approx_commenters for r in jobs.approx_distinct_commenters_per_post(spark, base).collect()}
    exact = dict(
        duck_for(base)
        .execute(
            "SELECT post_id, count(DISTINCT CASE WHEN user_id <> 0 THEN user_id END) FROM post_comments GROUP BY 1"
        )
        .fetchall()
    )
    assert est.keys() == exact.keys()
    rel = [((est[k] - e) / e) ** 2 for k, e in exact.items() if e]
    assert all(abs(est[k] - e) <= 0.15 * e + 1 for k, e in exact.items())
    assert math.sqrt(sum(rel) / len(rel)) <= 0.05


def test_distinct_tag_cells_within_bounds(spark):
    base = data_dir("sf0.1")
    est = jobs.approx_distinct_tag_cells(spark, base).first().approx_cells
    (exact,) = duck_for(base).execute(
        "SELECT count(DISTINCT tags) FROM post_questions WHERE tags <> ''"
    ).fetchone()
    assert abs(est - exact) <= max(0.05 * exact, 2)


def test_approx_top_tags_within_bounds(spark):
    base = data_dir("sf0.1")
    con = duck_for(base)
    (total,) = con.execute("SELECT count(*) FROM post_questions").fetchone()
    exact = dict(con.execute("SELECT nullif(tags, ''), count(*) FROM post_questions GROUP BY 1").fetchall())
    kth = sorted(exact.values(), reverse=True)[99]
    got = {r.tags: r.approx_counts for r in jobs.approx_top_tags(spark, base).collect()}
    assert len(got) == 100
    for tag, n in got.items():
        assert abs(n - exact[tag]) <= 0.001 * total
        assert exact[tag] >= kth - 0.002 * total
    for tag, n in exact.items():
        if n > kth + 0.002 * total:
            assert tag in got


def test_acceptance_sample_is_ten_rows_of_the_rate(spark):
    base = data_dir("sf0.01")
    sample = jobs.acceptance_rate_sample(spark, base).collect()
    full = {tuple(r) for r in jobs.acceptance_rate(spark, base).collect()}
    assert len(sample) == min(10, len(full)) == len({tuple(r) for r in sample})
    assert {tuple(r) for r in sample} <= full
