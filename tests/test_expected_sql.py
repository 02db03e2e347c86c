"""Every job whose result is stated as SQL returns the rows DuckDB computes from that SQL."""

from __future__ import annotations

import pytest

import forumlens.jobs as jobs
from forumlens.operators.sql import expected_names, expected_sql
from tests.conftest import data_dir, duck_for
from tests.helpers import assert_same_rows

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def ducks():
    return {s: duck_for(data_dir(s)) for s in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", expected_names())
def test_job_matches_expected_sql(spark, ducks, name, scale):
    base = data_dir(scale)
    ours = getattr(jobs, name)(spark, base).collect()
    expected = ducks[scale].execute(expected_sql(name)).fetchall()
    assert_same_rows(ours, expected)


def test_ordered_jobs_keep_their_order(spark):
    base = data_dir("sf0.01")
    rows = jobs.users_by_views(spark, base).collect()
    keys = [(-(r.views if r.views is not None else -(10**12)), r.id) for r in rows]
    assert keys == sorted(keys)
    tags = jobs.tag_counts_distinct_questions(spark, base).collect()
    counts = [r.questions for r in tags]
    assert counts == sorted(counts, reverse=True)
    top = jobs.most_viewed_users(spark, base).collect()
    views = [r.views for r in top if r.views is not None]
    assert views == sorted(views, reverse=True)
