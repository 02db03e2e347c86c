"""Small hand-built tables with ties, NULLs, repeats and user 0."""

from __future__ import annotations

import pytest

from forumlens.operators import answers as ans
from forumlens.operators import tags, users


@pytest.fixture(scope="module")
def site(spark):
    # Made-up users, posts, votes and comments for the test.
    u = spark.createDataFrame(
        [(1, "ann", 50, 10), (2, "bo", 900, 30), (3, "cy", 50, 30), (4, "di", None, 10), (5, "ann", 70, None)],
        "id bigint, display_name string, reputation int, views int",
    )
    a = spark.createDataFrame(
        [(10, 1), (11, 1), (12, 1), (20, 2), (20, 2), (21, 2), (30, 3), (40, None), (50, 5), (None, 5)],
        "id bigint, owner_user_id bigint",
    )
    q = spark.createDataFrame(
        [(100, 10), (101, 20), (102, None), (103, 40), (104, 50), (105, 50), (106, 99)],
        "id bigint, accepted_answer_id bigint",
    )
    v = spark.createDataFrame(
        [(1, 7, 12), (2, 7, 12), (3, 8, 12), (4, 9, 12), (5, 6, 2), (6, None, 12)],
        "id bigint, post_id bigint, vote_type_id int",
    )
    c = spark.createDataFrame(
        [(7, 500, 1), (8, 7, 0), (9, 7, None), (6, 8, 4)], "id bigint, post_id bigint, user_id bigint"
    )
    t = spark.createDataFrame(
        [("java",), ("java",), ("java",), ("c#|linq",), ("c#|linq",), ("Java",), (None,)], "tags string"
    )
    return u, a, q, v, c, t


def test_rankings_break_ties_by_id(site):
    u = site[0]
    assert [tuple(r) for r in users.most_viewed_users(u, 3).collect()] == [("bo", 30), ("cy", 30), ("ann", 10)]
    assert [tuple(r) for r in users.most_valuable_users(u, 3).collect()] == [("bo", 900), ("ann", 70), ("ann", 50)]


def test_acceptance_rate_counts_distinct_ids(site):
    _, a, q, *_ = site
    got = sorted(tuple(r) for r in ans.acceptance_rate(a, q).collect())
    assert [g[:3] for g in got] == [(1, 1, 3), (2, 1, 2), (5, 1, 1)]
    assert [round(g[3], 6) for g in got] == [33.333333, 50.0, 100.0]


def test_acceptance_rate_rows_counts_pairs(site):
    _, a, q, *_ = site
    got = sorted(tuple(r) for r in ans.acceptance_rate_rows(a, q).collect())
    assert got == [(1, 1, 3, 33), (2, 2, 3, 66), (5, 2, 1, 200)]


def test_tag_cells_stay_whole(site):
    t = site[5]
    got = [tuple(r) for r in tags.tag_counts(t).collect()]
    assert got == [("java", 3), ("c#|linq", 2), ("Java", 1), (None, 1)]
    top = [tuple(r) for r in tags.top_tags(tags.tag_counts(t), 3).collect()]
    assert top == [("java", 3), ("c#|linq", 2), ("Java", 1)]


def test_empty_tag_cell_joins_the_null_group(spark):
    t = spark.createDataFrame([("",), (None,), ("a ",), ("a",)], "tags string")
    got = {r.tags: r.counts for r in tags.tag_counts(t).collect()}
    assert got == {None: 2, "a ": 1, "a": 1}


def test_latest_profile_prefers_newer_snapshot_then_tie_break(spark):
    cols = "id bigint, display_name string, creation_date string, last_access_date string, reputation int, up_votes int, down_votes int, views int"
    rows = [
        (1, "old", "2008", "2009-01-01", 10, 1, 0, 5),
        (1, "new", "2008", "2010-01-01", 20, 2, 0, 6),
        (1, "new", "2008", "2010-01-01", 20, 2, 0, 6),
        (2, "b", "2008", None, 5, 1, 0, 1),
        (2, "a", "2008", None, 5, 1, 0, 1),
        (2, None, "2008", None, 5, 1, 0, 1),
        (3, "x", "2008", "2011-01-01", None, 1, 0, 1),
        (3, "y", "2008", "2011-01-01", 1, 1, 0, 1),
    ]
    got = {r.id: r.display_name for r in users.latest_user_profiles(spark.createDataFrame(rows, cols)).collect()}
    assert got == {1: "new", 2: "a", 3: "y"}


def test_leaderboard_ranks_one_to_k(spark):
    rates = spark.createDataFrame(
        [(1, 5, 10, 50.0), (2, 5, 5, 100.0), (3, 7, 7, 100.0), (4, 1, 1, 100.0)],
        "owner_user_id bigint, accepted_answers bigint, total_answers bigint, accepted_pct double",
    )
    got = [(r.owner_user_id, r["rank"]) for r in ans.accepted_answers_leaderboard(rates, 3).collect()]
    assert got == [(3, 1), (2, 2), (1, 3)]


def test_parent_ids_resolve_after_trimming(spark):
    from forumlens.functions.columns import parent_question_id

    df = spark.createDataFrame(
        [(" 12",), ("12 ",), ("",), (None,), ("n/a",), ("1.5",), ("99999999999999999999",)], "p string"
    )
    got = [r[0] for r in df.select(parent_question_id("p")).collect()]
    assert got == [12, 12, None, None, None, None, None]


def test_answers_per_question_gives_zero_when_unanswered(spark):
    a = spark.createDataFrame(
        [(1, 7, " 100"), (2, 7, "100"), (2, 7, "100"), (3, None, "100"), (4, 8, "n/a")],
        "id bigint, owner_user_id bigint, parent_id string",
    )
    q = spark.createDataFrame([(100, 3), (101, 0), (101, 0)], "id bigint, answer_count int")
    got = sorted(tuple(r) for r in ans.answers_per_question(a, q).collect())
    assert got == [(100, 3, 1), (101, 0, 0)]
    assert ans.answer_count_mismatch(a, q).count() == 0
