"""Properties that hold for any input, checked on generated tables."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from forumlens.operators import answers as ans
from forumlens.operators import tags, users

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

ids = st.one_of(st.none(), st.integers(min_value=1, max_value=30))
answer_rows = st.lists(st.tuples(ids, ids), max_size=40)
question_rows = st.lists(st.tuples(st.integers(1, 50), ids), max_size=30)
tag_values = st.lists(st.one_of(st.none(), st.sampled_from(["java", "Java", "java ", "", "c#|linq", "crème"])), max_size=40)


def _tables(spark, a, q):
    return (
        spark.createDataFrame(a, "id bigint, owner_user_id bigint"),
        spark.createDataFrame(q, "id bigint, accepted_answer_id bigint"),
    )


@SETTINGS
@given(a=answer_rows, q=question_rows)
def test_acceptance_share_is_a_percentage(spark, a, q):
    answers, questions = _tables(spark, a, q)
    for r in ans.acceptance_rate(answers, questions).collect():
        assert 0 < r.accepted_pct <= 100
        assert 0 < r.accepted_answers <= r.total_answers


@SETTINGS
@given(a=answer_rows, q=question_rows)
def test_row_and_distinct_counts_agree_when_ids_are_unique(spark, a, q):
    seen, unique_a = set(), []
    for row in a:
        if row[0] not in seen:
            seen.add(row[0])
            unique_a.append(row)
    accepted = set()
    unique_q = []
    for row in q:
        if row[1] not in accepted:
            accepted.add(row[1])
            unique_q.append(row)
    answers, questions = _tables(spark, unique_a, unique_q)
    distinct = {r.owner_user_id: (r.accepted_answers, r.total_answers) for r in ans.acceptance_rate(answers, questions).collect()}
    rows = {r.owner_user_id: (r.accepted_answers, r.total_answers) for r in ans.acceptance_rate_rows(answers, questions).collect()}
    assert distinct == rows


@SETTINGS
@given(values=tag_values)
def test_tag_counts_sum_to_rows_and_match_a_counter(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "tags string")
    got = {r.tags: r.counts for r in tags.tag_counts(df).collect()}
    assert sum(got.values()) == len(values)
    assert got == dict(Counter(None if v in (None, "") else v for v in values))


@SETTINGS
@given(a=answer_rows, q=question_rows, parts=st.integers(1, 5))
def test_results_do_not_depend_on_partitioning(spark, a, q, parts):
    answers, questions = _tables(spark, a, q)
    once = sorted(map(tuple, ans.acceptance_rate_rows(answers, questions).collect()))
    again = sorted(map(tuple, ans.acceptance_rate_rows(answers.repartition(parts), questions.repartition(parts)).collect()))
    assert once == again


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(st.integers(1, 5), st.one_of(st.none(), st.sampled_from(["a", "b"])), st.one_of(st.none(), st.integers(0, 3))),
        max_size=25,
    ),
    parts=st.integers(1, 4),
)
def test_top_k_is_the_sorted_prefix(spark, rows, parts):
    df = spark.createDataFrame(rows, "id bigint, display_name string, views int").repartition(parts)
    got = [tuple(r) for r in users.most_viewed_users(df, 5).collect()]
    ordered = sorted(rows, key=lambda r: (r[2] is None, -(r[2] or 0), r[0], r[1] is None, r[1] or ""))
    assert got == [(r[1], r[2]) for r in ordered[:5]]
