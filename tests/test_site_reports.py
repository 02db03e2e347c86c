"""Named site reports from delimited exports, and the choice between two taggers."""

from __future__ import annotations

from collections import Counter

import forumlens.jobs as jobs
from forumlens.plans import tagger
from forumlens.plans.site_reports import publish_site_reports, read_site_reports
from forumlens.workspace import database_name
from tests.conftest import data_dir

# Rows made up for the test; the comma in a name shifts that line's later fields.
EXPORTS = {
    "user_data": ["1,Ann,,,50,0,0,7", "2,Lee, Bo,,,90,0,0,9", "2,Lee, Bo,,,90,0,0,9"],
    "post_answers": ["11,1,10,2,0", "12,1,10,2,0", "13,2,10,2,0"],
    "post_questions": ["10,11", "20,"],
    "votes": ["1,10,12", "2,20,2"],
    "comments": ["10,5,1", "10,5,0"],
}
QUESTIONS = ['10,11,"a, b","x|y"', "20,,t,"]


def test_reports_are_replaced_and_found_by_name(spark, scratch):
    exports = {}
    for table, lines in EXPORTS.items():
        exports[table] = f"{scratch}/{table}"
        spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(exports[table])
    spark.createDataFrame([(line,) for line in QUESTIONS], "value string").coalesce(1).write.text(f"{scratch}/questions")
    database, names = database_name("site"), {"tag_counts": "cells"}
    want = Counter(
        [("most_viewed_users", "Ann", None, None, 7.0)]
        + [("most_viewed_users", "Lee", None, None, 0.0)] * 2
        + [("most_valuable_users", "Ann", None, None, 50.0)]
        + [("most_valuable_users", "Lee", None, None, None)] * 2
        + [("acceptance_rate", None, 1, None, 50.0), ("spam_vote_commenters", None, 1, 10, None)]
        + [("tag_counts", "x|y", None, None, 1.0), ("tag_counts", None, None, None, 1.0)]
    )
    for _ in range(2):
        publish_site_reports(spark, database, exports, f"{scratch}/questions", names, f"{scratch}/site")
        assert Counter(map(tuple, read_site_reports(spark, database, names).collect())) == want
    assert spark.table(f"{database}.cells").count() == 2


def test_the_better_tagger_is_chosen_and_saved(spark, scratch):
    rows = {r.model: r for r in jobs.tagger_model_selection(spark, data_dir("sf0.01"), scratch).collect()}
    assert rows.keys() == {"forest", "logistic"} and all(0 <= r.cv_f1 <= 1 for r in rows.values())
    best = max(rows.values(), key=lambda r: r.cv_f1)
    assert [r.model for r in rows.values() if r.chosen] == [best.model]
    assert [r.model for r in rows.values() if r.held_out_f1 is not None] == [best.model]
    baseline = jobs.tagger_baseline_f1(spark, data_dir("sf0.01")).first().baseline_f1
    assert best.held_out_f1 >= 2 * baseline
    assert tagger.has_model(spark, scratch)
