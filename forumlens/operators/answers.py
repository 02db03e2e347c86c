"""Answers, accepted answers and acceptance rates.

An answer is accepted when its id equals the ``accepted_answer_id`` of some
question.  Two ways of counting exist and both are kept:

* distinct (``acceptance_rate``): answer ids count once per owner however
  often they are exported or accepted; the share is a double percentage;
* rows (``acceptance_rate_rows``): every answer row counts, every (answer
  row, accepting question row) pair counts, and the percentage is truncated
  to a whole number, so it can pass 100.

Plans join on the answer id, where keys are nearly unique, and aggregate by
owner only after map-side partial aggregation, so an owner holding a large
share of all answers costs one row per partition in the owner shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.columns import parent_question_id, percent
from forumlens.operators.ranking import ranked


def accepted_ids(questions: DataFrame) -> DataFrame:
    """Distinct non-NULL accepted answer ids, as ``id``."""
    return (
        questions.select(F.col("accepted_answer_id").alias("id"))
        .where(F.col("id").isNotNull())
        .distinct()
    )


def answer_totals(answers: DataFrame) -> DataFrame:
    """Distinct non-NULL answer ids per owner; NULL owners form one group.

    An owner whose rows all have NULL ids gets 0.
    """
    return answers.groupBy("owner_user_id").agg(F.count_distinct("id").alias("total_answers"))


def accepted_answer_totals(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Distinct accepted answer ids per non-NULL owner (owners with none left out).

    The semi join keeps each answer row once however many questions accept
    it; the distinct count then runs on rows already partitioned by id.
    """
    owned = answers.select("owner_user_id", "id").where(
        F.col("owner_user_id").isNotNull() & F.col("id").isNotNull()
    )
    # Copies of an answer collapse map-side before the join shuffles them.
    accepted = owned.distinct().join(accepted_ids(questions), "id", "left_semi")
    return accepted.groupBy("owner_user_id").agg(
        F.count_distinct("id").alias("accepted_answers")
    )


def owner_answer_stats(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Per non-NULL owner: total_answers and accepted_answers, both distinct ids, in one pass."""
    # Copies collapse map-side before any shuffle, so an id repeated in a
    # large share of the rows never lands whole in one task.
    owned = (
        answers.select("id", "owner_user_id")
        .where(F.col("owner_user_id").isNotNull() & F.col("id").isNotNull())
        .distinct()
    )
    flagged = owned.join(
        accepted_ids(questions).withColumn("_acc", F.lit(1)), "id", "left"
    )
    return flagged.groupBy("owner_user_id").agg(
        F.count("id").alias("total_answers"),
        F.count("_acc").alias("accepted_answers"),
    )


def rate_from_totals(totals: DataFrame, accepted: DataFrame) -> DataFrame:
    """Join per-owner totals to accepted totals and add the percentage.

    Owners with nothing accepted, and the NULL owner, drop out of the join.
    """
    joined = accepted.where(F.col("accepted_answers") > 0).join(
        totals.where(F.col("owner_user_id").isNotNull()), "owner_user_id"
    )
    return joined.select(
        "owner_user_id",
        "accepted_answers",
        "total_answers",
        percent("accepted_answers", "total_answers").alias("accepted_pct"),
    )


def acceptance_rate(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Per owner with an accepted answer: accepted_answers, total_answers, accepted_pct.

    Counts are distinct answer ids; ``accepted_pct`` is ``100 * accepted /
    total`` as a double, in (0, 100].
    """
    stats = owner_answer_stats(answers, questions).where(F.col("accepted_answers") > 0)
    return stats.select(
        "owner_user_id",
        "accepted_answers",
        "total_answers",
        percent("accepted_answers", "total_answers").alias("accepted_pct"),
    )


def answer_rows_per_owner(answers: DataFrame) -> DataFrame:
    """Answer rows with a non-NULL id per owner, repeats included; NULL owners form one group."""
    return answers.groupBy("owner_user_id").agg(F.count("id").alias("answer_rows"))


def accepted_answer_pairs(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """One row per (answer row, question row) where the question accepted the answer.

    Repeated rows on either side multiply pairs; NULL ids never match.
    """
    a = answers.select(F.col("id").alias("answer_id"), "owner_user_id").where(
        F.col("answer_id").isNotNull()
    )
    q = questions.select(
        F.col("accepted_answer_id").alias("answer_id"), F.col("id").alias("question_id")
    ).where(F.col("answer_id").isNotNull())
    return a.join(q, "answer_id").select("answer_id", "owner_user_id", "question_id")


def acceptance_rate_rows(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Row-counting acceptance: pairs against answer rows, truncated percentage.

    Both sides are counted per key before the join, so the pair count is a
    product of two counts and no pair row is ever built.
    """
    # Rows are counted per (id, owner) map-side first, so copies of one
    # answer never land whole in one task.
    rows = (
        answers.where(F.col("owner_user_id").isNotNull() & F.col("id").isNotNull())
        .groupBy("id", "owner_user_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    acceptors = (
        questions.where(F.col("accepted_answer_id").isNotNull())
        .groupBy(F.col("accepted_answer_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("_q"))
    )
    per_owner = (
        rows.join(acceptors, "id", "left")
        .groupBy("owner_user_id")
        .agg(
            F.sum("_rows").alias("total_answers"),
            F.sum(F.col("_rows") * F.coalesce(F.col("_q"), F.lit(0))).alias("accepted_answers"),
        )
        .where(F.col("accepted_answers") > 0)
    )
    return per_owner.select(
        "owner_user_id",
        F.col("accepted_answers").cast("bigint").alias("accepted_answers"),
        F.col("total_answers").cast("bigint").alias("total_answers"),
        percent("accepted_answers", "total_answers", truncate=True).alias("accepted_pct"),
    )


def accepted_answers_leaderboard(rates: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` owners with most accepted answers, then higher share, then lower id, ranked."""
    order = [
        F.col("accepted_answers").desc(),
        F.col("accepted_pct").desc(),
        F.col("owner_user_id").asc(),
    ]
    return ranked(rates, order, k)


def _answers_by_question(answers: DataFrame) -> DataFrame:
    return answers.select(
        parent_question_id("parent_id").alias("question_id"), "id", "owner_user_id"
    ).where(F.col("question_id").isNotNull())


def answers_per_question(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Per question id: distinct answers and distinct answerers (0 when none).

    The textual parent id is resolved first; answers whose parent names no
    question are left out.
    """
    per_parent = _answers_by_question(answers).groupBy("question_id").agg(
        F.count_distinct("id").alias("answers"),
        F.count_distinct("owner_user_id").alias("answerers"),
    )
    qids = questions.select(F.col("id").alias("question_id")).where(
        F.col("question_id").isNotNull()
    ).distinct()
    return qids.join(per_parent, "question_id", "left").select(
        "question_id",
        F.coalesce("answers", F.lit(0)).cast("bigint").alias("answers"),
        F.coalesce("answerers", F.lit(0)).cast("bigint").alias("answerers"),
    )


def answer_count_mismatch(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Questions whose stated answer_count differs from the distinct answers found."""
    found = _answers_by_question(answers).groupBy("question_id").agg(
        F.count_distinct("id").alias("found")
    )
    stated = (
        questions.select(F.col("id").alias("question_id"), "answer_count")
        .where(F.col("answer_count").isNotNull() & F.col("question_id").isNotNull())
        .distinct()
    )
    return (
        stated.join(found, "question_id", "left")
        .select("question_id", "answer_count", F.coalesce("found", F.lit(0)).cast("bigint").alias("found"))
        .where(F.col("found") != F.col("answer_count"))
    )


def orphan_accepted_answers(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Distinct (question, accepted answer) pairs whose answer is not in the export."""
    accepted = (
        questions.select(F.col("id").alias("question_id"), "accepted_answer_id")
        .where(F.col("accepted_answer_id").isNotNull())
        .distinct()
    )
    known = answers.select(F.col("id").alias("accepted_answer_id")).where(
        F.col("accepted_answer_id").isNotNull()
    )
    known = known.distinct()
    return accepted.join(known, "accepted_answer_id", "left_anti").select(
        "question_id", "accepted_answer_id"
    )


def answer_latency(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """How fast questions get answers.

    One row per question id with at least one answer in the export:
    question_id, answers (distinct answer ids), first_answer_hours (hours
    from the question to its earliest answer) and accepted_answer_hours
    (hours to the accepted answer; NULL when none is accepted or the
    accepted answer is missing from the export).  Times are exact to the
    microsecond.
    """
    micros_per_hour = 3_600_000_000.0
    q = (
        questions.select(
            F.col("id").alias("question_id"),
            "accepted_answer_id",
            F.unix_micros("creation_date").alias("_q_us"),
        )
        .where(F.col("question_id").isNotNull())
        .dropDuplicates(["question_id"])
    )
    resolved = answers.select(
        parent_question_id("parent_id").alias("question_id"), "id", F.unix_micros("creation_date").alias("_a_us")
    ).where(F.col("question_id").isNotNull())
    first = resolved.groupBy("question_id").agg(
        F.min("_a_us").alias("_first_us"), F.count_distinct("id").alias("answers")
    )
    created = (
        answers.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("accepted_answer_id"))
        .agg(F.min(F.unix_micros("creation_date")).alias("_acc_us"))
    )
    # Most questions accept no answer; only the others take part in this join.
    accepted = q.where(F.col("accepted_answer_id").isNotNull()).join(created, "accepted_answer_id")
    return (
        q.join(first, "question_id")
        .join(accepted.select("question_id", "_acc_us"), "question_id", "left")
        .select(
            "question_id",
            "answers",
            ((F.col("_first_us") - F.col("_q_us")) / micros_per_hour).alias("first_answer_hours"),
            ((F.col("_acc_us") - F.col("_q_us")) / micros_per_hour).alias("accepted_answer_hours"),
        )
    )
