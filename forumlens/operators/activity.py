"""One line per user: current profile with answer, acceptance and comment counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.columns import utc_month
from forumlens.operators.answers import owner_answer_stats
from forumlens.schemas import NO_USER


def user_activity_summary(
    profiles: DataFrame, answers: DataFrame, questions: DataFrame, comments: DataFrame
) -> DataFrame:
    """Per user id of ``profiles``: name, reputation, views, answers, accepted_answers, comments.

    Counts are distinct ids; users without activity get 0, and activity by
    ids missing from the profiles is ignored.
    """
    stats = owner_answer_stats(answers, questions).withColumnRenamed("owner_user_id", "id")
    commented = (
        comments.select(F.col("user_id").alias("id"), F.col("id").alias("_cid"))
        .where(F.col("id").isNotNull() & F.col("_cid").isNotNull())
        .groupBy("id")
        .agg(F.count_distinct("_cid").alias("comments"))
    )
    return (
        profiles.select("id", "display_name", "reputation", "views")
        .join(stats, "id", "left")
        .join(commented, "id", "left")
        .select(
            "id",
            "display_name",
            "reputation",
            "views",
            F.coalesce("total_answers", F.lit(0)).cast("bigint").alias("answers"),
            F.coalesce("accepted_answers", F.lit(0)).cast("bigint").alias("accepted_answers"),
            F.coalesce("comments", F.lit(0)).cast("bigint").alias("comments"),
        )
    )


def reputation_band(col: str = "reputation"):
    """Lower bound of a reputation's power-of-ten band: 1, 10, 100...; 0 below 1; NULL when unknown."""
    rep = F.col(col)
    digits = F.length(rep.cast("string"))
    return F.when(rep >= 1, F.pow(F.lit(10), digits - 1).cast("bigint")).when(rep.isNotNull(), F.lit(0).cast("bigint"))


def user_reputation_bands(summary: DataFrame) -> DataFrame:
    """Users per reputation band with their answers, accepted answers and share of all answers.

    ``summary`` is ``user_activity_summary``.  Columns: reputation_band
    (NULL for unknown reputation), users, answers, accepted_answers and
    answer_share (the band's answers over all users' answers; NULL when no
    user answered).  The share window runs over one row per band.
    """
    bands = summary.groupBy(reputation_band().alias("reputation_band")).agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("answers").cast("bigint").alias("answers"),
        F.sum("accepted_answers").cast("bigint").alias("accepted_answers"),
    )
    everyone = Window.partitionBy()
    return bands.withColumn(
        "answer_share", F.try_divide(F.col("answers").cast("double"), F.sum("answers").over(everyone).cast("double"))
    ).orderBy(F.col("reputation_band").asc_nulls_last())


def contributor_retention(questions: DataFrame, answers: DataFrame, comments: DataFrame) -> DataFrame:
    """Per cohort and months since: how many of its users contributed, and their share of the cohort.

    A user's cohort is the month (UTC) of their first question, answer or comment.
    Columns: cohort, months_since, users, share; months without any user are left out.

    Contributions collapse to one row per user and month before they are shuffled, so
    a user's list holds no more than the months that the site exists.
    """
    active = [
        posts.select(F.col(user).alias("user_id"), utc_month("creation_date").alias("month")).dropna().distinct()
        for posts, user in ((questions, "owner_user_id"), (answers, "owner_user_id"), (comments, "user_id"))
    ]
    active = active[0].union(active[1]).union(active[2]).where(F.col("user_id") != NO_USER)
    months = active.groupBy("user_id").agg(F.collect_set("month").alias("months"))
    visits = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    counted = visits.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("users"))
    starters = F.max(F.when(F.col("cohort") == F.col("month"), F.col("users"))).over(Window.partitionBy("cohort"))
    return counted.select(
        "cohort",
        F.round(F.months_between("month", "cohort")).cast("int").alias("months_since"),
        "users",
        (F.col("users") / starters).alias("share"),
    )
