"""The site over time: questions waiting in each hour, contributors in any period.

Both reports first reduce the rows to one record per hour or day.  Only these records,
whose number depends on how long the site exists and not on its traffic, are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.columns import parent_question_id, utc_day
from forumlens.schemas import NO_USER
from forumlens.workspace import checkpointed

PERIODS = (1, 7, 30, 365)
SKETCH_LG_K = 12  # 4 KB a day, relative error about 1.6%


def _hour(time: Column | str) -> Column:
    """Whole hours since 1970, UTC."""
    return F.floor(F.unix_seconds(time) / 3600)


def open_questions_hourly(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Per UTC hour from the first question to the last: questions asked, and those still open at its end.

    A question is open from the hour it is asked in until the hour of its first answer,
    so it adds one to the first and takes one from the second; the sum so far is what is open.
    """
    asked = questions.where(F.col("id").isNotNull()).groupBy("id").agg(_hour(F.min("creation_date")).alias("asked"))
    first = (
        answers.where(F.col("id").isNotNull())
        .select(parent_question_id("parent_id").alias("id"), "creation_date")
        .dropna()
        .groupBy("id")
        .agg(_hour(F.min("creation_date")).alias("answered"))
    )
    answered = F.greatest("asked", "answered")  # an answer with an earlier time than its question ends it at once
    step = lambda hour, asked, change: F.struct(hour.alias("hour"), F.lit(asked).alias("asked"), F.lit(change).alias("change"))
    steps = asked.dropna().join(first, "id", "left").select(
        F.inline(F.array(step(F.col("asked"), 1, 1), step(F.when(F.col("answered").isNotNull(), answered), 0, -1)))
    )
    counted = checkpointed(
        steps.where(F.col("hour").isNotNull()).groupBy("hour").agg(F.sum("asked").alias("asked"), F.sum("change").alias("change"))
    )
    span = counted.where(F.col("asked") > 0).agg(F.min("hour").alias("a"), F.max("hour").alias("z"))
    hours = span.select(F.explode(F.sequence("a", "z")).alias("hour")).join(counted, "hour", "left")
    return hours.select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour"),
        F.coalesce("asked", F.lit(0)).cast("bigint").alias("asked"),
        F.sum(F.coalesce("change", F.lit(0))).over(Window.orderBy("hour")).cast("bigint").alias("open"),
    )


def daily_contributors(questions: DataFrame, answers: DataFrame, comments: DataFrame) -> DataFrame:
    """Per UTC day with a contribution: a sketch of the users who asked, answered or commented."""
    made = [
        posts.select(utc_day("creation_date").alias("day"), F.col(user).alias("user_id")).dropna()
        for posts, user in ((questions, "owner_user_id"), (answers, "owner_user_id"), (comments, "user_id"))
    ]
    made = made[0].union(made[1]).union(made[2]).where(F.col("user_id") != NO_USER)
    return made.groupBy("day").agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_LG_K)).alias("users"))


def contributors_in_periods(daily: DataFrame, lengths: Sequence[int] = PERIODS) -> DataFrame:
    """Estimated contributors of each period of ``lengths`` days, by the day it ends with.

    ``daily`` holds the sketches of ``daily_contributors``.  As a user counts once however
    often they are merged, two overlapping periods whose length is a power of two cover
    any period: a year takes nine merges a day, not 364.
    """
    span = daily.agg(F.min("day").alias("a"), F.max("day").alias("z"))
    days = span.select(F.explode(F.sequence("a", "z")).alias("day")).join(daily, "day", "left")

    def with_earlier(shift: int) -> Column:
        earlier = F.lag("users", shift).over(Window.orderBy("day"))
        return F.coalesce(F.hll_union("users", earlier), "users", earlier)

    covered = 1
    for length in sorted(lengths):
        while 2 * covered <= length:
            days = days.withColumn("users", with_earlier(covered))
            covered *= 2
        whole = with_earlier(length - covered) if length > covered else F.col("users")
        days = days.withColumn(f"_{length}", F.coalesce(F.hll_sketch_estimate(whole), F.lit(0)).cast("bigint"))
    each = [F.struct(F.lit(n).alias("days"), F.col(f"_{n}").alias("contributors")) for n in lengths]
    return days.select("day", F.inline(F.array(*each)))
