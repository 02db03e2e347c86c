"""What users were doing, and who they were, at the time: sittings and past reputation.

A user can hold a large share of all rows.  So nothing here puts a user's rows in order
in one place: rows are first cut by user and stretch of time, and only one summary per
stretch is ordered per user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.columns import utc_day
from forumlens.operators.threads import current_answers
from forumlens.schemas import NO_USER

SESSION_GAP_HOURS = 2


def contributor_sessions(
    questions: DataFrame, answers: DataFrame, comments: DataFrame, gap_hours: int = SESSION_GAP_HOURS
) -> DataFrame:
    """Per sitting of a user: its first and last contribution and how many of each kind it holds.

    A sitting goes on while a contribution follows the one before by at most
    ``gap_hours``.  Contributions within one stretch of that length on the clock always
    belong together, so they are counted first; what is left to put in order is at most
    one row per user and stretch.
    """
    kinds = {
        "questions": questions.select("id", F.col("owner_user_id").alias("user_id"), "creation_date"),
        "answers": current_answers(answers).select("id", F.col("owner_user_id").alias("user_id"), "creation_date"),
        "comments": comments.select("id", "user_id", "creation_date"),
    }
    made = None
    for kind, rows in kinds.items():
        rows = rows.where(F.col("id").isNotNull()).dropDuplicates(["id"]).drop("id").dropna()
        rows = rows.where(F.col("user_id") != NO_USER).withColumn("kind", F.lit(kind))
        made = rows if made is None else made.unionByName(rows)

    gap = gap_hours * 3_600_000_000
    at = F.unix_micros("creation_date")
    counts = [F.count(F.when(F.col("kind") == kind, 1)).alias(kind) for kind in kinds]
    stretches = made.groupBy("user_id", F.floor(at / F.lit(gap)).alias("_stretch")).agg(
        F.min("creation_date").alias("first"), F.max("creation_date").alias("last"), *counts
    )
    in_order = Window.partitionBy("user_id").orderBy("_stretch")
    waited = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = F.coalesce(waited > gap, F.lit(True)).cast("int")
    numbered = stretches.withColumn("_starts", starts).withColumn("_session", F.sum("_starts").over(in_order))
    return numbered.groupBy("user_id", "_session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        *[F.sum(kind).alias(kind) for kind in kinds],
    ).drop("_session")


def snapshot_time(text: Column | str) -> Column:
    """The UTC time written as ``YYYY-MM-DD HH:MM:SS``, NULL for anything else."""
    c = F.col(text) if isinstance(text, str) else text
    written = F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"), c)
    return F.try_to_timestamp(F.concat(written, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))


def reputation_at_answer(answers: DataFrame, users: DataFrame) -> DataFrame:
    """Per answer with an owner: the owner's latest profile snapshot that is no later than the answer.

    Snapshot columns are NULL where there is none so early.  Answers meet the snapshots
    of their own day; the last one before that day comes from a list with one row per
    user and day.
    """
    # Of snapshots of the same time, the current profile's order prefers high figures, NULL lowest.
    snapshots = users.select(
        F.col("id").alias("user_id"),
        snapshot_time("last_access_date").alias("at"),
        F.struct(F.col("last_access_date").alias("snapshot_date"), "reputation", "views").alias("snapshot"),
    ).dropna(subset=["user_id", "at"])
    snapshots = snapshots.groupBy("user_id", "at").agg(F.max("snapshot").alias("snapshot"))
    given = current_answers(answers).where(F.col("owner_user_id").isNotNull())
    given = given.select(F.col("owner_user_id").alias("user_id"), F.col("creation_date").alias("at"), F.col("id").alias("answer_id"))
    events = snapshots.unionByName(given, allowMissingColumns=True).withColumn("day", utc_day("at"))

    last = F.max_by("snapshot", F.when(F.col("snapshot").isNotNull(), F.col("at")))
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("user_id", "day").agg(last.alias("_last"))
    days = days.select("user_id", "day", F.last("_last", ignorenulls=True).over(before).alias("_earlier"))

    # A snapshot of exactly the answer's time counts, so it comes first.
    so_far = Window.partitionBy("user_id", "day").orderBy("at", F.col("answer_id").asc_nulls_first())
    placed = events.withColumn("_today", F.last("snapshot", ignorenulls=True).over(so_far)).where(F.col("answer_id").isNotNull())
    found = placed.join(days, ["user_id", "day"]).withColumn("_s", F.coalesce("_today", "_earlier"))
    return found.select("answer_id", "user_id", "_s.snapshot_date", "_s.reputation", "_s.views")
