"""Vote summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.columns import utc_day
from forumlens.schemas import DOWN_VOTE_TYPE, SPAM_VOTE_TYPE, UP_VOTE_TYPE


def vote_type_counts(votes: DataFrame, vote_types: DataFrame) -> DataFrame:
    """Per vote type (NULL one group): name, distinct vote ids and rows.

    Votes are reduced to one row per (type, vote id) before counting, so the
    distinct count needs no second expansion.
    """
    per_vote = votes.groupBy("vote_type_id", "id").agg(F.count(F.lit(1)).alias("_rows"))
    per_type = per_vote.groupBy("vote_type_id").agg(
        F.count("id").alias("votes"), F.sum("_rows").cast("bigint").alias("vote_rows")
    )
    names = vote_types.select(F.col("id").alias("vote_type_id"), "name")
    return per_type.join(names, "vote_type_id", "left").select(
        "vote_type_id", "name", "votes", "vote_rows"
    )


def vote_type_daily_trend(votes: DataFrame) -> DataFrame:
    """Distinct votes per vote type (NULL one group) and UTC day of creation.

    Columns: vote_type_id, day, votes.  A redelivered vote counts once.  The
    distinct count aggregates (type, day, vote id) map-side first, so a
    busy day spreads over many tasks before the per-day counts.
    """
    return votes.where(F.col("id").isNotNull()).groupBy(
        "vote_type_id", utc_day("creation_date").alias("day")
    ).agg(F.count_distinct("id").alias("votes"))


def author_vote_record(votes: DataFrame, questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Per user with a question or answer: posts, and the votes that these received.

    Columns: user_id, posts, up_votes, down_votes, spam_votes and spam_posts, the posts
    flagged as spam at least once.  A redelivered vote counts once.  Votes are counted
    per post before they meet the posts, so a post with very many is one row there.
    """
    owned = [
        posts.select(F.col("id").alias("post_id"), F.col("owner_user_id").alias("user_id")).dropna().distinct()
        for posts in (questions, answers)
    ]
    counted = {"up_votes": UP_VOTE_TYPE, "down_votes": DOWN_VOTE_TYPE, "spam_votes": SPAM_VOTE_TYPE}
    cast = votes.where(F.col("vote_type_id").isin(*counted.values())).select("id", "post_id", "vote_type_id")
    received = cast.dropna().distinct().groupBy("post_id").agg(
        *[F.count_if(F.col("vote_type_id") == kind).alias(name) for name, kind in counted.items()]
    )
    return (
        owned[0].union(owned[1]).distinct()
        .join(received, "post_id", "left")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counted],
            F.count_if(F.col("spam_votes") > 0).alias("spam_posts"),
        )
    )


def vote_bursts(votes: DataFrame, size: int = 5, within_hours: int = 1) -> DataFrame:
    """Per post: stretches in which every vote is one of ``size`` in a row within ``within_hours``.

    ``votes`` has id, post_id, creation_date and ``spam`` (boolean).  Columns: post_id,
    first_vote, last_vote, votes, spam_votes.

    Whether a vote belongs to a burst, and to that of the vote before, shows from the votes
    within an hour of it.  So votes are put in order hour by hour, each hour with its two
    neighbours, and only one summary per hour is ordered for a whole post.
    """
    span = within_hours * 3_600_000_000
    own = F.floor(F.unix_micros("creation_date") / F.lit(span))
    rows = votes.where(F.col("post_id").isNotNull()).select("id", "post_id", "creation_date", "spam").distinct()
    rows = rows.select("*", own.alias("_own"), F.explode(F.sequence(own - 1, own + 1)).alias("_hour"))

    hour = Window.partitionBy("post_id", "_hour").orderBy("creation_date", "id")
    at = F.unix_micros("creation_date")
    rows = rows.withColumn("_opens", F.coalesce(F.lead(at, size - 1).over(hour) - at <= span, F.lit(False)))
    rows = rows.withColumn("_inside", F.max("_opens").over(hour.rowsBetween(1 - size, 0)))
    rows = rows.withColumn("_follows", F.coalesce(F.max("_opens").over(hour.rowsBetween(1 - size, -1)), F.lit(False)))
    rows = rows.where("_own = _hour and _inside").withColumn("_part", F.sum((~F.col("_follows")).cast("int")).over(hour))

    parts = rows.groupBy("post_id", "_hour", "_part").agg(
        F.min("creation_date").alias("first_vote"),
        F.max("creation_date").alias("last_vote"),
        F.count(F.lit(1)).alias("votes"),
        F.count_if("spam").alias("spam_votes"),
    )
    # Part 0 of an hour goes on with the burst of the hour before.
    burst = F.sum((F.col("_part") > 0).cast("int")).over(Window.partitionBy("post_id").orderBy("_hour", "_part"))
    return parts.withColumn("_burst", burst).groupBy("post_id", "_burst").agg(
        F.min("first_vote").alias("first_vote"),
        F.max("last_vote").alias("last_vote"),
        F.sum("votes").alias("votes"),
        F.sum("spam_votes").alias("spam_votes"),
    ).drop("_burst")
