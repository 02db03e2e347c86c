"""User rankings and current profiles.

The user export holds profile snapshots: a user may appear again with a
later ``last_access_date`` and higher figures, and some rows are exact
repeats.  The raw rankings rank every row, as the site's batch reports
always have; the ``*_distinct`` rankings rank each user once by the current profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.operators.ranking import ranked, sort_desc, top_k

PROFILE_COLUMNS = [
    "id",
    "display_name",
    "creation_date",
    "last_access_date",
    "reputation",
    "up_votes",
    "down_votes",
    "views",
]

# Snapshot order, most current first: these columns descending, NULL lowest.
_NEWER_FIRST = ["last_access_date", "reputation", "views", "up_votes"]
# Remaining columns, ascending with NULL last, settle ties between snapshots.
_TIE_BREAK = ["display_name", "creation_date", "down_votes"]


def _row_order(measure: str) -> list:
    return [
        F.col(measure).desc_nulls_last(),
        F.col("id").asc_nulls_last(),
        F.col("display_name").asc_nulls_last(),
    ]


def most_viewed_users(users: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` user rows with the most views: display_name, views.

    Every row takes part, repeats included; ties go to the lower id, then the
    lower display name.  Rows come in rank order.
    """
    return top_k(users, _row_order("views"), k).select("display_name", "views")


def most_valuable_users(users: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` user rows with the highest reputation: display_name, reputation."""
    return top_k(users, _row_order("reputation"), k).select("display_name", "reputation")


def users_by_views(users: DataFrame) -> DataFrame:
    """Every user row, most views first (NULL last), then id, then name."""
    return sort_desc(
        users.select("id", "display_name", "views"),
        "views",
        F.col("id").asc_nulls_last(),
        F.col("display_name").asc_nulls_last(),
    )


def latest_user_profiles(users: DataFrame) -> DataFrame:
    """One current profile per user id, all eight columns from one snapshot.

    The current snapshot has the latest ``last_access_date`` (compared as
    text), then the highest reputation, views and up-votes, NULL lowest in
    each; remaining ties go to the smallest display name, creation date and
    down-votes, NULL last.

    Both steps are aggregations, so they combine map-side before any shuffle:
    a user with millions of snapshots costs one row per partition and distinct
    set of the compared columns, not one task holding all of them.
    """
    rows = users.select(*PROFILE_COLUMNS).where(F.col("id").isNotNull())
    # Ascending with NULL last: a NULL sorts after every value because its
    # is-NULL flag (true) is greater than false.
    tie = F.struct(*[e for c in _TIE_BREAK for e in (F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c))])
    settled = rows.groupBy("id", *_NEWER_FIRST).agg(F.min(tie).alias("_tie"))
    newest = F.struct(*_NEWER_FIRST, *[F.col(f"_tie.{c}").alias(c) for c in _TIE_BREAK])
    pick = settled.groupBy("id").agg(F.max(newest).alias("_p"))
    return pick.select("id", *[F.col(f"_p.{c}").alias(c) for c in PROFILE_COLUMNS[1:]])


def most_viewed_users_distinct(profiles: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most viewed users, one current profile each, ranked 1..k."""
    order = [F.col("views").desc_nulls_last(), F.col("id").asc()]
    return ranked(profiles.select("id", "display_name", "views"), order, k)


def most_valuable_users_distinct(profiles: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with the highest reputation, one current profile each, ranked 1..k."""
    order = [F.col("reputation").desc_nulls_last(), F.col("id").asc()]
    return ranked(profiles.select("id", "display_name", "reputation"), order, k)
