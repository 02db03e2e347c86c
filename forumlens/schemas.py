"""Schemas of the site exports.

The parquet exports carry their own schema.  The delimited exports that the
site's batch loaders read have none, so these declare the column order and
types that a positional read applies.  Ids are 64-bit; other numbers are
32-bit; dates are kept as the strings the site exports.
"""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


USERS = _schema(
    ("id", LongType()),
    ("display_name", StringType()),
    ("creation_date", StringType()),
    ("last_access_date", StringType()),
    ("reputation", IntegerType()),
    ("up_votes", IntegerType()),
    ("down_votes", IntegerType()),
    ("views", IntegerType()),
)

ANSWERS = _schema(
    ("id", LongType()),
    ("owner_user_id", LongType()),
    ("parent_id", StringType()),
    ("post_type_id", IntegerType()),
    ("score", IntegerType()),
)

QUESTIONS = _schema(
    ("id", LongType()),
    ("accepted_answer_id", LongType()),
)

VOTES = _schema(
    ("id", LongType()),
    ("post_id", LongType()),
    ("vote_type_id", IntegerType()),
)

COMMENTS = _schema(
    ("id", LongType()),
    ("post_id", LongType()),
    ("user_id", LongType()),
)

TAGGED_POSTS = _schema(
    ("post_id", LongType()),
    ("post", StringType()),
    ("tags", StringType()),
)

# The five tables of the site database, in load order, with the delimited
# export schema each is declared with.
SITE_TABLES = {
    "user_data": USERS,
    "post_answers": ANSWERS,
    "post_questions": QUESTIONS,
    "votes": VOTES,
    "comments": COMMENTS,
}

# Vote types: for a post, against it, and flagging it as spam.
UP_VOTE_TYPE = 2
DOWN_VOTE_TYPE = 3
SPAM_VOTE_TYPE = 12

# Comment user id meaning "no user".
NO_USER = 0
