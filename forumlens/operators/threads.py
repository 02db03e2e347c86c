"""Questions with their answers and comments as one nested record each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.functions.columns import parent_question_id


def _in_order(items: Column) -> Column:
    """A list of structs that begin with creation_date and id, in that order."""
    return F.array_sort(F.collect_list(items))


def current_answers(answers: DataFrame) -> DataFrame:
    """(id, score, creation_date, question_id, owner_user_id) per answer id.

    An answer exported several times is taken from its row with the highest score.
    """
    # The greatest struct has the highest score; NULL is the lowest.
    newest = F.struct("score", "creation_date", parent_question_id("parent_id").alias("question_id"), "owner_user_id")
    return answers.where(F.col("id").isNotNull()).groupBy("id").agg(F.max(newest).alias("a")).select("id", "a.*")


def question_threads(questions: DataFrame, answers: DataFrame, comments: DataFrame) -> DataFrame:
    """Per question id: title, tags, comments and answers, each answer with its own comments.

    Answers are taken as in ``current_answers``, comments once per id.  Lists run by creation date, then id, and are empty rather
    than NULL.  Comments and answers of no listed question are left out.
    """
    noted = (
        comments.where(F.col("id").isNotNull() & F.col("post_id").isNotNull())
        .select("id", "post_id", "creation_date", "user_id", "text")
        .dropDuplicates(["id"])
        .groupBy("post_id")
        .agg(_in_order(F.struct("creation_date", "id", "user_id", "text")).alias("_comments"))
    )
    comment = lambda c: F.struct(c["id"].alias("id"), c["user_id"].alias("user_id"), c["text"].alias("text"))
    noted = noted.select("post_id", F.transform("_comments", comment).alias("comments"))
    none = F.array().cast(noted.schema["comments"].dataType)

    given = current_answers(answers).where(F.col("question_id").isNotNull())
    given = given.join(noted, F.col("id") == F.col("post_id"), "left")
    given = given.groupBy("question_id").agg(
        _in_order(
            F.struct("creation_date", "id", "owner_user_id", "score", F.coalesce("comments", none).alias("comments"))
        ).alias("_answers")
    )

    asked = questions.where(F.col("id").isNotNull()).select("id", "title", "tags", "accepted_answer_id")
    asked = asked.dropDuplicates(["id"]).withColumnRenamed("id", "question_id")
    threads = asked.join(given, "question_id", "left").join(noted, F.col("question_id") == F.col("post_id"), "left")
    answer = lambda a: F.struct(
        a["id"].alias("id"),
        a["owner_user_id"].alias("owner_user_id"),
        a["score"].alias("score"),
        a["id"].eqNullSafe(F.col("accepted_answer_id")).alias("accepted"),
        a["comments"].alias("comments"),
    )
    return threads.select(
        "question_id",
        "title",
        "tags",
        F.coalesce("comments", none).alias("comments"),
        F.transform(F.coalesce("_answers", F.array().cast(given.schema["_answers"].dataType)), answer).alias("answers"),
    )
