"""Checks on the answer export: each row gets the first rule it breaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rules in the order they are checked, and the reason a row that passes all gets.
ANSWER_RULES = ["no_owner", "bad_parent", "wrong_type", "no_score"]
OK = "ok"


def answer_reason() -> Column:
    """The first broken rule of an answer row, or ``'ok'``."""
    return (
        F.when(F.col("owner_user_id").isNull(), F.lit("no_owner"))
        .when(~F.coalesce(F.trim("parent_id").rlike("^[0-9]+$"), F.lit(False)), F.lit("bad_parent"))
        .when(~F.coalesce(F.col("post_type_id") == 2, F.lit(False)), F.lit("wrong_type"))
        .when(F.col("score").isNull(), F.lit("no_score"))
        .otherwise(F.lit(OK))
    )


def check_answers(answers: DataFrame) -> DataFrame:
    """Every answer row with a ``reason`` column."""
    return answers.withColumn("reason", answer_reason())


def reason_counts(checked: DataFrame) -> DataFrame:
    """Rows per reason that occurs."""
    return checked.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
