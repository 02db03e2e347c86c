"""How likely a question is to stay without an answer, learned from earlier questions."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.functions.columns import parent_question_id
from forumlens.operators.tag_reports import single_tags

HELD_OUT_FROM = "2024-01-01"
TAG_SLOTS = 4096
FIGURES = ["views", "liked", "disliked", "title_length", "body_length", "code_blocks", "tag_count"]


def described_questions(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Per question id: what is known of it without its answers, and whether it has none (``unanswered``)."""
    asked = questions.where(F.col("id").isNotNull()).dropDuplicates(["id"])
    answered = answers.where(F.col("id").isNotNull()).select(parent_question_id("parent_id").alias("question_id"))
    answered = answered.dropna().distinct().withColumn("_answered", F.lit(True))
    size = lambda c: F.log1p(F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)).cast("double"))
    score = F.col("score")
    described = asked.select(
        F.col("id").alias("question_id"),
        "creation_date",
        single_tags().alias("tag_list"),
        size(F.col("view_count")).alias("views"),
        size(score).alias("liked"),
        size(-score).alias("disliked"),
        size(F.length("title")).alias("title_length"),
        size(F.length("body")).alias("body_length"),
        size(F.regexp_count("body", F.lit("<pre>"))).alias("code_blocks"),
        F.size(single_tags()).cast("double").alias("tag_count"),
    )
    found = described.join(answered, "question_id", "left")
    return found.withColumn("unanswered", F.col("_answered").isNull()).drop("_answered")


def is_held_out(since: str = HELD_OUT_FROM) -> Column:
    """Whether a question was created on or after the day ``since``, UTC."""
    return F.coalesce(F.col("creation_date") >= F.to_timestamp(F.lit(f"{since}T00:00:00Z")), F.lit(False))


def fit_risk(described: DataFrame) -> PipelineModel:
    """A logistic model of ``unanswered``.  There must be at least one question to learn from."""
    stages = [
        HashingTF(inputCol="tag_list", outputCol="tag_slots", numFeatures=TAG_SLOTS, binary=True),
        VectorAssembler(inputCols=[*FIGURES, "tag_slots"], outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", family="binomial", regParam=0.02),
    ]
    return Pipeline(stages=stages).fit(described.withColumn("label", F.col("unanswered").cast("double")))


def score_risk(model: PipelineModel, described: DataFrame) -> DataFrame:
    """(question_id, risk, unanswered): ``risk`` is the estimated probability that no answer comes."""
    risk = F.element_at(vector_to_array("probability"), 2)
    return model.transform(described).select("question_id", risk.alias("risk"), "unanswered")
