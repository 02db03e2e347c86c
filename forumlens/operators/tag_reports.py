"""Reports about single tags: which go together, how they fare by month, and who answers them.

A question's tags are the distinct non-empty pieces of its tag cell between ``|``,
exactly as written.  Questions count once per id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.functions.columns import parent_question_id, utc_month
from forumlens.workspace import checkpointed

EXPERTS_PER_TAG = 20
SUGGESTIONS = 5

_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_HOUR = 3_600_000_000.0


def single_tags(cell: Column | str = "tags") -> Column:
    """array<string> of the tags in a cell; empty for NULL."""
    c = F.col(cell) if isinstance(cell, str) else cell
    return F.array_distinct(F.filter(F.split(F.coalesce(c, F.lit("")), r"\|"), lambda t: t != ""))


def _questions(questions: DataFrame, *columns: str) -> DataFrame:
    return questions.where(F.col("id").isNotNull()).select("id", *columns).dropDuplicates(["id"])


def related_tags(questions: DataFrame) -> DataFrame:
    """Per ordered pair of tags that share a question: questions, confidence and lift.

    confidence is the share of the first tag's questions that carry the second;
    lift divides it by the second's share of all questions.

    Questions are first counted per tag set, so everything after reads one row
    per set, and a pair is counted once for both directions.
    """
    tags = F.array_sort(single_tags()).alias("tags")
    sets = checkpointed(_questions(questions, "tags").groupBy(tags).agg(F.count(F.lit(1)).alias("n")))
    everything = sets.select(F.sum("n")).scalar()
    carrying = sets.select(F.explode("tags").alias("tag"), "n").groupBy("tag").agg(F.sum("n").alias("carrying"))

    first = sets.select("tags", "n", F.posexplode("tags").alias("place", "tag"))
    later = F.slice("tags", F.col("place") + 2, F.size("tags"))
    once = first.select("tag", F.explode(later).alias("related_tag"), "n").groupBy("tag", "related_tag").agg(
        F.sum("n").alias("questions")
    )
    both = once.unionByName(
        once.select(F.col("related_tag").alias("tag"), F.col("tag").alias("related_tag"), "questions")
    )
    other = carrying.select(F.col("tag").alias("related_tag"), F.col("carrying").alias("other"))
    shared = F.col("questions").cast("double")
    return both.join(carrying, "tag").join(other, "related_tag").select(
        "tag",
        "related_tag",
        "questions",
        (shared / F.col("carrying")).alias("confidence"),
        (shared * everything / (F.col("carrying").cast("double") * F.col("other"))).alias("lift"),
    )


def exact_median(df: DataFrame, keys: list[str], value: str, step: int) -> DataFrame:
    """(keys, median): the exact median of the whole numbers in ``value`` per group.

    Values are counted in steps of ``step`` first.  Only those in the step that holds
    the middle are put in order, so no group is sorted or held as a whole.
    """
    df = df.select(*keys, value, F.floor(F.col(value) / step).alias("_step"))
    group = Window.partitionBy(*keys)
    steps = df.groupBy(*keys, "_step").agg(F.count(F.lit(1)).alias("_n"))
    steps = steps.withColumn("_upto", F.sum("_n").over(group.orderBy("_step"))).withColumn("_all", F.sum("_n").over(group))
    low, high = F.floor((F.col("_all") - 1) / 2), F.floor(F.col("_all") / 2)
    middle = steps.withColumn("_low", low).withColumn("_high", high)
    middle = middle.where("_upto > _low and _upto - _n <= _high").withColumn("_before", F.col("_upto") - F.col("_n"))
    within = Window.partitionBy(*keys, "_step").orderBy(value)
    placed = df.join(middle, [*keys, "_step"]).withColumn("_place", F.col("_before") + F.row_number().over(within) - 1)
    return placed.where("_place in (_low, _high)").groupBy(*keys).agg(F.avg(value).alias("median"))


def tag_monthly_report(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Per tag and UTC month: questions, their share of the site's, how many were answered, and how soon.

    ``median_hours`` runs from a question to its earliest answer; NULL if none was answered.
    """
    first = (
        answers.select(parent_question_id("parent_id").alias("id"), F.unix_micros("creation_date").alias("_first"))
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("_first").alias("_first"), F.lit(True).alias("_answered"))
    )
    asked = _questions(questions, "tags", "creation_date").join(first, "id", "left")
    asked = checkpointed(
        asked.select(
            utc_month("creation_date").alias("month"),
            single_tags().alias("tags"),
            "_answered",
            (F.col("_first") - F.unix_micros("creation_date")).alias("_wait"),
        )
    )
    site = asked.groupBy("month").agg(F.count(F.lit(1)).alias("_site"))
    tagged = asked.select(F.explode("tags").alias("tag"), "month", "_answered", "_wait")
    counts = tagged.groupBy("tag", "month").agg(
        F.count(F.lit(1)).alias("questions"), F.count("_answered").alias("answered")
    )
    median = exact_median(tagged.where(F.col("_wait").isNotNull()), ["tag", "month"], "_wait", _MICROS_PER_MINUTE)
    return counts.join(site, "month").join(median, ["tag", "month"], "left").select(
        "tag",
        "month",
        "questions",
        (F.col("questions") / F.col("_site")).alias("share"),
        "answered",
        (F.col("median") / _MICROS_PER_HOUR).alias("median_hours"),
    )


def tag_experts(questions: DataFrame, answers: DataFrame, users: DataFrame, k: int = EXPERTS_PER_TAG) -> DataFrame:
    """Per tag, the ``k`` known users with the most accepted answers to it: tag, user_id, record."""
    accepted = questions.where(F.col("accepted_answer_id").isNotNull()).select(
        F.col("accepted_answer_id").alias("answer_id"), F.explode(single_tags()).alias("tag")
    )
    owned = answers.where(F.col("id").isNotNull() & F.col("owner_user_id").isNotNull()).select(
        F.col("id").alias("answer_id"), F.col("owner_user_id").alias("user_id")
    )
    records = owned.distinct().join(accepted.distinct(), "answer_id").groupBy("tag", "user_id").agg(
        F.count(F.lit(1)).alias("record")
    )
    known = users.select(F.col("id").alias("user_id")).distinct()
    best = Window.partitionBy("tag").orderBy(F.col("record").desc(), "user_id")
    ranked = records.join(known, "user_id", "left_semi").withColumn("_rank", F.row_number().over(best))
    return ranked.where(F.col("_rank") <= k).drop("_rank")


def route_open_questions(
    questions: DataFrame, answers: DataFrame, experts: DataFrame, k: int = SUGGESTIONS
) -> DataFrame:
    """The ``k`` experts best suited to each question without an answer: question_id, rank, user_id, points.

    ``points`` adds up an expert's records over the question's tags.  Nobody is sent
    their own question.  Candidates are worked out once per tag cell, one more than
    needed, as a question's owner can be among them.
    """
    answered = answers.select(parent_question_id("parent_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    waiting = checkpointed(_questions(questions, "tags", "owner_user_id").join(answered, "id", "left_anti"))
    cells = waiting.select("tags").distinct().select("tags", F.explode(single_tags()).alias("tag"))
    points = cells.join(experts, "tag").groupBy("tags", "user_id").agg(F.sum("record").alias("points"))
    best = Window.partitionBy("tags").orderBy(F.col("points").desc(), "user_id")
    chosen = points.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k + 1)
    lists = checkpointed(
        chosen.groupBy("tags").agg(F.array_sort(F.collect_list(F.struct("rank", "user_id", "points"))).alias("experts"))
    )
    others = F.filter("experts", lambda e: ~e["user_id"].eqNullSafe(F.col("owner_user_id")))
    sent = waiting.join(lists, "tags").select(
        F.col("id").alias("question_id"), F.posexplode(F.slice(others, 1, k)).alias("place", "expert")
    )
    return sent.select(
        "question_id", (F.col("place") + 1).cast("int").alias("rank"), "expert.user_id", "expert.points"
    )
