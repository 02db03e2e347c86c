"""Standing of users in the network of who answers whom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.columns import parent_question_id
from forumlens.workspace import checkpointed

DAMPING = 0.85
TOLERANCE = 1e-4  # largest relative error of a standing before it is scaled


def answer_links(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """(asker, answerer, answers): distinct answers that one user gave to another's questions."""
    asked = questions.select(F.col("id").alias("question_id"), F.col("owner_user_id").alias("asker"))
    given = answers.select(
        parent_question_id("parent_id").alias("question_id"), F.col("owner_user_id").alias("answerer"), "id"
    )
    pairs = given.dropna().distinct().join(asked.dropna().distinct(), "question_id").where("asker != answerer")
    return pairs.select("asker", "answerer", "id").distinct().groupBy("asker", "answerer").agg(
        F.count(F.lit(1)).alias("answers")
    )


def network_rank(links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """(user_id, standing) for every user in ``links``; standings sum to 1.

    A user passes ``damping`` of their standing on to those who answered them, by
    number of answers; the rest, and the standing of users whom nobody answered, goes
    to all alike.  What goes to all alike only scales the result.  So it is left out,
    and the standing is a sum over walks through the network: those of length 0, 1, 2
    and so on.  Each round adds the walks that are one step longer.

    If from one round to the next every user's new part shrinks by a factor between
    ``p`` and ``q``, so do all later parts.  That bounds what is still to come from
    both sides; rounds end when the bounds are close, and their middle is added.  Where
    parts go round in a cycle, some grow in every round.  There, rounds end once all
    parts are so small that the totals themselves bound what is to come.
    """
    given = links.groupBy("asker").agg(F.sum("answers").alias("_all"))
    passed = links.join(given, "asker").select(
        "asker", "answerer", (F.lit(damping) * F.col("answers") / F.col("_all")).alias("share")
    )
    passed = checkpointed(passed)
    users = passed.select(F.col("asker").alias("user_id")).union(passed.select("answerer")).distinct()
    state = checkpointed(users.select("user_id", F.lit(1.0).alias("total"), F.lit(1.0).alias("part")))
    while True:
        arriving = (
            passed.join(state.where("part > 0"), F.col("asker") == F.col("user_id"))
            .groupBy(F.col("answerer").alias("user_id"))
            .agg(F.sum(F.col("share") * F.col("part")).alias("next"))
        )
        part = F.coalesce("next", F.lit(0.0))
        state = checkpointed(
            state.join(arriving, "user_id", "left").select(
                "user_id",
                (F.col("total") + part).alias("total"),
                part.alias("part"),
                F.when(F.col("part") > 0, part / F.col("part")).alias("factor"),
            )
        )
        before = F.col("total") - F.col("part")
        p, q, weight, held, growth = state.agg(
            F.min("factor"),
            F.max("factor"),
            F.max(F.col("part") / F.col("total")),
            F.min((1 - F.col("part")) / before),
            F.max(F.col("part") / before),
        ).first()
        later = 0.0
        if not q or (held > 0 and growth <= tolerance * held):
            break
        if q < 1:
            least, most = p / (1 - p), q / (1 - q)
            if weight * (most - least) / 2 <= tolerance:
                later = (least + most) / 2
                break
    ranked = state.select("user_id", (F.col("total") + later * F.col("part")).alias("value"))
    return ranked.select("user_id", (F.col("value") / ranked.select(F.sum("value")).scalar()).alias("standing"))
