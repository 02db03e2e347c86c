"""Cheap distinct-count estimates (HyperLogLog sketches).

Each group has a sketch that grows with its distinct values up to a fixed
size, and sketches are merged map-side: small groups cost a few bytes in the
shuffle, and no group more than its largest sketch.  ``lg_k`` is the binary
logarithm of the sketch's slots; 12 gives a relative error of about 1.6% and
at most 4 KB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.schemas import NO_USER


def approx_answers_per_owner(answers: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per non-NULL owner: estimated distinct non-NULL answer ids."""
    return (
        answers.where(F.col("owner_user_id").isNotNull())
        .groupBy("owner_user_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", F.lit(lg_k))).cast("bigint").alias("approx_answers"))
    )


def approx_distinct_commenters_per_post(comments: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per post: estimated distinct commenting users other than 0 and NULL (0 possible)."""
    known = F.when(F.col("user_id") != NO_USER, F.col("user_id"))
    return comments.groupBy("post_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(known, F.lit(lg_k))).cast("bigint").alias("approx_commenters")
    )
