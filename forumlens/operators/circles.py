"""Closely knit circles in the network of who answers whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.workspace import checkpointed, stored


def acquaintances(links: DataFrame) -> DataFrame:
    """(user_id, other): both directions of every pair of users of whom one answered the other, once each."""
    pairs = links.select(F.least("asker", "answerer").alias("a"), F.greatest("asker", "answerer").alias("b")).distinct()
    return pairs.select(F.col("a").alias("user_id"), F.col("b").alias("other")).union(pairs.select("b", "a"))


def triangle_counts(pairs: DataFrame, neighbours: DataFrame) -> DataFrame:
    """(user_id, triangles): pairs of a user's neighbours who are neighbours themselves; users without any are left out.

    Every link points from the user with fewer neighbours to the one with more.  Then no
    user, however well known, has more than the square root of twice the number of links
    on their list, and each triangle shows once, as an entry that the lists of a link's
    two ends share.
    """
    rank = lambda side: F.struct(F.col(f"{side}.neighbours"), F.col(f"{side}.user_id"))
    ends = pairs.join(neighbours.alias("a"), "user_id").select(F.struct("user_id", "neighbours").alias("a"), "other")
    ends = ends.join(neighbours, ends["other"] == neighbours["user_id"]).select("a", F.struct("user_id", "neighbours").alias("b"))
    outward = checkpointed(
        ends.where(rank("a") < rank("b")).select(F.col("a.user_id").alias("low"), F.col("b.user_id").alias("high"))
    )
    lists = checkpointed(outward.groupBy("low").agg(F.collect_list("high").alias("list")))
    shared = outward.join(lists, "low").join(lists.select(F.col("low").alias("high"), F.col("list").alias("other_list")), "high")
    shared = shared.select("low", "high", F.array_intersect("list", "other_list").alias("third")).where(F.size("third") > 0)
    shared = checkpointed(shared)
    sides = [shared.select(F.col(side).alias("user_id"), F.size("third").cast("long").alias("n")) for side in ("low", "high")]
    corners = sides[0].union(sides[1]).union(shared.select(F.explode("third"), F.lit(1).cast("long")))
    return corners.groupBy("user_id").agg(F.sum("n").alias("triangles"))


def core_numbers(pairs: DataFrame, neighbours: DataFrame) -> DataFrame:
    """(user_id, core): the largest k so that a group with this user has k links or more inside for each member.

    A user's core is at most the number of neighbours, and at most the largest k for
    which k neighbours have a bound of k or more.  Applying the second rule to all users
    until no bound falls leaves the cores.  Neighbours are counted by their bound first,
    so a user with very many is a few rows.
    """
    bounds = stored(neighbours.select("user_id", F.col("neighbours").alias("core")), "core_bounds")
    from_above = Window.partitionBy("user_id").orderBy(F.col("value").desc())
    falling = True
    while falling:
        # Merged, as a broadcast would send all users through the driver in every round.
        other = bounds.select(F.col("user_id").alias("other"), F.col("core").alias("value")).hint("merge")
        counted = pairs.join(other, "other").groupBy("user_id", "value").agg(F.count(F.lit(1)).alias("n"))
        reached = counted.withColumn("reached", F.least("value", F.sum("n").over(from_above)))
        next_ = reached.groupBy("user_id").agg(F.max("reached").alias("next"))
        lower = bounds.join(next_.hint("merge"), "user_id").select("user_id", F.least("core", "next").alias("core"), (F.col("next") < F.col("core")).alias("fell"))
        bounds = stored(lower, "core_bounds")
        falling = not bounds.where("fell").isEmpty()
    return bounds.select("user_id", "core")


def answerer_circles(links: DataFrame) -> DataFrame:
    """Per user with a link: neighbours, triangles and core.  ``links`` has (asker, answerer)."""
    pairs = checkpointed(acquaintances(links))
    neighbours = checkpointed(pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("neighbours")))
    found = neighbours.join(triangle_counts(pairs, neighbours), "user_id", "left").join(core_numbers(pairs, neighbours), "user_id")
    return found.select("user_id", "neighbours", F.coalesce("triangles", F.lit(0).cast("long")).alias("triangles"), "core")
