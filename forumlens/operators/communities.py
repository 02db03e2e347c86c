"""Communities in a network with weighted links: groups with more links inside than chance would have it.

A division's quality (its modularity) is the share of all link weight that lies inside
communities, less the share expected there if every member's links went anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.workspace import stored

MOVING_SHARE = 3  # one in so many members may move in a round
PATIENCE = 2  # rounds without a better division before it is taken
_LEAST_GAIN = 1e-9


def _regrouped(links: DataFrame, everything: float) -> DataFrame | None:
    """(member, community): the best division found by moving single members; None if none beats staying alone.

    In each round every member looks for the community where its links exceed chance
    most.  If all moved at once they would chase each other, so only a third of them
    may, another one each time.
    """
    degrees = links.groupBy("member").agg(F.sum("weight").alias("degree"))
    state = stored(degrees.withColumn("community", F.col("member")), "members")
    neighbours = links.where("member != other")
    best, highest, waited, round_ = None, None, 0, 0
    while waited < PATIENCE:
        theirs = state.select(F.col("member").alias("other"), "community")
        near = neighbours.join(theirs, "other").select("member", "community", "weight")
        # Staying is an option even without a link inside the own community.
        near = near.unionByName(state.select("member", "community", F.lit(0.0).alias("weight")))
        near = near.groupBy("member", "community").agg(F.sum("weight").alias("near"))
        totals = state.groupBy("community").agg(F.sum("degree").alias("total"))
        stays = F.col("community") == F.col("own")
        others = F.col("total") - F.when(stays, F.col("degree")).otherwise(0.0)
        excess = F.col("near") - F.col("degree") * others / everything
        options = near.join(totals, "community").join(state.withColumnRenamed("community", "own"), "member")
        options = options.withColumn("excess", excess).groupBy("member", "degree", "own").agg(
            F.max(F.when(stays, F.col("near"))).alias("inside"),
            F.max(F.when(stays, F.col("excess"))).alias("stay"),
            F.max(F.struct("excess", "community")).alias("option"),
        )
        wants = F.col("option.excess") > F.col("stay") + _LEAST_GAIN
        turn = F.pmod(F.xxhash64("member", F.lit(round_)), F.lit(MOVING_SHARE)) == 0
        moved = options.select("*", wants.alias("wants"), F.when(wants & turn, F.col("option.community")).otherwise(F.col("own")).alias("community"))
        moved = stored(moved.select("member", "degree", "own", "inside", "wants", "community"), "members")

        # Quality of the division that the round began with, but for the members' links to themselves.
        parts = moved.groupBy("own").agg(
            F.sum("inside").alias("inside"),
            F.sum("degree").alias("total"),
            F.max("wants").alias("wants"),
            F.max(F.col("community") != F.col("own")).alias("changed"),
        )
        share = F.col("inside") / everything - (F.col("total") / everything) ** 2
        quality, restless, changed = parts.agg(F.sum(share), F.max("wants"), F.max("changed")).first()
        if highest is None or quality > highest + _LEAST_GAIN:
            best, highest, waited = (state if round_ else None), quality, 0
        elif changed:  # with few members, there are rounds in which none of those that want to may move
            waited += 1
        if not restless:
            break
        state = moved.select("member", "degree", "community")
        round_ += 1
    return best and best.select("member", "community")


def communities(links: DataFrame) -> DataFrame:
    """(member, community, size) for every member of ``links`` (member, other: string; weight), given in both directions.

    A community is named after its smallest member.  Once single members have found
    their places, each community becomes one member of a smaller network and the search
    goes on there, until nothing improves.
    """
    links = stored(links.select("member", "other", F.col("weight").cast("double").alias("weight")), "member_links")
    everything = links.agg(F.sum("weight")).first()[0]
    placed = links.select("member", F.col("member").alias("community")).distinct()
    while everything and (found := _regrouped(links, everything)) is not None:
        merged = found.withColumnRenamed("community", "_next")
        placed = stored(
            placed.join(merged.withColumnRenamed("member", "community"), "community").select("member", F.col("_next").alias("community")),
            "placed_members",
        )
        ends = links.join(merged, "member").select(F.col("_next").alias("_member"), "other", "weight")
        ends = ends.join(merged.withColumnRenamed("member", "other"), "other")
        links = stored(
            ends.groupBy(F.col("_member").alias("member"), F.col("_next").alias("other")).agg(F.sum("weight").alias("weight")),
            "member_links",
        )
    names = placed.groupBy("community").agg(F.min("member").alias("name"), F.count(F.lit(1)).alias("size"))
    return placed.join(names, "community").select("member", F.col("name").alias("community"), "size")
