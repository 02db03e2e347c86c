"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b: long); a component is named by its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours to the smallest.
    Chains shorten by half each time, so rounds grow with the logarithm of the
    longest chain.  Links of a node are never gathered in one place: minima are
    aggregated and joined back.
    """
    edges = _tidy(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    edges = stored(edges, "links")
    before = None
    while before != (now := _signature(edges)):
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _relink(both, F.greatest("a", "b") == F.col("b"))
        small = _relink(large, F.lit(True))
        nearest = large.groupBy("a").agg(F.min("b").alias("b"))
        edges = stored(_tidy(small.unionByName(nearest)), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _relink(edges: DataFrame, moved) -> DataFrame:
    """For each link (a, b) with ``moved``, a link from b to the least of a and all its neighbours."""
    least = stored(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least")
    joined = edges.where(moved).join(least, "a")
    return stored(_tidy(joined.select(F.col("b").alias("a"), F.col("least").alias("b"))), "links")


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.where("a != b").distinct()


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
