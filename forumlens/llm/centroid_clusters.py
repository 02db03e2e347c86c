"""Clusters of vectors around centroids, in whole numbers.

Each round assigns every vector to its nearest centroid and moves each centroid to
the mean of its vectors, rounded down; a centroid without vectors stays.

The centroids form a vantage-point tree, built anew and broadcast each round.  A node
holds a centroid, and for each branch the least and greatest distance of the branch's
centroids from it.  By the triangle inequality these bound how near a vector can be to
anything in the branch.  Every vector opens the branch of least bound first and stops
when the least bound exceeds the distance of the nearest centroid found.  A bound equal
to it is still opened, as an equally near centroid of smaller number wins.  Distances to
centroids are exact integers; bounds are floats with a margin above their error.

Vectors with a missing or non-finite component, or of another length than ``width``,
are left out.  Repeated rows count as often as they occur.  Fewer vectors than wanted
clusters give one cluster each; none give an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.llm.storage import stored
from forumlens.llm.vectors import is_finite, matrix, scaled, squared_distances

LEAF_CENTROIDS = 4
BLOCK_CELLS = 1 << 20  # bounds held at a time: vectors by nodes
_MARGIN = 1e-12  # relative; far above the rounding error of a square root


@dataclass(frozen=True)
class _Node:
    members: np.ndarray  # numbers of the centroids that the node holds; the first one is its vantage point
    branches: list[tuple[int, float, float]] = field(default_factory=list)  # node, least and greatest distance


class CentroidTree:
    """Finds the nearest of ``centroids`` (one per row) for many vectors at a time."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        self.nodes: list[_Node] = []
        self._grow(np.arange(len(centroids)))

    def _grow(self, members: np.ndarray) -> int:
        number = len(self.nodes)
        if len(members) <= LEAF_CENTROIDS:
            self.nodes.append(_Node(members))
            return number
        # The first centroid is as good a vantage point as any; the others are split at the median distance.
        rest = members[1:]
        distance = np.sqrt(squared_distances(self.centroids[rest], self.centroids[members[0]]))
        order = np.argsort(distance, kind="stable")
        node = _Node(members[:1])
        self.nodes.append(node)
        for part in np.array_split(order, 2):
            node.branches.append((self._grow(rest[part]), distance[part[0]], distance[part[-1]]))
        return number

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest centroid of every row; of equally near ones the first."""
        block = max(1, BLOCK_CELLS // len(self.nodes))
        found = [self._nearest(vectors[at : at + block]) for at in range(0, len(vectors), block)]
        return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.empty(0, int), np.empty(0, int))

    def _nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        which = np.full(len(vectors), len(self.centroids))
        bounds = np.full((len(vectors), len(self.nodes)), np.inf)
        bounds[:, 0] = 0
        rows = np.arange(len(vectors))
        while len(rows):
            opened = bounds[rows].argmin(axis=1)
            worth = bounds[rows, opened] <= np.sqrt(best[rows])
            rows, opened = rows[worth], opened[worth]
            for number in np.unique(opened):
                own = rows[opened == number]
                self._open(number, own, vectors[own], best, which, bounds)
        return which, best

    def _open(self, number: int, rows: np.ndarray, vectors: np.ndarray, best, which, bounds) -> None:
        node = self.nodes[number]
        bound = bounds[rows, number]
        bounds[rows, number] = np.inf
        for k, centroid in enumerate(node.members):
            distance = squared_distances(vectors, self.centroids[centroid])
            nearer = (distance < best[rows]) | ((distance == best[rows]) & (centroid < which[rows]))
            best[rows[nearer]] = distance[nearer]
            which[rows[nearer]] = centroid
            if k == 0:
                away = np.sqrt(distance)
        for branch, least, greatest in node.branches:
            reach = np.maximum(least - away, away - greatest) - _MARGIN * (away + greatest)
            bounds[rows, branch] = np.maximum(bound, reach)


@dataclass(frozen=True)
class Clusters:
    """``assigned``: the vectors' columns with ``cluster`` (int) and squared ``distance`` (long)."""

    assigned: DataFrame
    centroids: np.ndarray


def cluster_vectors(
    table: DataFrame,
    vector: str,
    keep: list[str],
    order: Column,
    clusters: int = 40,
    rounds: int = 5,
    scale: int = 256,
    width: int = 64,
) -> Clusters:
    """Cluster the vectors of ``table``, after turning each component x into ``floor(scale * x)``.

    The first vectors by ``order``, which may use the columns ``keep``, are the first
    centroids.  ``keep`` names the columns to return with each vector.
    """
    whole = table.where(is_finite(vector) & (F.size(vector) == width))
    whole = stored(whole.select(F.struct(*keep).alias("kept"), order.alias("order"), scaled(vector, scale).alias("vector")), "vectors")
    first = whole.orderBy(F.col("order").asc_nulls_last(), "vector").limit(clusters).select("vector").toArrow()
    centroids = matrix(first["vector"].combine_chunks(), width)
    if not len(centroids):
        nothing = whole.select("kept.*", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
        return Clusters(nothing, centroids)
    for _ in range(rounds):
        centroids = _moved(whole.select("vector"), centroids)

    nearest = _nearest(whole, centroids)
    assigned = whole.select("kept", nearest.alias("nearest")).select("kept.*", "nearest.cluster", "nearest.distance")
    return Clusters(stored(assigned, "clusters"), centroids)


def _nearest(vectors: DataFrame, centroids: np.ndarray) -> Column:
    shared = vectors.sparkSession.sparkContext.broadcast(CentroidTree(centroids))

    @F.arrow_udf("struct<cluster: int, distance: long>")
    def nearest(vectors: pa.Array) -> pa.Array:
        cluster, distance = shared.value.nearest(matrix(vectors, centroids.shape[1]))
        return pa.StructArray.from_arrays([pa.array(cluster, pa.int32()), pa.array(distance)], ["cluster", "distance"])

    return nearest("vector")


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of each centroid's vectors, rounded down.

    Each task adds up its own vectors, so one row per centroid and component leaves it.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(CentroidTree(centroids))
    count, width = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, width + 1), dtype=np.int64)  # the last column counts vectors
        for batch in batches:
            rows = matrix(batch["vector"], width)
            cluster, _ = shared.value.nearest(rows)
            used, first = np.unique(np.sort(cluster), return_index=True)
            total[used, :-1] += np.add.reduceat(rows[np.argsort(cluster, kind="stable")], first, axis=0)
            total[:, -1] += np.bincount(cluster, minlength=count)
        at, place = np.nonzero(total)
        yield pa.RecordBatch.from_pydict({"place": at * (width + 1) + place, "total": total[at, place]})

    sums = vectors.mapInArrow(add_up, "place long, total long")
    sums = sums.groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).toArrow()
    total = np.zeros(count * (width + 1), dtype=object)
    total[sums["place"].to_numpy()] = [int(t) for t in sums["total"].to_pylist()]
    total = total.reshape(count, width + 1)
    used = total[:, -1] > 0
    moved = centroids.copy()
    moved[used] = (total[used, :-1] // total[used, -1:]).astype(np.int64)
    return moved
