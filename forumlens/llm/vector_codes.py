"""Vectors compressed to a few bytes: each part of a vector becomes the number of a codebook entry.

Every part position has its own codebook.  A round assigns all parts to their nearest
entries and moves each entry to the mean of its parts, rounded down.  Most parts keep
their entry from round to round, and bounds show it without comparing them with the
whole codebook.

With each part its b closest entries are stored, nearest first, and b whole numbers: the
one at place z is at most the distance to any entry after place z.  So the last of them
bounds the distance to everything outside the list.  When entries move, each bound falls
by how far its entry moved, and the outer one by the longest move.  Then:

1. A part whose exact distance to its entry lies below the first bound stays there.
2. Otherwise the listed entries are measured one by one until the best distance lies
   below the bound of what is left.  Equal distances need a closer look, as the entry of
   smaller number wins, so only a distance truly below a bound settles a part.
3. Parts that the list can't settle are measured against the whole codebook, and get a
   new list.

Then b is adapted: the next lists are just long enough for ``SETTLED`` of the parts.
Distances are exact integers and bounds are rounded down, so the result is that of
comparing everything with everything.

Vectors with a missing or non-finite component are left out, and so are those without a
length that the number of parts divides and, where lengths differ, all but those of the
commonest length.  Repeated rows count as often as they occur.  With fewer vectors than
entries, codebooks are as small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.llm.storage import stored_instead
from forumlens.llm.vectors import is_finite, matrix, scaled, squared_distances

SETTLED = 0.95
FAR = 1 << 31  # above any distance between parts


def _root(squares: np.ndarray) -> np.ndarray:
    """Square roots, rounded down."""
    root = np.sqrt(squares).astype(np.int64)
    return root - (root * root > squares)


@dataclass
class Lists:
    """For parts of one position: their closest entries, the bounds, and what the last round found."""

    entries: np.ndarray  # parts x b
    bounds: np.ndarray  # parts x b
    distance: np.ndarray  # squared, to the first entry
    measured: np.ndarray  # entries of the list that were measured, b + 1 if the whole codebook was


def ranked(parts: np.ndarray, codebook: np.ndarray, size: int) -> Lists:
    """Lists of ``size`` entries from exact distances to the whole codebook."""
    distances = np.stack([squared_distances(parts, entry) for entry in codebook], axis=1)
    order = np.argsort(distances, axis=1, kind="stable")
    sorted_distances = np.take_along_axis(distances, order, axis=1)
    bounds = np.column_stack([_root(sorted_distances[:, 1:]), np.full(len(parts), FAR)])
    return Lists(order[:, :size], bounds[:, :size], sorted_distances[:, 0], np.full(len(parts), size + 1))


def followed(parts: np.ndarray, codebook: np.ndarray, moves: np.ndarray, old: Lists, size: int) -> Lists:
    """Lists after the entries moved by at most ``moves``; ``size`` is that of the new lists."""
    entries, listed = old.entries.copy(), old.entries.shape[1]
    falls = np.column_stack([moves[entries[:, 1:]], np.full(len(parts), moves.max())])
    bounds = old.bounds - falls
    bounds = np.minimum.accumulate(bounds[:, ::-1], axis=1)[:, ::-1]

    first = np.empty(len(parts), dtype=np.int64)
    for entry in np.unique(entries[:, 0]):
        own = entries[:, 0] == entry
        first[own] = squared_distances(parts[own], codebook[entry])
    best, place = first.copy(), np.zeros(len(parts), dtype=np.int64)
    measured = np.ones(len(parts), dtype=np.int64)
    below = lambda rows, z: (bounds[rows, z] > 0) & (best[rows] < bounds[rows, z] ** 2)
    open_ = np.flatnonzero(~below(slice(None), 0))
    for z in range(1, listed):
        apart = parts[open_] - codebook[entries[open_, z]]
        distance = np.einsum("ij,ij->i", apart, apart)
        holder = entries[open_, place[open_]]
        nearer = (distance < best[open_]) | ((distance == best[open_]) & (entries[open_, z] < holder))
        best[open_[nearer]], place[open_[nearer]] = distance[nearer], z
        measured[open_] = z + 1
        open_ = open_[~below(open_, z)]

    # The nearest entry changes places with the former one, whose distance may lie below the bounds before its new place.
    rows = np.flatnonzero(place)
    entries[rows, 0], entries[rows, place[rows]] = entries[rows, place[rows]], entries[rows, 0]
    before = np.arange(listed) < place[:, None]
    bounds = np.where(before, np.minimum(bounds, _root(first)[:, None]), bounds)

    lists = Lists(entries[:, :size], bounds[:, :size], best, measured)
    if len(open_):
        anew = ranked(parts[open_], codebook, size)
        lists.entries[open_], lists.bounds[open_], lists.distance[open_] = anew.entries, anew.bounds, anew.distance
        lists.measured[open_] = listed + 1
    return lists


@dataclass(frozen=True)
class Codes:
    """``assigned``: the kept columns with ``code`` (binary, a byte for each part) and ``error`` (squared distance).

    ``codebooks`` has the entries by part, entry and position within the part.
    """

    assigned: DataFrame
    codebooks: np.ndarray


_STATE = "struct<code: binary, error: long, entries: binary, bounds: array<int>, measured: binary>"


def _assign(table: DataFrame, codebooks: np.ndarray, moves: np.ndarray | None, listed: int, size: int) -> Column:
    """Each vector's new state, from the one of the round before if there are ``moves`` since."""
    shared = table.sparkSession.sparkContext.broadcast((codebooks, moves))
    positions, _, width = codebooks.shape

    def states(vectors: pa.Array, *former: pa.Array) -> pa.Array:
        codebooks, moves = shared.value
        vectors = matrix(vectors, positions * width).reshape(-1, positions, width)
        if former:
            entries = np.frombuffer(b"".join(former[0].to_pylist()), dtype=np.uint8).reshape(-1, positions, listed)
            bounds = matrix(former[1], positions * listed).reshape(-1, positions, listed)
        found = []
        for p in range(positions):
            if former:
                old = Lists(entries[:, p].astype(np.int64), bounds[:, p], None, None)
                found.append(followed(vectors[:, p], codebooks[p], moves[p], old, size))
            else:
                found.append(ranked(vectors[:, p], codebooks[p], size))
        as_bytes = lambda table: pa.array([row.tobytes() for row in np.ascontiguousarray(table, dtype=np.uint8)], pa.binary())
        lists = np.stack([f.entries for f in found], axis=1)
        bounds = np.clip(np.stack([f.bounds for f in found], axis=1), -1, FAR - 1).astype(np.int32)
        starts = pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * positions * size)
        return pa.StructArray.from_arrays(
            [
                as_bytes(lists[:, :, 0]),
                pa.array(np.sum([f.distance for f in found], axis=0)),
                as_bytes(lists.reshape(len(vectors), -1)),
                pa.ListArray.from_arrays(starts, pa.array(bounds.ravel())),
                as_bytes(np.stack([f.measured for f in found], axis=1)),
            ],
            ["code", "error", "entries", "bounds", "measured"],
        )

    if moves is None:
        return F.arrow_udf(lambda vectors: states(vectors), _STATE)("vector")
    return F.arrow_udf(lambda vectors, entries, bounds: states(vectors, entries, bounds), _STATE)(
        "vector", "state.entries", "state.bounds"
    )


def _summed(assigned: DataFrame, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and number of every entry's parts, and how many parts measured 0, 1, 2, ... entries.

    Each task adds up its own vectors first.
    """
    positions, count, width = codebooks.shape
    cells = positions * count * (width + 1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((positions * count, width + 1), dtype=np.int64)
        measured = np.zeros(256, dtype=np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = matrix(batch["vector"], positions * width).reshape(-1, width)
            code = np.frombuffer(b"".join(batch["code"].to_pylist()), dtype=np.uint8).reshape(-1, positions)
            entry = (code + np.arange(positions) * count).ravel()
            used, first = np.unique(np.sort(entry), return_index=True)
            total[used, :-1] += np.add.reduceat(parts[np.argsort(entry, kind="stable")], first, axis=0)
            total[:, -1] += np.bincount(entry, minlength=positions * count)
            measured += np.bincount(np.frombuffer(b"".join(batch["measured"].to_pylist()), dtype=np.uint8), minlength=256)
        found = np.concatenate([total.ravel(), measured])
        place = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"place": place, "total": found[place]})

    rows = assigned.select("vector", "state.code", "state.measured").mapInArrow(add_up, "place long, total long")
    sums = rows.groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).toArrow()
    total = np.zeros(cells + 256, dtype=object)
    total[sums["place"].to_numpy()] = [int(t) for t in sums["total"].to_pylist()]
    return total[:cells].reshape(positions, count, width + 1), total[cells:]


def compress_vectors(
    table: DataFrame,
    vector: str,
    keep: list[str],
    order: Column,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> Codes:
    """Compress the vectors of ``table``, after turning each component x into ``floor(scale * x)``.

    The parts of the first vectors by ``order``, which may use the columns ``keep``, are
    the first entries; there are at most 255.  ``keep`` names the columns to return with
    each code.
    """
    whole = table.where(is_finite(vector) & (F.size(vector) > 0) & (F.size(vector) % parts == 0))
    kept = F.struct(*keep).alias("kept")
    whole = whole.select(kept, order.alias("order"), scaled(vector, scale).alias("vector"))
    whole, folder = stored_instead(whole, "vectors", None)
    sizes = whole.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if not sizes:
        return Codes(
            whole.select("kept.*", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), dtype=int)
        )
    width = sizes["size"]
    whole = whole.where(F.size("vector") == width)
    first = whole.orderBy(F.col("order").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    codebooks = matrix(first["vector"].combine_chunks(), width).reshape(-1, parts, width // parts).transpose(1, 0, 2)

    moves, listed, size = None, 0, max(1, codebooks.shape[1] // 2)
    for round_ in range(rounds + 1):
        state = _assign(whole, codebooks, moves, listed, size).alias("state")
        whole, folder = stored_instead(whole.select("kept", "vector", state), "vector_states", folder)
        if round_ == rounds:
            break
        total, measured = _summed(whole, codebooks)
        used = total[:, :, -1] > 0
        moved = codebooks.copy()
        moved[used] = (total[used][:, :-1] // total[used][:, -1:]).astype(np.int64)
        squares = np.einsum("pew,pew->pe", moved - codebooks, moved - codebooks)
        moves = _root(squares)
        moves += moves * moves < squares
        codebooks, listed = moved, size
        if round_:
            size = min(size, max(1, int(np.searchsorted(np.cumsum(measured), SETTLED * measured.sum()))))
    return Codes(whole.select("kept.*", "state.code", "state.error"), codebooks)
