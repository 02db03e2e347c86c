"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint has a bit set if more than half of its word
shingles' hashes have it set, so similar texts differ in few bits.  Fingerprints
with at most ``max_bits`` differing bits are linked, and linked documents form a
group.

Links are found with vantage-point trees.  A tree node holds one fingerprint and a
radius: fingerprints within the radius go to one branch, the others to the other
branch, and those that the triangle inequality allows to have a partner across the
border go to both.  The upper levels, built from a bounded sample, deal the distinct
fingerprints out to shards; each shard continues its branch down to small leaves,
where pairs are compared bit by bit.  No link is missed whatever the sample.

Equal fingerprints are one row before any of this, and a shard returns one link per
fingerprint, not every pair, so large groups of copies cost no more than others.

Texts are lower-cased in A-Z; words are runs of bytes other than ASCII whitespace.
A text of fewer words than a shingle is one shingle; a null text, or one without
words, has fingerprint 0 and is linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.llm.graph import connected_components
from forumlens.llm.storage import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
SHARD_ROWS = 20_000  # distinct fingerprints for each shard to hold
SAMPLE_ROWS = 100_000  # fingerprints from which the upper levels are built, about
MAX_LEVELS = 16
LEAF_ROWS = 256


def fingerprint(text: str | Column = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of each text as a signed 64-bit number."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts), dtype=np.uint64)
        for i, text in enumerate(texts.cast(pa.binary() if texts.type == pa.string() else pa.large_binary())):
            words = (text.as_py() or b"").lower().split()
            if not words:
                continue
            joined = b" ".join(words)
            ends = np.cumsum([len(w) + 1 for w in words]) - 1
            starts = np.concatenate([[0], ends[:-1] + 1])
            size = min(shingle_words, len(words))
            spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
            hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            majority = 2 * np.add.reduce(bits, axis=0, dtype=np.int64) > len(hashes)
            out[i] = np.packbits(majority, bitorder="little").view("<u8")[0]
        return pa.array(out.view(np.int64))

    return simhash(text)


@dataclass(frozen=True)
class _Node:
    vantage: np.uint64
    radius: int
    near: _Node | None
    far: _Node | None

    def split(self, points: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Points for the near and the far branch; a pair of linked points always shares a branch."""
        distance = np.bitwise_count(points ^ self.vantage)
        return points[distance <= self.radius + max_bits], points[distance > self.radius]


def _node(points: np.ndarray) -> _Node:
    """A node for ``points``: of a few candidates, the vantage point from which distances differ most."""
    candidates = points[np.linspace(0, len(points) - 1, 5).astype(int)]
    distances = np.bitwise_count(points[None, :: max(1, len(points) // 1000)] ^ candidates[:, None])
    best = distances.std(axis=1).argmax()
    return _Node(candidates[best], int(np.median(distances[best])), None, None)


def _build(points: np.ndarray, levels: int) -> _Node | None:
    if levels == 0 or len(points) < 2:
        return None
    top = _node(points)
    near, far = top.split(points, 0)
    return _Node(top.vantage, top.radius, _build(near, levels - 1), _build(far, levels - 1))


def _shards(node: _Node | None, points: np.ndarray, max_bits: int, shard: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    if node is None or not len(points):
        yield shard, points
        return
    for k, (branch, own) in enumerate(zip((node.near, node.far), node.split(points, max_bits))):
        yield from _shards(branch, own, max_bits, 2 * shard + k)


def _pairs(points: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All linked pairs among ``points``, some more than once."""
    if len(points) > LEAF_ROWS:
        near, far = _node(points).split(points, max_bits)
        if max(len(near), len(far)) < len(points):
            yield from _pairs(near, max_bits)
            yield from _pairs(far, max_bits)
            return
    for first in range(0, len(points), LEAF_ROWS):
        block = points[first : first + LEAF_ROWS]
        left, right = np.nonzero(np.bitwise_count(block[:, None] ^ points[None, first:]) <= max_bits)
        apart = left < right
        yield block[left[apart]], points[first + right[apart]]


def _shard_links(shard: pa.Table, max_bits: int) -> pa.Table:
    """For every fingerprint that has a link in the shard, one link to the least one that it is connected with."""
    points = np.sort(shard["fingerprint"].to_numpy()).view(np.uint64)
    signed = points.view(np.int64)
    root = np.arange(len(points))
    pairs = [np.stack(p) for p in _pairs(points, max_bits)]
    left, right = np.searchsorted(signed, np.concatenate(pairs, axis=1).view(np.int64)) if pairs else (root[:0], root[:0])
    while True:
        least = np.minimum(root[left], root[right])
        new = root.copy()
        for side in (root[left], root[right], left, right):
            np.minimum.at(new, side, least)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    moved = root != np.arange(len(points))
    return pa.table({"a": signed[moved], "b": signed[root[moved]]})


def fingerprint_groups(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(fingerprint, component) for every fingerprint that has another within reach.

    ``fingerprints`` has one row per distinct fingerprint.
    """
    spark = fingerprints.sparkSession
    rows = fingerprints.count()
    levels = min(MAX_LEVELS, max(0, int(np.ceil(np.log2(max(rows, 1) / SHARD_ROWS)))))
    tree = None
    if levels:
        chosen = F.pmod(F.xxhash64("fingerprint"), F.lit(rows)) < SAMPLE_ROWS
        sample = fingerprints.where(chosen).select("fingerprint").toArrow()["fingerprint"].to_numpy()
        tree = _build(np.sort(sample).view(np.uint64), levels)
    shared = spark.sparkContext.broadcast(tree)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, points in _shards(shared.value, batch["fingerprint"].to_numpy().view(np.uint64), max_bits):
                yield pa.RecordBatch.from_pydict(
                    {"shard": np.full(len(points), shard, dtype=np.int64), "fingerprint": points.view(np.int64)}
                )

    dealt = fingerprints.select("fingerprint").mapInArrow(deal, "shard long, fingerprint long")
    links = dealt.groupBy("shard").applyInArrow(lambda shard: _shard_links(shard, max_bits), "a long, b long")
    return connected_components(links).withColumnRenamed("node", "fingerprint")


def near_duplicate_groups(keyed: DataFrame, key: str, max_bits: int = MAX_BITS) -> DataFrame:
    """``keyed`` (a key and its ``fingerprint``) with ``group``, the least key of all rows linked with this one.

    ``keyed`` is read several times and should be stored.  Null keys do not name a
    group unless it has no other.
    """
    least = stored(keyed.groupBy("fingerprint").agg(F.min(key).alias("own")), "fingerprints")
    groups = fingerprint_groups(least, max_bits)
    joined = stored(least.join(groups, "fingerprint"), "linked_fingerprints")
    first = joined.groupBy("component").agg(F.min("own").alias("first"))
    linked = joined.join(first, "component").select("fingerprint", F.col("first").alias("linked_first"))
    named = least.join(linked, "fingerprint", "left")
    # Typed by whether a link exists, as the least key of a group may be null.
    named = named.select("fingerprint", F.coalesce("linked_first", "own").alias("group"))
    return keyed.join(stored(named, "fingerprint_groups"), "fingerprint")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` from each group of near-duplicates: that with the least key, columns unchanged."""
    columns = docs.columns
    place = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"))
    kept = stored(docs.select(F.struct("*").alias("doc"), place.alias("place"), fingerprint("text").alias("fingerprint")), "documents")
    groups = near_duplicate_groups(kept.select("place", "fingerprint"), "place", max_bits)
    first = groups.where(F.col("place") == F.col("group")).select(F.col("place.row").alias("row"))
    return kept.join(first, kept["place.row"] == first["row"], "left_semi").select("doc.*").toDF(*columns)
