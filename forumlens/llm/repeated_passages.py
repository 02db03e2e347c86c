"""Removal of long passages that stand in more than one place.

Each byte covered by a string of ``LENGTH`` bytes that also starts anywhere else in
the corpus is removed.  Suffixes are compared only where they can matter:

1. In every window of ``LENGTH`` bytes the ``GRAM``-byte string with the least hash is
   its anchor.  Equal windows have equal anchors, so they meet at the anchor's hash.
   Neighbouring windows with one anchor form a segment.
2. A segment that occurs twice as it is repeats as a whole.  That is settled by counts.
3. Where different segments share an anchor, their suffixes from the anchor on are
   sorted into a suffix array with the common prefixes of neighbours.  One scan with a
   stack visits the array's intervals of common prefixes, the nodes of its suffix tree,
   from the longest up.  In each, the occurrences are kept in the order of the text
   before the anchor, read backwards: neighbours there show how far a repeat extends to
   the left, and where that differs it is a maximal repeat of its own.  All occurrences
   of an interval take part, not only neighbours in the array.
4. An anchor with more than ``max_segments`` different segments is settled by counting
   its windows instead, which needs no group to be in one place.

Texts are read as UTF-8; a null text is empty.  Matches never cross texts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.llm import textarrays as ta
from forumlens.llm.storage import stored

LENGTH = 400
GRAM = 64
MAX_SEGMENTS = 20_000
MARK_BITS = 26  # a broadcast table of 8 MB tells which anchors to look at again

_PLACE = np.uint64((1 << 24) - 1)  # low bits that hold a position while minima are sought
_SLICE = 1 << 22


def _text_key() -> Column:
    """The first half of the text's SHA-256: equal texts lose the same bytes."""
    return F.unhex(F.left(F.sha2(F.coalesce("text", F.lit("")), 256), F.lit(32))).alias("text_key")


def _segments(data: np.ndarray, bounds: np.ndarray, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(anchor hash, anchor, first window, last window) of every segment, in slices of ``data``."""
    width = length - gram + 1
    text_end = np.repeat(bounds[1:], np.diff(bounds))
    for base in range(0, max(0, len(data) - length + 1), _SLICE):
        hashes = ta.window_hashes(data[base : base + _SLICE + length - 1], gram)
        windows = len(hashes) - width + 1
        # Least value in every stretch of ``width``, from running minima of blocks of that width.
        values = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        filler = np.full(-len(values) % width, np.iinfo(np.uint64).max)
        blocks = np.concatenate([values, filler]).reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        anchor = (np.minimum(behind[:windows], ahead[width - 1 : width - 1 + windows]) & _PLACE).astype(np.int64)
        window = np.flatnonzero(np.arange(base, base + windows) + length <= text_end[base : base + windows])
        if not len(window):
            continue
        anchor = anchor[window]
        new = np.ones(len(window), dtype=bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (window[1:] != window[:-1] + 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(window)) - 1
        yield hashes[anchor[first]], base + anchor[first], base + window[first], base + window[last]


def _occurrences(length: int, gram: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in ta.chunks(batch["text"]):
                raw = data.tobytes()
                for anchor_hash, _, first, last in _segments(data, bounds, length, gram):
                    text = np.searchsorted(bounds, first, side="right") - 1
                    spans = zip(first.tolist(), (last + length).tolist())
                    segment = np.array([xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in spans], dtype=np.uint64)
                    yield pa.RecordBatch.from_pydict(
                        {
                            "text_key": batch["text_key"].take(pa.array(row + text)),
                            "start": first - bounds[text],
                            "size": last - first + length,
                            "anchor": anchor_hash.view(np.int64),
                            "segment": segment.view(np.int64),
                        }
                    )

    return find


def _marks(anchors: DataFrame) -> np.ndarray:
    """A bit for each of the ``anchors``, at the place that the first bits of its hash give."""
    place = F.shiftrightunsigned("anchor", 64 - MARK_BITS) + 1  # Spark's bitmaps count from 1
    parts = anchors.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    marks = np.zeros((1 << MARK_BITS) // 8, dtype=np.uint8)
    for row in parts.toLocalIterator():
        at = (row["part"] - 1) * len(row["bits"])
        marks[at : at + len(row["bits"])] = np.frombuffer(row["bits"], dtype=np.uint8)
    return marks


def _marked(marks: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    place = (anchors >> np.uint64(64 - MARK_BITS)).astype(np.int64)
    return (marks[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def _segment_texts(docs: DataFrame, anchors: DataFrame, length: int, gram: int) -> DataFrame:
    """(anchor, segment, before, bytes) of the segments at the given anchors, and possibly at a few others.

    ``before`` is the number of bytes before the anchor.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_marks(anchors))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in ta.chunks(batch["text"]):
                for anchor_hash, anchor, first, last in _segments(data, bounds, length, gram):
                    chosen = np.flatnonzero(_marked(shared.value, anchor_hash))
                    texts = [data[a:b].tobytes() for a, b in zip(first[chosen], last[chosen] + length)]
                    segment = np.array([xxhash.xxh3_64_intdigest(t) for t in texts], dtype=np.uint64)
                    _, once = np.unique(np.stack([segment, anchor_hash[chosen]]), axis=1, return_index=True)
                    yield pa.RecordBatch.from_pydict(
                        {
                            "anchor": anchor_hash[chosen[once]].view(np.int64),
                            "segment": segment[once].view(np.int64),
                            "before": (anchor - first)[chosen[once]],
                            "bytes": pa.array([texts[i] for i in once], pa.binary()),
                        }
                    )

    return docs.select("text").mapInArrow(cut, "anchor long, segment long, before long, bytes binary")


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def maximal_repeats(texts: list[bytes], before: list[int], length: int) -> Iterator[tuple[int, int, int]]:
    """(text, from, to): stretches of at least ``length`` bytes around the anchors that stand in two texts or more."""
    after = [t[b:] for t, b in zip(texts, before)]
    ahead = [t[:b][::-1] for t, b in zip(texts, before)]
    suffixes = sorted(range(len(texts)), key=after.__getitem__)
    prefixes = [_common(after[a], after[b]) for a, b in zip(suffixes, suffixes[1:])]
    # Open intervals, each as its occurrences by the text before the anchor, and the common
    # prefixes between one and the next, which rise towards the top.
    intervals: list[list[tuple[bytes, int]]] = []
    borders: list[int] = []
    for place, text in enumerate(suffixes):
        intervals.append([(ahead[text], text)])
        upcoming = prefixes[place] if place < len(prefixes) else -1
        while borders and borders[-1] >= upcoming:
            common = borders.pop()
            few, many = sorted((intervals.pop(), intervals.pop()), key=len)
            for entry in few:
                at = bisect_left(many, entry)
                for near in many[max(0, at - 1) : at + 1]:
                    left = _common(entry[0], near[0])
                    if left + common >= length:
                        for _, found in (entry, near):
                            yield found, before[found] - left, before[found] + common
                many.insert(at, entry)
            intervals.append(many)
        borders.append(upcoming)


def _repeats_by_suffix_array(length: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                group = batch["segments"][row].as_py()
                found = sorted(set(maximal_repeats([s["bytes"] for s in group], [s["before"] for s in group], length)))
                yield pa.RecordBatch.from_pydict(
                    {
                        "anchor": pa.array([batch["anchor"][row].as_py()] * len(found), pa.int64()),
                        "segment": pa.array([group[i]["segment"] for i, _, _ in found], pa.int64()),
                        "low": pa.array([low for _, low, _ in found], pa.int64()),
                        "high": pa.array([high for _, _, high in found], pa.int64()),
                    }
                )

    return scan


def _repeats_by_windows(segments: DataFrame, length: int) -> DataFrame:
    """The same result as the suffix arrays give, from counts of all windows."""

    @F.arrow_udf("array<binary>")
    def window_keys(texts: pa.Array) -> pa.Array:
        cut = lambda t: [blake2b(t[i : i + length], digest_size=16).digest() for i in range(len(t) - length + 1)]
        return pa.array([cut(t.as_py()) for t in texts], pa.list_(pa.binary()))

    distinct = segments.groupBy("anchor", "segment").agg(F.first("bytes").alias("bytes"))
    windows = distinct.select("anchor", "segment", F.posexplode(window_keys("bytes")).alias("low", "window"))
    windows = stored(windows, "windows")
    again = stored(windows.groupBy("window").count().where("count > 1").select("window"), "repeated_windows")
    return windows.join(again, "window").select(
        "anchor", "segment", F.col("low").cast("long").alias("low"), (F.col("low") + length).cast("long").alias("high")
    )


def repeated_stretches(
    docs: DataFrame, length: int = LENGTH, gram: int = GRAM, max_segments: int = MAX_SEGMENTS
) -> DataFrame:
    """(text_key, spans) for every text of ``docs`` with bytes to remove; spans may overlap.

    ``text_key`` is the first half of the text's SHA-256.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), _text_key())
    found = texts.where(F.octet_length("text") >= length).mapInArrow(
        _occurrences(length, gram), "text_key binary, start long, size long, anchor long, segment long"
    )
    found = stored(found, "segments")
    counted = found.groupBy("anchor", "segment").agg(F.count("*").alias("times"), F.max("size").alias("size"))
    counted = stored(counted, "segment_counts")
    whole = counted.where("times > 1").select("anchor", "segment", F.lit(0).cast("long").alias("low"), F.col("size").alias("high"))

    mixed = stored(counted.groupBy("anchor").count().where("count > 1"), "shared_anchors")
    crowded = mixed.where(F.col("count") > max_segments).select("anchor")
    cut = _segment_texts(texts, mixed.where(F.col("count") <= max_segments), length, gram)
    # A crowded anchor can share its mark with another.  There are few, so they are sorted out before any shuffle.
    cut = cut.join(F.broadcast(crowded), "anchor", "left_anti")
    groups = cut.groupBy("anchor").agg(F.collect_set(F.struct("segment", "before", "bytes")).alias("segments"))
    spans = whole.unionByName(
        groups.where(F.size("segments") > 1).mapInArrow(
            _repeats_by_suffix_array(length), "anchor long, segment long, low long, high long"
        )
    )
    if not crowded.isEmpty():
        own = _segment_texts(texts, crowded, length, gram).join(crowded, "anchor", "left_semi")
        spans = spans.unionByName(_repeats_by_windows(own, length))
    spans = stored(spans, "segment_repeats")
    span = F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))
    return found.join(spans, ["anchor", "segment"]).groupBy("text_key").agg(F.collect_set(span).alias("spans"))


def without_spans(text: str | Column, spans: str | Column) -> Column:
    """struct(kept: binary, n_bytes, n_removed, n_spans, kept_sha256): the text without its spans."""

    @F.arrow_udf("struct<kept: binary, n_bytes: long, n_removed: long, n_spans: long, kept_sha256: string>")
    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts, spans):
            data, place, removed, count, kept = (text.as_py() or "").encode(), 0, 0, 0, []
            end = -1
            for span in sorted((s["low"], s["high"]) for s in own.as_py() or ()):
                count += span[0] > end
                kept.append(data[place : max(place, span[0])])
                removed += max(0, span[1] - max(place, span[0]))
                place = end = max(place, span[1])
            kept = b"".join([*kept, data[place:]])
            out.append((kept, len(data), removed, count, sha256(kept).hexdigest()))
        names = ("kept", "n_bytes", "n_removed", "n_spans", "kept_sha256")
        types = (pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.string())
        columns = zip(*out) if out else [()] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return remove(text, spans)


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, max_segments: int = MAX_SEGMENTS) -> DataFrame:
    """(doc, cut): every row of ``docs`` as a struct, and what ``without_spans`` makes of its text."""
    spans = stored(repeated_stretches(docs, length, min(GRAM, length // 4), max_segments), "repeated_stretches")
    rows = docs.select(F.struct("*").alias("doc"), _text_key())
    joined = rows.join(spans, "text_key", "left")
    return joined.select("doc", without_spans("doc.text", "spans").alias("cut"))
