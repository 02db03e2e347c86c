"""A training mix in which each source has its target share at every moment.

Each source's documents are shuffled into one stream of words, repeated up to
``MAX_EPOCHS`` times and cut into blocks of ``BLOCK_WORDS`` words.  The order of the
blocks follows the van der Corput sequence: slot k of the schedule is the point
that k's bits, read backwards, give; the points, mapped through the sources'
cumulative numbers of blocks, name the source of each slot; and the slots of a
source, in order, take its blocks in order.  Any stretch of the mix is thus close
to the target weights, and nothing is drawn at random.

Words are runs of characters other than ASCII whitespace.  A null text has none, and
rows with a null source form a source of their own.  The shuffle follows hashes of
ids and texts, so a rerun gives the same mix.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.llm import textarrays as ta
from forumlens.llm.storage import stored

BLOCK_WORDS = 2_048
MAX_EPOCHS = 3
PARTS = 4_096  # parts into which the stream of a source is cut, so that no task holds a whole source

PIECE_COLUMNS = ("slot", "place", "first_word", "words")
_PIECES = "array<struct<slot: long, place: long, first_word: long, words: long, text: string>>"
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def _key(source: Column) -> Column:
    """A text that is never null and differs for a null and an empty source."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _running_total(df: DataFrame, value: str, group: list[str], part: Column, order: list, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over the group's rows that come before this one.

    ``part`` rises with ``order``; totals of whole parts are added up first, so a
    large group is worked on by many tasks.
    """
    df = df.withColumn("_part", part)
    parts = df.groupBy(*group, "_part").agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*group, "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_earlier"))
    within = Window.partitionBy(*group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = df.withColumn("_inside", F.coalesce(F.sum(value).over(within), F.lit(0)))
    joined = inside.join(parts, [*group, "_part"])
    return joined.withColumn(name, F.col("_earlier") + F.col("_inside")).drop("_part", "_earlier", "_inside")


def source_targets(sized: DataFrame) -> DataFrame:
    """(key, source_size, target): words that each source has and should give.

    ``sized`` has ``key`` and ``size``.  Sources in code point order, null last, weigh
    1, 2, 3, 1, 2, 3 and so on, and share the size of all.  None gives more than
    ``MAX_EPOCHS`` times its size; the others share what it leaves, by weight.
    """
    sources = sized.groupBy("key").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("key") == "", "key"))
    sources = sources.withColumn("weight", (rank - 1) % 3 + 1).withColumn("most", MAX_EPOCHS * F.col("source_size"))
    # By rising most/weight, sources reach their limit one after another.  What is left for a unit of
    # weight rises until the first source that does not reach its limit, and falls from there on.
    filling = Window.orderBy(F.col("most") / F.col("weight"), "key")
    earlier, rest = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0))
    sources = sources.withColumn("level", left / F.sum("weight").over(rest))
    level = F.max("level").over(everything)
    target = F.least(F.col("most").cast("double"), level * F.col("weight"))
    return sources.select("key", "source_size", target.alias("target"))


def mixing_schedule(streams: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(slot, key, row, first_word, words): the mix, in the order of ``slot`` and, within it, ``place``.

    ``streams`` has ``row``, ``key``, ``size`` and ``begin``, the words of the source before this row.
    """
    spark = streams.sparkSession
    goals = targets.select("key", "source_size", F.round("target").cast("long").alias("goal"))
    counted = goals.withColumn("blocks", F.ceil(F.col("goal") / block_words))
    earlier = Window.orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    counted = stored(counted.withColumn("first_block", F.coalesce(F.sum("blocks").over(earlier), F.lit(0))), "source_blocks")
    total, n_sources = counted.agg(F.coalesce(F.sum("blocks"), F.lit(0)), F.count("*")).first()
    bits = max(1, int(total - 1).bit_length()) if total else 1
    slots = 1 << bits

    # The sources' ranges of points, by the stretches of points that they touch.
    stretch = max(1, slots >> max(1, int(n_sources).bit_length()))
    point_of = lambda block: F.floor(block * F.lit(slots / max(total, 1))).cast("long")
    ranges = counted.where("blocks > 0").select(
        "key",
        point_of(F.col("first_block")).alias("low"),
        point_of(F.col("first_block") + F.col("blocks")).alias("high"),
    )
    touched = F.sequence(F.floor(F.col("low") / stretch), F.floor((F.col("high") - 1) / stretch))
    ranges = ranges.withColumn("stretch", F.explode(touched))
    backwards = F.conv(F.reverse(F.lpad(F.bin("id"), bits, "0")), 2, 10).cast("long")
    schedule = spark.range(slots).select(F.col("id").alias("slot"), backwards.alias("point"))
    schedule = schedule.withColumn("stretch", F.floor(F.col("point") / stretch)).join(ranges, "stretch")
    schedule = schedule.where("point >= low and point < high").select("key", "slot", F.lit(1).alias("one"))
    part = F.floor(F.col("slot") / max(1, slots // PARTS))
    ranked = _running_total(schedule, "one", ["key"], part, ["slot"], "block").drop("one")

    # Each document's stretches of the repeated stream, cut at the borders of blocks.
    lived = streams.where("size > 0").join(goals, "key")
    lived = lived.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(MAX_EPOCHS - 1))))
    lived = lived.withColumn("start", F.col("epoch") * F.col("source_size") + F.col("begin"))
    lived = lived.withColumn("stop", F.least(F.col("start") + F.col("size"), F.col("goal"))).where("start < stop")
    crossed = F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("stop") - 1) / block_words))
    pieces = lived.withColumn("block", F.explode(crossed))
    cut_from = F.greatest(F.col("start"), F.col("block") * block_words)
    cut_to = F.least(F.col("stop"), (F.col("block") + 1) * block_words)
    pieces = pieces.select(
        "key", "block", "row", cut_from.alias("place"), (cut_from - F.col("start")).alias("first_word"), (cut_to - cut_from).alias("words")
    )
    return pieces.join(ranked, ["key", "block"]).select("slot", "place", "key", "row", "first_word", "words")


def _cut(text: Column, pieces: Column) -> Column:
    """``pieces`` (slot, place, first_word, words) with their ``text``, from the first word up to the next piece's.

    The pieces of a whole text, joined, give that text with all its whitespace.
    """

    @F.arrow_udf(_PIECES)
    def cut(texts: pa.Array, pieces: pa.Array) -> pa.Array:
        flat, sizes = pieces.flatten(), pc.list_value_length(pieces).to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(len(texts)), sizes)
        first, count = (flat.field(name).to_numpy() for name in ("first_word", "words"))
        out = []
        for row, data, bounds in ta.chunks(texts):
            starts, _, ranges = ta.word_spans(data, bounds)
            own = slice(*np.searchsorted(owner, [row, row + len(bounds) - 1]))
            text = owner[own] - row
            begin, end = ranges[text] + first[own], ranges[text] + first[own] + count[own]
            starts = np.append(starts, len(data))
            low = np.where(first[own] == 0, bounds[text], starts[begin])
            high = np.where(end == ranges[text + 1], bounds[text + 1], starts[end])
            out += [data[a:b].tobytes().decode() for a, b in zip(low, high)]
        fields = [flat.field(name) for name in ("slot", "place", "first_word", "words")]
        made = pa.StructArray.from_arrays([*fields, pa.array(out, pa.string())], [*PIECE_COLUMNS, "text"])
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), made)

    return cut(text, pieces)


def _mixed(docs: DataFrame, keep: list[str], block_words: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(row, key, size, doc) of every document, the sources' targets, and (row, doc, piece) of the mix in any order."""
    rows = stored(
        docs.select(
            F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"),
            F.monotonically_increasing_id().alias("row"),
            _key(F.col("source")).alias("key"),
            word_count(F.col("text")).alias("size"),
            F.xxhash64("doc_id", "text").alias("order"),
            "text",
        ),
        "mixed_documents",
    )
    slim = rows.select("row", "key", "size", "order")
    part = F.shiftrightunsigned("order", 64 - (PARTS - 1).bit_length())
    # Unsigned parts and signed hashes rise together within a part, which is all that is needed.
    streams = stored(_running_total(slim, "size", ["key"], part, ["order", "row"], "begin"), "source_streams")
    targets = stored(source_targets(slim), "source_targets")
    # One row per document meets its text, so that a long text is not copied for each of its pieces.
    schedule = mixing_schedule(streams, targets, block_words)
    pieces = stored(schedule.groupBy("row").agg(F.collect_list(F.struct(*PIECE_COLUMNS)).alias("pieces")), "scheduled_pieces")
    cut = rows.join(pieces, "row").select("row", "doc", F.explode(_cut(F.col("text"), F.col("pieces"))).alias("piece"))
    return rows.select("row", "key", "size", "doc"), targets, cut


def mix_sources(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix itself, in order: a row for each piece of a document, with the document's columns.

    ``text`` is the piece's text.  ``slot`` is its block's place in the mix and ``place``
    orders the pieces of a block; ``first_word`` and ``words`` tell which words of the
    document it has.  Documents that the mix repeats come again, and those that it
    leaves out do not come.  Columns of ``docs`` with one of these four names are left out.
    """
    keep = [c for c in docs.columns if c not in (*PIECE_COLUMNS, "text")]
    _, _, pieces = _mixed(docs, keep, block_words)
    columns = [F.col("piece.text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns if c not in PIECE_COLUMNS]
    pieces = pieces.orderBy("piece.slot", "piece.place")
    return pieces.select(*[F.col(f"piece.{c}") for c in PIECE_COLUMNS], *columns)


def words_taken(docs: DataFrame, keep: list[str], block_words: int = BLOCK_WORDS) -> DataFrame:
    """The columns ``keep`` of every row of ``docs``, with ``size``, ``source_size``, ``target`` and ``taken``.

    ``taken`` counts the words that the mix has from the row, repeats included.
    Columns of ``docs`` with one of these four names are left out.
    """
    keep = [c for c in keep if c not in ("size", "source_size", "target", "taken")]
    rows, targets, pieces = _mixed(docs, keep, block_words)
    taken = pieces.groupBy("row").agg(F.sum(word_count(F.col("piece.text"))).alias("taken"))
    known = rows.select("row", "key", "size").join(targets, "key").join(taken, "row", "left")
    known = known.select("row", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    return rows.select("row", "doc").join(stored(known, "taken_words"), "row").select(
        "doc.*", "size", "source_size", "target", "taken"
    )
