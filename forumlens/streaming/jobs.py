"""Streaming jobs.

Each ``start_*`` function wires a stream into its sink and returns the
running ``StreamingQuery``; each ``read_*`` function reads the sink's
current result.  ``run_available`` drives a query over everything that has
arrived and stops it, which is how a scheduled (rather than always-on) job
uses them.

State lives in RocksDB when the session has not chosen a state store, so
per-key state spills to local disk on the executors and is snapshotted into
the checkpoint instead of being held in JVM memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forumlens.functions.columns import utc_day, utc_month
from forumlens.operators.answers import acceptance_rate
from forumlens.operators.spam import expand_pairs, known_user_comments
from forumlens.operators.tags import tag_cell
from forumlens.operators.users import PROFILE_COLUMNS, latest_user_profiles
from forumlens.operators.votes import vote_bursts
from forumlens.schemas import NO_USER, SPAM_VOTE_TYPE
from forumlens.sources.batches import add_batch, all_batches, not_stored
from forumlens.sources.folders import new_version_folder

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_LIGHTER = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a state store.

    A batch then stores what it changed, not the state's files again, and
    doesn't look up every key a second time to count them.
    """
    if not spark.conf.get(_PROVIDER, None):
        spark.conf.set(_PROVIDER, _ROCKSDB)
    for setting, value in _LIGHTER.items():
        if not spark.conf.get(setting, None):
            spark.conf.set(setting, value)


@contextmanager
def _state_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Streams started in the block keep their state in at most ``most`` partitions."""
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), most)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` to finish; raise its error."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start with a checkpoint: over what has arrived, or every minute."""
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


# --- spam links against stored comments --------------------------------------


def start_spam_vote_commenters(
    votes: DataFrame,
    comments: DataFrame,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    index_path: str | None = None,
) -> StreamingQuery:
    """Append (post_id, user_id) pair rows for arriving spam votes to a parquet folder.

    Comments are the stored table, counted once per (comment id, user).
    With ``index_path`` those counts are written once when the job starts,
    so a micro-batch joins a stored index instead of aggregating every
    comment again.  The file sink's log makes appends exactly-once across
    restarts.
    """
    per_comment = (
        known_user_comments(comments)
        .groupBy(F.col("id").alias("post_id"), "user_id")
        .agg(F.count(F.lit(1)).alias("_comments"))
    )
    if index_path:
        index = new_version_folder(index_path)
        per_comment.write.mode("error").parquet(index)
        per_comment = votes.sparkSession.read.parquet(index)
    spam = votes.where((F.col("vote_type_id") == SPAM_VOTE_TYPE) & F.col("post_id").isNotNull()).select("post_id")
    pairs = spam.join(per_comment, "post_id").select(
        "post_id", "user_id", F.col("_comments").alias("pairs")
    )
    out = expand_pairs(pairs)
    writer = out.writeStream.format("parquet").option("path", out_path).outputMode("append")
    return _start(writer, checkpoint, available_now)


# --- running counts --------------------------------------------------------------


def _start_adding(rows: DataFrame, table_path: str, checkpoint: str, available_now: bool, shorten=None) -> StreamingQuery:
    """Add arriving rows to a table batch by batch, each batch after ``shorten``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        add_batch(shorten(batch) if shorten else batch.distinct(), table_path, checkpoint, batch_id)

    return _start(rows.writeStream.foreachBatch(write), checkpoint, available_now)


def start_tag_counts(
    questions: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Question rows per tag cell, repeats included: each batch stores its own counts."""
    count = lambda batch: batch.groupBy("tags").agg(F.count(F.lit(1)).alias("counts"))
    return _start_adding(questions.select(tag_cell("tags").alias("tags")), table_path, checkpoint, available_now, count)


def read_tag_counts(spark: SparkSession, table_path: str) -> DataFrame:
    return all_batches(spark, table_path).groupBy("tags").agg(F.sum("counts").alias("counts"))


def start_vote_counts_daily(
    votes: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Votes by post and UTC day, for counts that late and redelivered votes keep right.

    A vote can be delivered again at any time.  So the narrow rows are stored and
    counted by id on reading, and the stream itself keeps no state.
    """
    spam = F.coalesce(F.col("vote_type_id") == SPAM_VOTE_TYPE, F.lit(False)).alias("spam")
    rows = votes.where(F.col("post_id").isNotNull()).select("id", "post_id", utc_day("creation_date").alias("day"), spam)
    return _start_adding(rows, table_path, checkpoint, available_now)


def read_vote_counts_daily(spark: SparkSession, table_path: str) -> DataFrame:
    """Per post and day: distinct votes, and those that flag spam."""
    once = all_batches(spark, table_path).distinct()
    return once.groupBy("post_id", "day").agg(F.count(F.lit(1)).alias("votes"), F.count_if("spam").alias("spam_votes"))


def start_late_votes_watermark(
    votes: DataFrame, out_path: str, checkpoint: str, lateness: str = "14 days", available_now: bool = True,
    partitions: int = 12,
) -> StreamingQuery:
    """Per (post, UTC day) vote counts, emitted once the day closes.

    A day closes when the event-time watermark, the latest vote time seen
    minus ``lateness``, passes its end.  A vote older than the watermark is
    dropped; as Spark does for chained stateful operators, a micro-batch
    judges lateness by the watermark the previous batch ended with.
    Redelivered votes within the lateness bound count once.  State for a
    closed day is freed, so state stays bounded.  Every batch opens and stores
    the state of each partition, however few votes it brings, so the state of
    these few days is kept in at most ``partitions``.
    """
    use_rocksdb_state(votes.sparkSession)
    timed = (
        votes.where(F.col("post_id").isNotNull())
        .withWatermark("creation_date", lateness)
        .dropDuplicatesWithinWatermark(["id"])
    )
    counts = timed.groupBy("post_id", F.window("creation_date", "1 day")).agg(
        F.count(F.lit(1)).alias("votes"),
        F.sum((F.col("vote_type_id") == SPAM_VOTE_TYPE).cast("int")).alias("spam_votes"),
    )
    out = counts.select(
        "post_id",
        utc_day(F.col("window.start")).alias("day"),
        F.col("votes").cast("bigint").alias("votes"),
        F.coalesce("spam_votes", F.lit(0)).cast("bigint").alias("spam_votes"),
    )
    writer = out.writeStream.format("parquet").option("path", out_path).outputMode("append")
    with _state_partitions(votes.sparkSession, partitions):
        return _start(writer, checkpoint, available_now)


def start_spam_votes_daily(
    votes: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Spam votes by UTC day; a vote delivered again counts once on reading."""
    spam = votes.where(F.col("vote_type_id") == SPAM_VOTE_TYPE)
    rows = spam.select("id", utc_day("creation_date").alias("day"), "post_id")
    return _start_adding(rows, table_path, checkpoint, available_now)


def read_spam_votes_daily(spark: SparkSession, table_path: str) -> DataFrame:
    """Per day: distinct spam votes and the posts that they flag."""
    per_post = all_batches(spark, table_path).distinct().groupBy("day", "post_id").agg(F.count(F.lit(1)).alias("n"))
    return per_post.groupBy("day").agg(F.sum("n").alias("spam_votes"), F.count("post_id").alias("spam_posts"))


def start_vote_bursts(votes: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Votes by post and time, for alerts that late votes correct."""
    spam = F.coalesce(F.col("vote_type_id") == SPAM_VOTE_TYPE, F.lit(False)).alias("spam")
    rows = votes.where(F.col("post_id").isNotNull()).select("id", "post_id", "creation_date", spam)
    return _start_adding(rows, table_path, checkpoint, available_now)


def read_vote_bursts(spark: SparkSession, table_path: str) -> DataFrame:
    """Bursts of votes on one post, from all votes so far."""
    return vote_bursts(all_batches(spark, table_path))


def start_comment_counts(
    comments: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Comments by post and user; a comment delivered again counts once on reading."""
    return _start_adding(comments.select("id", "post_id", "user_id"), table_path, checkpoint, available_now)


def read_comment_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Per post: distinct comments and known commenters."""
    per_user = all_batches(spark, table_path).distinct().groupBy("post_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    known = F.when(F.col("user_id") != NO_USER, F.col("user_id"))
    return per_user.groupBy("post_id").agg(F.sum("n").alias("comments"), F.count(known).alias("commenters"))


# --- stored once -------------------------------------------------------------------


def start_comments_ingest(
    comments: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Store each arriving comment id once in a comments table, by month.

    Redelivered comments keep their time of creation, so a batch looks up stored ids
    only in the months that it touches.  The table itself is the record of what was
    stored: a stream with a new checkpoint doesn't store an id twice either.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        arriving = batch.dropDuplicates(["id"]).withColumn("month", utc_month("creation_date"))
        add_batch(not_stored(arriving, table_path, checkpoint, batch_id, "id", "month"), table_path, checkpoint, batch_id, "month")

    return _start(comments.writeStream.foreachBatch(write), checkpoint, available_now)


def read_comments_table(spark: SparkSession, table_path: str, columns: list[str]) -> DataFrame:
    return all_batches(spark, table_path).select(*columns)


def start_profiles_merge(
    users: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Current profiles from arriving snapshots: each batch stores the newest one per user that it has."""
    return _start_adding(users.select(*PROFILE_COLUMNS), table_path, checkpoint, available_now, latest_user_profiles)


def read_profiles(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest stored snapshot per user, in whatever order they arrived."""
    return latest_user_profiles(all_batches(spark, table_path))


def start_votes_ingest(
    votes: DataFrame,
    vote_types: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Store valid votes once per id; quarantine votes with no post or an unknown type.

    Under ``root``: ``votes`` (valid votes, by month), ``quarantine`` (every other row
    with its reason) and ``reasons`` (rows read per reason and batch).
    """
    types = vote_types.select(F.col("id").alias("vote_type_id"), F.lit(True).alias("_known"))
    reason = F.when(F.col("post_id").isNull(), "no_post").when(F.col("_known").isNull(), "unknown_type").otherwise("ok")

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = batch.join(types, "vote_type_id", "left").select(*batch.columns, reason.alias("reason")).persist()
        try:
            valid = checked.where("reason = 'ok'").drop("reason").dropDuplicates(["id"])
            valid = valid.withColumn("month", utc_month("creation_date"))
            valid = not_stored(valid, f"{root}/votes", checkpoint, batch_id, "id", "month")
            add_batch(valid, f"{root}/votes", checkpoint, batch_id, "month")
            add_batch(checked.where("reason != 'ok'"), f"{root}/quarantine", checkpoint, batch_id)
            seen = checked.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
            add_batch(seen, f"{root}/reasons", checkpoint, batch_id)
        finally:
            checked.unpersist()

    return _start(votes.writeStream.foreachBatch(write), checkpoint, available_now)


def read_votes_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Per reason: rows read (repeats included) and stored (distinct vote ids)."""
    rows = all_batches(spark, f"{root}/reasons").groupBy("reason").agg(F.sum("rows").alias("rows"))
    valid = all_batches(spark, f"{root}/votes").select(F.lit("ok").alias("reason"), "id")
    ids = valid.unionByName(all_batches(spark, f"{root}/quarantine").select("reason", "id"))
    stored = ids.distinct().groupBy("reason").agg(F.count("id").alias("stored"))
    return rows.join(stored, "reason", "left").select("reason", "rows", F.coalesce("stored", F.lit(0)).alias("stored"))


# --- acceptance rate over two streams -----------------------------------------


def start_acceptance_rate(
    answers: DataFrame, questions: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Answers and accepted answer ids from two streams, matched on reading.

    Both streams feed one query and one table of narrow rows.  So it doesn't matter
    whether an answer arrives before or after the question that accepts it.
    """
    a = answers.select("id", "owner_user_id", F.lit(None).cast("bigint").alias("accepted_answer_id"))
    q = questions.select(F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("bigint").alias("owner_user_id"), "accepted_answer_id")
    known = F.col("id").isNotNull() & F.col("owner_user_id").isNotNull() | F.col("accepted_answer_id").isNotNull()
    return _start_adding(a.unionByName(q).where(known), root, checkpoint, available_now)


def read_acceptance_rate(spark: SparkSession, root: str) -> DataFrame:
    rows = all_batches(spark, root)
    return acceptance_rate(rows.where("id is not null"), rows.where("accepted_answer_id is not null"))
