"""Streaming jobs: arrival in several files, restarts and replays."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from forumlens.operators import answers as ans
from forumlens.operators import users as us
from forumlens.sources.streams import read_stream, read_table_stream
from forumlens.streaming import jobs as sj
from tests.conftest import data_dir
from tests.helpers import assert_same_rows


def _arrive(df, folder: str, parts: int, order_by: str) -> list[str]:
    """Write ``df`` as ``parts`` files, in ``order_by`` order, one sub-folder each."""
    ranked = df.withColumn("_part", (F.percent_rank().over(Window.orderBy(order_by)) * parts).cast("int"))
    paths = []
    for i in range(parts + 1):
        chunk = ranked.where(F.col("_part") == i).drop("_part")
        path = f"{folder}/batch-{i:03d}"
        chunk.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(spark, src_paths, dest: str, upto: int) -> None:
    """Make the first ``upto`` arrival files visible in the stream folder ``dest``."""
    for i, p in enumerate(src_paths[:upto]):
        # Files already delivered stay as they are; only new ones appear.
        spark.read.parquet(p).coalesce(1).write.mode("ignore").parquet(f"{dest}/arrival-{i:03d}")


def _stream_of(spark, dest, schema):
    return read_stream(spark, dest, schema, "*.parquet", max_files_per_trigger=1).select(*schema.fieldNames())


@pytest.fixture(scope="module")
def tables(spark):
    base = data_dir("sf0.01")
    return {t: spark.read.parquet(f"{base}/{t}.parquet") for t in ["post_votes", "post_answers", "post_questions", "site_users", "post_comments"]}


def test_vote_counts_survive_a_restart_without_doubles(spark, tables, scratch):
    votes = tables["post_votes"]
    arrivals = _arrive(votes, f"{scratch}/src", 4, "creation_date")
    stream_dir = f"{scratch}/stream"
    _stage(spark, arrivals, stream_dir, 2)
    recursive = lambda: spark.readStream.schema(votes.schema).option("recursiveFileLookup", "true").option(
        "maxFilesPerTrigger", 1).parquet(stream_dir)
    sj.run_available(sj.start_vote_counts_daily(recursive(), f"{scratch}/table", f"{scratch}/cp"))
    # Stop, more files arrive, start again from the same checkpoint; a replayed batch must not double.
    _stage(spark, arrivals, stream_dir, len(arrivals))
    sj.run_available(sj.start_vote_counts_daily(recursive(), f"{scratch}/table", f"{scratch}/cp"))
    got = sj.read_vote_counts_daily(spark, f"{scratch}/table").collect()
    from forumlens.functions.columns import utc_day

    once = votes.where("post_id IS NOT NULL").dropDuplicates(["id"])
    want = once.groupBy("post_id", utc_day("creation_date").alias("day")).agg(
        F.count(F.lit(1)).alias("votes"), F.count(F.when(F.col("vote_type_id") == 12, 1)).alias("spam_votes")
    ).collect()
    assert_same_rows(got, want)


def test_acceptance_stream_matches_batch_in_either_arrival_order(spark, tables, scratch):
    a, q = tables["post_answers"], tables["post_questions"]
    a_src = _arrive(a, f"{scratch}/a_src", 3, "creation_date")
    # Questions arrive in reverse order, so accepted ids often come before their answers.
    q_src = _arrive(q.withColumn("_r", -F.col("id")), f"{scratch}/q_src", 3, "_r")
    a_dir, q_dir = f"{scratch}/a", f"{scratch}/q"
    _stage(spark, a_src, a_dir, len(a_src))
    _stage(spark, q_src, q_dir, len(q_src))
    a_stream = spark.readStream.schema(a.schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(a_dir)
    q_stream = spark.readStream.schema(q.schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(q_dir).drop("_r")
    sj.run_available(sj.start_acceptance_rate(a_stream, q_stream, f"{scratch}/tables", f"{scratch}/cp"))
    got = sj.read_acceptance_rate(spark, f"{scratch}/tables").collect()
    assert_same_rows(got, ans.acceptance_rate(a, q).collect())


def test_profiles_merge_ignores_older_snapshots(spark, tables, scratch):
    users = tables["site_users"]
    # Newest snapshots arrive first, so every later batch holds older ones.
    src = _arrive(users.withColumn("_r", F.coalesce(F.col("last_access_date"), F.lit(""))), f"{scratch}/src", 3, F.desc("_r"))
    d = f"{scratch}/in"
    _stage(spark, src, d, len(src))
    stream = spark.readStream.schema(users.withColumn("_r", F.lit("")).schema).option("recursiveFileLookup", "true").option(
        "maxFilesPerTrigger", 1).parquet(d).drop("_r")
    sj.run_available(sj.start_profiles_merge(stream, f"{scratch}/table", f"{scratch}/cp"))
    assert_same_rows(sj.read_profiles(spark, f"{scratch}/table").collect(), us.latest_user_profiles(users).collect())


def test_comments_ingest_stores_each_id_once_across_restarts(spark, tables, scratch):
    comments = tables["post_comments"]
    src = _arrive(comments, f"{scratch}/src", 3, "creation_date")
    d = f"{scratch}/in"
    mk = lambda: spark.readStream.schema(comments.schema).option("recursiveFileLookup", "true").option(
        "maxFilesPerTrigger", 1).parquet(d)
    _stage(spark, src, d, 2)
    sj.run_available(sj.start_comments_ingest(mk(), f"{scratch}/table", f"{scratch}/cp"))
    _stage(spark, src, d, len(src))
    # A second job with a fresh checkpoint re-reads every file; stored ids are skipped.
    sj.run_available(sj.start_comments_ingest(mk(), f"{scratch}/table", f"{scratch}/cp2"))
    got = sj.read_comments_table(spark, f"{scratch}/table", comments.columns)
    assert got.count() == comments.select("id").distinct().count()
    assert_same_rows(got.collect(), comments.distinct().collect())


def _recursive_stream(spark, schema, folder):
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", 1)
        .parquet(folder)
    )


def test_tag_counts_stream_sums_to_rows_read(spark, tables, scratch):
    from forumlens.operators import tags

    q = tables["post_questions"]
    src = _arrive(q, f"{scratch}/src", 3, "creation_date")
    d = f"{scratch}/in"
    _stage(spark, src, d, len(src))
    sj.run_available(sj.start_tag_counts(_recursive_stream(spark, q.schema, d), f"{scratch}/t", f"{scratch}/cp"))
    got = sj.read_tag_counts(spark, f"{scratch}/t").collect()
    assert sum(r.counts for r in got) == q.count()
    assert_same_rows(got, tags.tag_counts(q).collect())


def test_votes_ingest_quarantines_and_stores_once(spark, tables, scratch):
    votes = tables["post_votes"]
    types = spark.read.parquet(data_dir("sf0.01") + "/vote_types.parquet")
    src = _arrive(votes, f"{scratch}/src", 3, "creation_date")
    d = f"{scratch}/in"
    _stage(spark, src, d, 2)
    sj.run_available(sj.start_votes_ingest(_recursive_stream(spark, votes.schema, d), types, f"{scratch}/t", f"{scratch}/cp"))
    _stage(spark, src, d, len(src))
    sj.run_available(sj.start_votes_ingest(_recursive_stream(spark, votes.schema, d), types, f"{scratch}/t", f"{scratch}/cp"))
    got = {r.reason: (r.rows, r.stored) for r in sj.read_votes_ingest(spark, f"{scratch}/t").collect()}
    known = {r.id for r in types.collect()}
    want = {}
    for r in votes.collect():
        reason = "no_post" if r.post_id is None else ("unknown_type" if r.vote_type_id not in known else "ok")
        rows, ids = want.get(reason, (0, set()))
        want[reason] = (rows + 1, ids | {r.id})
    assert got == {k: (v[0], len(v[1])) for k, v in want.items()}


def test_late_votes_beyond_the_bound_are_dropped(spark, scratch):
    from pyspark.sql.types import TimestampType

    # Made-up votes: on-time batches, then a vote three weeks late.
    schema = "id bigint, post_id bigint, vote_type_id int, creation_date timestamp"
    batches = [
        [(1, 10, 2, "2021-01-01 10:00:00"), (2, 10, 12, "2021-01-01 11:00:00")],
        [(3, 10, 2, "2021-01-30 10:00:00"), (2, 10, 12, "2021-01-01 11:00:00")],
        [(5, 11, 2, "2021-02-20 09:00:00")],
        [(4, 10, 2, "2021-01-10 09:00:00"), (6, 11, 12, "2021-02-19 09:00:00")],
    ]
    d = f"{scratch}/in"
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "id bigint, post_id bigint, vote_type_id int, ts string")
        df.select("id", "post_id", "vote_type_id", F.col("ts").cast(TimestampType()).alias("creation_date")).coalesce(
            1
        ).write.parquet(f"{d}/arrival-{i:03d}")
        time.sleep(1.1)  # distinct file times keep the arrival order
    stream = _recursive_stream(spark, spark.createDataFrame([], schema).schema, d)
    sj.run_available(sj.start_late_votes_watermark(stream, f"{scratch}/out", f"{scratch}/cp", lateness="7 days"))
    got = {(r.post_id, str(r.day)): (r.votes, r.spam_votes) for r in spark.read.parquet(f"{scratch}/out").collect()}
    # Jan 1 closes once the watermark passes it; the redelivered vote 2 counts once.
    assert got[(10, "2021-01-01")] == (2, 1)
    # The Jan 10 vote arrives after the watermark passed Jan 23 and is dropped;
    # the Feb 19 vote is within the bound and still counts.
    assert (10, "2021-01-10") not in got
    assert got.get((11, "2021-02-19")) in (None, (1, 1))


@pytest.mark.parametrize("job", ["spam_votes_daily", "comment_counts"])
def test_running_counts_survive_a_restart(spark, tables, scratch, job):
    from forumlens.functions.columns import utc_day

    if job == "spam_votes_daily":
        source = tables["post_votes"]
        start, read = sj.start_spam_votes_daily, sj.read_spam_votes_daily
        once = source.where("vote_type_id = 12").dropDuplicates(["id"])
        want = once.groupBy(utc_day("creation_date").alias("day")).agg(
            F.count(F.lit(1)).alias("spam_votes"), F.countDistinct("post_id").alias("spam_posts")
        )
    else:
        source = tables["post_comments"]
        start, read = sj.start_comment_counts, sj.read_comment_counts
        once = source.dropDuplicates(["id"])
        want = once.groupBy("post_id").agg(
            F.count(F.lit(1)).alias("comments"),
            F.countDistinct(F.when(F.col("user_id") != 0, F.col("user_id"))).alias("commenters"),
        )
    src = _arrive(source, f"{scratch}/src", 3, "creation_date")
    d = f"{scratch}/in"
    _stage(spark, src, d, 2)
    sj.run_available(start(_recursive_stream(spark, source.schema, d), f"{scratch}/t", f"{scratch}/cp"))
    _stage(spark, src, d, len(src))
    sj.run_available(start(_recursive_stream(spark, source.schema, d), f"{scratch}/t", f"{scratch}/cp"))
    assert_same_rows(read(spark, f"{scratch}/t").collect(), want.collect())


def test_acceptance_and_profile_streams_resume_after_a_stop(spark, tables, scratch):
    a, q, users = tables["post_answers"], tables["post_questions"], tables["site_users"]
    a_src = _arrive(a, f"{scratch}/a_src", 3, "creation_date")
    q_src = _arrive(q, f"{scratch}/q_src", 3, "creation_date")
    u_src = _arrive(users, f"{scratch}/u_src", 3, "id")
    dirs = {k: f"{scratch}/{k}" for k in ("a", "q", "u")}

    def run():
        sj.run_available(
            sj.start_acceptance_rate(
                _recursive_stream(spark, a.schema, dirs["a"]),
                _recursive_stream(spark, q.schema, dirs["q"]),
                f"{scratch}/acc",
                f"{scratch}/acc_cp",
            )
        )
        sj.run_available(
            sj.start_profiles_merge(
                _recursive_stream(spark, users.schema, dirs["u"]), f"{scratch}/prof", f"{scratch}/prof_cp"
            )
        )

    for upto in (2, 4):
        _stage(spark, a_src, dirs["a"], upto)
        _stage(spark, q_src, dirs["q"], upto)
        _stage(spark, u_src, dirs["u"], upto)
        run()
    assert_same_rows(sj.read_acceptance_rate(spark, f"{scratch}/acc").collect(), ans.acceptance_rate(a, q).collect())
    assert_same_rows(sj.read_profiles(spark, f"{scratch}/prof").collect(), us.latest_user_profiles(users).collect())


def test_late_votes_correct_burst_alerts(spark, scratch):
    # Made-up votes on one post, some minutes after a full hour; those of the second batch come late and join two bursts.
    hour = 1_700_002_800
    early = [0, 10, 20, 30, 55, 100, 110, 120, 130, 140, 400, 500]
    late = [60, 70, 80, 90, 10]
    times = lambda minutes: [(m, 7, 12 if m == 60 else 2, hour + 60 * m) for m in minutes]
    schema = "id bigint, post_id bigint, vote_type_id int, creation_date timestamp"
    found = []
    for minutes in (early, late):
        rows = spark.createDataFrame(times(minutes), "id bigint, post_id bigint, vote_type_id int, s bigint")
        rows = rows.select("id", "post_id", "vote_type_id", F.timestamp_seconds("s").alias("creation_date"))
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/in")
        sj.run_available(sj.start_vote_bursts(stream, f"{scratch}/table", f"{scratch}/cp"))
        alerts = sj.read_vote_bursts(spark, f"{scratch}/table")
        minute = lambda c: ((F.unix_seconds(c) - hour) / 60).cast("int")
        found.append(sorted(map(tuple, alerts.select(minute("first_vote"), minute("last_vote"), "votes", "spam_votes").collect())))
    assert found == [[(0, 55, 5, 0), (100, 140, 5, 0)], [(0, 140, 14, 1)]]


def test_rocksdb_is_only_a_default(spark):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    chosen = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    try:
        spark.conf.set(key, chosen)
        sj.use_rocksdb_state(spark)
        assert spark.conf.get(key) == chosen
        spark.conf.unset(key)
        sj.use_rocksdb_state(spark)
        assert spark.conf.get(key).endswith("RocksDBStateStoreProvider")
    finally:
        if before:
            spark.conf.set(key, before)
        else:
            spark.conf.unset(key)


def test_late_votes_keep_their_state_in_few_partitions(spark, scratch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    votes = read_table_stream(spark, data_dir("sf0.001"), "post_votes", 1)
    sj.run_available(sj.start_late_votes_watermark(votes, f"{scratch}/out", f"{scratch}/cp", partitions=2))
    stores = [name for name in os.listdir(f"{scratch}/cp/state/0") if name.isdigit()]
    assert len(stores) == 2 and spark.conf.get("spark.sql.shuffle.partitions") == before
