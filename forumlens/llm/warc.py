"""Web archives: WARC files of captured pages, and one ordered index over all of them.

Spark's text writer and reader handle the archives, on any file system that Spark
reaches: a record is a line that ends in two line breaks, and a reader splits where
those are followed by the next record's first line.  The rare page that itself holds
such a border is written in base64.

A page whose content was captured before is written as a revisit of the first page
with that content, without the content.

The index merge works like an external sort.  Each writing task leaves a run of index
entries sorted by URL key and time; the runs are cut at common borders, and each task
merges its slices of all runs with a loser tree.  A URL with many captures is cut by
time, so it can span tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.llm.storage import stored

LEAST_REVISIT_BYTES = 100
MERGE_ROWS = 200_000  # index entries that one task merges, about
INDEX_ORDER = ("url_key", "captured", "page_id")

_VERSION = "WARC/1.1\r\n"
_RECORD_END = "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_BASE64 = "Content-Transfer-Encoding: base64\r\n"


def url_key(url: Column) -> Column:
    """Host names back to front, then the path: ``https://www.a.org/x#y`` gives ``org,a)/x``.  Null gives ``)``."""
    url = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?([^/:?#]*)", 1))
    parts = F.reverse(F.split(F.regexp_replace(host, r"^www\.", ""), r"\."))
    path = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^#]*)", 1)
    return F.concat(F.array_join(parts, ","), F.lit(")"), path)


def _utc(time: Column) -> Column:
    """``time`` as WARC writes it, in UTC whatever the session's time zone."""
    since_1970 = F.make_dt_interval(secs=F.unix_seconds(time).cast("decimal(18,6)"))
    return F.concat(F.replace((F.lit("1970-01-01").cast("timestamp_ntz") + since_1970).cast("string"), F.lit(" "), F.lit("T")), F.lit("Z"))


def write_archives(pages: DataFrame, path: str, captured: Column) -> None:
    """Write a record for each of ``pages`` (page_id, url, html) into WARC files in the new folder ``path``.

    ``captured`` is each page's time of capture.  A null ``html`` is an empty
    payload.  Of the pages with one payload of at least ``LEAST_REVISIT_BYTES``
    bytes, that with the least id is a response and later ids are revisits; rows that
    share the least id, or have none, are responses too.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"), captured.alias("captured")
    )
    long_enough = rows.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES)
    first = long_enough.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
    first = stored(first.where("first < last").drop("last"), "repeated_payloads")
    rows = rows.join(first, "digest", "left").withColumn("revisit", F.coalesce(F.col("first") < F.col("page_id"), F.lit(False)))

    unsafe = F.contains("payload", F.lit(_RECORD_END + _VERSION))
    http = F.when(F.col("revisit"), F.lit(_HTTP + "\r\n")).when(
        unsafe, F.concat(F.lit(_HTTP + _BASE64 + "\r\n"), F.regexp_replace(F.base64("payload"), r"\s", ""))
    ).otherwise(F.concat(F.lit(_HTTP + "\r\n"), "payload"))

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    page_name = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    record = F.concat(
        F.lit(_VERSION),
        header("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        header("WARC-Record-ID", page_name("page_id")),
        header("WARC-Refers-To", F.when(F.col("revisit"), page_name("first"))),
        header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        header("WARC-Date", _utc(F.col("captured"))),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        header("WARC-Payload-Length", F.octet_length("payload").cast("string")),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length("http").cast("string")),
        F.lit("\r\n"),
        F.col("http"),
    )
    rows.withColumn("http", http).select(record.alias("value")).write.option("lineSep", _RECORD_END).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, url, captured, record_type, refers_to, payload, payload_bytes, payload_digest) of every record.

    Size and digest are worked out from a response's payload as read; a revisit has
    no payload and names those of the page it refers to.
    """
    lines = spark.read.option("lineSep", _RECORD_END + _VERSION).text(path)
    # A break ends the headers; counted in bytes, Content-Length then tells the record's end.
    head = F.concat(F.substring_index("value", _RECORD_END, 1), F.lit("\r\n"))
    records = lines.select(head.alias("head"), F.col("value").cast("binary").alias("bytes"))

    def header(name: str) -> Column:
        value = F.regexp_extract("head", rf"(?:^|\n){name}: ([^\r]*)\r", 1)
        return F.when(value != "", value)

    page = lambda name: F.regexp_extract(F.coalesce(header(name), F.lit("")), r"^<urn:page:(-?\d+)>$", 1)
    number = lambda text: F.when(text != "", text).cast("long")
    begin = F.octet_length("head") + 3
    block = F.substr("bytes", begin, header("Content-Length").cast("int"))
    records = records.select(
        number(page("WARC-Record-ID")).alias("page_id"),
        header("WARC-Target-URI").alias("url"),
        F.to_timestamp(header("WARC-Date"), "yyyy-MM-dd'T'HH:mm:ssX").alias("captured"),
        header("WARC-Type").alias("record_type"),
        number(page("WARC-Refers-To")).alias("refers_to"),
        header("WARC-Payload-Length").cast("long").alias("named_bytes"),
        F.regexp_extract("head", r"\nWARC-Payload-Digest: sha256:([0-9a-f]*)", 1).alias("named_digest"),
        block.alias("block"),
    )
    encoded = F.startswith("block", F.lit(_HTTP + _BASE64).cast("binary"))
    plain = F.substr("block", F.lit(len(_HTTP) + 3))
    payload = F.when(encoded, F.unbase64(F.substr("block", F.lit(len(_HTTP + _BASE64) + 3)).cast("string"))).otherwise(plain)
    records = records.withColumn("payload", F.when(F.col("record_type") == "response", payload))
    return records.select(
        "page_id",
        "url",
        "captured",
        "record_type",
        "refers_to",
        "payload",
        F.coalesce(F.octet_length("payload").cast("long"), "named_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "named_digest").alias("payload_digest"),
    )


def merge_sorted_runs(runs: list[list]) -> Iterator[tuple[int, int]]:
    """(run, place in it) of all entries of the sorted ``runs``, in order; equal entries by run.

    A loser tree: each inner node keeps the run that lost the match played there,
    so an entry that leaves is replaced in one climb from its leaf to the root.
    """
    done = (1,)  # greater than any entry, which begins with 0
    place = [0] * len(runs)
    key = [(0, run[0], i) if run else done for i, run in enumerate(runs)]
    losers = [-1] * max(1, len(runs))

    def climb(run: int) -> int:
        """Play the run's front entry upwards; the winner, or -1 while a node waits for its second player."""
        node = (run + len(runs)) // 2
        while node:
            if losers[node] == -1:
                losers[node] = run
                return -1
            if key[losers[node]] < key[run]:
                losers[node], run = run, losers[node]
            node //= 2
        return run

    winner = -1
    for run in range(len(runs)):
        winner = max(winner, climb(run))
    while winner != -1 and key[winner] != done:
        yield winner, place[winner]
        place[winner] += 1
        run = runs[winner]
        key[winner] = (0, run[place[winner]], winner) if place[winner] < len(run) else done
        winner = climb(winner)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The partition's entries in order.  A run ends where the order falls."""
    table = [b for b in batches if b.num_rows]
    if not table:
        return
    table = pa.Table.from_batches(table)
    parts = [table[c].cast(pa.int64() if c == "captured" else table[c].type).to_pylist() for c in INDEX_ORDER]
    keys = [tuple((v is None, v or 0) for v in entry[1:]) for entry in zip(*parts)]
    keys = [(url, *rest) for url, rest in zip(parts[0], keys)]
    borders = [0, *(i for i in range(1, len(keys)) if keys[i] < keys[i - 1]), len(keys)]
    runs = [keys[a:b] for a, b in zip(borders, borders[1:])]
    yield from table.take([borders[run] + place for run, place in merge_sorted_runs(runs)]).to_batches(10_000)


def capture_index(records: DataFrame) -> DataFrame:
    """One entry per record of ``records``, without payloads, ordered by URL key, time of capture and page id."""
    entries = records.drop("payload").withColumn("url_key", url_key(F.col("url")))
    runs = stored(entries.sortWithinPartitions(*INDEX_ORDER), "capture_runs")
    tasks = -(-runs.count() // MERGE_ROWS)
    return runs.repartitionByRange(max(1, tasks), *INDEX_ORDER).mapInArrow(_merge, runs.schema)
