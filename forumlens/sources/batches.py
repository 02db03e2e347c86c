"""Parquet tables that streams add to, one folder per batch.

A stream's batch goes to ``<path>/stream=<s>/batch=<n>``, where s stands for the stream's
checkpoint.  A batch that runs again after a failure replaces its own earlier attempt and
nothing else, so no row is lost or doubled.  Whoever reads the table adds up or picks the
rows of all batches.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.sources.folders import path_exists


def _stream(checkpoint: str) -> str:
    return "s" + hashlib.md5(checkpoint.rstrip("/").encode()).hexdigest()[:16]


def add_batch(df: DataFrame, path: str, checkpoint: str, batch_id: int, by: str | None = None) -> None:
    """Write ``df`` as batch ``batch_id``; with ``by``, in one folder per value of that column."""
    writer = (df.hint("rebalance", by) if by else df).write.mode("overwrite")
    (writer.partitionBy(by) if by else writer).parquet(f"{path}/stream={_stream(checkpoint)}/batch={batch_id}")


def all_batches(spark: SparkSession, path: str) -> DataFrame:
    """Rows of all batches."""
    return spark.read.parquet(path).drop("stream", "batch")


def not_stored(df: DataFrame, path: str, checkpoint: str, batch_id: int, key: str, by: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` no other batch has stored.

    Rows of one key have the same ``by``, so only the folders of values that occur in
    ``df`` are read.  There are few of them: ``by`` is a month, say.
    """
    spark = df.sparkSession
    if not path_exists(spark, path):
        return df
    touched = [r[0] for r in df.select(by).distinct().collect()]
    own = (F.col("stream") == _stream(checkpoint)) & (F.col("batch") == batch_id)
    stored = spark.read.parquet(path).where((F.col(by).isin(touched) | F.col(by).isNull()) & ~own)
    return df.join(stored.select(key), key, "left_anti")
