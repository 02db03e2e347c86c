"""Columnar site exports: one parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def export_path(base: str, table: str) -> str:
    return f"{base.rstrip('/')}/{table}.parquet"


def read_export(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Read one exported table; projections and filters reach the scan."""
    return spark.read.parquet(export_path(base, table))


def export_state(spark: SparkSession, base: str, table: str) -> str:
    """Changes whenever the files of an exported table do: their number, bytes and latest modification."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(export_path(base, table))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = [fs.getFileStatus(path)] if not fs.getFileStatus(path).isDirectory() else list(fs.listStatus(path))
    return f"{len(files)}-{sum(f.getLen() for f in files)}-{max((f.getModificationTime() for f in files), default=0)}"


def read_exports(spark: SparkSession, base: str, *tables: str) -> list[DataFrame]:
    return [read_export(spark, base, t) for t in tables]
