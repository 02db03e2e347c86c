"""Stream sources over exported files.

An export folder receives new parquet files as rows arrive; the file source
reads each new file once and records its progress in the query checkpoint,
so a restarted query continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the parquet files under ``folder`` whose names match ``file_glob``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def read_table_stream(
    spark: SparkSession, base: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream one exported table ``<base>/<table>.parquet`` as arriving rows.

    The export is either a folder of parquet files, which new files join as
    rows arrive, or a single file in ``base``.
    """
    path = f"{base.rstrip('/')}/{table}.parquet"
    schema = spark.read.parquet(path).schema
    if _is_folder(spark, path):
        return read_stream(spark, path, schema, "*.parquet", max_files_per_trigger)
    return read_stream(spark, base, schema, f"{table}.parquet", max_files_per_trigger)
