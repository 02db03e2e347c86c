"""Where jobs keep checkpoints, tables and written reports.

Everything a job writes lives under the cluster's shared folder, the one
named by ``spark.checkpoint.dir``.  A job never falls back to a
machine-local temporary folder: on a cluster such a folder is not visible to
the other executors and disappears with the machine.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none and runs in local mode (one machine, so a
    local folder is visible to every task), a new folder is made and set as
    the session's checkpoint folder.  On a cluster an unset folder is an
    error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: forumlens keeps checkpoints and "
                "job tables in that shared folder"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="forumlens-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, whatever reads it later."""
    sc = df.sparkSession.sparkContext
    root = shared_root(df.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return df.checkpoint()


_handed_out: ContextVar[set[str]] = ContextVar("folders handed out", default=set())


def run_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of the job ``name``."""
    path = f"{shared_root(spark)}/forumlens/{name}/{uuid.uuid4().hex}"
    _handed_out.get().add(path)
    return path


def delete_run_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``run_path`` handed out in this run, and no other."""
    _handed_out.get().remove(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def temporary_folders(spark: SparkSession) -> Iterator[None]:
    """Deletes, when the block ends, every folder that ``run_path`` handed out in it.

    Store what the block computes in a folder obtained before it: Spark reads lazily,
    and nothing can be read from these folders afterwards.
    """
    outside = _handed_out.set(set())
    try:
        yield
    finally:
        for path in list(_handed_out.get()):
            delete_run_path(spark, path)
        _handed_out.reset(outside)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared one and read back.

    Unlike a checkpoint, the result carries nothing over from the plan that made it.
    Loops need that: what Spark knows of a table's columns grows with every join, and
    planning a round would take ever longer.
    """
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """In the block, what a query shuffled is deleted as soon as the query ends, not at some later time.

    For jobs that store their results step by step.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def database_name(prefix: str) -> str:
    """A fresh catalog database name, so runs never share tables."""
    safe = re.sub(r"[^0-9a-zA-Z_]", "_", prefix)
    return f"{safe}_{uuid.uuid4().hex[:12]}"


def ensure_database(spark: SparkSession, name: str, location: str) -> str:
    """Create ``name`` at ``location`` unless it exists; return the name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def run_database(spark: SparkSession, name: str) -> str:
    """A new database, stored under the shared folder, for one job run."""
    db = database_name(name)
    return ensure_database(spark, db, run_path(spark, name) + "/warehouse")
