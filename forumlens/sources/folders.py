"""Output folders that are replaced by newer versions, never deleted.

A job that "replaces" earlier output writes a new version folder
``<base>/version=<time>-<id>`` next to the earlier ones; readers take the
newest.  Earlier versions stay until someone who owns them removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

PREFIX = "version="


def new_version_folder(base: str) -> str:
    """A new, unused version folder under ``base``; later calls sort after earlier ones."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"{time.time_ns() % 1_000_000_000:09d}"
    return f"{base.rstrip('/')}/{PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def latest_version_folder(spark: SparkSession, base: str) -> str:
    """The newest complete version folder under ``base``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(base)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(
        st.getPath().getName()
        for st in fs.listStatus(root)
        if st.isDirectory()
        and st.getPath().getName().startswith(PREFIX)
        and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    )
    if not names:
        raise FileNotFoundError(f"no complete version under {base}")
    return f"{base.rstrip('/')}/{names[-1]}"
