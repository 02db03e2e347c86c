"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forumlens.workspace import delete_run_path, run_path, stored

__all__ = ["stored", "stored_instead"]


def stored_instead(df: DataFrame, name: str, former: str | None) -> tuple[DataFrame, str]:
    """``df`` like ``stored`` returns it, and its folder.  Then the folder ``former``, which ``df`` may read, is deleted."""
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    if former:
        delete_run_path(df.sparkSession, former)
    return df.sparkSession.read.schema(df.schema).parquet(path), path
