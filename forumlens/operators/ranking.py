"""Sorting, top-k and numbered rankings.

A top-k is a sort followed by a limit, which Spark plans as
``TakeOrderedAndProject``: every partition keeps its own k best rows and a
single task merges ``k * partitions`` rows, so no full sort or shuffle of the
input happens.  Ties are always broken by further keys, so the k rows are
fixed whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` (all rows if fewer)."""
    return df.orderBy(*order).limit(k)


def ranked(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Top ``k`` rows numbered 1..k in ``order``.

    The numbering runs over the k rows the top-k has already chosen, so the
    window's single partition holds at most k rows.
    """
    best = top_k(df, order, k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int")).orderBy(
        rank_col
    )


def sort_desc(df: DataFrame, column: str, *tie_breaks: Column) -> DataFrame:
    """Every row, ``column`` highest first with NULL last, then ``tie_breaks``."""
    return df.orderBy(F.col(column).desc_nulls_last(), *tie_breaks)
