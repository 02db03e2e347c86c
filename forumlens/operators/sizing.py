"""Partition and bucket counts that follow the size of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Bytes of input each output partition or bucket should hold.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (file sizes for a scan)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def partitions_for(
    df: DataFrame, target_bytes: int = TARGET_PARTITION_BYTES, lowest: int = 8
) -> int:
    """A partition or bucket count giving about ``target_bytes`` of ``df`` each."""
    wanted = -(-estimated_bytes(df) // target_bytes)
    return max(lowest, wanted)
