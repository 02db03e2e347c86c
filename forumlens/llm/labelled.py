"""Which documents a model may learn from, and their labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The document's fold, 0 to ``folds - 1``: the CRC-32 of its id as text.  A null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def agreed_labels(labels: DataFrame, label: str) -> DataFrame:
    """One row (doc_id, label) per document whose labels are 0 or 1 and agree.

    Null ids, null labels and documents labelled both ways are left out.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    return (
        known.groupBy("doc_id")
        .agg(F.min(label).cast("int").alias("label"), F.max(label).cast("int").alias("_other"))
        .where("label = _other")
        .drop("_other")
    )


def with_labels(docs: DataFrame, labels: DataFrame, broadcast_rows: int = 2_000_000) -> DataFrame:
    """``docs`` that have a row in ``labels`` (one row per doc_id), with its ``label``.

    Up to ``broadcast_rows`` labels (a few dozen megabytes) go to every task, so
    that no text is shuffled; more are joined by shuffle.
    """
    side = labels.select(F.col("doc_id").alias("_id"), "label")
    if side.count() <= broadcast_rows:
        side = F.broadcast(side)
    return docs.join(side, docs["doc_id"] == side["_id"]).drop("_id")
