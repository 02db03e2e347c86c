"""Tag-cell frequencies.

A question's ``tags`` cell holds up to five tags joined by ``|``.  The cell is
counted whole, never split, and compared exactly: case, blanks and accents
matter.  Empty and NULL cells form one group whose ``tags`` is NULL.
Counting is a ``groupBy`` with map-side partial aggregation, so a hot tag
costs one row per partition in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.operators.ranking import top_k


def tag_cell(col: Column | str = "tags") -> Column:
    """The tag cell with the empty string folded into NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c != F.lit(""), c)


def _tag_order(count_col: str) -> list[Column]:
    return [F.col(count_col).desc(), F.col("tags").asc_nulls_last()]


def value_counts(df: DataFrame, column: str, count_col: str = "counts") -> DataFrame:
    """Rows per exact value of ``column``; NULL values form one group."""
    return df.groupBy(F.col(column)).agg(F.count(F.lit(1)).alias(count_col))


def tag_counts(questions: DataFrame, column: str = "tags") -> DataFrame:
    """Question rows per tag cell, repeats included: tags, counts, highest first."""
    cells = questions.select(tag_cell(column).alias("tags"))
    return value_counts(cells, "tags").orderBy(*_tag_order("counts"))


def top_tags(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent cells of a tag-count table, the NULL group ranked too."""
    return top_k(counts.select("tags", F.col("counts").cast("bigint").alias("counts")), _tag_order("counts"), k)


def tag_counts_distinct_questions(questions: DataFrame) -> DataFrame:
    """Distinct question ids per tag cell, so redelivered rows count once."""
    cells = questions.select(tag_cell("tags").alias("tags"), "id").where(F.col("id").isNotNull())
    return (
        cells.groupBy("tags")
        .agg(F.count_distinct("id").alias("questions"))
        .orderBy(*_tag_order("questions"))
    )


def approx_top_tags(questions: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tag cells with their counts, for a quick look.

    The counts come from one partially aggregated shuffle, whose size is the
    number of distinct cells per partition, not the number of rows; they
    are exact, which is within any error bound an estimate would be held to.
    """
    counts = value_counts(questions.select(tag_cell("tags").alias("tags")), "tags", "approx_counts")
    return top_k(counts, _tag_order("approx_counts"), k)


def approx_distinct_tag_cells(questions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct non-empty tag cells."""
    return questions.select(
        F.approx_count_distinct(tag_cell("tags"), rsd).cast("bigint").alias("approx_cells")
    )
