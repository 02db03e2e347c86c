"""Quoted CSV files: labelled posts, question exports and tag counts.

These follow the usual CSV rules: values holding the separator, quotes or
line breaks are quoted, inner quotes are doubled.  A file read with
multi-line values cannot be split, so each such file is one task; convert
large inputs to parquet once (``store_columnar``) and let later jobs read
that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Marker for a NULL field on read.  An unquoted empty field reads as this
# marker and so as NULL, while a quoted empty field ("") stays an empty
# string.
_NULL_MARK = "\u0000"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV with a header, applying ``schema`` by header name."""
    raw = (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NULL_MARK)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("inferSchema", False)
        .csv(path)
    )
    return raw.select(
        [F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def read_csv_positional(
    spark: SparkSession,
    path: str,
    encoding: str = "ISO-8859-1",
    multi_line: bool = True,
) -> DataFrame:
    """Read headerless quoted CSV in ``encoding``; columns are ``_c0``, ``_c1``..."""
    return (
        spark.read.option("header", False)
        .option("encoding", encoding)
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str, texts: list[str] | None = None) -> DataFrame:
    """Read CSV taking names from the header and inferring column types, except for the columns ``texts``."""
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    found = reader.csv(path)
    if not texts:
        return found
    types = [f"`{name}` {'string' if name in texts else kind}" for name, kind in found.dtypes]
    return reader.schema(", ".join(types)).csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write quoted CSV with a header into the new folder ``path``.

    Blanks at the ends of values are kept; NULL is an unquoted empty field and
    an empty string a quoted one.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def store_columnar(df: DataFrame, table: str) -> DataFrame:
    """Store rows once as a new parquet catalog table and return that table."""
    df.write.mode("error").format("parquet").saveAsTable(table)
    return df.sparkSession.table(table)
