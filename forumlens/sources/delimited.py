"""Headerless, unquoted delimited text, as the site's batch loaders use.

Reading splits every line at every separator, with no quoting: a value that
holds the separator shifts the later fields one place on.  Fields map to the
declared schema by position; extra fields are dropped and missing ones are
NULL.  An empty field is NULL, and a number field that does not parse as a
whole number within its type's range is NULL.  Strings keep their blanks.

Writing joins the fields with the separator, NULL as an empty field, nothing
quoted or escaped.  The text sink never fails on a value the CSV writer would
quote, and it writes every partition in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A quote character that never occurs in text, which turns quoting off.
_NO_QUOTE = "\u0000"


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = ",",
    null_value: str = "",
) -> DataFrame:
    """Read delimited text at ``path`` into ``schema`` by position."""
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", False)
        .option("quote", _NO_QUOTE)
        .option("escape", _NO_QUOTE)
        .option("nullValue", null_value)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .csv(path)
    )


def delimited_line(df: DataFrame, sep: str = "\t") -> Column:
    """One text line per row: fields joined by ``sep``, NULL as empty."""
    return F.concat_ws(
        sep, *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in df.columns]
    )


def write_delimited(df: DataFrame, path: str, sep: str = "\t", mode: str = "error") -> None:
    """Write ``df`` as headerless delimited text into the folder ``path``.

    The default mode fails when the folder exists, so a report never mixes
    with an earlier run's files.
    """
    df.select(delimited_line(df, sep).alias("value")).write.mode(mode).text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of text files under ``path``, line ends removed."""
    return spark.read.text(path).withColumnRenamed("value", "line")
