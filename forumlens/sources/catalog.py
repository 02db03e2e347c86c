"""The site database: typed tables loaded from delimited exports.

Tables are parquet data-source tables in a named database.  Creating them
keeps existing tables; loading replaces a table's rows, so a repeated load
never doubles them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forumlens.schemas import SITE_TABLES
from forumlens.sources.delimited import read_delimited


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_tables(
    spark: SparkSession,
    database: str,
    location: str | None = None,
    tables: dict[str, StructType] | None = None,
) -> list[str]:
    """Create ``database`` and its typed tables if absent; return table names."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    names = []
    for name, schema in (tables or SITE_TABLES).items():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({_ddl(schema)}) USING parquet"
        )
        names.append(f"`{database}`.`{name}`")
    return names


def load_table(spark: SparkSession, path: str, table: str, sep: str = ",") -> DataFrame:
    """Replace the rows of ``table`` with those of the delimited file ``path``.

    The file is read by position with the table's declared schema.
    """
    schema = spark.table(table).schema
    read_delimited(spark, path, schema, sep=sep).write.insertInto(table, overwrite=True)
    return spark.table(table)


def save_table(df: DataFrame, table: str, mode: str = "error") -> DataFrame:
    """Store a query result as a new table for later jobs and return the table.

    An existing table is an error unless ``mode`` says otherwise.
    """
    df.write.mode(mode).format("parquet").saveAsTable(table)
    return df.sparkSession.table(table)
