"""Reports that store their results for later jobs.

Each function computes one report with the operators and writes it where
the caller says: a catalog table, a text folder or a CSV folder.  Text
folders are written in ``error`` mode, so a report never mixes with an
earlier run's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.functions.html import html_to_text
from forumlens.operators import answers as ans
from forumlens.operators import tags as tg
from forumlens.operators import users as us
from forumlens.operators.sizing import partitions_for
from forumlens.operators.validation import OK, check_answers, reason_counts
from forumlens.sources.batches import add_batch, all_batches
from forumlens.sources.catalog import create_tables, load_table, save_table
from forumlens.sources.csvfiles import read_csv_inferred, read_csv_positional, write_csv
from forumlens.sources.delimited import read_lines, write_delimited
from forumlens.sources.folders import latest_version_folder, new_version_folder
from forumlens.workspace import checkpointed


def acceptance_rate_stored(answers: DataFrame, questions: DataFrame, database: str) -> DataFrame:
    """Acceptance rate through two stored per-owner tables.

    ``answer_totals`` (distinct answers per owner) and
    ``accepted_answer_totals`` (distinct accepted answers per owner) are
    written to ``database`` and stay there for later jobs; the rate is their
    join.  Both tables have one row per owner, far smaller than the answers.
    """
    totals = save_table(ans.answer_totals(answers), f"`{database}`.answer_totals")
    accepted = save_table(
        ans.accepted_answer_totals(answers, questions), f"`{database}`.accepted_answer_totals"
    )
    return ans.rate_from_totals(totals, accepted)


def answer_totals_table(answers: DataFrame, table: str) -> DataFrame:
    """Store distinct answers per owner as ``table`` and return the stored table."""
    return save_table(ans.answer_totals(answers), table)


def most_viewed_users_report(users: DataFrame, folder: str, k: int = 100) -> DataFrame:
    """Top ``k`` users by views, written as headerless tab-delimited text to ``folder``."""
    top = checkpointed(us.most_viewed_users(users, k))
    write_delimited(top, folder, sep="\t", mode="error")
    return top


def most_valuable_users_report(users: DataFrame, folder: str, k: int = 100) -> DataFrame:
    """Top ``k`` users by reputation, written as headerless comma-delimited text to ``folder``."""
    top = checkpointed(us.most_valuable_users(users, k))
    write_delimited(top, folder, sep=",", mode="error")
    return top


def export_top_users_text(users: DataFrame, folder: str, k: int = 100) -> DataFrame:
    """Write the most-viewed users as tab-delimited text; return the written lines."""
    most_viewed_users_report(users, folder, k)
    return read_lines(users.sparkSession, folder)


def spam_pairs_report(pairs: DataFrame, folder: str) -> DataFrame:
    """Write (post_id, user_id) pairs as tab-delimited text to a new ``folder``."""
    pairs = checkpointed(pairs)  # written and returned, but worked out once
    write_delimited(pairs, folder, sep="\t", mode="error")
    return pairs


def tag_counts_report(spark: SparkSession, export: str, out_folder: str) -> DataFrame:
    """Tag counts of a headerless ISO-8859-1 question export, written as CSV.

    The tag cell is the export's fourth column.  The CSV (header
    ``tags,counts``) is written as a new version under ``out_folder`` and
    replaces earlier output for every reader (``top_tags_from_csv``); earlier
    versions are left in place.  The sorted counts are written in parallel
    as ordered part files, each with the header.
    """
    cells = read_csv_positional(spark, export, encoding="ISO-8859-1").select(F.col("_c3").alias("tags"))
    counts = checkpointed(tg.tag_counts(cells))
    write_csv(counts, new_version_folder(out_folder))
    return counts


def top_tags_from_csv(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent cells read back from the newest tag-count CSV under ``folder``."""
    # Cells that are all numbers would be read as such.
    return tg.top_tags(read_csv_inferred(spark, latest_version_folder(spark, folder), texts=["tags"]), k)


def validate_answers(answers: DataFrame, valid_table: str, quarantine_table: str) -> DataFrame:
    """Split answer rows into a valid table and a quarantine table; count rows per reason.

    Each table is written from its own filtered scan of the export; the
    counts then come from the two written tables, not a third scan.
    """
    checked = check_answers(answers)
    save_table(checked.where(F.col("reason") == OK).drop("reason"), valid_table)
    save_table(checked.where(F.col("reason") != OK), quarantine_table)
    spark = answers.sparkSession
    valid = spark.table(valid_table).select(F.lit(OK).alias("reason"))
    bad = spark.table(quarantine_table).select("reason")
    return reason_counts(valid.unionByName(bad))


def question_plain_text(questions: DataFrame, table: str, buckets: int | None = None) -> DataFrame:
    """Plain text of each distinct question, stored as a table bucketed by id.

    Bucketing by ``id`` lets later jobs join on question id without a
    shuffle.  Without ``buckets``, the count follows the size of the
    question export (about 256 MB of input per bucket).  Rows are shuffled
    into exactly those buckets first, so each bucket is written by one task
    as one file.
    """
    n = buckets or partitions_for(questions)
    plain = questions.select("id", html_to_text("body").alias("plain")).dropDuplicates(["id"])
    (
        plain.repartition(n, "id")
        .write.mode("error")
        .format("parquet")
        .bucketBy(n, "id")
        .sortBy("id")
        .saveAsTable(table)
    )
    return questions.sparkSession.table(table)


def upsert_profiles(users: DataFrame, store: str) -> DataFrame:
    """Add an export's current profiles to the table in the folder ``store``; return those of all exports."""
    add_batch(us.latest_user_profiles(users), store, uuid.uuid4().hex, 0)
    return us.latest_user_profiles(all_batches(users.sparkSession, store))


def load_site_exports(
    spark: SparkSession, database: str, exports: dict[str, str], location: str | None = None, loads: int = 1
) -> DataFrame:
    """Create the site database and tables, load each export ``loads`` times.

    ``exports`` maps table name to a delimited export path.  Each load
    replaces the table's rows.  Returns table_name and row_count.
    """
    create_tables(spark, database, location)
    counts = []
    for name, path in exports.items():
        for _ in range(loads):
            load_table(spark, path, f"`{database}`.`{name}`")
        counts.append(
            spark.table(f"`{database}`.`{name}`").select(
                F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
