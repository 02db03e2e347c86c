"""The nightly run: every site report from one day's exports.

``nightly_site_reports`` takes the day's tables, computes the rankings, the
acceptance rate, the spam links and the tag counts, and writes each to its
own folder or table under ``out_root``.  It returns one row per report with
where it went and how many rows it holds, counted from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.operators import spam as sp
from forumlens.operators import tags as tg
from forumlens.plans import reports as rp
from forumlens.sources.catalog import save_table
from forumlens.sources.csvfiles import read_csv_inferred, write_csv
from forumlens.sources.delimited import read_lines
from forumlens.workspace import ensure_database


def nightly_site_reports(
    spark: SparkSession,
    users: DataFrame,
    answers: DataFrame,
    questions: DataFrame,
    votes: DataFrame,
    comments: DataFrame,
    out_root: str,
    database: str,
) -> DataFrame:
    """Write every report under ``out_root`` and ``database``; summarise them.

    Columns: report, location, rows.
    """
    ensure_database(spark, database, f"{out_root}/warehouse")
    viewed = f"{out_root}/most_viewed_users"
    valuable = f"{out_root}/most_valuable_users"
    spam = f"{out_root}/spam_vote_commenters"
    tag_csv = f"{out_root}/tag_counts"

    rp.most_viewed_users_report(users, viewed)
    rp.most_valuable_users_report(users, valuable)
    rates = rp.acceptance_rate_stored(answers, questions, database)
    save_table(rates, f"`{database}`.acceptance_rate")
    rp.spam_pairs_report(sp.spam_vote_commenters(votes, comments), spam)
    tg_counts = tg.tag_counts(questions)
    write_csv(tg_counts, tag_csv)

    def summary(report: str, location: str, df: DataFrame) -> DataFrame:
        return df.select(
            F.lit(report).alias("report"), F.lit(location).alias("location"), F.count(F.lit(1)).alias("rows")
        )

    parts = [
        summary("most_viewed_users", viewed, read_lines(spark, viewed)),
        summary("most_valuable_users", valuable, read_lines(spark, valuable)),
        summary("acceptance_rate", f"{database}.acceptance_rate", spark.table(f"`{database}`.acceptance_rate")),
        summary("spam_vote_commenters", spam, read_lines(spark, spam)),
        summary("tag_counts", tag_csv, read_csv_inferred(spark, tag_csv)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
