"""From the site's delimited exports to named reports in one database.

Each report is stored in a new folder, and a view under the report's name points at
it.  A rerun stores new folders and points the views there, so readers see the old or
the new report as a whole; earlier folders are left in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.operators import answers as ans
from forumlens.operators import spam, tags
from forumlens.operators import users as us
from forumlens.plans.reports import load_site_exports
from forumlens.schemas import SITE_TABLES
from forumlens.sources.csvfiles import read_csv_positional
from forumlens.workspace import run_path

# What each report has under the columns that all share.
REPORTS = {
    "most_viewed_users": {"label": "display_name", "amount": "views"},
    "most_valuable_users": {"label": "display_name", "amount": "reputation"},
    "acceptance_rate": {"user_id": "owner_user_id", "amount": "accepted_pct"},
    "spam_vote_commenters": {"user_id": "user_id", "post_id": "post_id"},
    "tag_counts": {"label": "tags", "amount": "counts"},
}
_COLUMNS = {"label": "string", "user_id": "bigint", "post_id": "bigint", "amount": "double"}


def publish(df: DataFrame, view: str, name: str) -> None:
    """Store ``df`` and let the view ``view`` show it from now on."""
    folder = run_path(df.sparkSession, name)
    df.write.parquet(folder)
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{folder}`")


def publish_site_reports(
    spark: SparkSession,
    database: str,
    exports: dict[str, str],
    question_export: str,
    names: dict[str, str] | None = None,
    location: str | None = None,
) -> DataFrame:
    """Load ``exports`` (table name to path) into ``database``, publish all reports, and return them.

    ``names`` gives reports other names than their own.
    """
    load_site_exports(spark, database, exports, location)
    users, answers, questions, votes, comments = [spark.table(f"`{database}`.`{table}`") for table in SITE_TABLES]
    cells = read_csv_positional(spark, question_export, encoding="ISO-8859-1").select(F.col("_c3").alias("tags"))
    reports = {
        "most_viewed_users": us.most_viewed_users(users),
        "most_valuable_users": us.most_valuable_users(users),
        "acceptance_rate": ans.acceptance_rate(answers, questions),
        "spam_vote_commenters": spam.spam_vote_commenters(votes, comments),
        "tag_counts": tags.tag_counts(cells),
    }
    for report, df in reports.items():
        publish(df, _view(database, report, names), report)
    return read_site_reports(spark, database, names)


def _view(database: str, report: str, names: dict[str, str] | None) -> str:
    return f"`{database}`.`{(names or {}).get(report, report)}`"


def read_site_reports(spark: SparkSession, database: str, names: dict[str, str] | None = None) -> DataFrame:
    """All published reports as rows: report, label, user_id, post_id, amount; what a report lacks is NULL."""
    stored = []
    for report, own in REPORTS.items():
        columns = [
            (F.col(own[c]) if c in own else F.lit(None)).cast(kind).alias(c) for c, kind in _COLUMNS.items()
        ]
        stored.append(spark.table(_view(database, report, names)).select(F.lit(report).alias("report"), *columns))
    out = stored[0]
    for df in stored[1:]:
        out = out.unionAll(df)
    return out
