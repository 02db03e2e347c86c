"""Run one job from the command line and store its result.

    python -m forumlens <job> <exports folder> <output folder> [--format parquet|csv|json] [--set name=value ...]

    spark-submit --conf spark.checkpoint.dir=<shared folder> \\
        --py-files forumlens.zip forumlens/__main__.py <job> <exports folder> <output folder>

``<job>`` is any function of ``forumlens.jobs`` (``--list`` prints them).
The result is written to ``<output folder>``; an existing folder is an error.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

import forumlens.jobs as jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="forumlens", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("exports", nargs="?", help="folder holding <table>.parquet exports")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help="a further argument of the job, such as table=site.totals"
    )
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not (args.exports and args.output):
        parser.error("give a job from --list, an exports folder and an output folder")
    spark = (
        SparkSession.builder.appName(f"forumlens-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = getattr(jobs, args.job)(spark, args.exports, **dict(pair.split("=", 1) for pair in args.set))
    writer = result.write.mode("error").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
