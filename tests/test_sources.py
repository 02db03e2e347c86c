"""Delimited text, CSV, the site catalog and tables written in batches."""

from __future__ import annotations

import glob
import os

from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from forumlens.sources.catalog import create_tables, load_table
from forumlens.sources.csvfiles import read_csv, read_csv_inferred, read_csv_positional, write_csv
from forumlens.sources.delimited import read_delimited, write_delimited
from forumlens.sources.batches import add_batch, all_batches, not_stored
from forumlens.schemas import TAGGED_POSTS

SMALL = StructType(
    [StructField("id", IntegerType()), StructField("name", StringType()), StructField("n", IntegerType())]
)


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _write_text(folder: str, text: str, encoding: str = "utf-8") -> str:
    os.makedirs(_local(folder), exist_ok=True)
    with open(os.path.join(_local(folder), "part-0.txt"), "w", encoding=encoding) as f:
        f.write(text)
    return folder


def test_delimited_read_by_position(spark, scratch):
    folder = _write_text(
        scratch,
        "id,name,n\n"
        '1,"Doe, J",5\n'
        "2,,7\n"
        "3,\\N,\\N\n"
        "4,short\n"
        "5,long,9,extra\n"
        "7,dec,1.5\n"
        "8,big,3000000000\n"
        "9, padded ,1\n",
    )
    got = [tuple(r) for r in read_delimited(spark, folder, SMALL).collect()]
    assert got == [
        (None, "name", None),
        (1, '"Doe', None),
        (2, None, 7),
        (3, "\\N", None),
        (4, "short", None),
        (5, "long", 9),
        (7, "dec", None),
        (8, "big", None),
        (9, " padded ", 1),
    ]
    hive = read_delimited(spark, folder, SMALL, null_value="\\N").collect()
    assert tuple(hive[3]) == (3, None, None)


def test_delimited_write_is_plain_text(spark, scratch):
    df = spark.createDataFrame([("a, b", 1), (None, None), (' "q" ', 3)], "name string, n int")
    write_delimited(df.coalesce(1), scratch, sep="\t")
    (part,) = glob.glob(os.path.join(_local(scratch), "part-*"))
    assert open(part, encoding="utf-8").read() == 'a, b\t1\n\t\n "q" \t3\n'
    try:
        write_delimited(df, scratch)
    except Exception as err:
        assert "already exists" in str(err)
    else:
        raise AssertionError("writing into an existing folder must fail")


def test_csv_round_trip_keeps_quotes_breaks_blanks_and_nulls(spark, scratch):
    # Made-up posts with awkward values for the round trip.
    rows = [
        (1, '<p class="x">a, b</p>\n<p>two\r\nlines</p>', " java "),
        (2, "", None),
        (3, None, "c#"),
        (4, 'say ""hi""', "Ünïcode ✓"),
    ]
    df = spark.createDataFrame(rows, TAGGED_POSTS)
    write_csv(df, scratch, mode="error")
    back = read_csv(spark, scratch, TAGGED_POSTS).collect()
    assert sorted(map(tuple, back), key=lambda r: r[0]) == rows


def test_latin1_positional_read(spark, scratch):
    folder = _write_text(scratch, '1,x,y,crème|ñu,"body, with\nbreak"\n2,x,y,,b\n', encoding="iso-8859-1")
    got = [(r._c0, r._c3) for r in read_csv_positional(spark, folder).collect()]
    assert got == [("1", "crème|ñu"), ("2", None)]


def test_inferred_csv_gives_whole_number_counts(spark, scratch):
    write_csv(spark.createDataFrame([("a", 3), (None, 1)], "tags string, counts bigint").coalesce(1), scratch)
    df = read_csv_inferred(spark, scratch)
    assert dict(df.dtypes)["counts"] in ("int", "bigint")
    assert sorted(df.collect(), key=lambda r: r.counts) == [(None, 1), ("a", 3)]


def test_catalog_create_keeps_tables_and_load_replaces_rows(spark, scratch):
    db = "site_" + os.path.basename(scratch)[:10]
    tables = {"votes": StructType([StructField("id", IntegerType()), StructField("post_id", IntegerType())])}
    create_tables(spark, db, scratch + "/wh", tables)
    export = _write_text(scratch + "/export", "1,2\n3,4\n")
    load_table(spark, export, f"`{db}`.votes")
    load_table(spark, export, f"`{db}`.votes")
    assert spark.table(f"`{db}`.votes").count() == 2
    create_tables(spark, db, scratch + "/wh", tables)
    assert spark.table(f"`{db}`.votes").count() == 2


def test_a_batch_that_runs_again_replaces_only_itself(spark, scratch):
    for stream, batch, rows in [("a", 0, [1, 2]), ("a", 1, [3]), ("b", 0, [4]), ("a", 1, [5, 6])]:
        add_batch(spark.createDataFrame([(r,) for r in rows], "k int"), scratch, stream, batch)
    assert sorted(r.k for r in all_batches(spark, scratch).collect()) == [1, 2, 4, 5, 6]


def test_stored_keys_are_left_out_but_not_those_of_an_earlier_attempt(spark, scratch):
    schema = "k int, month string"
    add_batch(spark.createDataFrame([(1, "x"), (2, "y")], schema), scratch, "a", 0, "month")
    add_batch(spark.createDataFrame([(3, "x")], schema), scratch, "a", 1, "month")
    arriving = spark.createDataFrame([(1, "x"), (2, "y"), (3, "x"), (4, "z")], schema)
    assert sorted(r.k for r in not_stored(arriving, scratch, "a", 1, "k", "month").collect()) == [3, 4]
