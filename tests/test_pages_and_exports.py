"""Fields split from the left, numbered pages, and exports that stage back to the same rows."""

import pytest
from pyspark.sql import functions as F

from roster.operators.pages import read_page, store_ordered
from roster.plans.feeds import POSITION_FIELDS
from roster.sources.delimited import split_fields
from roster.sources.sinks import write_feed
from roster.streaming.drops import stage_stream


@pytest.mark.parametrize(
    "line, fields",
    [
        ('a|b|c"', ["a", "b", 'c"']),
        ('a|"b|c"|d', ["a", "b|c", "d"]),
        ('a|"b ""x|y"" c"|d', ["a", 'b "x|y" c', "d"]),
        ("|a||", [None, "a", None, None]),
        ("", [None]),
        ('"', ['"']),
        ('a|"b|c', ["a", '"b|c']),
        (None, None),
    ],
)
def test_fields_are_split_from_the_left(spark, line, fields):
    got = spark.createDataFrame([(line,)], "line string").select(split_fields(F.col("line"))).first()[0]
    assert got == fields


def test_a_line_full_of_quotes_is_split(spark):
    line = 'x"|"y' * 200_000 + "|end"
    got = spark.createDataFrame([(line,)], "line string").select(split_fields(F.col("line"))).first()[0]
    assert len(got) == 2 and got[1] == "end"


def test_pages_hold_every_row_once_in_order(spark, tmp_path):
    path = str(tmp_path / "ordered")
    keys = [f"k{i * 7919 % 1000:04d}" for i in range(1000)]
    store_ordered(spark.createDataFrame([(k,) for k in keys], "k string").repartition(6), ["k"], path)
    pages = [sorted((r["row_number"], r["k"]) for r in read_page(spark, path, 300, at).collect()) for at in (0, 300, 600, 900, 1200)]
    assert [len(page) for page in pages] == [300, 300, 300, 100, 0]
    assert [row for page in pages for row in page] == list(enumerate(sorted(keys), start=1))


def test_pages_of_an_empty_table(spark, tmp_path):
    path = str(tmp_path / "ordered")
    store_ordered(spark.createDataFrame([], "k string"), ["k"], path)
    page = read_page(spark, path, 10, 0)
    assert page.columns == ["k", "row_number"] and page.count() == 0


def test_an_export_in_several_files_stages_back(spark, tmp_path):
    landing, table = str(tmp_path / "landing"), str(tmp_path / "staged")
    titles = ["Clerk", 'L | I "Acting"', None]
    rows = [(f"P{i:04d}", titles[i % 3]) for i in range(500)]
    positions = spark.createDataFrame(rows, "position_id string, job_title string").select(
        *[F.col(c) if c in ("position_id", "job_title") else F.lit(None).cast("string").alias(c) for c in POSITION_FIELDS]
    )
    write_feed(positions.orderBy("position_id"), f"{landing}/dt=2025-12-31", rows_per_file=100)
    blocks = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")  # several blocks a file
    try:
        stage_stream(spark, landing, table, str(tmp_path / "rejects"), str(tmp_path / "progress"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", blocks)
    staged = spark.read.parquet(table).orderBy("source_file_name", "line_number").collect()
    assert [(r["position_id"], r["job_title"]) for r in staged] == rows
    files = {}
    for r in staged:
        files.setdefault(r["source_file_name"], []).append(r["line_number"])
    assert len(files) >= 5 and all(numbers == list(range(2, len(numbers) + 2)) for numbers in files.values())
