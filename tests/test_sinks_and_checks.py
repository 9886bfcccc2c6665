"""Sinks keep old data readable and are idempotent; checks fail on planted defects."""

import datetime as dt

from pyspark.sql import functions as F
from roster.sources.sinks import append_new, overwrite_table, read_table, restate_window


def d(s):
    return dt.date.fromisoformat(s)


def test_overwrite_commits_new_version_and_keeps_old_readable(spark, tmp_path):
    table = str(tmp_path / "t")
    overwrite_table(spark.createDataFrame([(1,)], "x int"), table)
    overwrite_table(spark.createDataFrame([(2,), (3,)], "x int"), table)
    assert sorted(r.x for r in read_table(spark, table).collect()) == [2, 3]
    bad = spark.createDataFrame([(0,)], "x int").select((F.col("x") / F.lit(0)).cast("int").alias("x"))
    try:
        overwrite_table(bad.select(F.assert_true(F.lit(False)).alias("x")), table)
    except Exception:
        pass
    assert sorted(r.x for r in read_table(spark, table).collect()) == [2, 3]


def test_restate_window_replaces_only_window_and_clears_empty(spark, tmp_path):
    table = str(tmp_path / "fact")
    old = spark.createDataFrame(
        [(d("2025-01-31"), "a"), (d("2025-02-28"), "a"), (d("2025-03-31"), "b")], "snapshot_date date, employee_id string"
    )
    restate_window(old, table, "snapshot_date", ["2025-01-31", "2025-02-28", "2025-03-31"])
    new = spark.createDataFrame([(d("2025-03-31"), "c")], "snapshot_date date, employee_id string")
    for _ in range(2):
        restate_window(new, table, "snapshot_date", ["2025-02-28", "2025-03-31"])
        rows = sorted((r.snapshot_date.isoformat(), r.employee_id) for r in spark.read.parquet(table).collect())
        assert rows == [("2025-01-31", "a"), ("2025-03-31", "c")]


def test_append_new_is_insert_only(spark, tmp_path):
    table = str(tmp_path / "events")
    first = spark.createDataFrame([("s1", 1), ("s2", 2)], "source_id string, v int")
    assert append_new(first, table, ["source_id"]) == 2
    second = spark.createDataFrame([("s2", 99), ("s3", 3), ("s3", 3)], "source_id string, v int")
    assert append_new(second, table, ["source_id"]) == 1
    assert append_new(second, table, ["source_id"]) == 0
    assert sorted(map(tuple, spark.read.parquet(table).collect())) == [("s1", 1), ("s2", 2), ("s3", 3)]
