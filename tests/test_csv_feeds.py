"""Delimited file intake: read, sanitise, clean, cast, reject, stamp, overwrite."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from roster.plans.feeds import stamp_audit
from roster.sources.csv_feeds import (
    TooManyRejects,
    cast_feed,
    clean_strings,
    dedupe_dimension,
    read_feed,
    read_feed_partition,
    reject_bad_rows,
    safe_names,
    sanitize_columns,
)
from roster.sources.sinks import overwrite_table, read_table

SCHEMA = T.StructType([
    T.StructField("grade_id", T.StringType()),
    T.StructField("effective_date", T.DateType()),
    T.StructField("pay_range_minimum", T.DecimalType(19, 4)),
    T.StructField("active", T.BooleanType()),
])


def _write(folder, name, text):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(text)


def test_header_names():
    assert safe_names(["Indigenous", "INDIGENOUS", "Worker_Sub-Type", "a/b c"]) == ["indigenous", "indigenous_2", "worker_sub_type", "a_b_c"]


def test_intake_chain(spark, tmp_path):
    root = tmp_path / "landing"
    header = "Grade_ID|Effective-Date|Pay Range Minimum|Active\n"
    _write(root / "dt=2025-12-31", "INT6020_Grade.csv", header + 'G01|2025-01-31|100.5|Y\n"G 02 "|12/31/2025|abc|N\n  |2025-02-30||1\n')
    _write(root / "dt=2025-12-30", "INT6020_Grade.csv", header + "G09|2025-01-31|1|Y\n")
    raw = read_feed_partition(spark, str(root), "INT6020", "2025-12-31")
    typed = cast_feed(clean_strings(sanitize_columns(raw)), SCHEMA, {"grade_id": 3})
    with pytest.raises(TooManyRejects):
        reject_bad_rows(typed, max_errors=1)
    good, rejects = reject_bad_rows(typed, max_errors=2)
    rows = good.collect()
    assert len(rows) == 1 and rows[0]["grade_id"] == "G01" and rows[0]["active"] is True
    assert rows[0]["effective_date"] == dt.date(2025, 1, 31)
    assert sorted(tuple(r["_cast_errors"]) for r in rejects.collect()) == [("effective_date",), ("pay_range_minimum",)]
    table = str(tmp_path / "stg_grade")
    overwrite_table(stamp_audit(good, "batch-1"), table)
    staged = read_table(spark, table).collect()
    assert staged[0]["etl_batch_id"] == "batch-1" and staged[0]["source_file_name"] == "INT6020_Grade.csv"
    assert read_feed(spark, str(root)).count() == 4


def test_dedupe_dimension_keeps_highest_key(spark):
    dim = spark.createDataFrame([("a", 1, "x"), ("a", 5, "y"), ("b", 2, "z")], "k string, surrogate_key int, v string")
    assert sorted(map(tuple, dedupe_dimension(dim, ["k"]).collect())) == [("a", 5, "y"), ("b", 2, "z")]
    assert sorted(map(tuple, dedupe_dimension(dim, ["k"], keep="lowest").collect())) == [("a", 1, "x"), ("b", 2, "z")]
