"""Raw feed parsing: header sanitising, quoting, dates and rejects."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from roster.functions.numeric import pct
from roster.plans.feed_audit import _copies
from roster.plans.feeds import FeedRejected, conform, stage_lines
from roster.sources.delimited import header_columns
from roster.sources.sinks import append_new, read_if_present, write_feed
from roster.sources.delimited import header_columns

HEADER = "Position_ID|Supervisory_Organization|Effective_Date|Reason|Worker_Type|Worker_Sub-Type|Job_Profile|Job_Title|Business_Title|Time_Type|Location|JOB TITLE"


def lines(spark, rows):
    f = "dt=2025-12-31/INT6032_Position.20251231T021500.csv"
    data = [(f, dt.date(2025, 12, 31), i + 1, line) for i, line in enumerate([HEADER] + rows)]
    return spark.createDataFrame(data, "source_file_name string, dt date, line_number int, line string")


def test_headers_sanitised_and_repeats_numbered(spark):
    df = lines(spark, [])
    extra = spark.createDataFrame([("x.csv", dt.date(2025, 1, 1), 1, "Indigenous|INDIGENOUS|Worker_Sub-Type|a/b")],
                                  "source_file_name string, dt date, line_number int, line string")
    names = {r["column_name"] for r in header_columns(extra).collect()}
    assert names == {"indigenous", "indigenous_2", "worker_sub_type", "a_b"}
    assert "job_title_2" in {r["column_name"] for r in header_columns(df).collect()}


def test_quoted_fields_dates_and_rejects(spark):
    rows = [
        'P1|S1|2025-01-02|R|Employee|Regular|JP1|T|"Lead | Interim ""Acting"""|Full|L1|X',
        "P2|S1|12/31/2025|R|Employee|Regular|JP1|T|B  |Full||X",
        "P3|S1|2025-12-31 10:00:00|R|Employee|Regular|JP1|T|B|Full|L1|X",
        "P4|S1|2025-02-30|R|Employee|Regular|JP1|T|B|Full|L1|X",
        "P5|S1|N/A|R|Employee|Regular|JP1|T|B|Full|L1|X",
        "P6|S1|2025-01-02|R|Employee",
        "P7|S1||R|Employee|Regular|JP1|T|B|Full|L1|X",
    ]
    accepted, rejects = stage_lines(lines(spark, rows))
    ok = {r["position_id"]: r for r in accepted.collect()}
    assert set(ok) == {"P1", "P2", "P3", "P7"}
    assert ok["P1"]["business_title"] == 'Lead | Interim "Acting"'
    assert ok["P2"]["effective_date"] == dt.date(2025, 12, 31) and ok["P2"]["location"] is None
    assert ok["P2"]["business_title"] == "B"
    assert ok["P3"]["effective_date"] == dt.date(2025, 12, 31)
    assert ok["P7"]["effective_date"] is None
    bad = {r["line_number"]: r["reject_reason"] for r in rejects.collect()}
    assert bad == {5: "bad_date", 6: "bad_date", 7: "field_count"}


def test_max_errors_fails_the_load(spark):
    df = lines(spark, ["P1|S1|N/A|R|Employee|Regular|JP1|T|B|Full|L1|X"])
    with pytest.raises(FeedRejected):
        stage_lines(df, max_errors=0)
    accepted, rejects = stage_lines(df, max_errors=1)
    assert accepted.count() == 0 and rejects.count() == 1


def test_error_share_allows_many_rejects_in_a_long_file(spark):
    bad, good = "P1|S1|N/A|R|Employee|Regular|JP1|T|B|Full|L1|X", "P1|S1|2025-12-31|R|Employee|Regular|JP1|T|B|Full|L1|X"
    accepted, rejects = stage_lines(lines(spark, [bad] * 300 + [good] * 400), max_error_share=0.5)
    assert (accepted.count(), rejects.count()) == (400, 300)
    with pytest.raises(FeedRejected):
        stage_lines(lines(spark, [bad] * 3 + [good]), max_error_share=0.5)


def test_header_names_are_unique(spark):
    head = spark.createDataFrame([("f", 1, "job title|JOB TITLE|job_title_2")], "source_file_name string, line_number int, line string")
    assert [r["column_name"] for r in header_columns(head).orderBy("position").collect()] == ["job_title", "job_title_2", "job_title_2_2"]


def test_renamed_columns_are_bound(spark):
    wide = spark.createDataFrame([(None, "S1"), ("S2", None)], "sup_org string, old_org string")
    schema = wide.select("sup_org").schema
    assert [r[0] for r in conform(wide, schema, {"old_org": "sup_org"}).collect()] == ["S1", "S2"]


def test_share_is_rounded_once(spark):
    row = spark.range(1).select(pct(F.lit(1), F.lit(20_001)).alias("small"), pct(F.lit(1), F.lit(8)).alias("half"))
    assert [str(v) for v in row.first()] == ["0.00", "12.50"]


def test_quotes_survive_an_export(spark, tmp_path):
    path = str(tmp_path / "feed")
    write_feed(spark.createDataFrame([('L | I "Acting"',)], "title string"), path)
    assert {r[0] for r in spark.read.text(path).collect()} == {"title", '"L | I ""Acting"""'}


def test_only_a_missing_path_counts_as_no_table(spark, tmp_path):
    assert read_if_present(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part.parquet").write_text("not a table")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        append_new(spark.range(1), str(tmp_path / "broken"), ["id"])


def test_copies_are_found_without_moving_whole_rows(spark):
    rows = [("a", "x", None, 1), ("a", "x", None, 1), ("a", None, "x", 1), ("b", "x", "y", 2), (None, "x", "y", 2), (None, "x", "y", 2), (None, "x", "y", 2)]
    copies = _copies(spark.createDataFrame(rows, "id string, p string, q string, n int"), "id")
    found = {row["id"]: row["_extra"] for row in copies.collect()}
    assert found == {"a": 1, None: 2} and not {"p", "q", "n"} & set(copies.columns)
