"""Streaming intake stages each landed file once, across restarts."""

import datetime as dt
import os

from roster.plans.feeds import stage_lines
from roster.streaming.drops import stage_stream

HEADER = "Position_ID|Supervisory_Organization|Effective_Date|Reason|Worker_Type|Worker_Sub-Type|Job_Profile|Job_Title|Business_Title|Time_Type|Location|JOB TITLE"


def _land(root, day, rows):
    folder = os.path.join(root, f"dt={day}")
    os.makedirs(folder, exist_ok=True)
    name = f"INT6032_Position.{day.replace('-', '')}T021500.csv"
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join([HEADER] + rows) + "\n")
    return f"dt={day}/{name}"


def test_stream_stages_each_file_once_across_restarts(spark, tmp_path):
    landing, table = str(tmp_path / "landing"), str(tmp_path / "stg")
    rejects, ckpt = str(tmp_path / "rej"), str(tmp_path / "ckpt")
    first = _land(landing, "2025-12-30", ["P1|S1|2025-01-02|R|E|Reg|JP1|T|B|Full|L1|X", "P2|S1|N/A|R|E|Reg|JP1|T|B|Full|L1|X"])
    stage_stream(spark, landing, table, rejects, ckpt)
    second = _land(landing, "2025-12-31", ["P1|S1|2025-01-03|R|E|Reg|JP1|T|B|Full|L1|X"])
    stage_stream(spark, landing, table, rejects, ckpt)
    stage_stream(spark, landing, table, rejects, ckpt)
    got = sorted((r["source_file_name"], r["line_number"], r["position_id"]) for r in spark.read.parquet(table).collect())
    assert got == [(first, 2, "P1"), (second, 2, "P1")]
    assert [(r["line_number"], r["reject_reason"]) for r in spark.read.parquet(rejects).collect()] == [(3, "bad_date")]
    batch_lines = spark.createDataFrame(
        [(first, dt.date(2025, 12, 30), 1, HEADER), (first, dt.date(2025, 12, 30), 2, "P1|S1|2025-01-02|R|E|Reg|JP1|T|B|Full|L1|X")],
        "source_file_name string, dt date, line_number int, line string",
    )
    accepted, _ = stage_lines(batch_lines)
    assert accepted.select("position_id", "effective_date").collect() == spark.read.parquet(table).filter(
        f"source_file_name = '{first}'"
    ).select("position_id", "effective_date").collect()
