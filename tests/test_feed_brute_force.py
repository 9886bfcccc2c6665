"""Position staging against a brute-force parse with Python's csv module."""

import csv
import datetime as dt
import os
import re

import pyarrow.parquet as pq

from roster.plans.feeds import position_feed_rejects, stage_position_feed

FIELDS = ["position_id", "supervisory_organization", "effective_date", "reason", "worker_type", "worker_sub_type",
          "job_profile", "job_title", "business_title", "time_type", "location", "job_title_2"]


def _date(raw):
    for pat, fmt in [(r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{2}/\d{2}/\d{4}", "%m/%d/%Y"),
                     (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S")]:
        if re.fullmatch(pat, raw):
            try:
                return dt.datetime.strptime(raw, fmt).date()
            except ValueError:
                return None
    return None


def brute(root):
    rows = pq.read_table(os.path.join(root, "feed_lines.parquet")).to_pylist()
    headers = {r["source_file_name"]: r["line"].split("|") for r in rows if r["line_number"] == 1}
    accepted, rejected = {}, {}
    for r in rows:
        if r["line_number"] == 1:
            continue
        fields = next(csv.reader([r["line"]], delimiter="|", quotechar='"', doublequote=True))
        fields = [f.rstrip(" ") or None for f in fields]
        key = (r["source_file_name"], r["line_number"])
        if len(fields) != len(headers[r["source_file_name"]]):
            rejected[key] = "field_count"
            continue
        rec = dict(zip(FIELDS, fields))
        raw = rec["effective_date"]
        if raw is not None and _date(raw) is None:
            rejected[key] = "bad_date"
            continue
        rec["effective_date"] = None if raw is None else _date(raw)
        accepted[key] = rec
    return accepted, rejected


def test_staging_matches_brute_force(spark, sf001):
    accepted, rejected = brute(sf001)
    got = {(r["source_file_name"], r["line_number"]): r.asDict() for r in stage_position_feed(spark, sf001).collect()}
    assert set(got) == set(accepted)
    for key, rec in accepted.items():
        assert {f: got[key][f] for f in FIELDS} == rec, key
    bad = {(r["source_file_name"], r["line_number"]): r["reject_reason"] for r in position_feed_rejects(spark, sf001).collect()}
    assert bad == rejected
