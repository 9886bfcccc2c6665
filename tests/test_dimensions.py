"""Type-2 merges, hashing, calendar and hierarchy walks on hand-made rows."""

import datetime as dt

from pyspark.sql import functions as F

from roster.functions.hashing import row_hash
from roster.operators.hierarchy import chain_lengths, closure_pairs, defects, walk_ancestors
from roster.operators.scd import scd2_merge
from roster.plans.dimensions import dim_calendar, holiday_flags


def d(s):
    return dt.date.fromisoformat(s)


def test_hash_separates_values_and_nulls(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "c"), ("", "c")], "x string, y string")
    hashes = [r[0] for r in df.select(row_hash(["x", "y"])).collect()]
    assert len(set(hashes)) == 4


def test_scd2_unchanged_changed_new_missing_and_rerun(spark):
    s1 = spark.createDataFrame([("k1", "a"), ("k2", "b"), ("k4", "d"), (None, "z")], "k string, v string")
    dim1 = scd2_merge(None, s1, ["k"], ["v"], "2025-10-31")
    assert {r["k"] for r in dim1.collect()} == {"k1", "k2", "k4"}
    assert all(r["valid_from"] == d("1900-01-01") for r in dim1.collect())
    s2 = spark.createDataFrame([("k1", "a"), ("k2", "B"), ("k3", "c")], "k string, v string")
    dim2 = scd2_merge(dim1, s2, ["k"], ["v"], "2025-11-30")
    rows = sorted((r["k"], r["v"], r["valid_from"].isoformat(), r["valid_to"].isoformat(), r["is_current"]) for r in dim2.collect())
    assert rows == [
        ("k1", "a", "1900-01-01", "9999-12-31", True),
        ("k2", "B", "2025-11-30", "9999-12-31", True),
        ("k2", "b", "1900-01-01", "2025-11-29", False),
        ("k3", "c", "2025-11-30", "9999-12-31", True),
        ("k4", "d", "1900-01-01", "2025-11-29", False),
    ]
    again = scd2_merge(dim2, s2, ["k"], ["v"], "2025-11-30")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, dim2.collect()))
    keys = [r["surrogate_key"] for r in dim2.collect()]
    assert len(keys) == len(set(keys))


def test_fiscal_year_starts_in_november(spark):
    days = spark.createDataFrame([(d("2025-10-31"),), (d("2025-11-01"),)], "full_date date")
    rows = {r["full_date"]: r for r in dim_calendar(days).collect()}
    assert (rows[d("2025-10-31")]["fiscal_year"], rows[d("2025-10-31")]["fiscal_quarter"]) == (2025, 4)
    assert (rows[d("2025-11-01")]["fiscal_year"], rows[d("2025-11-01")]["fiscal_quarter"]) == (2026, 1)
    assert rows[d("2025-11-01")]["fiscal_month"] == 1


def test_holidays_by_rule(spark):
    days = spark.createDataFrame([(d(x),) for x in ["2024-03-29", "2024-05-20", "2024-11-28", "2025-10-13", "2025-07-04"]], "full_date date")
    rows = {r["full_date"].isoformat(): r for r in holiday_flags(dim_calendar(days)).collect()}
    assert rows["2024-03-29"]["ca_holiday_name"] == "Good Friday"
    assert rows["2024-05-20"]["ca_holiday_name"] == "Victoria Day"
    assert rows["2024-11-28"]["us_holiday_name"] == "Thanksgiving Day"
    assert rows["2025-10-13"]["ca_holiday_name"] == "Thanksgiving" and rows["2025-10-13"]["is_us_holiday"]
    assert rows["2025-07-04"]["is_us_holiday"] and not rows["2025-07-04"]["is_ca_holiday"]


def test_walk_handles_depth_orphans_and_cycles(spark):
    chain = [(f"n{i}", f"n{i - 1}" if i else None) for i in range(17)]
    odd = [("o1", "missing"), ("c1", "c2"), ("c2", "c1"), ("s", "s"), ("t", "c1")]
    edges = spark.createDataFrame(chain + odd, "node string, parent string")
    walk = {r["node"]: r for r in walk_ancestors(edges).collect()}
    assert walk["n16"]["path"] == [f"n{i}" for i in range(15, -1, -1)]
    assert walk["o1"]["path"] == [] and not walk["o1"]["has_parent_row"]
    assert walk["c1"]["path"] == ["c2"] and walk["c1"]["cycle"]
    assert walk["t"]["path"] == ["c1", "c2"] and walk["t"]["cycle"]
    assert walk["s"]["path"] == [] and walk["s"]["cycle"]
    found = {(r["node_id"], r["defect"]) for r in defects(chain_lengths(edges), "department").collect()}
    assert ("o1", "orphan") in found and ("c1", "cycle") in found and ("n16", "too_deep") in found
    assert ("n15", "too_deep") not in found
    pairs = closure_pairs(walk_ancestors(edges), 15).filter(F.col("node") == "n16").collect()
    assert max(p["distance"] for p in pairs) == 15 and len(pairs) == 16


def test_walk_keeps_missing_manager_as_last(spark):
    edges = spark.createDataFrame([("e1", "m1"), ("m1", "ghost")], "node string, parent string")
    walk = {r["node"]: r["path"] for r in walk_ancestors(edges, keep_missing=True).collect()}
    assert walk["e1"] == ["m1", "ghost"]
