"""Nights that build on each other, on hand-made drops."""

import datetime as dt
from roster.operators.scd import history_of_drops, merge_drops
from roster.session import run_dir


def test_history_in_one_pass_equals_merges_in_turn(spark):
    days = [dt.date(2025, 12, day) for day in (1, 4, 5, 9)]
    held = {"stays": "aaaa", "changes": "abba", "leaves": "aa..", "returns": "a.a.", "late": "..ab", "back and forth": "abab", "nameless": "0a00"}
    rows = [(key, {"0": None}.get(value, value), day) for key, values in held.items() for value, day in zip(values, days, strict=True) if value != "."]
    drops = spark.createDataFrame([*rows, (None, "a", days[0])], "site string, name string, dt date")
    found = history_of_drops(drops, "dt", ["site"], ["name"])
    merged = merge_drops(drops, "dt", ["site"], ["name"], run_dir(spark, "drops-test"))
    assert found.columns == merged.columns and sorted(map(str, found.collect())) == sorted(map(str, merged.collect()))
    assert history_of_drops(drops.limit(0), "dt", ["site"], ["name"]).count() == 0
