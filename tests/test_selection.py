"""Exact medians by counting, against Python's."""

import random
import statistics

from roster.operators import selection


def test_medians_equal_sorting(spark, monkeypatch):
    monkeypatch.setattr(selection, "BINS", 7)
    r = random.Random(2)
    groups = {"even": 400, "odd": 401, "one": 1, "two": 2, None: 50}
    rows = [(group, r.choice([r.random(), float(r.randrange(5)), 1e9 * r.random()])) for group, n in groups.items() for _ in range(n)]
    rows += [("same", 3.5)] * 90 + [("hot", 1.0)] * 500 + [("hot", 2.0)] * 500 + [("one", None), ("nothing", None)]
    found = selection.exact_medians(spark.createDataFrame(rows, "grade string, pay double").repartition(4), "grade", "pay")
    expected = {group: statistics.median(v for g, v in rows if g == group and v is not None) for group in (*groups, "same", "hot")}
    assert {row["grade"]: row["median"] for row in found.collect()} == expected
    assert selection.exact_medians(spark.createDataFrame([], "grade string, pay double"), "grade", "pay").count() == 0
