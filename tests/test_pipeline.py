"""Suite summary, dashboard document and the restartable nightly refresh."""

import json
import os
from roster.plans.quality_checks import summarize
from roster.plans.workforce_reports import headcount_trend, kpi_summary
from roster.sources.sinks import read_table


def test_summary_counts_warn_as_passed(spark):
    rows = [("a", "t1", "PASS"), ("a", "t2", "FAIL"), ("a", "t0", "FAIL"), ("b", "t3", "WARN")]
    out = {r["test_category"]: r for r in summarize(spark.createDataFrame(rows, "test_category string, test_name string, status string")).collect()}
    assert (out["a"]["passed"], out["a"]["failed"], out["a"]["status"], out["a"]["failures"]) == (1, 2, "FAIL", "t0|t2")
    assert (out["b"]["passed"], out["b"]["failed"], out["b"]["status"], out["b"]["failures"]) == (1, 0, "PASS", None)
    assert (out[None]["passed"], out[None]["failed"]) == (2, 2)
