"""Helpers comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import importlib
from collections import Counter

import duckdb

PLAN_MODULES = [
    "roster.plans.source_layer",
    "roster.plans.star",
    "roster.plans.facts",
    "roster.plans.workforce_reports",
    "roster.plans.flat_reports",
    "roster.plans.hierarchies",
    "roster.plans.feeds",
    "roster.plans.feed_audit",
    "roster.plans.dimensions",
    "roster.plans.events",
    "roster.plans.workforce_trends",
    "roster.plans.workforce_flow",
    "roster.plans.profile_feed",
    "roster.plans.quality_checks",
    "roster.plans.pipeline",
]
TABLES = [
    "worker_job", "worker_organization", "worker_compensation", "rescinds", "worker_profile", "feed_lines",
    "departments", "job_profiles", "grade_profiles", "locations", "employees", "employee_transactions",
    "job_classifications", "profile_feed_lines", "organizations", "matrix_organizations",
]


def job(name: str):
    for m in PLAN_MODULES:
        mod = importlib.import_module(m)
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 4)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df, cols):
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def duck(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(v) for v in row) for row in cur.fetchall())


def diff(a: Counter, b: Counter, n: int = 5):
    only_a = list((a - b).elements())[:n]
    only_b = list((b - a).elements())[:n]
    return only_a, only_b
