"""Hand-made cases for transaction resolution, intervals and as-of operators."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from roster.operators.temporal import (
    asof_join,
    fill_interval_gaps,
    interval_overlap_join,
    month_end_spine,
    snapshot_expand,
)
from roster.plans.facts import headcount_frame, worker_job_frame
from roster.plans.source_layer import job_history, job_source

JOB_SCHEMA = (
    "transaction_wid string, employee_id string, transaction_effective_date date, transaction_entry_date timestamp_ntz, "
    "sequence_number int, worker_status string, action string, action_reason string, job_profile_id string, "
    "supervisory_organization string, location string, manager_id string, position_id string, work_model_type string, "
    "worker_type string, worker_sub_type string, primary_termination_reason string, primary_termination_category string, "
    "retired boolean, termination_date date, pay_through_date date, hire_date date, original_hire_date date"
)
RESCIND_SCHEMA = "workday_id string, idp_table string, rescinded_moment timestamp_ntz"


def d(s):
    return dt.date.fromisoformat(s)


def ts(s):
    return dt.datetime.fromisoformat(s)


def job_row(wid, emp, eff, entry, seq=1, status="Active", manager="M1", **kw):
    base = dict(
        transaction_wid=wid, employee_id=emp, transaction_effective_date=d(eff), transaction_entry_date=ts(entry),
        sequence_number=seq, worker_status=status, action=kw.get("action", "Change"), action_reason=kw.get("reason", "Change"),
        job_profile_id=kw.get("job", "JP1"), supervisory_organization="D1", location="L1", manager_id=manager,
        position_id="P1", work_model_type="Onsite", worker_type="Employee", worker_sub_type="Regular",
        primary_termination_reason=kw.get("term_reason"), primary_termination_category=None, retired=kw.get("retired", False),
        termination_date=kw.get("term_date"), pay_through_date=kw.get("paid_to"), hire_date=d("2020-01-01"),
        original_hire_date=d("2020-01-01"),
    )
    return tuple(base[f.split()[0]] for f in JOB_SCHEMA.split(", "))


def jobs(spark, rows):
    return spark.createDataFrame(rows, JOB_SCHEMA)


def rescinds(spark, rows=()):
    return spark.createDataFrame(list(rows), RESCIND_SCHEMA)


def winners(spark, rows, resc=()):
    h = job_history(jobs(spark, rows), rescinds(spark, resc))
    return {(r["employee_id"], r["effective_from"].isoformat()): r for r in h.collect()}


def test_correction_later_entry_wins(spark):
    w = winners(spark, [job_row("a", "E1", "2024-01-01", "2024-01-01 09:00"), job_row("b", "E1", "2024-01-01", "2024-01-01 10:00")])
    assert w[("E1", "2024-01-01")]["transaction_wid"] == "b"


def test_sequence_tie_lowest_sequence_wins(spark):
    rows = [job_row("b", "E1", "2024-01-01", "2024-01-01 09:00", 2), job_row("a2", "E1", "2024-01-01", "2024-01-01 09:00", 1)]
    assert winners(spark, rows)[("E1", "2024-01-01")]["transaction_wid"] == "a2"


def test_rescinded_correction_restores_original(spark):
    rows = [job_row("a", "E1", "2024-01-01", "2024-01-01 09:00"), job_row("b", "E1", "2024-01-01", "2024-01-01 10:00")]
    w = winners(spark, rows, [("b", " int095e ", ts("2024-02-01 00:00"))])
    assert w[("E1", "2024-01-01")]["transaction_wid"] == "a"


def test_other_feeds_rescind_does_not_cancel(spark):
    rows = [job_row("a", "E1", "2024-01-01", "2024-01-01 09:00")]
    w = winners(spark, rows, [("a", "INT098", ts("2024-02-01 00:00"))])
    assert w[("E1", "2024-01-01")]["transaction_wid"] == "a"


def test_source_keeps_rescinded_rows_and_copies_once(spark):
    rows = [job_row("a", "E1", "2024-01-01", "2024-01-01 09:00")] * 2 + [job_row("b", "E1", "2024-01-01", "2024-01-01 10:00")]
    src = job_source(jobs(spark, rows), rescinds(spark, [("b", "INT095E", ts("2024-02-01 00:00")), ("b", "INT095E", ts("2024-01-15 00:00"))]))
    got = {r["transaction_wid"]: r for r in src.collect()}
    assert set(got) == {"a", "b"}
    assert got["b"]["idp_obsolete_date"] == ts("2024-01-15 00:00")
    assert got["a"]["is_winner"] and not got["b"]["is_winner"]
    assert got["a"]["idp_calc_end_date"] == d("9999-12-31")


def test_intervals_are_contiguous_and_end_open(spark):
    rows = [job_row("a", "E1", "2024-01-01", "2024-01-01 09:00"), job_row("b", "E1", "2024-03-01", "2024-03-01 09:00")]
    w = winners(spark, rows)
    assert w[("E1", "2024-01-01")]["effective_to"] == d("2024-02-29")
    assert w[("E1", "2024-03-01")]["effective_to"] == d("9999-12-31")
    assert w[("E1", "2024-03-01")]["is_current_job_row"] and not w[("E1", "2024-01-01")]["is_current_job_row"]


def test_status_precedence_paid_leaver_then_retired(spark):
    row = job_row("a", "E1", "2025-01-01", "2025-01-01 09:00", status=" terminated ", retired=True,
                  term_date=d("2025-01-01"), paid_to=d("2026-03-31"))
    assert winners(spark, [row])[("E1", "2025-01-01")]["status_code"] == "U"
    row = job_row("a", "E1", "2025-01-01", "2025-01-01 09:00", status="Terminated", retired=True,
                  term_date=d("2025-01-01"), paid_to=d("2025-06-30"))
    assert winners(spark, [row])[("E1", "2025-01-01")]["status_code"] == "R"
    row = job_row("a", "E1", "2025-01-01", "2025-01-01 09:00", status="TERMINATED", term_reason="TER-DEA")
    assert winners(spark, [row])[("E1", "2025-01-01")]["status_code"] == "D"
    row = job_row("a", "E1", "2025-01-01", "2025-01-01 09:00", status="Contractor")
    assert winners(spark, [row])[("E1", "2025-01-01")]["status_code"] == ""


def _pay(spark, rows):
    schema = (
        "transaction_wid string, employee_id string, transaction_effective_date date, transaction_entry_moment timestamp_ntz, "
        "compensation_grade_proposed string, base_pay_proposed_amount decimal(19,4)"
    )
    return spark.createDataFrame(rows, schema)


def _org(spark, rows):
    schema = (
        "transaction_wid string, employee_id string, transaction_effective_date date, transaction_entry_date timestamp_ntz, "
        "organization_id string, organization_type string, sequence_number int"
    )
    return spark.createDataFrame(rows, schema)


def test_pay_only_date_adds_row_and_null_overwrites(spark):
    job = jobs(spark, [
        job_row("j1", "E1", "2024-01-01", "2024-01-01 09:00", manager="M1", reason="Hire"),
        job_row("j2", "E1", "2024-05-01", "2024-05-01 09:00", manager=None),
    ])
    pay = _pay(spark, [("p1", "E1", d("2024-01-01"), ts("2024-01-01 09:00"), "G01", Decimal(100)), ("p2", "E1", d("2024-03-01"), ts("2024-03-01 09:00"), "G02", Decimal(120))])
    org = _org(spark, [("j1", "E1", d("2024-01-01"), ts("2024-01-01 09:00"), "CO-1", "COMPANY", 1)])
    dim = worker_job_frame(job, pay, org, rescinds(spark)).orderBy("effective_date_from").collect()
    assert [r["effective_date_from"] for r in dim] == [d("2024-01-01"), d("2024-03-01"), d("2024-05-01")]
    assert dim[0]["effective_date_to"] == d("2024-02-29")
    assert dim[1]["manager_id"] == "M1" and dim[1]["base_pay_proposed_amount"] == 120
    assert dim[2]["manager_id"] is None and dim[2]["company_id"] == "CO-1"
    assert [r["is_current_job_row"] for r in dim] == [False, False, True]


def test_leaver_and_rehire_counted_around_gap(spark):
    job = jobs(spark, [
        job_row("a", "E1", "2024-01-10", "2024-01-10 09:00", reason="Hire"),
        job_row("b", "E1", "2024-03-15", "2024-03-15 09:00", status="Terminated", term_date=d("2024-03-15")),
        job_row("c", "E1", "2024-06-01", "2024-06-01 09:00", reason="Hire > Rehire"),
        job_row("l", "E2", "2024-01-01", "2024-01-01 09:00", status="On Leave"),
    ])
    pay, org = _pay(spark, []), _org(spark, [])
    fact = headcount_frame(job, pay, org, rescinds(spark), as_of="2024-12-31", months=12)
    e1 = sorted(r["snapshot_date"].month for r in fact.filter("employee_id = 'E1'").collect())
    assert e1 == [1, 2, 6, 7, 8, 9, 10, 11, 12]
    leave = fact.filter("employee_id = 'E2'").collect()
    assert len(leave) == 12 and all(r["headcount"] == 0 and r["status_code"] == "L" for r in leave)
    gaps = fill_interval_gaps(
        job_history(job, rescinds(spark)), ["employee_id"], "effective_from",
        F.upper(F.trim("worker_status")) == "TERMINATED", F.upper(F.trim("worker_status")).isin("ACTIVE", "ON LEAVE"),
    ).collect()
    assert [(g["gap_from"], g["gap_to"], g["return_date"]) for g in gaps] == [(d("2024-03-16"), d("2024-05-31"), d("2024-06-01"))]


def test_month_ends_are_repeated_after_the_last_shuffle(spark):
    job = jobs(spark, [job_row("a", "E1", "2024-01-10", "2024-01-10 09:00"), job_row("n", None, "2024-01-10", "2024-01-10 09:00")])
    fact = headcount_frame(job, _pay(spark, []), _org(spark, []), rescinds(spark), as_of="2024-12-31", months=12)
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Generate explode") == 1 and plan.index("Generate explode") < plan.index("Exchange")
    assert fact.count() == 24


def test_asof_join_never_multiplies_and_takes_same_day(spark):
    left = spark.createDataFrame([("E1", d("2024-01-01")), ("E1", d("2024-02-01")), ("E2", d("2024-01-01"))], "k string, dte date")
    right = spark.createDataFrame([("E1", d("2024-01-01"), 1), ("E1", d("2024-01-15"), 2)], "k string, rd date, v int")
    out = asof_join(left, {"r": right}, ["k"], "dte", {"r": "rd"}).collect()
    got = {(r["k"], r["dte"]): (r["r"]["v"] if r["r"] else None) for r in out}
    assert len(out) == 3
    assert got == {("E1", d("2024-01-01")): 1, ("E1", d("2024-02-01")): 2, ("E2", d("2024-01-01")): None}


def test_interval_overlap_matches_brute_force(spark):
    a = [("E1", d("2024-01-01"), d("2024-03-31"), "x"), ("E1", d("2024-04-01"), d("9999-12-31"), "y"), ("E2", d("2024-01-01"), d("2024-01-31"), "z")]
    b = [("E1", d("2024-02-15"), d("2024-05-10"), 1), ("E1", d("2024-05-11"), d("9999-12-31"), 2)]
    left = spark.createDataFrame(a, "k string, f date, t date, v string")
    right = spark.createDataFrame(b, "k string, f2 date, t2 date, w int")
    out = interval_overlap_join(left, right, ["k"], "f", "t", "f2", "t2").collect()
    got = sorted((r["k"], r["overlap_from"], r["overlap_to"], r["r"]["w"] if r["r"] else None) for r in out)
    brute = []
    for ka, fa, ta, _ in a:
        hits = [(ka, max(fa, fb), min(ta, tb), w) for kb, fb, tb, w in b if ka == kb and max(fa, fb) <= min(ta, tb)]
        brute += hits or [(ka, fa, ta, None)]
    assert got == sorted(brute)


def test_month_end_spine_and_expansion(spark):
    assert month_end_spine("2025-12-31", 3) == ["2025-10-31", "2025-11-30", "2025-12-31"]
    assert month_end_spine("2025-12-15", 1) == ["2025-11-30"]
    hist = spark.createDataFrame([("E1", d("2025-10-31"), d("9999-12-31")), ("E2", d("2025-11-01"), d("2025-11-29"))], "k string, f date, t date")
    out = snapshot_expand(hist, "f", "t", "2025-10-31", "2025-12-31").collect()
    assert sorted((r["k"], r["snapshot_date"].isoformat()) for r in out) == [
        ("E1", "2025-10-31"), ("E1", "2025-11-30"), ("E1", "2025-12-31")
    ]


def test_prior_values_lag_within_key(spark):
    from roster.operators.temporal import prior_values

    df = spark.createDataFrame([("E1", 1, "a"), ("E1", 2, "b"), ("E2", 1, "c")], "k string, n int, v string")
    got = {(r["k"], r["n"]): r["prior_v"] for r in prior_values(df, ["k"], ["n"], ["v"]).collect()}
    assert got == {("E1", 1): None, ("E1", 2): "a", ("E2", 1): None}


def test_flag_latest_marks_exactly_one_row(spark):
    from roster.operators.temporal import flag_latest

    df = spark.createDataFrame([("E1", d("2024-01-01")), ("E1", d("2026-02-01")), ("E2", d("2024-05-01"))], "k string, f date")
    got = {(r["k"], r["f"]): r["is_current_job_row"] for r in flag_latest(df, ["k"], [F.col("f").desc()]).collect()}
    assert got == {("E1", d("2024-01-01")): False, ("E1", d("2026-02-01")): True, ("E2", d("2024-05-01")): True}
