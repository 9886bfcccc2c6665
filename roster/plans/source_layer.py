"""Source layer: rescinds, corrections, winners and validity intervals per feed.

Raw transaction rows are grouped by (worker, business date) to pick winners;
only the resolved rows, at most one per worker and date, are then ordered per
worker to derive intervals.  This keeps any single task bounded even when one
worker id (a pooled record) carries a large share of the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roster import OPEN_END
from roster.functions.codes import org_type, status_code
from roster.operators.temporal import (
    annotate_corrections,
    apply_rescinds,
    asof_join,
    drop_copies,
    effective_intervals,
    fill_interval_gaps,
    interval_overlap_join,
    run_start_of_last,
)
from roster.plans import AS_OF
from roster.session import run_dir
from roster.sources.sinks import overwrite_table, read_table
from roster.sources.tables import Tables

JOB_CODE, ORG_CODE, PAY_CODE = "INT095E", "INT096", "INT098"
ORG_TYPES = ["Cost Center", "Company", "Supervisory"]


def known_before(df: DataFrame, entry_col: str, cutoff: str | None) -> DataFrame:
    """Rows entered before ``cutoff`` (a date or timestamp text): the feed as then known."""
    if cutoff is None:
        return df
    return df.filter(F.col(entry_col) < F.to_timestamp_ntz(F.lit(cutoff)))


def _rescinds(rescinds: DataFrame, cutoff: str | None) -> DataFrame:
    return known_before(rescinds, "rescinded_moment", cutoff)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as the current version of table ``name`` of this run, and read it back."""
    table = f"{run_dir(df.sparkSession, name.replace('_', '-'))}/{name}"
    overwrite_table(df, table)
    return read_table(df.sparkSession, table)


# ----------------------------------------------------------------- job feed
def job_source(worker_job: DataFrame, rescinds: DataFrame, as_of: str = AS_OF, cutoff: str | None = None) -> DataFrame:
    """Every job transaction once, with rescind, correction, interval and status fields."""
    job = known_before(worker_job, "transaction_entry_date", cutoff)
    job = apply_rescinds(job, _rescinds(rescinds, cutoff), JOB_CODE)
    keys = ["employee_id", "transaction_effective_date"]
    job = drop_copies(job, [*keys, "transaction_wid"])
    job = annotate_corrections(job, keys, "transaction_entry_date", "sequence_number", ["employee_id"])
    return job.withColumn("idp_employee_status", status_code(as_of=as_of))


def live_rows(txns: DataFrame, rescinds: DataFrame, table_code: str, cutoff: str | None, entry_col: str) -> DataFrame:
    """Transactions (entered before ``cutoff``) that this feed's rescind list does not cancel.

    An anti join against the rescind list reduced to one row per id; the
    planner broadcasts the list when its size allows.
    """
    from roster.operators.temporal import rescind_moments

    rows = known_before(txns, entry_col, cutoff)
    r = rescind_moments(_rescinds(rescinds, cutoff), table_code)
    return rows.join(r, rows["transaction_wid"] == r["workday_id"], "left_anti")


def _winners(live: DataFrame, keys: list[str], order: list) -> DataFrame:
    """The first live row per key group by ``order``; re-sent copies collapse into it."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return live.select("*", F.row_number().over(w).alias("_rn")).filter(F.col("_rn") == 1).drop("_rn")


def job_history(worker_job: DataFrame, rescinds: DataFrame, as_of: str = AS_OF, cutoff: str | None = None) -> DataFrame:
    """Winning job rows: one per worker and business date, with intervals.

    The winner of each (worker, business date) is the live row with the
    latest entry time, then the lowest sequence number, then the lowest id.
    Adds ``effective_from``, ``effective_to`` (day before the worker's next
    winner, else 9999-12-31), ``status_code`` (at ``as_of``) and
    ``is_current_job_row`` (latest row per worker, future-dated rows
    included), all from one window over the worker's winners.
    """
    live = live_rows(worker_job, rescinds, JOB_CODE, cutoff, "transaction_entry_date")
    win = _winners(
        live,
        ["employee_id", "transaction_effective_date"],
        [F.col("transaction_entry_date").desc(), F.col("sequence_number"), F.col("transaction_wid")],
    )
    per_worker = Window.partitionBy("employee_id").orderBy("transaction_effective_date")
    nxt = F.lead("transaction_effective_date").over(per_worker)
    return win.select(
        *win.columns,
        F.col("transaction_effective_date").alias("effective_from"),
        F.coalesce(F.date_sub(nxt, 1), F.to_date(F.lit(OPEN_END))).alias("effective_to"),
        nxt.isNull().alias("is_current_job_row"),
        status_code(as_of=as_of).alias("status_code"),
    )


def in_force(history: DataFrame, as_of: str, from_col: str = "effective_from", to_col: str = "effective_to") -> DataFrame:
    """Rows whose interval contains ``as_of``."""
    at = F.to_date(F.lit(as_of))
    return history.filter((F.col(from_col) <= at) & (at <= F.col(to_col)))


# ----------------------------------------------------------------- pay feed
def comp_source(worker_compensation: DataFrame, rescinds: DataFrame, cutoff: str | None = None) -> DataFrame:
    """Every pay transaction once, with rescinds, winners and end dates (winners only)."""
    pay = known_before(worker_compensation, "transaction_entry_moment", cutoff)
    pay = apply_rescinds(pay, _rescinds(rescinds, cutoff), PAY_CODE)
    keys = ["employee_id", "transaction_effective_date"]
    pay = drop_copies(pay, [*keys, "transaction_wid"])
    return annotate_corrections(pay, keys, "transaction_entry_moment", None, ["employee_id"])


def pay_winners(worker_compensation: DataFrame, rescinds: DataFrame, cutoff: str | None = None) -> DataFrame:
    """Winning pay rows (one per worker and date: latest entry, then lowest id) with ``idp_calc_end_date``."""
    live = live_rows(worker_compensation, rescinds, PAY_CODE, cutoff, "transaction_entry_moment")
    win = _winners(
        live,
        ["employee_id", "transaction_effective_date"],
        [F.col("transaction_entry_moment").desc(), F.col("transaction_wid")],
    )
    nxt = F.lead("transaction_effective_date").over(Window.partitionBy("employee_id").orderBy("transaction_effective_date"))
    return win.select(*win.columns, F.coalesce(F.date_sub(nxt, 1), F.to_date(F.lit(OPEN_END))).alias("idp_calc_end_date"))


# ----------------------------------------------------------- organization feed
def org_source(worker_organization: DataFrame, rescinds: DataFrame, cutoff: str | None = None) -> DataFrame:
    """Every organization row once, typed, with rescinds, per-type winners and end dates."""
    org = known_before(worker_organization, "transaction_entry_date", cutoff)
    org = org.withColumn("org_type", org_type())
    org = apply_rescinds(org, _rescinds(rescinds, cutoff), ORG_CODE)
    keys = ["employee_id", "transaction_effective_date", "org_type"]
    org = drop_copies(org, [*keys, "transaction_wid", "organization_type"])
    return annotate_corrections(org, keys, "transaction_entry_date", "sequence_number", ["employee_id", "org_type"])


def org_winners(worker_organization: DataFrame, rescinds: DataFrame, cutoff: str | None = None) -> DataFrame:
    """Winning organization rows per worker, date and normalised type, with end dates per type."""
    live = live_rows(worker_organization, rescinds, ORG_CODE, cutoff, "transaction_entry_date")
    live = live.select("*", org_type().alias("org_type"))
    win = _winners(
        live,
        ["employee_id", "transaction_effective_date", "org_type"],
        [F.col("transaction_entry_date").desc(), F.col("sequence_number"), F.col("transaction_wid")],
    )
    per_type = Window.partitionBy("employee_id", "org_type").orderBy("transaction_effective_date")
    nxt = F.lead("transaction_effective_date").over(per_type)
    return win.select(*win.columns, F.coalesce(F.date_sub(nxt, 1), F.to_date(F.lit(OPEN_END))).alias("idp_calc_end_date"))


def organization_wide(org_win: DataFrame) -> DataFrame:
    """Long winners to one row per worker and date with the three organization ids.

    A pivot over the known types; a type without a winner that day is NULL
    (nothing is carried forward here).
    """
    known = org_win.filter(F.col("org_type").isin(ORG_TYPES))
    return (
        known.groupBy("employee_id", F.col("transaction_effective_date").alias("effective_date"))
        .pivot("org_type", ORG_TYPES)
        .agg(F.first("organization_id"))
        .withColumnRenamed("Cost Center", "cost_center_id")
        .withColumnRenamed("Company", "company_id")
        .withColumnRenamed("Supervisory", "sup_org_id")
    )


# ----------------------------------------------------------------- spine
def change_spine(job_hist: DataFrame, pay_win: DataFrame, org_win: DataFrame) -> DataFrame:
    """Distinct (worker, date) over job, pay and organization winners, with source flags."""
    parts = [
        job_hist.select("employee_id", F.col("effective_from").alias("effective_date"), F.lit(True).alias("j")),
        pay_win.select("employee_id", F.col("transaction_effective_date").alias("effective_date"), F.lit(True).alias("p")),
        org_win.select("employee_id", F.col("transaction_effective_date").alias("effective_date"), F.lit(True).alias("o")),
    ]
    stacked = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return stacked.groupBy("employee_id", "effective_date").agg(
        F.coalesce(F.max("j"), F.lit(False)).alias("has_job"),
        F.coalesce(F.max("p"), F.lit(False)).alias("has_pay"),
        F.coalesce(F.max("o"), F.lit(False)).alias("has_org"),
    )


# ======================================================= named jobs (spark, root)
def annotate_job_source(spark: SparkSession, root: str) -> DataFrame:
    """The annotated job source layer that the dimensions read (all rows kept), stored as a table."""
    t = Tables(spark, root)
    return stored(job_source(t.worker_job, t.rescinds), "src_job").select(
        "transaction_wid",
        "employee_id",
        "transaction_effective_date",
        "transaction_entry_date",
        "sequence_number",
        "idp_obsolete_date",
        "idp_max_entry_ts",
        "idp_min_seq_num",
        "is_winner",
        "idp_calc_end_date",
        "idp_employee_status",
    )


def annotate_compensation_source(spark: SparkSession, root: str) -> DataFrame:
    """The annotated pay source layer, stored as a table."""
    t = Tables(spark, root)
    return stored(comp_source(t.worker_compensation, t.rescinds), "src_compensation").select(
        "transaction_wid",
        "employee_id",
        "transaction_effective_date",
        "transaction_entry_moment",
        "base_pay_proposed_amount",
        "idp_obsolete_date",
        "is_winner",
        "idp_calc_end_date",
    )


def annotate_organization_source(spark: SparkSession, root: str) -> DataFrame:
    """The annotated organization source layer, with normalised types, stored as a table."""
    t = Tables(spark, root)
    return stored(org_source(t.worker_organization, t.rescinds), "src_organization").select(
        "transaction_wid",
        "organization_type",
        "org_type",
        "employee_id",
        "transaction_effective_date",
        "organization_id",
        "idp_obsolete_date",
        "is_winner",
        "idp_calc_end_date",
    )


WINNING_COLUMNS = [
    "employee_id",
    "effective_from",
    "effective_to",
    "transaction_wid",
    "status_code",
    "action",
    "action_reason",
    "job_profile_id",
    "supervisory_organization",
    "location",
    "manager_id",
    "is_current_job_row",
]


def winning_job_history(spark: SparkSession, root: str) -> DataFrame:
    """One winning job row per worker and business date with interval and status."""
    t = Tables(spark, root)
    return job_history(t.worker_job, t.rescinds).select(*WINNING_COLUMNS)


def current_job_rows(worker_job: DataFrame, rescinds: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Each worker's job row in force on ``as_of``, status evaluated at ``as_of``."""
    return in_force(job_history(worker_job, rescinds, as_of), as_of)


def workers_in_force(spark: SparkSession, root: str) -> DataFrame:
    """Each worker's job row in force on the report date, with its status code."""
    t = Tables(spark, root)
    return current_job_rows(t.worker_job, t.rescinds).select(
        "employee_id",
        "effective_from",
        "status_code",
        "job_profile_id",
        "supervisory_organization",
        "location",
        "manager_id",
        "worker_type",
        "worker_sub_type",
        "work_model_type",
    )


def build_worker_status_dimension(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Status, service and termination attributes of each winning job row, with intervals."""
    from roster.functions.codes import canonical_status

    t = Tables(spark, root)
    return job_history(t.worker_job, t.rescinds, as_of).select(
        "employee_id",
        "effective_from",
        "effective_to",
        "status_code",
        canonical_status(F.col("worker_status")).alias("worker_status"),
        "hire_date",
        "original_hire_date",
        "termination_date",
        "pay_through_date",
        "primary_termination_reason",
        "primary_termination_category",
        "retired",
    )


def change_date_spine(spark: SparkSession, root: str) -> DataFrame:
    """All dates on which a worker's job, pay or organization changed."""
    t = Tables(spark, root)
    return change_spine(
        job_history(t.worker_job, t.rescinds),
        pay_winners(t.worker_compensation, t.rescinds),
        org_winners(t.worker_organization, t.rescinds),
    )


def organization_assignments_wide(spark: SparkSession, root: str) -> DataFrame:
    """Organization winners pivoted to cost center, company and supervisory ids."""
    t = Tables(spark, root)
    return organization_wide(org_winners(t.worker_organization, t.rescinds))


def job_pay_asof(spark: SparkSession, root: str) -> DataFrame:
    """Each winning job row with the pay row in force on its date (never multiplied)."""
    t = Tables(spark, root)
    jobs = job_history(t.worker_job, t.rescinds).select("employee_id", "effective_from")
    pay = pay_winners(t.worker_compensation, t.rescinds).select(
        "employee_id",
        "transaction_effective_date",
        "transaction_wid",
        "compensation_grade_proposed",
        "base_pay_proposed_amount",
        "base_pay_proposed_currency",
    )
    out = asof_join(jobs, {"pay": pay}, ["employee_id"], "effective_from", {"pay": "transaction_effective_date"})
    return out.select(
        "employee_id",
        "effective_from",
        F.col("pay.transaction_wid").alias("pay_transaction_wid"),
        F.col("pay.transaction_effective_date").alias("pay_effective_date"),
        F.col("pay.compensation_grade_proposed").alias("compensation_grade_proposed"),
        F.col("pay.base_pay_proposed_amount").alias("base_pay_proposed_amount"),
        F.col("pay.base_pay_proposed_currency").alias("base_pay_proposed_currency"),
    )


def job_pay_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Intersections of job and pay validity intervals per worker."""
    t = Tables(spark, root)
    jobs = job_history(t.worker_job, t.rescinds).select("employee_id", "effective_from", "effective_to", "job_profile_id")
    pay = pay_winners(t.worker_compensation, t.rescinds).select(
        "employee_id", "transaction_effective_date", "idp_calc_end_date", "base_pay_proposed_amount"
    )
    out = interval_overlap_join(
        jobs, pay, ["employee_id"], "effective_from", "effective_to", "transaction_effective_date", "idp_calc_end_date"
    )
    return out.select(
        "employee_id",
        "overlap_from",
        "overlap_to",
        F.col("l.effective_from").alias("job_from"),
        F.col("r.transaction_effective_date").alias("pay_from"),
        F.col("l.job_profile_id").alias("job_profile_id"),
        F.col("r.base_pay_proposed_amount").alias("base_pay_proposed_amount"),
    )


def employment_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Filler intervals between a termination and a later return."""
    t = Tables(spark, root)
    hist = job_history(t.worker_job, t.rescinds)
    status = F.upper(F.trim(F.col("worker_status")))
    return fill_interval_gaps(
        hist,
        ["employee_id"],
        "effective_from",
        is_out=F.coalesce(status == "TERMINATED", F.lit(False)),
        is_in=F.coalesce(status.isin("ACTIVE", "ON LEAVE"), F.lit(False)),
    )


def worker_entry_dates(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Start of the current unbroken spell in department, job, position and work model."""
    t = Tables(spark, root)
    hist = job_history(t.worker_job, t.rescinds, as_of).filter(F.col("effective_from") <= F.to_date(F.lit(as_of)))
    return run_start_of_last(
        hist,
        ["employee_id"],
        "effective_from",
        {
            "department_entry_date": "supervisory_organization",
            "job_entry_date": "job_profile_id",
            "position_entry_date": "position_id",
            "work_model_entry_date": "work_model_type",
        },
    )


__all__ = [
    "OPEN_END",
    "annotate_compensation_source",
    "annotate_job_source",
    "annotate_organization_source",
    "change_date_spine",
    "employment_gaps",
    "job_pay_asof",
    "job_pay_overlap",
    "organization_assignments_wide",
    "winning_job_history",
    "worker_entry_dates",
    "workers_in_force",
]
