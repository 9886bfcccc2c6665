"""Worker job dimension, movement measures, headcount snapshots and event facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roster import OPEN_END
from roster.functions.codes import clean_text, status_code
from roster.functions.hashing import row_hash, surrogate_key
from roster.operators.temporal import asof_merge, effective_intervals, month_end_spine, snapshot_expand
from roster.plans import AS_OF
from roster.plans.source_layer import job_history, org_winners, pay_winners, stored
from roster.sources.tables import Tables

# Management levels in rank order, lowest first.
MANAGEMENT_LEVEL_RANK = [
    "MLH_Professional",
    "MLH_Management",
    "MLH_Senior_Management",
    "MLH_Senior_Leadership",
    "MLH_Executive",
    "MLH_Senior_Executive",
    "MLH_Group_Head",
    "MLH_CEO",
]

JOB_FIELDS = [
    "transaction_wid",
    "transaction_effective_date",
    "worker_status",
    "pay_through_date",
    "termination_date",
    "retired",
    "primary_termination_reason",
    "primary_termination_category",
    "job_profile_id",
    "supervisory_organization",
    "location",
    "manager_id",
    "work_model_type",
    "action",
    "action_reason",
    "position_id",
]
ORG_IDS = {"cc": "Cost Center", "co": "Company", "sup": "Supervisory"}
HEADCOUNT_JOB_FIELDS = [
    "worker_status",
    "pay_through_date",
    "termination_date",
    "retired",
    "primary_termination_reason",
    "job_profile_id",
    "supervisory_organization",
    "location",
    "position_id",
]
PAY_FIELDS = ["transaction_wid", "transaction_effective_date", "compensation_grade_proposed", "base_pay_proposed_amount"]

DIMENSION_COLUMNS = [
    "surrogate_key",
    "employee_id",
    "effective_date_from",
    "effective_date_to",
    "status_code",
    "job_profile_id",
    "supervisory_organization",
    "location",
    "manager_id",
    "compensation_grade_proposed",
    "base_pay_proposed_amount",
    "cost_center_id",
    "company_id",
    "sup_org_id",
    "is_current_job_row",
    "hash_diff",
]
TRACKED_DIMENSION_COLUMNS = [c for c in DIMENSION_COLUMNS if c not in ("surrogate_key", "hash_diff")]


def _sources_in_force(
    worker_job: DataFrame,
    worker_compensation: DataFrame,
    worker_organization: DataFrame,
    rescinds: DataFrame,
    job_fields: list[str],
    pay_fields: list[str],
    org_ids: dict[str, str],
    cutoff: str | None = None,
) -> DataFrame:
    """Per worker and change date the winning rows in force: structs ``job``, ``pay`` and one per name in ``org_ids``."""
    hist = job_history(worker_job, rescinds, cutoff=cutoff)
    job = hist.select("employee_id", "transaction_effective_date", F.struct(*job_fields).alias("job"))
    pay = pay_winners(worker_compensation, rescinds, cutoff)
    pay = pay.select("employee_id", "transaction_effective_date", F.struct(*pay_fields).alias("pay"))
    org = org_winners(worker_organization, rescinds, cutoff)
    org = org.filter(F.col("org_type").isin(*org_ids.values())).select(
        "employee_id",
        "transaction_effective_date",
        *[
            F.when(F.col("org_type") == kind, F.struct(F.col("organization_id"))).alias(name)
            for name, kind in org_ids.items()
        ],
    )
    return asof_merge({"job": job, "pay": pay, "org": org}, ["employee_id"], "transaction_effective_date")


def worker_job_frame(
    worker_job: DataFrame,
    worker_compensation: DataFrame,
    worker_organization: DataFrame,
    rescinds: DataFrame,
    cutoff: str | None = None,
) -> DataFrame:
    """Enriched worker rows per change date, keeping the carried source structs.

    Columns: the dimension columns plus structs ``job``, ``pay``, ``cc``,
    ``co``, ``sup`` (the source rows in force) used by the movement measures.
    """
    merged = _sources_in_force(worker_job, worker_compensation, worker_organization, rescinds, JOB_FIELDS, PAY_FIELDS, ORG_IDS, cutoff)
    d = F.col("effective_date")
    out = merged.select(
        "employee_id",
        d.alias("effective_date_from"),
        status_code(
            worker_status=F.col("job.worker_status"),
            as_of=d,
            pay_through_date=F.col("job.pay_through_date"),
            termination_date=F.col("job.termination_date"),
            retired=F.col("job.retired"),
            termination_reason=F.col("job.primary_termination_reason"),
        ).alias("status_code"),
        F.col("job.job_profile_id").alias("job_profile_id"),
        F.col("job.supervisory_organization").alias("supervisory_organization"),
        F.col("job.location").alias("location"),
        F.col("job.manager_id").alias("manager_id"),
        F.col("pay.compensation_grade_proposed").alias("compensation_grade_proposed"),
        F.col("pay.base_pay_proposed_amount").alias("base_pay_proposed_amount"),
        F.col("cc.organization_id").alias("cost_center_id"),
        F.col("co.organization_id").alias("company_id"),
        F.col("sup.organization_id").alias("sup_org_id"),
        "job",
        "pay",
    )
    w = Window.partitionBy("employee_id").orderBy("effective_date_from")
    out = out.withColumn(
        "effective_date_to",
        F.coalesce(F.date_sub(F.lead("effective_date_from").over(w), 1), F.to_date(F.lit(OPEN_END))),
    )
    out = out.withColumn("is_current_job_row", F.lead("effective_date_from").over(w).isNull())
    out = out.withColumn("surrogate_key", surrogate_key("employee_id", "effective_date_from"))
    return out.withColumn("hash_diff", row_hash(TRACKED_DIMENSION_COLUMNS))


def build_worker_job_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One enriched worker row per change date with job, pay and organization in force, stored as a table."""
    t = Tables(spark, root)
    rows = worker_job_frame(t.worker_job, t.worker_compensation, t.worker_organization, t.rescinds)
    return stored(rows.select(*DIMENSION_COLUMNS), "dim_worker_job")


# ------------------------------------------------------------ movement measures
def _changed(cur: Column, prev: Column) -> Column:
    return F.upper(F.coalesce(cur, F.lit(""))) != F.upper(F.coalesce(prev, F.lit("")))


def _flag(cond: Column) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), 1).otherwise(0).cast("int")


def level_lookup(job_profiles: DataFrame) -> DataFrame:
    """Management level rank and matrix per job profile, from the newest catalogue drop."""
    newest = job_profiles.agg(F.max("dt").alias("_dt"))
    latest = job_profiles.join(newest, job_profiles["dt"] == newest["_dt"], "left_semi")
    ranks = F.create_map(*[x for i, code in enumerate(MANAGEMENT_LEVEL_RANK) for x in (F.lit(code.upper()), F.lit(i + 1))])
    return latest.select(
        F.col("job_profile_id").alias("_jp"),
        F.col("management_level_code").alias("_level_code"),
        F.element_at(ranks, F.upper(F.trim(F.col("management_level_code")))).alias("_level_rank"),
        F.col("job_matrix").alias("_job_matrix"),
    ).dropDuplicates(["_jp"])


def movement_frame(
    worker_job: DataFrame,
    worker_compensation: DataFrame,
    worker_organization: DataFrame,
    rescinds: DataFrame,
    job_profiles: DataFrame,
    as_of: str = AS_OF,
) -> DataFrame:
    """Dimension rows up to ``as_of`` with the previous row's values and all 28 measures."""
    dim = worker_job_frame(worker_job, worker_compensation, worker_organization, rescinds)
    dim = dim.filter(F.col("effective_date_from") <= F.to_date(F.lit(as_of)))
    lv = level_lookup(job_profiles)
    dim = dim.join(lv, dim["job_profile_id"] == lv["_jp"], "left").drop("_jp")
    dim = dim.withColumns({"work_model_type": F.col("job.work_model_type"), "position_id": F.col("job.position_id")})
    w = Window.partitionBy("employee_id").orderBy("effective_date_from")
    carried = [
        "surrogate_key",
        "status_code",
        "job_profile_id",
        "compensation_grade_proposed",
        "_level_code",
        "_level_rank",
        "_job_matrix",
        "base_pay_proposed_amount",
        "company_id",
        "cost_center_id",
        "location",
        "supervisory_organization",
        "work_model_type",
    ]
    dim = dim.select("*", *[F.lag(c).over(w).alias("p_" + c) for c in carried])
    c, p = F.col, (lambda n: F.col("p_" + n))
    both = c("status_code").isin("A", "L") & F.coalesce(p("status_code").isin("A", "L"), F.lit(False))
    grade, pgrade = F.upper(c("compensation_grade_proposed")), F.upper(p("compensation_grade_proposed"))
    job_changed = _changed(c("job_profile_id"), p("job_profile_id"))
    grade_changed = _changed(c("compensation_grade_proposed"), p("compensation_grade_proposed"))
    measures = {
        "job_change_count": both & job_changed,
        "grade_change_count": both & grade_changed,
        "grade_increase_count": both & (grade > pgrade),
        "grade_decrease_count": both & (grade < pgrade),
        "management_level_change_count": both & _changed(c("_level_code"), p("_level_code")),
        "management_level_increase_count": both & (c("_level_rank") > p("_level_rank")),
        "management_level_decrease_count": both & (c("_level_rank") < p("_level_rank")),
        "promotion_count": both & job_changed & (grade > pgrade),
        "demotion_count": both & job_changed & (grade < pgrade),
        "lateral_move_count": both & job_changed & ~grade_changed,
        "base_pay_change_count": both
        & (F.coalesce(c("base_pay_proposed_amount"), F.lit(0)) != F.coalesce(p("base_pay_proposed_amount"), F.lit(0))),
        "company_change_count": both & _changed(c("company_id"), p("company_id")),
        "cost_center_change_count": both & _changed(c("cost_center_id"), p("cost_center_id")),
        "location_change_count": both & _changed(c("location"), p("location")),
        "supervisory_organization_change_count": both
        & _changed(c("supervisory_organization"), p("supervisory_organization")),
        "matrix_organization_change_count": both & _changed(c("_job_matrix"), p("_job_matrix")),
        "worker_model_change_count": both & _changed(c("work_model_type"), p("work_model_type")),
    }
    own = F.col("job.transaction_effective_date") == F.col("effective_date_from")
    reason, action = clean_text(F.col("job.action_reason")), clean_text(F.col("job.action"))
    category, term_reason = clean_text(F.col("job.primary_termination_category")), clean_text(F.col("job.primary_termination_reason"))
    external = reason == "HIRE"
    internal = (reason == "CHANGE JOB") & action.contains("JOB APPLICATION")
    involuntary = category == "INVOLUNTARY"
    structured = involuntary & (
        term_reason.contains("LAYOFF")
        | term_reason.contains("RESTRUCTUR")
        | term_reason.contains("REDUCTION")
        | term_reason.contains("REDUNDAN")
    )
    events = {
        "external_hire_count": external,
        "internal_hire_count": internal,
        "hire_count": external | internal,
        "rehire_count": reason.contains("REHIRE"),
        "promotion_count_business_process": reason.contains("PROMOTION"),
        "termination_count": action.contains("TERMINAT")
        | ((c("status_code") == "T") & F.coalesce(p("status_code").isin("A", "L"), F.lit(False))),
        "voluntary_termination_count": category == "VOLUNTARY",
        "involuntary_termination_count": involuntary,
        "regrettable_termination_count": category == "VOLUNTARY",
        "structured_termination_count": structured,
        "unstructured_termination_count": involuntary & ~structured,
    }
    cols = [_flag(v).alias(k) for k, v in measures.items()]
    cols += [_flag(own & v).alias(k) for k, v in events.items()]
    hire_total = F.col("external_hire_count") + F.col("internal_hire_count")
    out = dim.select("*", *cols)
    return out.withColumn("hire_count", hire_total.cast("int")).withColumn("effective_date", F.col("effective_date_from"))


JOB_MEASURES = [
    "job_change_count",
    "grade_change_count",
    "grade_increase_count",
    "grade_decrease_count",
    "management_level_change_count",
    "management_level_increase_count",
    "management_level_decrease_count",
    "promotion_count",
    "demotion_count",
    "lateral_move_count",
]
EVENT_MEASURES = [
    "external_hire_count",
    "internal_hire_count",
    "hire_count",
    "rehire_count",
    "promotion_count_business_process",
    "termination_count",
    "voluntary_termination_count",
    "involuntary_termination_count",
    "regrettable_termination_count",
    "structured_termination_count",
    "unstructured_termination_count",
]
ORG_MEASURES = [
    "base_pay_change_count",
    "company_change_count",
    "cost_center_change_count",
    "location_change_count",
    "supervisory_organization_change_count",
    "matrix_organization_change_count",
    "worker_model_change_count",
]
ALL_MEASURES = JOB_MEASURES + EVENT_MEASURES + ORG_MEASURES


def _movement(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return movement_frame(t.worker_job, t.worker_compensation, t.worker_organization, t.rescinds, t.job_profiles)


def movement_job_measures(spark: SparkSession, root: str) -> DataFrame:
    """Job, grade and management-level change measures per worker and change date."""
    return _movement(spark, root).select("employee_id", "effective_date", *JOB_MEASURES)


def movement_event_measures(spark: SparkSession, root: str) -> DataFrame:
    """Hire, rehire, promotion-process and termination measures per worker and change date."""
    return _movement(spark, root).select("employee_id", "effective_date", *EVENT_MEASURES)


def movement_org_measures(spark: SparkSession, root: str) -> DataFrame:
    """Pay, company, cost center, location, organization, matrix and work-model changes."""
    return _movement(spark, root).select("employee_id", "effective_date", *ORG_MEASURES)


# ------------------------------------------------------------ headcount snapshots
def month_end_jobs(worker_job: DataFrame, rescinds: DataFrame, as_of: str = AS_OF, months: int = 24) -> DataFrame:
    """The job row in force of each active or on-leave worker at each month-end, with its status that day."""
    spine = month_end_spine(as_of, months)
    jobs = snapshot_expand(job_history(worker_job, rescinds, as_of), "effective_from", "effective_to", spine[0], spine[-1])
    jobs = jobs.withColumn("status_code", status_code(as_of=F.col("snapshot_date")))
    return jobs.filter(F.col("status_code").isin("A", "L"))


def headcount_frame(
    worker_job: DataFrame,
    worker_compensation: DataFrame,
    worker_organization: DataFrame,
    rescinds: DataFrame,
    as_of: str = AS_OF,
    months: int = 24,
) -> DataFrame:
    """Month-end snapshot rows of active and on-leave workers.

    The job, pay and organization rows in force are carried along each worker's change
    dates, and only then repeated for the month-ends, so no repeated row is shuffled.  The
    status is evaluated on the month-end; terminated rows are dropped after, never
    before, choosing the row.  A row without a worker has no pay and no organizations.
    """
    spine = month_end_spine(as_of, months)
    pay_fields, org_ids = ["compensation_grade_proposed", "base_pay_proposed_amount"], {"cc": "Cost Center", "co": "Company"}
    rows = _sources_in_force(worker_job, worker_compensation, worker_organization, rescinds, HEADCOUNT_JOB_FIELDS, pay_fields, org_ids)
    following = F.lead("effective_date").over(Window.partitionBy("employee_id").orderBy("effective_date"))
    rows = rows.withColumn("_until", F.coalesce(F.date_sub(following, 1), F.to_date(F.lit(OPEN_END)))).filter(F.col("job").isNotNull())
    of_worker = lambda field, name: F.when(F.col("employee_id").isNotNull(), F.col(field)).alias(name)
    rows = rows.select(
        "employee_id",
        "effective_date",
        "_until",
        "job.*",
        of_worker("co.organization_id", "company_id"),
        of_worker("pay.compensation_grade_proposed", "compensation_grade_proposed"),
        of_worker("pay.base_pay_proposed_amount", "base_pay_proposed_amount"),
        of_worker("cc.organization_id", "cost_center_id"),
    )
    fact = snapshot_expand(rows, "effective_date", "_until", spine[0], spine[-1]).withColumn("status_code", status_code(as_of=F.col("snapshot_date")))
    return fact.filter(F.col("status_code").isin("A", "L")).select(
        "snapshot_date",
        "employee_id",
        "status_code",
        F.when(F.col("status_code") == "A", 1).otherwise(0).cast("int").alias("headcount"),
        "job_profile_id",
        "supervisory_organization",
        "location",
        "company_id",
        "compensation_grade_proposed",
        "base_pay_proposed_amount",
        "cost_center_id",
        "position_id",
    )
