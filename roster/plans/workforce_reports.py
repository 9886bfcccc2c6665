"""Reports over the headcount fact, the movement fact and the workers in force."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roster.functions.codes import code_key
from roster.functions.dates import age_band, completed_years, generation
from roster.functions.numeric import pct, round_half_up
from roster.operators.reporting import band, key_set_diff, share_of_group, top_k
from roster.operators.selection import exact_medians
from roster.plans import AS_OF
from roster.plans import monthly_aggregates as monthly
from roster.plans.facts import headcount_frame, movement_frame
from roster.plans.source_layer import current_job_rows, job_history, pay_winners
from roster.session import run_dir
from roster.sources.tables import Tables

REPORT_DROP = AS_OF


def _headcount(t: Tables) -> DataFrame:
    return headcount_frame(t.worker_job, t.worker_compensation, t.worker_organization, t.rescinds)


def _movement(t: Tables) -> DataFrame:
    return movement_frame(t.worker_job, t.worker_compensation, t.worker_organization, t.rescinds, t.job_profiles)


def _drop(t: Tables, name: str, key: str, dt: str = REPORT_DROP) -> DataFrame:
    return t.drop(name, dt).dropDuplicates([key])


def _current(t: Tables) -> DataFrame:
    return current_job_rows(t.worker_job, t.rescinds).filter(F.col("status_code") == "A")


# ------------------------------------------------------------------ headcount
def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row dashboard summary: headcount, movement rows, average pay, companies, departments."""
    t = Tables(spark, root)
    return monthly.summary(monthly.headcount_by_month(_headcount(t)), monthly.movements_by_month(_movement(t)))


def _active_by(t: Tables, group: Column) -> DataFrame:
    return monthly.active_workers(monthly.headcount_by_month(_headcount(t)), group)


def headcount_by_company(spark: SparkSession, root: str) -> DataFrame:
    """Active workers at the latest month-end by company ('Unknown' when missing)."""
    return _active_by(Tables(spark, root), F.coalesce("company_id", F.lit("Unknown")).alias("company_id"))


def headcount_by_department(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The departments with the most active workers at the latest snapshot."""
    t = Tables(spark, root)
    counts = _active_by(t, F.col("supervisory_organization"))
    ranked = top_k(counts, k, [F.col("headcount").desc(), F.col("supervisory_organization").asc_nulls_last()])
    names = _drop(t, "departments", "department_id").select(
        F.col("department_id"), F.trim("department_name").alias("department_name")
    )
    out = ranked.join(names, ranked["supervisory_organization"] == names["department_id"], "left")
    return out.select("rank", "supervisory_organization", "department_name", "headcount")


def headcount_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Active workers at the latest snapshot by location, with city and country."""
    t = Tables(spark, root)
    counts = _active_by(t, F.col("location"))
    locs = _drop(t, "locations", "location_id").select("location_id", "location_name", "city", "country")
    out = counts.join(locs, counts["location"] == locs["location_id"], "left")
    return out.select("location", "location_name", "city", "country", "headcount")


def headcount_trend(spark: SparkSession, root: str) -> DataFrame:
    """Active and on-leave workers at each month-end snapshot."""
    return monthly.trend(monthly.headcount_by_month(_headcount(Tables(spark, root))))


# ------------------------------------------------------------------ movement
def movement_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total of each of the 28 movement measures, one row per measure."""
    return monthly.measure_totals(monthly.movements_by_month(_movement(Tables(spark, root))))


def regrettable_terminations(spark: SparkSession, root: str) -> DataFrame:
    """Regrettable termination total and distinct workers affected."""
    return monthly.regrettable(monthly.movements_by_month(_movement(Tables(spark, root))))


def termination_reasons(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """The most frequent termination reasons among termination events."""
    m = _movement(Tables(spark, root)).filter(F.col("termination_count") == 1)
    reason = F.trim(F.col("job.primary_termination_reason"))
    counts = (
        m.select(reason.alias("reason"))
        .filter(F.col("reason").isNotNull() & (F.col("reason") != ""))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("terminations"))
    )
    return top_k(counts, k, [F.col("terminations").desc(), F.col("reason").asc()]).select("rank", "reason", "terminations")


def movement_trend(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Monthly sums of the main movement measures and distinct movers over one year."""
    return monthly.monthly_movements(monthly.movements_by_month(_movement(Tables(spark, root))), year)


def turnover_promotion_rates(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Monthly turnover and promotion rates as percent of month-end headcount."""
    t = Tables(spark, root)
    return monthly.monthly_rates(monthly.headcount_by_month(_headcount(t)), monthly.movements_by_month(_movement(t)), year)


# ------------------------------------------------------------- workers in force
def location_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Current workers per location, listing catalogue locations that have none."""
    t = Tables(spark, root)
    counts = _current(t).groupBy("location").agg(F.countDistinct("employee_id").alias("workers"))
    locs = _drop(t, "locations", "location_id").select(F.col("location_id").alias("location"), "location_name")
    out = locs.join(counts, locs["location"].eqNullSafe(counts["location"]), "full_outer")
    return out.select(
        F.coalesce(locs["location"], counts["location"]).alias("location"),
        locs["location_name"],
        F.coalesce(counts["workers"], F.lit(0)).cast("bigint").alias("workers"),
    )


def worker_mix(spark: SparkSession, root: str) -> DataFrame:
    """Current workers by worker type and sub-type, with their share."""
    cur = _current(Tables(spark, root))
    counts = cur.groupBy(F.trim("worker_type").alias("worker_type"), F.trim("worker_sub_type").alias("worker_sub_type")).agg(
        F.countDistinct("employee_id").alias("workers")
    )
    return share_of_group(counts, "workers")


def department_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Current workers and distinct managers per department."""
    cur = _current(Tables(spark, root))
    return cur.groupBy("supervisory_organization").agg(
        F.countDistinct("employee_id").alias("workers"), F.countDistinct("manager_id").alias("managers")
    )


def _spans(t: Tables) -> DataFrame:
    cur = _current(t)
    reports = (
        cur.filter(F.col("manager_id").isNotNull() & (F.col("manager_id") != F.col("employee_id")))
        .groupBy(F.col("manager_id").alias("_mgr"))
        .agg(F.countDistinct("employee_id").alias("direct_reports"))
    )
    managers = cur.select(F.col("employee_id").alias("manager_id"), "supervisory_organization")
    return managers.join(reports, managers["manager_id"] == reports["_mgr"], "inner").drop("_mgr")


def span_of_control(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Current managers with the most current direct reports."""
    spans = _spans(Tables(spark, root))
    ranked = top_k(spans, k, [F.col("direct_reports").desc(), F.col("manager_id").asc()])
    return ranked.select("rank", "manager_id", "supervisory_organization", "direct_reports")


SPAN_BANDS = [("1-3", 4), ("4-6", 7), ("7-10", 11), ("11-15", 16), ("16+", None)]


def span_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Number of current managers per span-of-control band (all bands listed)."""
    spans = _spans(Tables(spark, root))
    label, order = band(F.col("direct_reports"), SPAN_BANDS)
    counts = spans.groupBy(order.alias("band_order")).agg(F.count(F.lit(1)).alias("managers"))
    bands = spark.createDataFrame([(i + 1, b) for i, (b, _) in enumerate(SPAN_BANDS)], "band_order int, band string")
    out = bands.join(counts, "band_order", "left")
    return out.select("band_order", "band", F.coalesce("managers", F.lit(0)).cast("bigint").alias("managers"))


def _current_with_pay(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """Current workers with the pay winner in force on ``as_of`` (latest dated on or before it)."""
    cur = _current(t).select("employee_id", "job_profile_id")
    pay = pay_winners(t.worker_compensation, t.rescinds)
    at = F.to_date(F.lit(as_of))
    pay = pay.filter((F.col("transaction_effective_date") <= at) & (at <= F.col("idp_calc_end_date"))).select(
        "employee_id", "compensation_grade_proposed", "base_pay_proposed_amount"
    )
    return cur.join(pay, "employee_id", "left")


def _pay_aggs() -> list:
    positive = F.when(F.col("base_pay_proposed_amount") > 0, F.col("base_pay_proposed_amount"))
    return [
        F.countDistinct("employee_id").alias("workers"),
        round_half_up(F.avg(positive), 2).alias("avg_pay"),
        F.min(positive).alias("min_pay"),
        F.max(positive).alias("max_pay"),
    ]


def pay_by_grade_frame(t: Tables) -> DataFrame:
    rows = _current_with_pay(t)
    agg = rows.groupBy(F.col("compensation_grade_proposed").alias("grade")).agg(*_pay_aggs())
    ranges = F.struct(
        F.col("pay_range_minimjum").alias("range_minimum"),
        F.col("pay_range_midpoint").alias("range_midpoint"),
        F.col("pay_range_maximum").alias("range_maximum"),
    )
    grades = (
        t.drop("grade_profiles", REPORT_DROP)
        .groupBy("grade_id")
        .agg(F.min_by(ranges, F.col("grade_profile_id")).alias("r"))
        .select("grade_id", "r.*")
    )
    out = agg.join(grades, agg["grade"] == grades["grade_id"], "left")
    return out.select("grade", "workers", "avg_pay", "min_pay", "max_pay", "range_minimum", "range_midpoint", "range_maximum")


def pay_by_grade(spark: SparkSession, root: str) -> DataFrame:
    """Current workers and base pay per grade beside the grade's pay range."""
    return pay_by_grade_frame(Tables(spark, root))


def pay_by_job_family(spark: SparkSession, root: str) -> DataFrame:
    """Current workers and base pay per job family."""
    t = Tables(spark, root)
    rows = _current_with_pay(t)
    fam = _drop(t, "job_profiles", "job_profile_id").select(F.col("job_profile_id").alias("_jp"), "job_family")
    rows = rows.join(fam, rows["job_profile_id"] == fam["_jp"], "left")
    return rows.groupBy("job_family").agg(*_pay_aggs()).select("job_family", "workers", "avg_pay", "min_pay", "max_pay")


def pay_grade_summary(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean and upper median of the per-grade average pay."""
    avgs = pay_by_grade_frame(Tables(spark, root)).select("avg_pay").filter(F.col("avg_pay").isNotNull())
    ranked = avgs.withColumn("_pos", F.row_number().over(Window.orderBy("avg_pay")) - 1)
    ranked = ranked.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy()))
    return ranked.agg(
        F.count(F.lit(1)).alias("grades"),
        round_half_up(F.avg("avg_pay"), 2).alias("mean_of_averages"),
        F.max(F.when(F.col("_pos") == F.floor(F.col("_n") / 2), F.col("avg_pay"))).cast("decimal(19,2)").alias("upper_median"),
    )


def _latest_pay_of_active(t: Tables) -> DataFrame:
    """Grade and latest pay of every active worker with pay, stored, as the medians take several passes."""
    rows = _current_with_pay(t).filter(F.col("base_pay_proposed_amount").isNotNull())
    path = f"{run_dir(t.spark, 'latest-pay')}/rows"
    rows.select(F.col("compensation_grade_proposed").alias("grade"), "base_pay_proposed_amount").write.parquet(path)
    return t.spark.read.parquet(path)


def pay_stats_by_grade(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, exact median, minimum and maximum of latest pay per grade (active workers)."""
    rows = _latest_pay_of_active(Tables(spark, root))
    amt = F.col("base_pay_proposed_amount")
    stats = rows.groupBy("grade").agg(
        F.count(F.lit(1)).alias("count"), round_half_up(F.avg(amt), 2).alias("mean_pay"), F.min(amt).alias("min_pay"), F.max(amt).alias("max_pay")
    )
    medians = exact_medians(rows, "grade", "base_pay_proposed_amount").withColumnRenamed("grade", "of")
    out = stats.join(medians, F.col("grade").eqNullSafe(F.col("of")))
    return out.select("grade", "count", "mean_pay", round_half_up(F.col("median"), 2).alias("median_pay"), "min_pay", "max_pay")


def pay_histogram(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of active workers' latest base pay, with the overall median.

    The three scalars (minimum, maximum, median) are computed first and passed
    back as literals; the binning itself is one distributed aggregate.
    """
    vals = _latest_pay_of_active(Tables(spark, root)).select(F.col("base_pay_proposed_amount").cast("double").alias("v"))
    lo, hi = vals.agg(F.min("v"), F.max("v")).first()
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return spine.select(
            "bin",
            F.lit(None).cast("double").alias("bin_low"),
            F.lit(None).cast("double").alias("bin_high"),
            F.lit(0).cast("bigint").alias("count"),
            F.lit(None).cast("double").alias("median_pay"),
        )
    med = exact_medians(vals.withColumn("all", F.lit(True)), "all", "v").first()["median"]
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    else:
        b = F.lit(1)
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    out = spine.join(counts, "bin", "left")
    return out.select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).cast("double").alias("bin_low"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).cast("double").alias("bin_high"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.lit(med).cast("double").alias("median_pay"),
    )


# ----------------------------------------------------------- feed analytics
def _year_spine(spark: SparkSession, first: int = 2016, last: int = 2025) -> DataFrame:
    return spark.range(first, last + 1).select(F.col("id").cast("int").alias("year"))


def year_end_headcount_frame(spark: SparkSession, t: Tables, first: int = 2016, last: int = 2025) -> DataFrame:
    hist = job_history(t.worker_job, t.rescinds)
    y0 = F.greatest(F.year("effective_from"), F.lit(first))
    to = F.col("effective_to")
    y1 = F.least(F.year(to) - F.when((F.month(to) == 12) & (F.dayofmonth(to) == 31), 0).otherwise(1), F.lit(last))
    years = F.when(y0 <= y1, F.sequence(y0, y1)).otherwise(F.array().cast("array<int>"))
    active = hist.filter(F.upper(F.trim("worker_status")) == "ACTIVE")
    counts = active.select("employee_id", F.explode(years).alias("year")).groupBy("year").agg(
        F.countDistinct("employee_id").alias("headcount")
    )
    out = _year_spine(spark, first, last).join(counts, "year", "left")
    return out.select("year", F.coalesce("headcount", F.lit(0)).cast("bigint").alias("headcount"))


def year_end_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Workers whose job row in force on each 31 December is active, per year."""
    return year_end_headcount_frame(spark, Tables(spark, root))


def annual_attrition(spark: SparkSession, root: str) -> DataFrame:
    """Hires, terminations and attrition percent per year."""
    t = Tables(spark, root)
    hist = job_history(t.worker_job, t.rescinds)
    action = F.upper(F.trim("action"))
    counts = hist.groupBy(F.year("effective_from").alias("year")).agg(
        F.count(F.when(action == "HIRE", 1)).alias("hires"),
        F.count(F.when(action == "TERMINATION", 1)).alias("terminations"),
    )
    ye = year_end_headcount_frame(spark, t).withColumnRenamed("headcount", "year_end_headcount")
    out = ye.join(counts, "year", "left").select(
        "year",
        F.coalesce("hires", F.lit(0)).cast("bigint").alias("hires"),
        F.coalesce("terminations", F.lit(0)).cast("bigint").alias("terminations"),
        "year_end_headcount",
    )
    return out.withColumn(
        "attrition_rate",
        pct(F.col("terminations"), F.greatest(F.col("year_end_headcount"), F.lit(1)), 2, 10),
    )


GENDERS = ["Male", "Female", "Non-Binary", "Not Disclosed"]


def latest_profile(worker_profile: DataFrame) -> DataFrame:
    """The most recently updated profile per worker, gender normalised.

    A grouped ``max_by`` rather than a window: partial aggregation combines a
    worker's versions before the shuffle.
    """
    latest = worker_profile.groupBy("worker_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in worker_profile.columns if c != "worker_id"]), F.col("last_updated")).alias("p")
    )
    out = latest.select("worker_id", "p.*")
    g = F.trim("gender")
    gender = None
    for name in GENDERS:
        cond = F.upper(g) == name.upper()
        gender = F.when(cond, F.lit(name)) if gender is None else gender.when(cond, F.lit(name))
    return out.withColumn("gender", gender.otherwise(g))


def latest_worker_profile(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per worker: the most recently updated version."""
    p = latest_profile(Tables(spark, root).worker_profile)
    return p.select("worker_id", "last_updated", "preferred_full_name", "date_of_birth", "gender", "race_ethnicity", "email_work")


def demographics_frame(t: Tables, as_of: str = AS_OF) -> DataFrame:
    cur = current_job_rows(t.worker_job, t.rescinds, as_of)
    prof = latest_profile(t.worker_profile).select(
        F.col("worker_id"), "date_of_birth", F.col("gender").alias("p_gender"), "race_ethnicity"
    )
    rows = cur.join(prof, cur["employee_id"] == prof["worker_id"], "left")
    ref = F.when(F.col("status_code").isin("T", "R", "D", "U"), F.col("termination_date")).otherwise(F.to_date(F.lit(as_of)))
    age = completed_years(F.col("date_of_birth"), ref)
    age = F.when(F.col("date_of_birth").isNull() | ref.isNull(), F.lit(None)).otherwise(age)
    return rows.select(
        "employee_id",
        "status_code",
        "date_of_birth",
        age.cast("int").alias("age"),
        age_band(age).alias("age_band"),
        generation(F.col("date_of_birth")).alias("generation"),
        "p_gender",
        "race_ethnicity",
    )


def worker_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Age, age band and generation for each worker in force on the report date."""
    return demographics_frame(Tables(spark, root)).select("employee_id", "status_code", "date_of_birth", "age", "age_band", "generation")


def category_mix(spark: SparkSession, root: str, top_ethnicities: int = 8) -> DataFrame:
    """Count and percent per value of several workforce categories."""
    t = Tables(spark, root)

    def value(c):
        v = F.trim(c)
        return F.when(v.isNull() | (v == ""), F.lit("Unknown")).otherwise(v)

    hist = job_history(t.worker_job, t.rescinds)
    term = hist.filter(F.upper(F.trim("action")) == "TERMINATION").select(
        F.lit("termination_category").alias("dimension"), value(F.col("primary_termination_category")).alias("value")
    )
    action = hist.select(F.lit("action").alias("dimension"), value(F.col("action")).alias("value"))
    demo = demographics_frame(t).filter(F.col("status_code") == "A")
    gender = demo.select(F.lit("gender").alias("dimension"), value(F.col("p_gender")).alias("value"))
    race = demo.select(F.lit("race_ethnicity").alias("dimension"), value(F.col("race_ethnicity")).alias("value"))
    gen = demo.select(F.lit("generation").alias("dimension"), value(F.col("generation")).alias("value"))
    dept = t.drop("departments", REPORT_DROP).select(
        F.lit("department_level").alias("dimension"), value(F.col("department_level").cast("string")).alias("value")
    )
    stacked = term.unionByName(action).unionByName(gender).unionByName(race).unionByName(gen).unionByName(dept)
    counts = stacked.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("count"))
    counts = share_of_group(counts, "count", ["dimension"])
    w = Window.partitionBy("dimension").orderBy(F.col("count").desc(), F.col("value").asc())
    counts = counts.withColumn("_r", F.row_number().over(w))
    keep = (F.col("dimension") != "race_ethnicity") | (F.col("_r") <= top_ethnicities)
    return counts.filter(keep).select("dimension", "value", "count", "percent")


def department_owner_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Fill missing department owners from the manager on the latest active job row."""
    t = Tables(spark, root)
    depts = _drop(t, "departments", "department_id")
    hist = job_history(t.worker_job, t.rescinds).filter(F.col("status_code") == "A")
    latest = hist.groupBy(F.col("supervisory_organization").alias("_dept")).agg(
        F.max_by(F.col("manager_id"), F.struct(F.col("effective_from"), F.col("employee_id"))).alias("_mgr")
    )
    rows = depts.join(latest, depts["department_id"] == latest["_dept"], "left")
    owner = F.coalesce(F.col("owner_ein"), F.col("_mgr"))
    source = F.when(F.col("owner_ein").isNotNull(), F.lit("feed")).when(F.col("_mgr").isNotNull(), F.lit("backfill"))
    rows = rows.select("department_id", owner.alias("owner_ein"), source.alias("owner_source"), F.trim("department_name").alias("_name"))
    names = latest_profile(t.worker_profile).select(F.col("worker_id"), F.col("preferred_full_name"))
    rows = rows.join(names, rows["owner_ein"] == names["worker_id"], "left")
    label = F.when(
        F.col("preferred_full_name").isNotNull(), F.concat(F.col("_name"), F.lit(" ("), F.col("preferred_full_name"), F.lit(")"))
    ).otherwise(F.col("_name"))
    return rows.select("department_id", "owner_ein", "owner_source", label.alias("dept_label"))


# Management levels that mark a manager; MLH_Professional marks a non-manager.
MANAGER_LEVELS = [
    "MLH_Management_Hierarchy",
    "MLH_Management",
    "MLH_Senior_Management",
    "MLH_Senior_Leadership",
    "MLH_Executive",
    "MLH_Senior_Executive",
    "MLH_Group_Head",
    "MLH_CEO",
]


def job_profile_manager_flags(spark: SparkSession, root: str) -> DataFrame:
    """Manager and people-manager flags per job profile from level and category codes."""
    t = Tables(spark, root)
    jp = t.latest_drop("job_profiles").dropDuplicates(["job_profile_id"])
    level = code_key(F.col("management_level_code"))
    managers = [code_key(F.lit(x)) for x in MANAGER_LEVELS]
    is_manager = F.when(level == code_key(F.lit("MLH_Professional")), F.lit(False)).when(level.isin(*managers), F.lit(True))
    people = F.coalesce(code_key(F.col("job_category_code")) == code_key(F.lit("JC_People Manager")), F.lit(False))
    return jp.select(
        "job_profile_id",
        "management_level_code",
        "job_category_code",
        is_manager.cast("boolean").alias("is_manager"),
        people.alias("is_people_manager"),
    )


def map_status_codes(spark: SparkSession, root: str) -> DataFrame:
    """Raw worker status spellings with their canonical label and row counts."""
    from roster.functions.codes import canonical_status

    job = Tables(spark, root).worker_job
    return job.groupBy("worker_status").agg(F.count(F.lit(1)).alias("rows")).select(
        "worker_status", canonical_status(F.col("worker_status"), other="Inactive").alias("canonical"), "rows"
    )


def feed_key_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Worker keys of the job feed against the profile feed: in both, or only in one."""
    t = Tables(spark, root)
    return key_set_diff(
        t.worker_job.select(F.col("employee_id").alias("worker_id")),
        t.worker_profile.select("worker_id"),
        "worker_id",
        "only_job",
        "only_profile",
    )
