"""Type-2 reference and worker dimensions, and the calendar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roster.operators.scd import history_of_drops, scd2_merge, versions_from_updates
from roster.plans import AS_OF
from roster.plans.facts import TRACKED_DIMENSION_COLUMNS, worker_job_frame
from roster.plans.feeds import stage_lines
from roster.session import run_dir
from roster.sources.sinks import append_new
from roster.sources.tables import Tables

SCD_OUT = ["surrogate_key", "valid_from", "valid_to", "is_current", "hash_diff"]


def _history(drops: DataFrame, key: str) -> DataFrame:
    """Type-2 history of a reference table over its ``dt`` drops; tracked = all but ``dt``."""
    drops = drops.dropDuplicates([key, "dt"])
    return history_of_drops(drops, "dt", [key], [c for c in drops.columns if c not in (key, "dt")])


def merge_job_profile_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of job profiles across catalogue drops."""
    dim = _history(Tables(spark, root).job_profiles, "job_profile_id")
    return dim.select(
        "surrogate_key",
        "job_profile_id",
        "valid_from",
        "valid_to",
        "is_current",
        "hash_diff",
        "job_profile_name",
        "job_title",
        "compensation_grade",
        "management_level_code",
        "job_matrix",
        "job_family",
    )


def merge_location_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of work locations across location drops."""
    dim = _history(Tables(spark, root).locations, "location_id")
    return dim.select(
        "surrogate_key", "location_id", "valid_from", "valid_to", "is_current", "hash_diff", "location_name", "city", "country", "inactive"
    )


def merge_grade_profile_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of pay grade profiles, with the source's misspelt headers fixed."""
    gp = (
        Tables(spark, root)
        .grade_profiles.withColumnRenamed("pay_range_minimjum", "pay_range_minimum")
        .withColumnRenamed("number_of_segements", "number_of_segments")
    )
    dim = _history(gp, "grade_profile_id")
    return dim.select(
        "surrogate_key",
        "grade_profile_id",
        "grade_id",
        "valid_from",
        "valid_to",
        "is_current",
        "hash_diff",
        "pay_range_minimum",
        "pay_range_midpoint",
        "pay_range_maximum",
        "number_of_segments",
        "segment_5_top",
    )


def merge_department_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of supervisory organizations across the department drops."""
    dim = _history(Tables(spark, root).departments, "department_id")
    return dim.select(
        "surrogate_key", "department_id", "valid_from", "valid_to", "is_current", "hash_diff", "department_name", "parent_dept_id", "owner_ein", "active"
    )


POSITION_TRACKED = [
    "supervisory_organization",
    "effective_date",
    "reason",
    "worker_type",
    "worker_sub_type",
    "job_profile",
    "job_title",
    "business_title",
    "time_type",
    "location",
]


def merge_position_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of positions from the staged daily position drops.

    Each drop is staged and validated first; rejected lines count as absent and
    the last accepted line of a position in a drop wins.
    """
    accepted, _ = stage_lines(Tables(spark, root).feed_lines)
    latest = accepted.groupBy("dt", "position_id").agg(
        F.max_by(F.struct(*POSITION_TRACKED), F.col("line_number")).alias("x")
    )
    drops = latest.select("dt", "position_id", "x.*")
    dim = history_of_drops(drops, "dt", ["position_id"], POSITION_TRACKED)
    return dim.select(
        "surrogate_key",
        "position_id",
        "valid_from",
        "valid_to",
        "is_current",
        "supervisory_organization",
        "effective_date",
        "job_profile",
        "business_title",
        "location",
    )


def merge_worker_profile_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Versioned worker demographics: one version per distinct update date."""
    prof = Tables(spark, root).worker_profile.filter(F.col("worker_id").isNotNull())
    prof = prof.select("worker_id", "last_updated", "preferred_full_name", "date_of_birth", "gender", "race_ethnicity")
    v = versions_from_updates(prof, ["worker_id"], "last_updated")
    return v.select(
        "surrogate_key", "worker_id", "valid_from", "valid_to", "is_current", "preferred_full_name", "date_of_birth", "gender", "race_ethnicity"
    )


def _organization_history(spark: SparkSession, root: str, kind: str, key: str) -> DataFrame:
    """Type-2 history of the organizations of one type."""
    drops = Tables(spark, root).organizations.filter(F.col("organization_type") == kind).withColumnRenamed("organization_id", key)
    return _history(drops, key)


def merge_company_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of companies across the organization drops."""
    dim = _organization_history(spark, root, "Company", "company_id")
    return dim.select("surrogate_key", "company_id", "organization_name", "company_currency", "business_unit", *SCD_OUT[1:])


def merge_cost_center_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of cost centers across the organization drops."""
    dim = _organization_history(spark, root, "Cost Center", "cost_center_id")
    return dim.select("surrogate_key", "cost_center_id", "organization_code", "organization_name", "hierarchy", *SCD_OUT[1:])


def merge_matrix_org_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of matrix organizations across their drops, with the source's misspelt headers fixed."""
    dim = _history(Tables(spark, root).matrix_organizations, "matrix_organization_id")
    name, code = (F.col(f"maxtrix_organization_{c}").alias(f"matrix_organization_{c}") for c in ("name", "code"))
    return dim.select("surrogate_key", "matrix_organization_id", name, code, "matrix_organization_status", *SCD_OUT[1:])


INCREMENTAL_TRACKED = [c for c in TRACKED_DIMENSION_COLUMNS if c not in ("employee_id", "effective_date_from")]


def worker_job_incremental(t: Tables, spark: SparkSession, cutoff: str, load_date: str) -> DataFrame:
    """Merge the worker job dimension as known before ``cutoff`` with the full feed at ``load_date``."""
    keys = ["employee_id", "effective_date_from"]
    load1 = worker_job_frame(t.worker_job, t.worker_compensation, t.worker_organization, t.rescinds, cutoff)
    out_dir = run_dir(spark, "dim-worker-job")
    dim = scd2_merge(None, load1.select(*keys, *INCREMENTAL_TRACKED), keys, INCREMENTAL_TRACKED, load_date)
    dim.write.parquet(f"{out_dir}/state_0000")
    dim = spark.read.parquet(f"{out_dir}/state_0000")
    load2 = worker_job_frame(t.worker_job, t.worker_compensation, t.worker_organization, t.rescinds)
    nxt = scd2_merge(dim, load2.select(*keys, *INCREMENTAL_TRACKED), keys, INCREMENTAL_TRACKED, load_date)
    nxt.write.parquet(f"{out_dir}/state_0001")
    return spark.read.parquet(f"{out_dir}/state_0001")


def merge_worker_job_dimension_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Merge the day's worker job rows into the effective-dated dimension (load date 2025-12-31)."""
    dim = worker_job_incremental(Tables(spark, root), spark, AS_OF, AS_OF)
    return dim.select(
        "employee_id",
        "effective_date_from",
        "valid_from",
        "valid_to",
        "is_current",
        "effective_date_to",
        "status_code",
        "job_profile_id",
        "base_pay_proposed_amount",
    )


# ------------------------------------------------------------------ calendar
FISCAL_START_MONTH = 11


def fiscal_year(d: Column) -> Column:
    """Fiscal year starting 1 November: November and December belong to the next year."""
    return (F.year(d) + F.when(F.month(d) >= FISCAL_START_MONTH, 1).otherwise(0)).cast("int")


def calendar_days(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("full_date")
    )


def dim_calendar(days: DataFrame, date_col: str = "full_date") -> DataFrame:
    """Calendar attributes of each day: key, names, ISO week, fiscal parts, period ends, weekend."""
    d = F.col(date_col)
    shifted = F.add_months(d, 12 - FISCAL_START_MONTH + 1)
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        d.alias("full_date"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("iso_week"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        fiscal_year(d).alias("fiscal_year"),
        F.quarter(shifted).alias("fiscal_quarter"),
        F.month(shifted).alias("fiscal_month"),
        F.trunc(d, "month").alias("month_first_day"),
        F.last_day(d).alias("month_last_day"),
        (d == F.trunc(d, "month")).alias("is_month_start"),
        (d == F.last_day(d)).alias("is_month_end"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def feed_dates(t: Tables) -> DataFrame:
    """Distinct business dates used by the job, pay and organization feeds."""
    job = t.worker_job
    cols = [
        job.select(F.col("transaction_effective_date").alias("d")),
        job.select(F.col("hire_date").alias("d")),
        job.select(F.col("original_hire_date").alias("d")),
        job.select(F.col("termination_date").alias("d")),
        t.worker_compensation.select(F.col("transaction_effective_date").alias("d")),
        t.worker_organization.select(F.col("transaction_effective_date").alias("d")),
    ]
    out = cols[0]
    for c in cols[1:]:
        out = out.unionByName(c)
    return out.filter(F.col("d").isNotNull()).distinct()


def _calendar_keys(days: DataFrame) -> DataFrame:
    return days.select(
        F.date_format("full_date", "yyyyMMdd").cast("int").alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month_number"),
        fiscal_year(F.col("full_date")).alias("fiscal_year"),
    )


def calendar_from_data(spark: SparkSession, root: str, start: str = "2016-01-01", end: str = AS_OF) -> DataFrame:
    """Append the feed dates missing from the calendar of ``start`` to ``end``; return the appended rows."""
    calendar = f"{run_dir(spark, 'calendar')}/dim_calendar"
    _calendar_keys(calendar_days(spark, start, end)).write.mode("errorifexists").parquet(calendar)
    dates = feed_dates(Tables(spark, root)).select(F.col("d").alias("full_date"))
    append_new(_calendar_keys(dates), calendar, ["date_key"])
    known = F.col("full_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    return spark.read.parquet(calendar).filter(~known)


def _nth_weekday(year: Column, month: int, weekday: int, n: int) -> Column:
    """The n-th given weekday (1 = Sunday) of a month; n = -1 for the last."""
    if n > 0:
        first = F.make_date(year, F.lit(month), F.lit(1))
        offset = (F.lit(weekday) - F.dayofweek(first) + 7) % 7
        return F.date_add(first, (offset + (n - 1) * 7).cast("int"))
    last = F.last_day(F.make_date(year, F.lit(month), F.lit(1)))
    back = (F.dayofweek(last) - F.lit(weekday) + 7) % 7
    return F.date_sub(last, back.cast("int"))


def _easter(year: Column) -> Column:
    """Gregorian Easter Sunday (anonymous computus) as a date."""
    a = year % 19
    b = F.floor(year / 100)
    c = year % 100
    d = F.floor(b / 4)
    e = b % 4
    f = F.floor((b + 8) / 25)
    g = F.floor((b - f + 1) / 3)
    h = (19 * a + b - d - g + 15) % 30
    i = F.floor(c / 4)
    k = c % 4
    l_ = (32 + 2 * e + 2 * i - h - k) % 7
    m = F.floor((a + 11 * h + 22 * l_) / 451)
    month = F.floor((h + l_ - 7 * m + 114) / 31)
    day = (h + l_ - 7 * m + 114) % 31 + 1
    return F.make_date(year.cast("int"), month.cast("int"), day.cast("int"))


MON, THU, FRI = 2, 5, 6


def holiday_flags(cal: DataFrame) -> DataFrame:
    """Canadian and US federal/statutory public holidays, computed by rule for any year."""
    d, y = F.col("full_date"), F.year("full_date")

    def fixed(m: int, day: int) -> Column:
        return F.make_date(y, F.lit(m), F.lit(day))

    us = {
        "New Year's Day": fixed(1, 1),
        "Martin Luther King Jr. Day": _nth_weekday(y, 1, MON, 3),
        "Presidents' Day": _nth_weekday(y, 2, MON, 3),
        "Memorial Day": _nth_weekday(y, 5, MON, -1),
        "Juneteenth": F.when(y >= 2021, fixed(6, 19)),
        "Independence Day": fixed(7, 4),
        "Labor Day": _nth_weekday(y, 9, MON, 1),
        "Columbus Day": _nth_weekday(y, 10, MON, 2),
        "Veterans Day": fixed(11, 11),
        "Thanksgiving Day": _nth_weekday(y, 11, THU, 4),
        "Christmas Day": fixed(12, 25),
    }
    victoria = F.date_sub(fixed(5, 25), ((F.dayofweek(fixed(5, 25)) - F.lit(MON) + 7) % 7 + F.lit(0)).cast("int"))
    victoria = F.when(F.dayofweek(fixed(5, 25)) == MON, F.date_sub(fixed(5, 25), 7)).otherwise(victoria)
    ca = {
        "New Year's Day": fixed(1, 1),
        "Good Friday": F.date_sub(_easter(y), 2),
        "Victoria Day": victoria,
        "Canada Day": fixed(7, 1),
        "Labour Day": _nth_weekday(y, 9, MON, 1),
        "National Day for Truth and Reconciliation": F.when(y >= 2021, fixed(9, 30)),
        "Thanksgiving": _nth_weekday(y, 10, MON, 2),
        "Remembrance Day": fixed(11, 11),
        "Christmas Day": fixed(12, 25),
        "Boxing Day": fixed(12, 26),
    }

    def name_of(rules: dict[str, Column]) -> Column:
        out = None
        for name, day in rules.items():
            out = F.when(d == day, F.lit(name)) if out is None else out.when(d == day, F.lit(name))
        return out

    us_name, ca_name = name_of(us), name_of(ca)
    return cal.select(
        "*",
        us_name.isNotNull().alias("is_us_holiday"),
        us_name.alias("us_holiday_name"),
        ca_name.isNotNull().alias("is_ca_holiday"),
        ca_name.alias("ca_holiday_name"),
    )


def calendar_holidays(spark: SparkSession, root: str) -> DataFrame:
    """Calendar over the span of the feeds' business dates with Canadian and US holiday flags."""
    span = feed_dates(Tables(spark, root)).agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("full_date"))
    return holiday_flags(dim_calendar(days))
