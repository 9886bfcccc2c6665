"""How the workforce changes over time, who it is, and how later corrections restate it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roster.functions.codes import status_code
from roster.functions.numeric import pct
from roster.operators.temporal import month_end_spine, rescind_moments
from roster.plans import AS_OF
from roster.plans.events import restate_headcount
from roster.plans.facts import month_end_jobs
from roster.plans.monthly_aggregates import headcount_by_month, restate_months
from roster.plans.source_layer import JOB_CODE, job_history
from roster.plans.workforce_reports import latest_profile
from roster.session import run_dir
from roster.sources.tables import Tables


# ------------------------------------------------------- reports from the stored fact
def headcount_reports(headcount: DataFrame) -> DataFrame:
    """Active and on-leave workers per month-end: in total, by company, by department and by location.

    ``headcount`` has the monthly aggregates of the fact; the four reports share one scan of them.
    """
    groups = {"company": F.col("company_id"), "department": F.col("supervisory_organization"), "location": F.col("location"), "total": F.lit("All")}
    named = [F.struct(F.lit(name).alias("report"), F.coalesce(by, F.lit("Unknown")).alias("group_id")) for name, by in groups.items()]
    rows = headcount.select("snapshot_date", "status_code", "workers", F.inline(F.array(*named)))
    of = lambda code, name: F.sum(F.when(F.col("status_code") == code, F.col("workers")).otherwise(0)).cast("bigint").alias(name)
    return rows.groupBy("report", "snapshot_date", "group_id").agg(of("A", "headcount"), of("L", "on_leave"))


def headcount_from_mart(spark: SparkSession, root: str) -> DataFrame:
    """Store the headcount fact and its monthly aggregates as the nightly refresh does, then report from these alone."""
    mart = run_dir(spark, "headcount-mart")
    restate_headcount(Tables(spark, root), f"{mart}/fct_headcount", AS_OF)
    fact, table = spark.read.parquet(f"{mart}/fct_headcount"), f"{mart}/agg_headcount"
    restate_months(fact, "snapshot_date", headcount_by_month, table, month_end_spine(AS_OF, 24), "snapshot_date")
    return headcount_reports(spark.read.parquet(table))


# ------------------------------------------------------------------------ retention
def hire_retention(history: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per hire year and anniversary: workers who reached it, and those employed that day.

    ``history`` has a worker's job rows with intervals that leave no gap, so every
    anniversary lies in exactly one row and no join is needed.
    """
    is_hire = F.lower(F.trim("action_reason")) == "hire"
    hired = F.min(F.when(is_hire, F.col("effective_from"))).over(Window.partitionBy("employee_id"))
    rows = history.withColumn("hired", hired).filter(F.col("hired").isNotNull())
    last = F.least(F.col("effective_to"), F.to_date(F.lit(as_of)))
    years = F.sequence(F.lit(0), F.greatest(F.year(last) - F.year("hired"), F.lit(0)))
    anniversary = lambda k: F.add_months("hired", k * 12)
    reached = F.filter(years, lambda k: (k > 0) & anniversary(k).between(F.col("effective_from"), last))
    rows = rows.withColumn("years_since", F.explode(reached))
    employed = status_code(as_of=anniversary(F.col("years_since"))).isin("A", "L")
    counts = rows.groupBy(F.year("hired").alias("cohort_year"), "years_since").agg(
        F.count("*").alias("reached"), F.count_if(employed).alias("employed")
    )
    return counts.withColumn("retention_rate", pct(F.col("employed"), F.col("reached")))


def hire_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each year's new hires still employed one, two and more years later."""
    t = Tables(spark, root)
    return hire_retention(job_history(t.worker_job, t.rescinds))


# ---------------------------------------------------------------------- restatement
def jobs_as_known(worker_job: DataFrame, rescinds: DataFrame, as_of: str = AS_OF, months: int = 24) -> DataFrame:
    """The job row in force of each worker at each month-end, by what was entered and not rescinded by that day.

    A transaction counts at the month-ends from its entry and business date until
    its rescind.  The row in force is then the first by one order within worker and
    month-end, a grouped ``min_by``: no history is rebuilt per month-end.
    """
    spine = F.array(*[F.to_date(F.lit(day)) for day in month_end_spine(as_of, months)])
    gone = rescind_moments(rescinds, JOB_CODE)
    rows = worker_job.join(gone, worker_job["transaction_wid"] == gone["workday_id"], "left")

    def known(day: Column) -> Column:
        entered = (F.to_date("transaction_entry_date") <= day) & (F.col("transaction_effective_date") <= day)
        return entered & F.coalesce(F.to_date("idp_obsolete_date") > day, F.lit(True))

    rows = rows.withColumn("snapshot_date", F.explode(F.filter(spine, known)))
    order = F.struct(
        (-F.unix_date("transaction_effective_date")).alias("business"),
        (-F.unix_micros(F.col("transaction_entry_date").cast("timestamp"))).alias("entry"),
        "sequence_number",
        "transaction_wid",
    )
    # the status is found before grouping, as the sort of a group's rows then holds one letter and not the fields it comes from
    kept = F.struct(status_code(as_of=F.col("snapshot_date")).alias("status_code"), "supervisory_organization")
    first = rows.groupBy("employee_id", "snapshot_date").agg(F.min_by(kept, order).alias("job"))
    return first.select("employee_id", "snapshot_date", "job.*")


def restatement_impact(worker_job: DataFrame, rescinds: DataFrame, as_of: str = AS_OF, months: int = 24) -> DataFrame:
    """Per month-end the active workers as known then and now, and who was added, removed or moved since."""
    active = F.col("status_code") == "A"
    pick = lambda jobs, now: jobs.filter(active).select("snapshot_date", "employee_id", F.lit(now).alias("now"), "supervisory_organization")
    both = pick(jobs_as_known(worker_job, rescinds, as_of, months), False).union(pick(month_end_jobs(worker_job, rescinds, as_of, months), True))
    # an array tells a missing department from a missing row
    org = lambda now: F.max(F.when(F.col("now") == now, F.array("supervisory_organization")))
    pairs = both.groupBy("snapshot_date", "employee_id").agg(org(False).alias("then"), org(True).alias("now"))
    then, now = F.col("then").isNotNull(), F.col("now").isNotNull()
    counts = pairs.groupBy("snapshot_date").agg(
        F.count_if(then).alias("headcount_then"),
        F.count_if(now).alias("headcount_now"),
        F.count_if(now & ~then).alias("added"),
        F.count_if(then & ~now).alias("removed"),
        F.count_if(then & now & ~F.get("then", F.lit(0)).eqNullSafe(F.get("now", F.lit(0)))).alias("moved"),
    )
    days = worker_job.sparkSession.createDataFrame([(day,) for day in month_end_spine(as_of, months)], "day string")
    return days.select(F.to_date("day").alias("snapshot_date")).join(counts, "snapshot_date", "left").na.fill(0)


def headcount_restatement_impact(spark: SparkSession, root: str) -> DataFrame:
    """Each month-end's headcount as it was known that day against what later entries have made of it."""
    t = Tables(spark, root)
    return restatement_impact(t.worker_job, t.rescinds)


# ------------------------------------------------------------------- EEO-1 category
def eeo1_workforce_report(spark: SparkSession, root: str, drop: str = AS_OF, country: str = "USA") -> DataFrame:
    """US workers at the latest month-end by EEO-1 job category, race or ethnicity, and gender."""
    t = Tables(spark, root)
    jobs = month_end_jobs(t.worker_job, t.rescinds).select("snapshot_date", "employee_id", "location", "job_profile_id")
    latest = jobs.agg(F.max("snapshot_date").alias("snapshot_date"))
    sites = t.drop("locations", drop).filter(F.col("country") == country).select(F.col("location_id").alias("location"))
    workers = jobs.join(latest, "snapshot_date", "left_semi").join(sites, "location", "left_semi")
    categories = t.drop("job_classifications", drop).groupBy("job_profile_id").agg(F.max("eeo1_code").alias("job_category"))
    people = latest_profile(t.worker_profile).select(F.col("worker_id").alias("employee_id"), "race_ethnicity", "gender")
    rows = workers.join(categories, "job_profile_id", "left").join(people, "employee_id", "left")
    stated = lambda name: F.coalesce(F.nullif(F.trim(name), F.lit("")), F.lit("Unknown")).alias(name)
    return rows.groupBy(stated("job_category"), stated("race_ethnicity"), stated("gender")).agg(
        F.count_distinct("employee_id").alias("workers")
    )
