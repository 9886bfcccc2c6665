"""Who joined, left and moved between month-ends, and where people leave most often.

Both reports pair each worker's rows of the stored headcount fact at two
month-ends in a row.  The pairs come from one aggregate by worker and month-end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roster.operators.temporal import month_end_spine, snapshot_expand
from roster.plans import AS_OF
from roster.plans.source_layer import job_history, stored
from roster.plans.star import build_headcount_fact
from roster.sources.tables import Tables

PLACES = {"company": "company_id", "department": "supervisory_organization", "location": "location"}
ATTRITION_GROUPS = ["company_id", "location", "job_family", "compensation_grade_proposed"]


def month_pairs(fact: DataFrame, attributes: list[str]) -> DataFrame:
    """Per worker and month-end: ``before`` and ``now``, the attributes at the month-end before and then.

    Either is NULL where the worker has no fact row.  The first month-end, which
    has none before it, and the one after the last are left out.
    """
    dates = fact.agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
    row = F.struct(*attributes)
    sides = F.array(
        F.struct(F.col("snapshot_date").alias("date"), F.lit(None).alias("before"), row.alias("now")),
        F.struct(F.last_day(F.date_add("snapshot_date", 1)).alias("date"), row.alias("before"), F.lit(None).alias("now")),
    )
    rows = fact.select("employee_id", F.inline(sides))
    rows = rows.filter((F.col("date") > F.lit(dates[0])) & (F.col("date") <= F.lit(dates[1])))
    return rows.groupBy("employee_id", F.col("date").alias("snapshot_date")).agg(F.max("before").alias("before"), F.max("now").alias("now"))


def with_departures(pairs: DataFrame, worker_job: DataFrame, rescinds: DataFrame) -> DataFrame:
    """Add ``left`` and ``left_by_choice``, by the termination category of the job row in force at the month-end."""
    category = F.upper(F.trim("primary_termination_category"))
    spine = month_end_spine(AS_OF, 24)
    chosen = job_history(worker_job, rescinds).filter(category == "VOLUNTARY")
    chosen = snapshot_expand(chosen, "effective_from", "effective_to", spine[0], spine[-1])
    chosen = chosen.select("employee_id", "snapshot_date", F.lit(True).alias("_chosen"))
    left = F.col("now").isNull()
    rows = pairs.join(chosen, ["employee_id", "snapshot_date"], "left")
    return rows.select(*pairs.columns, left.alias("left"), (left & F.col("_chosen").isNotNull()).alias("left_by_choice"))


def flow_by_group(pairs: DataFrame) -> DataFrame:
    """Opening and closing headcount of every group, with what lies between them."""

    def sides(report: str, of) -> list[Column]:
        old = F.when(F.col("before").isNotNull(), F.coalesce(of("before"), F.lit("Unknown")))
        new = F.when(F.col("now").isNotNull(), F.coalesce(of("now"), F.lit("Unknown")))
        return [
            F.struct(F.lit(report).alias("report"), group.alias("group_id"), other.alias("other"), F.lit(opening).alias("opening"))
            for group, other, opening in ((old, new, True), (new, old, False))
        ]

    reports = [side for name, column in PLACES.items() for side in sides(name, lambda when, c=column: F.col(f"{when}.{c}"))]
    reports += sides("total", lambda when: F.lit("All"))
    rows = pairs.select("snapshot_date", "left", "left_by_choice", F.inline(F.array(*reports))).filter("group_id IS NOT NULL")
    opening, moved = F.col("opening"), F.coalesce(F.col("group_id") != F.col("other"), F.lit(False))
    return rows.groupBy("report", "snapshot_date", "group_id").agg(
        F.count_if(opening).alias("opening"),
        F.count_if(~opening & F.col("other").isNull()).alias("joiners"),
        F.count_if(~opening & moved).alias("moved_in"),
        F.count_if(opening & F.col("left")).alias("leavers"),
        F.count_if(opening & F.col("left_by_choice")).alias("voluntary_leavers"),
        F.count_if(opening & moved).alias("moved_out"),
        F.count_if(~opening).alias("closing"),
    )


def headcount_flow(spark: SparkSession, root: str) -> DataFrame:
    """Each month's change in headcount by joiners, leavers and moves, per company, department and location."""
    t = Tables(spark, root)
    pairs = month_pairs(build_headcount_fact(spark, root), list(PLACES.values()))
    return flow_by_group(with_departures(pairs, t.worker_job, t.rescinds))


def attrition_hot_spots(spark: SparkSession, root: str, first: str = "2024-12-31", last: str = "2025-11-30") -> DataFrame:
    """Leavers against worker months over every combination of company, location, job family and grade.

    The finest groups are counted once and stored; all coarser ones add them up.
    """
    t = Tables(spark, root)
    fact = build_headcount_fact(spark, root).filter(F.col("snapshot_date") >= F.to_date(F.lit(first)))
    pairs = month_pairs(fact, ["company_id", "location", "job_profile_id", "compensation_grade_proposed"])
    end = F.last_day(F.date_add(F.to_date(F.lit(last)), 1))
    months = with_departures(pairs.filter(F.col("before").isNotNull() & (F.col("snapshot_date") <= end)), t.worker_job, t.rescinds)
    families = t.latest_drop("job_profiles").select("job_profile_id", "job_family").dropDuplicates(["job_profile_id"])
    cells = months.select("before.*", "left", "left_by_choice").join(families, "job_profile_id", "left").groupBy(*ATTRITION_GROUPS)
    cells = stored(
        cells.agg(
            F.count(F.lit(1)).alias("worker_months"), F.count_if("left").alias("leavers"), F.count_if("left_by_choice").alias("voluntary_leavers")
        ),
        "attrition_cells",
    )
    overall = cells.agg(F.sum("leavers") / F.sum("worker_months")).first()[0]
    names = F.concat_ws("|", *[F.when(F.grouping(c) == 0, c) for c in ATTRITION_GROUPS])
    counts = [F.sum(c).alias(c) for c in ("worker_months", "leavers", "voluntary_leavers")]
    return cells.cube(*ATTRITION_GROUPS).agg(names.alias("grouping"), *counts).select(
        "grouping",
        *ATTRITION_GROUPS,
        "worker_months",
        "leavers",
        "voluntary_leavers",
        (1200 * F.col("leavers") / F.col("worker_months")).alias("annual_rate"),
        (F.col("worker_months") * F.lit(overall).cast("double")).alias("expected_leavers"),
    )
