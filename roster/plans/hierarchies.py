"""Department and reporting hierarchies: closures, flattened paths, chains, defects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster.operators.hierarchy import chain_lengths, closure_pairs, defects, walk_ancestors
from roster.plans import AS_OF
from roster.plans.facts import headcount_frame
from roster.plans.monthly_aggregates import latest_active
from roster.plans.source_layer import current_job_rows, stored
from roster.plans.workforce_reports import latest_profile
from roster.sources.tables import Tables

LEVELS = 15


def _dept_edges(t: Tables, dt: str = AS_OF) -> DataFrame:
    return t.drop("departments", dt).dropDuplicates(["department_id"]).select(
        F.col("department_id").alias("node"), F.col("parent_dept_id").alias("parent")
    )


def _manager_edges(t: Tables, as_of: str = AS_OF) -> DataFrame:
    return current_job_rows(t.worker_job, t.rescinds, as_of).select(
        F.col("employee_id").alias("node"), F.col("manager_id").alias("parent")
    )


def department_walk(t: Tables, max_depth: int | None = LEVELS) -> DataFrame:
    return walk_ancestors(_dept_edges(t), keep_missing=False, max_depth=max_depth)


def manager_walk(t: Tables, max_depth: int | None = LEVELS) -> DataFrame:
    return walk_ancestors(_manager_edges(t), keep_missing=True, max_depth=max_depth)


def org_closure(walk: DataFrame) -> DataFrame:
    pairs = closure_pairs(walk, LEVELS)
    tops = walk.select(F.col("node").alias("_a"), F.col("parent").isNull().alias("is_top"))
    parents = walk.filter(F.col("parent").isNotNull()).select(F.col("parent").alias("_p")).distinct()
    out = pairs.join(tops, pairs["ancestor"] == tops["_a"], "left").join(parents, pairs["node"] == parents["_p"], "left")
    return out.select(
        F.col("node").alias("department_id"),
        F.col("ancestor").alias("ancestor_id"),
        F.col("distance").alias("levels_from_parent"),
        F.coalesce("is_top", F.lit(False)).alias("is_top"),
        F.col("_p").isNull().alias("is_bottom"),
    )


def build_org_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Department closure: each department with itself and every ancestor, with flags, stored as a table."""
    return stored(org_closure(department_walk(Tables(spark, root))), "org_hierarchy")


def org_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Each department's path from the top in fifteen level columns, depth and child ids."""
    t = Tables(spark, root)
    walk = department_walk(t)
    full = F.concat(F.reverse(F.slice("path", 1, LEVELS)), F.array(F.col("node")))
    path = F.when(F.size(full) > LEVELS, F.slice(full, -LEVELS, LEVELS)).otherwise(full)
    rows = walk.select("node", path.alias("_path"))
    kids = (
        walk.filter(F.col("parent").isNotNull())
        .groupBy(F.col("parent").alias("_parent"))
        .agg(F.array_join(F.sort_array(F.collect_list("node")), "|").alias("child_ids"))
    )
    rows = rows.join(kids, rows["node"] == kids["_parent"], "left")
    return rows.select(
        F.col("node").alias("department_id"),
        F.size("_path").cast("int").alias("depth"),
        *[F.try_element_at("_path", F.lit(i)).alias(f"level_{i}_id") for i in range(1, LEVELS + 1)],
        "child_ids",
    )


def manager_chain(spark: SparkSession, root: str) -> DataFrame:
    """For each worker in force, the direct manager and up to fourteen managers above."""
    t = Tables(spark, root)
    walk = manager_walk(t)
    rows = walk.select("node", F.slice("path", 1, LEVELS).alias("_path"))
    names = latest_profile(t.worker_profile).select(F.col("worker_id"), F.col("preferred_full_name"))
    rows = rows.withColumn("_l1", F.try_element_at("_path", F.lit(1)))
    rows = rows.join(names, rows["_l1"] == names["worker_id"], "left")
    return rows.select(
        F.col("node").alias("employee_id"),
        F.size("_path").cast("int").alias("chain_depth"),
        F.col("_l1").alias("level_1_manager_id"),
        F.col("preferred_full_name").alias("level_1_manager_name"),
        *[F.try_element_at("_path", F.lit(i)).alias(f"level_{i}_manager_id") for i in range(2, LEVELS + 1)],
    )


def build_reporting_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Worker and manager-ancestor pairs with distance and direct, indirect, top, bottom flags."""
    t = Tables(spark, root)
    walk = manager_walk(t)
    pairs = closure_pairs(walk, LEVELS, include_self=False)
    tops = walk.select(F.col("node").alias("_a"), F.col("parent").isNull().alias("_null_mgr"))
    managers = walk.filter(F.col("parent").isNotNull()).select(F.col("parent").alias("_m")).distinct()
    out = pairs.join(tops, pairs["ancestor"] == tops["_a"], "left").join(managers, pairs["node"] == managers["_m"], "left")
    closure = out.select(
        F.col("node").alias("employee_id"),
        F.col("ancestor").alias("ancestor_id"),
        "distance",
        (F.col("distance") == 1).alias("is_direct"),
        (F.col("distance") > 1).alias("is_indirect"),
        (F.col("_a").isNull() | F.coalesce("_null_mgr", F.lit(False))).alias("is_top"),
        F.col("_m").isNull().alias("is_bottom"),
    )
    return stored(closure, "reporting_hierarchy")


def hierarchy_defects(spark: SparkSession, root: str) -> DataFrame:
    """Orphans, cycles and over-deep chains in the department and manager hierarchies."""
    t = Tables(spark, root)
    departments = chain_lengths(_dept_edges(t))
    managers = chain_lengths(_manager_edges(t), keep_missing=True)
    return defects(departments, "department", LEVELS).unionByName(defects(managers, "manager", LEVELS))


def headcount_by_org_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Active headcount per department including every department below it."""
    t = Tables(spark, root)
    fact = headcount_frame(t.worker_job, t.worker_compensation, t.worker_organization, t.rescinds)
    direct = latest_active(fact).groupBy(F.col("supervisory_organization").alias("department_id")).agg(
        F.countDistinct("employee_id").alias("direct_headcount")
    )
    depts = _dept_edges(t).select(F.col("node").alias("department_id"))
    direct = depts.join(direct, "department_id", "left").select(
        "department_id", F.coalesce("direct_headcount", F.lit(0)).cast("bigint").alias("direct_headcount")
    )
    closure = org_closure(department_walk(t)).select("department_id", "ancestor_id")
    rolled = closure.join(direct, "department_id", "inner").groupBy(F.col("ancestor_id").alias("department_id")).agg(
        F.sum("direct_headcount").cast("bigint").alias("total_headcount")
    )
    return direct.join(rolled, "department_id", "left").select(
        "department_id", "direct_headcount", F.coalesce("total_headcount", F.lit(0)).cast("bigint").alias("total_headcount")
    )
