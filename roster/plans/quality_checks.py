"""The data-quality suite over feeds and built tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster.operators.quality import completeness, duplicate_keys, foreign_key, result_rows, row_count, rule, rows_apart, scd2_checks
from roster.plans import AS_OF
from roster.plans.dimensions import (
    merge_department_dimension,
    merge_grade_profile_dimension,
    merge_job_profile_dimension,
    merge_location_dimension,
    merge_position_dimension,
)
from roster.plans.facts import headcount_frame, movement_frame
from roster.plans.feeds import stage_lines
from roster.plans.source_layer import WINNING_COLUMNS, job_history
from roster.session import run_dir
from roster.sources.tables import LAYERS, Tables

MATCH_THRESHOLD = 99.9
COMPLETENESS_THRESHOLD = 99.0


def _counts(t: Tables) -> DataFrame:
    out = None
    for layer, names in LAYERS.items():
        for name in names:
            row = row_count(t.read(name), name).withColumn("layer", F.lit(layer))
            out = row if out is None else out.unionByName(row)
    return out


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per table, per layer and in total (a rollup over the per-table counts)."""
    counts = _counts(Tables(spark, root))
    return counts.rollup("layer", "table_name").agg(F.sum("rows").cast("bigint").alias("rows"))


def check_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every table non-empty, and three organization rows per job row."""
    t = Tables(spark, root)
    counts = _counts(t)
    non_empty = counts.select(
        F.concat(F.lit("non_empty_"), F.col("table_name")).alias("test_name"),
        F.when(F.col("rows") > 0, "PASS").otherwise("FAIL").alias("status"),
        F.lit(">0").alias("expected_value"),
        F.col("rows").cast("string").alias("actual_value"),
        F.concat(F.col("layer"), F.lit(" table")).alias("details"),
    )
    pair = counts.filter(F.col("table_name").isin("worker_job", "worker_organization")).agg(
        F.max(F.when(F.col("table_name") == "worker_job", F.col("rows"))).alias("_job"),
        F.max(F.when(F.col("table_name") == "worker_organization", F.col("rows"))).alias("_org"),
    )
    ratio = pair.select(
        F.lit("org_rows_three_per_job").alias("test_name"),
        F.when(F.col("_org") == 3 * F.col("_job"), "PASS").otherwise("FAIL").alias("status"),
        (3 * F.col("_job")).cast("string").alias("expected_value"),
        F.col("_org").cast("string").alias("actual_value"),
        F.lit("one organization row per type and job transaction").alias("details"),
    )
    return result_rows(non_empty.unionByName(ratio), "row_counts")


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate keys in feeds (copies included) and grain violations in built tables."""
    t = Tables(spark, root)
    targets = [
        ("worker_job", t.worker_job, ["transaction_wid"]),
        ("worker_organization", t.worker_organization, ["transaction_wid", "organization_type"]),
        ("worker_compensation", t.worker_compensation, ["transaction_wid"]),
        ("employees", t.employees, ["employee_id"]),
        ("employee_transactions", t.employee_transactions, ["transaction_id"]),
        ("departments", t.departments, ["department_id", "dt"]),
        ("winning_job_history", job_history(t.worker_job, t.rescinds), ["employee_id", "effective_from"]),
        (
            "build_headcount_fact",
            headcount_frame(t.worker_job, t.worker_compensation, t.worker_organization, t.rescinds),
            ["snapshot_date", "employee_id"],
        ),
    ]
    out = None
    for name, df, keys in targets:
        row = duplicate_keys(df, keys).select(
            F.lit(f"unique_{name}").alias("test_name"),
            F.when(F.col("duplicates") == 0, "PASS").otherwise("FAIL").alias("status"),
            F.lit("0").alias("expected_value"),
            F.col("duplicates").cast("string").alias("actual_value"),
            F.lit("key: " + ", ".join(keys)).alias("details"),
        )
        out = row if out is None else out.unionByName(row)
    return result_rows(out, "uniqueness")


def check_completeness(spark: SparkSession, root: str, threshold: float = COMPLETENESS_THRESHOLD) -> DataFrame:
    """NULL count and rate of required columns against the completeness threshold."""
    t = Tables(spark, root)
    parts = [
        completeness(t.worker_job, "worker_job", ["manager_id", "business_title"], threshold),
        completeness(t.worker_organization, "worker_organization", ["organization_id"], threshold),
        completeness(t.worker_profile, "worker_profile", ["date_of_birth", "race_ethnicity"], threshold),
        completeness(t.employees, "employees", ["email_work"], threshold),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_checks(t: Tables, threshold: float = MATCH_THRESHOLD) -> tuple[DataFrame, DataFrame]:
    feeds = (
        t.worker_job.select("transaction_wid")
        .unionByName(t.worker_organization.select("transaction_wid"))
        .unionByName(t.worker_compensation.select("transaction_wid"))
    )
    pairs = [
        (t.worker_job, "job_profile_id", t.drop("job_profiles", AS_OF).select("job_profile_id"), "worker_job.job_profile_id", "job_profiles.job_profile_id"),
        (t.worker_job, "location", t.drop("locations", AS_OF).select("location_id"), "worker_job.location", "locations.location_id"),
        (
            t.worker_job,
            "supervisory_organization",
            t.drop("departments", AS_OF).select("department_id"),
            "worker_job.supervisory_organization",
            "departments.department_id",
        ),
        (t.worker_job, "manager_id", t.worker_job.select("employee_id"), "worker_job.manager_id", "worker_job.employee_id"),
        (
            t.worker_compensation,
            "comp_grade_profile_proposed",
            t.grade_profiles.select("grade_profile_id"),
            "worker_compensation.comp_grade_profile_proposed",
            "grade_profiles.grade_profile_id",
        ),
        (t.rescinds, "workday_id", feeds, "rescinds.workday_id", "worker_feeds.transaction_wid"),
        (t.employee_transactions, "employee_id", t.employees.select("employee_id"), "employee_transactions.employee_id", "employees.employee_id"),
    ]
    summary, orphans = None, None
    for child, col, parent, cname, pname in pairs:
        s, o = foreign_key(child, col, parent, cname, pname, threshold)
        summary = s if summary is None else summary.unionByName(s)
        orphans = o if orphans is None else orphans.unionByName(o)
    return summary, orphans


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Populated, matched and orphan counts and match rate for each reference.

    The orphan values of every pair are written as a side table.
    """
    summary, orphans = foreign_key_checks(Tables(spark, root))
    orphans.write.mode("errorifexists").parquet(f"{run_dir(spark, 'fk-orphans')}/orphans")
    return summary


def _drop_presence(df: DataFrame, key: str) -> DataFrame:
    return df.select(key, "dt").filter(F.col(key).isNotNull())


def check_scd2_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 invariants of the catalogue and position dimensions."""
    t = Tables(spark, root)
    accepted, _ = stage_lines(t.feed_lines)
    dims = [
        ("merge_job_profile_dimension", merge_job_profile_dimension(spark, root), "job_profile_id", _drop_presence(t.job_profiles, "job_profile_id")),
        ("merge_location_dimension", merge_location_dimension(spark, root), "location_id", _drop_presence(t.locations, "location_id")),
        (
            "merge_grade_profile_dimension",
            merge_grade_profile_dimension(spark, root),
            "grade_profile_id",
            _drop_presence(t.grade_profiles, "grade_profile_id"),
        ),
        ("merge_department_dimension", merge_department_dimension(spark, root), "department_id", _drop_presence(t.departments, "department_id")),
        ("merge_position_dimension", merge_position_dimension(spark, root), "position_id", _drop_presence(accepted, "position_id")),
    ]
    out = None
    for name, dim, key, presence in dims:
        part = scd2_checks(dim, name, [key], presence)
        out = part if out is None else out.unionByName(part)
    return out


def check_rules(spark: SparkSession, root: str) -> DataFrame:
    """Row-level business rules with severity."""
    t = Tables(spark, root)
    gp, job, tx = t.grade_profiles, t.worker_job, t.employee_transactions
    c = F.col
    emails = t.worker_profile.select("email_work").unionByName(t.employees.select("email_work"))
    comp = tx.filter(c("transaction_group") == "compensation_change")
    implied = F.lit(100) * (c("new_base_salary") - c("prior_base_salary")) / c("prior_base_salary")
    parts = [
        rule(gp, "grade_range_order", "error", F.lit(True), ~((c("pay_range_minimjum") <= c("pay_range_midpoint")) & (c("pay_range_midpoint") <= c("pay_range_maximum")))),
        rule(
            job,
            "effective_date_bounds",
            "error",
            F.lit(True),
            ~c("transaction_effective_date").between(F.to_date(F.lit("2000-01-01")), F.to_date(F.lit("2026-12-31"))),
        ),
        rule(job, "employee_id_pattern", "error", F.lit(True), ~F.coalesce(c("employee_id").rlike(r"^[0-9]{9}$"), F.lit(False))),
        rule(emails, "email_has_at", "warning", c("email_work").isNotNull(), ~c("email_work").contains("@")),
        rule(
            t.worker_compensation,
            "positive_pay",
            "warning",
            F.lit(True),
            ~F.coalesce(c("base_pay_proposed_amount") > 0, F.lit(False)),
        ),
        rule(tx, "promotion_raises_level", "error", c("transaction_type") == "Promotion", ~(c("new_job_level") > c("prior_job_level"))),
        rule(comp, "percent_matches_amounts", "warning", c("prior_base_salary") > 0, ~(F.abs(c("base_change_percent") - implied) <= F.lit(0.01))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_snapshots(spark: SparkSession, root: str, expected: int = 24) -> DataFrame:
    """Rows, headcount and distinct workers per snapshot, and the number of snapshots."""
    t = Tables(spark, root)
    fact = headcount_frame(t.worker_job, t.worker_compensation, t.worker_organization, t.rescinds)
    per = fact.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("headcount").cast("bigint").alias("headcount"), F.countDistinct("employee_id").alias("employees")
    )
    per = per.withColumn("status", F.when(F.col("rows") == F.col("employees"), "PASS").otherwise("FAIL"))
    total = per.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(None).cast("date").alias("snapshot_date"),
        "rows",
        F.lit(None).cast("bigint").alias("headcount"),
        F.lit(None).cast("bigint").alias("employees"),
        F.when(F.col("rows") == expected, "PASS").otherwise("FAIL").alias("status"),
    )
    return per.unionByName(total)


def check_movement_invariants(spark: SparkSession, root: str) -> DataFrame:
    """Voluntary plus involuntary never exceed terminations; promotions, demotions, laterals add to job changes."""
    t = Tables(spark, root)
    m = movement_frame(t.worker_job, t.worker_compensation, t.worker_organization, t.rescinds, t.job_profiles)
    c = F.col
    agg = m.agg(
        F.count(F.when(c("voluntary_termination_count") + c("involuntary_termination_count") > c("termination_count"), 1)).alias("termination_split"),
        F.count(F.when(c("promotion_count") + c("demotion_count") + c("lateral_move_count") != c("job_change_count"), 1)).alias("job_change_split"),
    )
    out = agg.unpivot([], ["termination_split", "job_change_split"], "invariant", "violations")
    return out.select("invariant", F.col("violations").cast("bigint").alias("violations")).withColumn(
        "status", F.when(F.col("violations") == 0, "PASS").otherwise("FAIL")
    )


def _stored_run(spark: SparkSession, label: str, df: DataFrame) -> DataFrame:
    path = f"{run_dir(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.parquet(path)


def check_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Two runs of deterministic jobs on the same input give identical rows.

    Each run is executed and stored on its own before the two are compared.
    """
    t = Tables(spark, root)
    jobs = {
        "winning_job_history": lambda: job_history(t.worker_job, t.rescinds).select(*WINNING_COLUMNS),
        "build_headcount_fact": lambda: headcount_frame(t.worker_job, t.worker_compensation, t.worker_organization, t.rescinds),
        "merge_department_dimension": lambda: merge_department_dimension(spark, root),
    }
    rows = []
    for name, job in jobs.items():
        first, second = (_stored_run(spark, f"{name}-{run}", job()) for run in ("first", "second"))
        a, b = rows_apart(first, second)
        rows.append((name, a, b, "PASS" if a == 0 and b == 0 else "FAIL"))
    return spark.createDataFrame(rows, "output_name string, only_in_first bigint, only_in_second bigint, status string")


FRESHNESS = {
    "worker_job": "transaction_entry_date",
    "worker_organization": "transaction_entry_date",
    "worker_compensation": "transaction_entry_moment",
    "rescinds": "rescinded_moment",
    "worker_profile": "last_updated",
    "employees": "loaded_at",
    "employee_transactions": "loaded_at",
}


def data_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Latest load or update time and row count per table."""
    t = Tables(spark, root)
    out = None
    for names in LAYERS.values():
        for name in names:
            col = F.col(FRESHNESS[name]).cast("timestamp_ntz") if name in FRESHNESS else F.col("dt").cast("timestamp_ntz")
            row = t.read(name).agg(F.max(col).alias("latest"), F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "latest", "rows"
            )
            out = row if out is None else out.unionByName(row)
    return out


def _as_results(df: DataFrame, category: str, name: F.Column) -> DataFrame:
    return df.select(F.lit(category).alias("test_category"), name.alias("test_name"), F.col("status"))


def suite_results(spark: SparkSession, root: str) -> DataFrame:
    """Every check's tests as (category, test name, status).

    Each check is materialised on its own; a check that cannot run becomes a
    single FAIL test named ``<category>_error`` instead of stopping the suite.
    """
    c = F.col
    checks = [
        ("check_row_counts", lambda: check_row_counts(spark, root), c("test_name")),
        ("check_unique_keys", lambda: check_unique_keys(spark, root), c("test_name")),
        ("check_completeness", lambda: check_completeness(spark, root), F.concat_ws(".", "table_name", "column_name")),
        ("check_foreign_keys", lambda: foreign_key_checks(Tables(spark, root))[0], F.concat_ws("->", "child", "parent")),
        ("check_scd2_dimension", lambda: check_scd2_dimension(spark, root), F.concat_ws(".", "dimension", "check")),
        ("check_rules", lambda: check_rules(spark, root), c("rule_name")),
        ("check_snapshots", lambda: check_snapshots(spark, root), F.coalesce(c("snapshot_date").cast("string"), F.lit("snapshot_count"))),
        ("check_movement_invariants", lambda: check_movement_invariants(spark, root), c("invariant")),
    ]
    rows = []
    for category, build, name in checks:
        try:
            rows += [(category, r["test_name"], r["status"]) for r in _as_results(build(), category, name).collect()]
        except Exception as exc:
            rows.append((category, f"{category}_error: {type(exc).__name__}", "FAIL"))
    return spark.createDataFrame(rows, "test_category string, test_name string, status string")


def summarize(results: DataFrame) -> DataFrame:
    """Passed and failed tests per category plus an overall row; WARN counts as passed."""
    failed = F.col("status") == "FAIL"
    agg = results.rollup("test_category").agg(
        F.count(F.when(~failed, 1)).alias("passed"),
        F.count(F.when(failed, 1)).alias("failed"),
        F.array_join(F.sort_array(F.collect_list(F.when(failed, F.col("test_name")))), "|").alias("failures"),
    )
    return agg.select(
        "test_category",
        "passed",
        "failed",
        F.when(F.col("failed") == 0, "PASS").otherwise("FAIL").alias("status"),
        F.when(F.col("failures") == "", None).otherwise(F.col("failures")).alias("failures"),
    )


def run_quality_suite(spark: SparkSession, root: str) -> DataFrame:
    """Run all checks, append their results with a run timestamp, and summarise them."""
    results = suite_results(spark, root)
    results.withColumn("run_timestamp", F.current_timestamp()).write.mode("append").parquet(
        f"{run_dir(spark, 'qa')}/qa_results"
    )
    return summarize(results)
