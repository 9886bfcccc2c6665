"""Reports over the flat employee model (one current row per employee plus transactions)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roster.functions.numeric import pct, round_half_up
from roster.operators.pages import read_page, store_ordered
from roster.operators.reporting import band, share_of_group, top_k
from roster.operators.temporal import effective_intervals
from roster.plans import AS_OF
from roster.session import run_dir
from roster.sources.tables import Tables

YEAR_START, YEAR_END = "2025-01-01", AS_OF


def distinct_employees(employees: DataFrame) -> DataFrame:
    """One row per employee: re-sent exact copies count once."""
    return employees.dropDuplicates(["employee_id"])


def is_status(name: str) -> Column:
    return F.upper(F.trim(F.col("worker_status"))) == name.upper()


def _active(t: Tables) -> DataFrame:
    return distinct_employees(t.employees).filter(is_status("Active"))


def _between(col: str, lo: str, hi: str) -> Column:
    return F.col(col).between(F.to_date(F.lit(lo)), F.to_date(F.lit(hi)))


def _full_name() -> Column:
    return F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))


def active_by_business_unit(spark: SparkSession, root: str) -> DataFrame:
    """Active employee count and average salary per business unit."""
    return _active(Tables(spark, root)).groupBy("business_unit").agg(
        F.countDistinct("employee_id").alias("active"), round_half_up(F.avg("base_salary"), 2, 15).alias("avg_salary")
    )


PAY_COLUMNS = ["base_salary", "bonus_target_amount", "annual_equity_grant", "total_compensation"]
ANALYST_COLUMNS = [
    "employee_id",
    "first_name",
    "last_name",
    "business_title",
    "department",
    "business_unit",
    "location",
    "country",
    "worker_status",
    "hire_date",
]


def mask_columns(df: DataFrame, keep: list[str], mask: list[str], text: str = "RESTRICTED") -> DataFrame:
    """Keep the allowed columns and replace each masked column by a constant text."""
    return df.select(*keep, *[F.lit(text).alias(c) for c in mask])


def analyst_masked_view(spark: SparkSession, root: str) -> DataFrame:
    """Analyst view of the employee table with pay hidden."""
    return mask_columns(Tables(spark, root).employees, ANALYST_COLUMNS, PAY_COLUMNS)


def employee_tenure(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Years of service: stored (days div 365) and by counting year boundaries."""
    e = distinct_employees(Tables(spark, root).employees)
    end = F.when(is_status("Terminated") & F.col("termination_date").isNotNull(), F.col("termination_date")).otherwise(
        F.to_date(F.lit(as_of))
    )
    days = F.datediff(end, F.col("original_hire_date"))
    return e.select(
        "employee_id",
        "original_hire_date",
        days.cast("int").alias("tenure_days"),
        (days / 365).cast("int").alias("tenure_years_floor"),
        (F.year(end) - F.year("original_hire_date")).cast("int").alias("tenure_year_boundaries"),
    )


def employee_pay_measures(spark: SparkSession, root: str) -> DataFrame:
    """Total pay and the latest pay change per employee."""
    t = Tables(spark, root)
    e = distinct_employees(t.employees)
    zero = F.lit(0).cast("decimal(15,2)")
    total = (
        F.coalesce("base_salary", zero) + F.coalesce("bonus_target_amount", zero) + F.coalesce("annual_equity_grant", zero)
    ).cast("decimal(17,2)")
    e = e.select("employee_id", total.alias("total_pay"), "total_compensation")
    tx = t.employee_transactions.filter(F.col("transaction_group") == "compensation_change")
    latest = tx.groupBy(F.col("employee_id").alias("_e")).agg(
        F.max_by(
            F.struct("prior_base_salary", "new_base_salary", "compa_ratio_new"), F.struct("effective_date", "transaction_id")
        ).alias("x")
    )
    rows = e.join(latest, e["employee_id"] == latest["_e"], "left")
    change = (F.col("x.new_base_salary") - F.col("x.prior_base_salary")).cast("decimal(16,2)")
    prior = F.col("x.prior_base_salary")
    change_pct = F.when(prior != 0, pct(change, prior, 2, 10))
    return rows.select(
        "employee_id",
        "total_pay",
        (F.col("total_pay") != F.col("total_compensation")).alias("total_mismatch"),
        change.alias("change_amount"),
        change_pct.alias("change_percent"),
        F.col("x.compa_ratio_new").alias("compa_ratio"),
    )


def retention_flags(employees: DataFrame, transactions: DataFrame, as_of: str = AS_OF, years: int = 7) -> DataFrame:
    """Every employee and transaction row labelled archive or keep under the retention rule."""
    cutoff = F.add_months(F.to_date(F.lit(as_of)), -12 * years)
    emp = employees.select(
        F.lit("employees").alias("source_table"),
        F.col("employee_id").alias("record_id"),
        F.coalesce(is_status("Terminated") & (F.col("termination_date") <= cutoff), F.lit(False)).alias("archive"),
    )
    tx = transactions.select(
        F.lit("employee_transactions").alias("source_table"),
        F.col("transaction_id").alias("record_id"),
        F.coalesce(F.col("effective_date") <= cutoff, F.lit(False)).alias("archive"),
    )
    return emp.unionByName(tx)


def retention_split(employees: DataFrame, transactions: DataFrame, as_of: str = AS_OF, years: int = 7) -> dict:
    """Rows to keep and rows to archive, per table (write each to its own table)."""
    cutoff = F.add_months(F.to_date(F.lit(as_of)), -12 * years)
    emp_old = F.coalesce(is_status("Terminated") & (F.col("termination_date") <= cutoff), F.lit(False))
    tx_old = F.coalesce(F.col("effective_date") <= cutoff, F.lit(False))
    return {
        "employees_keep": employees.filter(~emp_old),
        "employees_archive": employees.filter(emp_old),
        "employee_transactions_keep": transactions.filter(~tx_old),
        "employee_transactions_archive": transactions.filter(tx_old),
    }


def retention_archive_split(spark: SparkSession, root: str) -> DataFrame:
    """Flat records past the seven-year retention period, and those to keep.

    Kept and archived rows of each table are written to separate tables; the
    result labels every input row.
    """
    t = Tables(spark, root)
    out = run_dir(spark, "retention")
    for name, part in retention_split(t.employees, t.employee_transactions).items():
        part.write.mode("errorifexists").parquet(f"{out}/{name}")
    return retention_flags(t.employees, t.employee_transactions)


def erase_subjects(tables: dict[str, DataFrame], ids: DataFrame, manager_cols: dict[str, list[str]], mode: str = "delete") -> dict:
    """Delete (or anonymise) the listed employees in every table.

    ``ids`` has one column ``employee_id``.  Rows of erased employees are
    removed (``delete``) or have their name columns blanked (``anonymise``);
    manager columns naming an erased employee are set to NULL.
    """
    ids = ids.select(F.col("employee_id").alias("_erase")).distinct()
    out = {}
    for name, df in tables.items():
        if mode == "delete":
            kept = df.join(ids, df["employee_id"] == ids["_erase"], "left_anti")
        else:
            flagged = df.join(ids, df["employee_id"] == ids["_erase"], "left")
            blank = [c for c in ("first_name", "last_name", "email_work") if c in df.columns]
            kept = flagged.select(
                *[F.when(F.col("_erase").isNotNull(), F.lit(None)).otherwise(F.col(c)).alias(c) if c in blank else F.col(c) for c in df.columns]
            )
        for mc in manager_cols.get(name, []):
            m = ids.withColumnRenamed("_erase", f"_m_{mc}")
            kept = kept.join(m, kept[mc] == m[f"_m_{mc}"], "left")
            kept = kept.withColumn(mc, F.when(F.col(f"_m_{mc}").isNull(), F.col(mc))).drop(f"_m_{mc}")
        out[name] = kept
    return out


def erase_employees(spark: SparkSession, root: str, prefix: str = "Ka") -> DataFrame:
    """Delete the requested employees from every flat table; report rows before and after.

    The request lists the employees whose first name starts with ``prefix``.
    """
    t = Tables(spark, root)
    tables = {"employees": t.employees, "employee_transactions": t.employee_transactions}
    ids = t.employees.filter(F.col("first_name").startswith(prefix)).select("employee_id")
    after = erase_subjects(
        tables,
        ids,
        {"employees": ["manager_employee_id"], "employee_transactions": ["prior_manager_id", "new_manager_id"]},
    )
    out = run_dir(spark, "erasure")
    parts = None
    for name in tables:
        after[name].write.mode("errorifexists").parquet(f"{out}/{name}")
        before = tables[name].agg(F.count(F.lit(1)).alias("rows_before")).withColumn("table_name", F.lit(name))
        kept = spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows_after")).withColumn("table_name", F.lit(name))
        both = before.unionByName(kept, allowMissingColumns=True)
        parts = both if parts is None else parts.unionByName(both)
    out = parts.groupBy("table_name").agg(F.max("rows_before").alias("rows_before"), F.max("rows_after").alias("rows_after"))
    return out.withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))


def gender_share_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each gender within each department (active employees)."""
    counts = _active(Tables(spark, root)).groupBy("department", "gender").agg(F.countDistinct("employee_id").alias("employees"))
    return share_of_group(counts, "employees", ["department"])


def location_profile(spark: SparkSession, root: str) -> DataFrame:
    """Active employees, managers and average tenure by country and location."""
    return _active(Tables(spark, root)).groupBy("country", "location").agg(
        F.count(F.lit(1)).alias("active"),
        F.count(F.when(F.col("is_manager"), 1)).alias("managers"),
        round_half_up(F.avg("years_of_service"), 1, 6).alias("avg_tenure"),
    )


def job_level_profile(spark: SparkSession, root: str) -> DataFrame:
    """Active employees and managers by job level and management level."""
    return _active(Tables(spark, root)).groupBy("job_level", "management_level").agg(
        F.count(F.lit(1)).alias("active"), F.count(F.when(F.col("is_manager"), 1)).alias("managers")
    )


def recent_hires(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    """Active employees hired in the last ``days`` days, newest first."""
    at = F.to_date(F.lit(as_of))
    rows = _active(Tables(spark, root)).filter((F.col("hire_date") >= F.date_sub(at, days)) & (F.col("hire_date") <= at))
    return rows.select("employee_id", _full_name().alias("full_name"), "hire_date", "department", "business_title").orderBy(
        F.col("hire_date").desc(), F.col("employee_id")
    )


def _month(col: str) -> Column:
    return F.trunc(F.col(col), "month").alias("month")


def monthly_hires(spark: SparkSession, root: str) -> DataFrame:
    """Employees hired per month over the year."""
    e = distinct_employees(Tables(spark, root).employees).filter(_between("hire_date", YEAR_START, YEAR_END))
    return e.groupBy(_month("hire_date")).agg(F.countDistinct("employee_id").alias("hires"))


def top_hiring_departments(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Business unit and department pairs with the most active year-to-date hires."""
    rows = _active(Tables(spark, root)).filter(_between("hire_date", YEAR_START, YEAR_END))
    counts = rows.groupBy("business_unit", "department").agg(F.countDistinct("employee_id").alias("hires"))
    order = [F.col("hires").desc(), F.col("business_unit").asc_nulls_last(), F.col("department").asc_nulls_last()]
    return top_k(counts, k, order).select("rank", "business_unit", "department", "hires")


def _leavers(t: Tables) -> DataFrame:
    return distinct_employees(t.employees).filter(is_status("Terminated") & _between("termination_date", YEAR_START, YEAR_END))


def monthly_terminations(spark: SparkSession, root: str) -> DataFrame:
    """Terminations per month and business unit over the year."""
    return _leavers(Tables(spark, root)).groupBy(_month("termination_date"), "business_unit").agg(
        F.countDistinct("employee_id").alias("terminations")
    )


def turnover_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Twelve-month terminations as a percent of active headcount per department."""
    e = distinct_employees(Tables(spark, root).employees)
    left = is_status("Terminated") & _between("termination_date", YEAR_START, YEAR_END)
    agg = e.groupBy("department").agg(
        F.countDistinct(F.when(left, F.col("employee_id"))).alias("terminations"),
        F.countDistinct(F.when(is_status("Active"), F.col("employee_id"))).alias("active"),
    )
    agg = agg.filter(F.col("active") > 0)
    return agg.withColumn("turnover_rate", pct(F.col("terminations"), F.col("active"), 1, 8))


TENURE_AT_EXIT_BANDS = [("<1 year", 1), ("1-2 years", 2), ("2-5 years", 5), ("5+ years", None)]


def terminations_by_tenure(spark: SparkSession, root: str) -> DataFrame:
    """Twelve-month leavers by tenure band at termination."""
    rows = _leavers(Tables(spark, root))
    years = F.datediff("termination_date", "original_hire_date").cast("decimal(20,6)") / F.lit(365)
    label, order = band(years, TENURE_AT_EXIT_BANDS)
    return rows.groupBy(order.alias("band_order"), label.alias("band")).agg(F.countDistinct("employee_id").alias("leavers"))


def _promotions(t: Tables) -> DataFrame:
    tx = t.employee_transactions.filter(
        (F.col("transaction_group") == "job_movement")
        & (F.col("transaction_type") == "Promotion")
        & _between("effective_date", YEAR_START, YEAR_END)
    )
    e = distinct_employees(t.employees).select("employee_id", "first_name", "last_name", "department")
    return tx.join(e, "employee_id", "inner")


def promotions_ytd(spark: SparkSession, root: str) -> DataFrame:
    """This year's promotions with old and new job profile and level."""
    rows = _promotions(Tables(spark, root))
    return rows.select(
        "transaction_id",
        "employee_id",
        _full_name().alias("full_name"),
        "department",
        "effective_date",
        "prior_job_profile",
        "new_job_profile",
        "prior_job_level",
        "new_job_level",
    )


def promotion_rate_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Year-to-date promotions as a percent of active headcount per department."""
    t = Tables(spark, root)
    active = _active(t).groupBy("department").agg(F.count(F.lit(1)).alias("active"))
    promos = _promotions(t).groupBy(F.col("department").alias("_d")).agg(F.count(F.lit(1)).alias("promotions"))
    rows = active.join(promos, active["department"].eqNullSafe(promos["_d"]), "left")
    rows = rows.select("department", "active", F.coalesce("promotions", F.lit(0)).cast("bigint").alias("promotions"))
    return rows.withColumn("promotion_rate", pct(F.col("promotions"), F.col("active"), 2, 8))


def monthly_transactions(spark: SparkSession, root: str, types: tuple[str, ...] = ("Transfer", "Promotion")) -> DataFrame:
    """Monthly count of the chosen transaction types over the year."""
    tx = Tables(spark, root).employee_transactions.filter(
        F.col("transaction_type").isin(*types) & _between("effective_date", YEAR_START, YEAR_END)
    )
    return tx.groupBy(_month("effective_date"), "transaction_type").agg(F.count("transaction_id").alias("transactions"))


def salary_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Count and rounded average, minimum and maximum salary of active employees per job level."""
    return _active(Tables(spark, root)).groupBy("job_level").agg(
        F.count(F.lit(1)).alias("employees"),
        round_half_up(F.avg("base_salary"), 0, 15).alias("avg_salary"),
        F.min("base_salary").alias("min_salary"),
        F.max("base_salary").alias("max_salary"),
    )


MERIT_BANDS = [("<2%", 2), ("2-3%", 3), ("3-4%", 4), ("4-5%", 5), ("5%+", None)]


def merit_distribution(spark: SparkSession, root: str) -> DataFrame:
    """This year's merit raises grouped into percent bands."""
    tx = Tables(spark, root).employee_transactions.filter(
        (F.col("transaction_group") == "compensation_change")
        & (F.col("transaction_type") == "Merit Increase")
        & _between("effective_date", YEAR_START, YEAR_END)
        & F.col("base_change_percent").isNotNull()
    )
    label, order = band(F.col("base_change_percent"), MERIT_BANDS)
    return tx.groupBy(order.alias("band_order"), label.alias("band")).agg(
        F.count(F.lit(1)).alias("raises"), round_half_up(F.avg("base_change_percent"), 2, 8).alias("avg_percent")
    )


def comp_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, average percent change and total increase per compensation transaction type."""
    tx = Tables(spark, root).employee_transactions.filter(F.col("transaction_group") == "compensation_change")
    inc = F.when(
        F.col("new_base_salary").isNotNull() & F.col("prior_base_salary").isNotNull(),
        F.col("new_base_salary") - F.col("prior_base_salary"),
    )
    return tx.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("changes"),
        round_half_up(F.avg("base_change_percent"), 2, 8).alias("avg_change_percent"),
        F.sum(inc).cast("decimal(25,2)").alias("total_increase"),
    )


TENURE_BANDS = [("<1", 1), ("1-3", 3), ("3-5", 5), ("5-10", 10), ("10-15", 15), ("15+", None)]


def tenure_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Active employees and their share per tenure band."""
    label, order = band(F.col("years_of_service"), TENURE_BANDS, unknown="Unknown")
    counts = _active(Tables(spark, root)).groupBy(order.alias("band_order"), label.alias("band")).agg(
        F.count(F.lit(1)).alias("employees")
    )
    return share_of_group(counts, "employees")


def tenure_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Active count, average and maximum tenure per department."""
    return _active(Tables(spark, root)).groupBy("department").agg(
        F.count(F.lit(1)).alias("employees"),
        round_half_up(F.avg("years_of_service"), 1, 6).alias("avg_tenure"),
        F.max("years_of_service").cast("int").alias("max_tenure"),
    )


def export_pages(spark: SparkSession, root: str, limit: int = 1000, offset: int = 5000) -> DataFrame:
    """One ordered page of the employee table for export in batches, written as a file of its own."""
    e = distinct_employees(Tables(spark, root).employees)
    run = run_dir(spark, "export")
    store_ordered(e, ["employee_id"], f"{run}/employees_ordered")
    page = read_page(spark, f"{run}/employees_ordered", limit, offset).select(
        "row_number", "employee_id", "first_name", "last_name", "department"
    )
    out = f"{run}/employees_offset_{offset}"
    page.coalesce(1).write.mode("errorifexists").option("header", True).csv(out)
    return page


def org_chart(spark: SparkSession, root: str) -> DataFrame:
    """Each active employee with the manager's name and status, and direct report count."""
    t = Tables(spark, root)
    e = distinct_employees(t.employees)
    active = e.filter(is_status("Active"))
    mgr = e.select(
        F.col("employee_id").alias("_m"), _full_name().alias("manager_name"), F.col("worker_status").alias("manager_status")
    )
    reports = active.filter(F.col("manager_employee_id").isNotNull()).groupBy(F.col("manager_employee_id").alias("_r")).agg(
        F.countDistinct("employee_id").alias("direct_reports")
    )
    rows = active.join(mgr, active["manager_employee_id"] == mgr["_m"], "left")
    rows = rows.join(reports, rows["employee_id"] == reports["_r"], "left")
    return rows.select(
        "employee_id",
        _full_name().alias("full_name"),
        "department",
        "manager_employee_id",
        "manager_name",
        "manager_status",
        F.coalesce("direct_reports", F.lit(0)).cast("bigint").alias("direct_reports"),
    )


def employee_history(spark: SparkSession, root: str) -> DataFrame:
    """Each employee's job and pay changes in date order."""
    t = Tables(spark, root)
    tx = t.employee_transactions.filter(F.col("transaction_group").isin("job_movement", "compensation_change"))
    e = distinct_employees(t.employees).select("employee_id", _full_name().alias("full_name"))
    rows = tx.join(e, "employee_id", "inner")
    w = Window.partitionBy("employee_id").orderBy("effective_date", "transaction_id")
    return rows.select(
        "employee_id",
        F.row_number().over(w).cast("int").alias("seq"),
        "transaction_id",
        "full_name",
        "effective_date",
        F.when(F.col("transaction_group") == "job_movement", F.lit("job")).otherwise(F.lit("pay")).alias("change_kind"),
        "transaction_type",
        "prior_job_profile",
        "new_job_profile",
        "prior_base_salary",
        "new_base_salary",
    )


def event_sourced_versions(events: DataFrame, keys: list[str], date_col: str, id_col: str, attrs: list[str]) -> DataFrame:
    """Version history straight from dated events.

    On one date the event with the highest id wins (a grouped ``max_by``);
    an event whose attributes equal the previous version's (NULL equal to
    NULL) is not a new version.  ``valid_to`` is the day before the next
    version, the last version is current.
    """
    day = events.groupBy(*keys, date_col).agg(F.max_by(F.struct(id_col, *attrs), F.col(id_col)).alias("x"))
    day = day.select(*keys, date_col, "x.*")
    w = Window.partitionBy(*keys).orderBy(date_col)
    same = None
    for a in attrs:
        eq = F.col(a).eqNullSafe(F.lag(a).over(w))
        same = eq if same is None else same & eq
    first = F.lag(date_col).over(w).isNull()
    versions = day.withColumn("_new", first | ~F.coalesce(same, F.lit(False))).filter("_new").drop("_new")
    versions = effective_intervals(versions, keys, date_col, "valid_to")
    return versions.withColumn("is_current", F.col("valid_to") == F.to_date(F.lit("9999-12-31")))


def event_sourced_worker_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Worker location, department and manager versions from dated movement transactions."""
    tx = Tables(spark, root).employee_transactions.filter(F.col("transaction_group") == "worker_movement")
    tx = tx.select(
        "employee_id",
        "effective_date",
        "transaction_id",
        F.col("new_location").alias("location"),
        F.col("new_department").alias("department"),
        F.col("new_manager_id").alias("manager_id"),
    )
    v = event_sourced_versions(tx, ["employee_id"], "effective_date", "transaction_id", ["location", "department", "manager_id"])
    return v.select(
        "employee_id",
        F.col("effective_date").alias("valid_from"),
        "valid_to",
        "is_current",
        "location",
        "department",
        "manager_id",
        F.col("transaction_id").alias("source_id"),
    )


def resolve_flat_location_keys(spark: SparkSession, root: str) -> DataFrame:
    """Flat location names resolved to location ids by a trimmed, case-blind name match."""
    t = Tables(spark, root)
    e = distinct_employees(t.employees)
    values = e.groupBy("location").agg(F.countDistinct("employee_id").alias("employees"))
    locs = t.drop("locations", AS_OF).groupBy(F.upper(F.trim("location_name")).alias("_name")).agg(
        F.min("location_id").alias("location_id")
    )
    rows = values.join(locs, F.upper(F.trim(values["location"])) == locs["_name"], "left")
    return rows.select("location", "location_id", "employees")
