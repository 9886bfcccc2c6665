"""Gender pay gap per currency, before and after allowing for job and service.

The adjusted gap is the coefficient of "is female" in a least-squares fit of
the logarithm of pay.  The fit needs only sums over workers of equal grade,
job family and gender, so Spark reduces the workforce to these cells and one
small task per currency solves the equations.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster.plans import AS_OF
from roster.plans.source_layer import current_job_rows, in_force, pay_winners
from roster.plans.workforce_reports import latest_profile
from roster.sources.tables import Tables

GAP_COLUMNS = "currency string, women bigint, men bigint, raw_gap_pct double, adjusted_gap_pct double"


def female_coefficient(cells: pd.DataFrame) -> float | None:
    """Least-squares coefficient of ``female`` in log pay, from the sums of the cells.

    What grade, family and service explain is taken out of ``female`` first.
    None if nothing of it is left, as the coefficient is then undetermined.
    """
    grades, families = (pd.get_dummies(cells[c], dummy_na=True).to_numpy(float) for c in ("grade", "family"))
    kinds = np.hstack([np.ones((len(cells), 1)), grades, families])
    n, years, female = (cells[c].to_numpy(float) for c in ("fitted", "years", "female"))
    log_pay = cells["log_pay"].to_numpy(float)
    across = (kinds.T @ years)[:, None]
    others = np.block([[kinds.T * n @ kinds, across], [across.T, np.array([[cells["years_squared"].sum()]])]])
    with_female = np.append(kinds.T @ (n * female), years @ female)
    with_pay = np.append(kinds.T @ log_pay, cells["years_log_pay"].sum())
    explained = np.linalg.pinv(others, rcond=1e-12, hermitian=True) @ with_female
    women = n @ female
    left = women - with_female @ explained
    if left <= 1e-7 * max(women, 1.0):
        return None
    return float((log_pay @ female - with_pay @ explained) / left)


def _gaps(cells: pd.DataFrame) -> pd.DataFrame:
    women, men = cells[cells["female"]], cells[~cells["female"]]
    counts = int(women["workers"].sum()), int(men["workers"].sum())
    raw = adjusted = None
    if all(counts):
        raw = 100 * (1 - women["pay"].sum() / counts[0] / (men["pay"].sum() / counts[1]))
        coefficient = female_coefficient(cells)
        adjusted = None if coefficient is None else 100 * (1 - np.exp(coefficient))
    return pd.DataFrame([(cells["currency"].iloc[0], *counts, raw, adjusted)], columns=["currency", "women", "men", "raw_gap_pct", "adjusted_gap_pct"])


def pay_gaps(workers: DataFrame) -> DataFrame:
    """Gaps of ``workers``: ``currency``, ``female``, ``pay`` (above 0), ``grade``, ``family`` and ``service`` in years.

    Workers of unknown service count in the raw gap but not in the fit.
    """
    known, log_pay, years = F.col("service").isNotNull(), F.log("pay"), F.col("service").cast("double")
    total = lambda value: F.coalesce(F.sum(F.when(known, value)), F.lit(0.0))
    cells = workers.groupBy("currency", "female", "grade", "family").agg(
        F.count(F.lit(1)).alias("workers"),
        F.sum("pay").cast("double").alias("pay"),
        F.count_if(known).alias("fitted"),
        total(years).alias("years"),
        total(years * years).alias("years_squared"),
        total(log_pay).alias("log_pay"),
        total(years * log_pay).alias("years_log_pay"),
    )
    return cells.groupBy("currency").applyInPandas(_gaps, GAP_COLUMNS)


def adjusted_gender_pay_gap(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Gender pay gap of active, annually paid workers, raw and at equal grade, job family and service."""
    t = Tables(spark, root)
    jobs = current_job_rows(t.worker_job, t.rescinds, as_of).filter("status_code = 'A'").select("employee_id", "job_profile_id", "hire_date")
    pay = in_force(pay_winners(t.worker_compensation, t.rescinds), as_of, "transaction_effective_date", "idp_calc_end_date")
    pay = pay.filter("base_pay_proposed_amount > 0 AND base_pay_proposed_frequency = 'Annual'")
    gender = latest_profile(t.worker_profile).filter(F.col("gender").isin("Male", "Female")).select(F.col("worker_id").alias("employee_id"), "gender")
    families = t.latest_drop("job_profiles").select("job_profile_id", "job_family").dropDuplicates(["job_profile_id"])
    rows = jobs.join(pay, "employee_id").join(gender, "employee_id").join(families, "job_profile_id", "left")
    return pay_gaps(
        rows.select(
            F.col("base_pay_proposed_currency").alias("currency"),
            (F.col("gender") == "Female").alias("female"),
            F.col("base_pay_proposed_amount").alias("pay"),
            F.col("compensation_grade_proposed").alias("grade"),
            F.col("job_family").alias("family"),
            F.floor(F.months_between(F.to_date(F.lit(as_of)), "hire_date") / 12).alias("service"),
        )
    )
