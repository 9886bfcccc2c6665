"""Pay gaps against a fit over single workers; all workers are made up."""

import math
import random

import numpy as np
import pytest

from roster.plans.pay_equity import adjusted_gender_pay_gap, pay_gaps

SCHEMA = "currency string, female boolean, pay double, grade string, family string, service int"


def _fit(rows):
    kinds = sorted({("g", r[3]) for r in rows} | {("f", r[4]) for r in rows}, key=str)
    design = [[1.0, r[1], r[5], *[k in (("g", r[3]), ("f", r[4])) for k in kinds]] for r in rows]
    fit = np.linalg.lstsq(np.array(design, float), np.log([r[2] for r in rows]), rcond=None)[0]
    return 100 * (1 - math.exp(fit[1]))


def test_gaps_equal_a_fit_over_single_workers(spark):
    rng = random.Random(5)
    rows = []
    for currency in ("CAD", None):
        for _ in range(400):
            female, grade, service = rng.random() < 0.4, rng.choice(["G1", "G2", "G3", None]), rng.randint(0, 40)
            pay = 50_000 * math.exp(0.3 * (grade == "G3") + 0.01 * service - 0.05 * female + rng.gauss(0, 0.1))
            rows.append((currency, female, pay, grade, rng.choice(["F1", "F2", None]), service))
    got = {r["currency"]: r for r in pay_gaps(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {"CAD", None}
    for currency, row in got.items():
        mine = [r for r in rows if r[0] == currency]
        women, men = ([r[2] for r in mine if r[1] is sex] for sex in (True, False))
        assert (row["women"], row["men"]) == (len(women), len(men))
        assert row["raw_gap_pct"] == pytest.approx(100 * (1 - np.mean(women) / np.mean(men)))
        assert row["adjusted_gap_pct"] == pytest.approx(_fit(mine), abs=1e-6)


def test_gaps_that_cannot_be_told_are_null(spark):
    rows = [
        ("one gender", True, 10.0, "G1", "F1", 3),
        ("by grade", True, 10.0, "G1", "F1", 3),
        ("by grade", True, 11.0, "G1", "F2", 4),
        ("by grade", False, 20.0, "G2", "F1", 5),
        ("by grade", False, 20.0, "G2", "F2", 9),
    ]
    got = {r["currency"]: (r["raw_gap_pct"], r["adjusted_gap_pct"]) for r in pay_gaps(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"one gender": (None, None), "by grade": (pytest.approx(47.5), None)}
    assert pay_gaps(spark.createDataFrame([], SCHEMA)).count() == 0


def test_every_currency_is_reported(spark, sf001):
    rows = adjusted_gender_pay_gap(spark, sf001).collect()
    assert rows and all(r["women"] + r["men"] > 0 for r in rows)
