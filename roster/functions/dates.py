"""Date arithmetic used by snapshots, demographics and calendars."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_index(d: Column) -> Column:
    """Months since year 0 (year * 12 + month - 1): a linear month number."""
    return F.year(d) * 12 + F.month(d) - 1


def month_end_of_index(i: Column) -> Column:
    """Last day of the month with linear number ``i``."""
    first = F.make_date((i / 12).cast("int"), (i % 12 + 1).cast("int"), F.lit(1))
    return F.last_day(first)


def last_month_end_on_or_before(d: Column) -> Column:
    """The latest month-end that is on or before ``d``."""
    return F.when(F.last_day(d) == d, d).otherwise(F.date_sub(F.trunc(d, "month"), 1))


def completed_years(born: Column, at: Column) -> Column:
    """Whole years from ``born`` to ``at``; a birthday on ``at`` counts."""
    before_birthday = (F.month(at) < F.month(born)) | (
        (F.month(at) == F.month(born)) & (F.dayofmonth(at) < F.dayofmonth(born))
    )
    return (F.year(at) - F.year(born) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def age_band(age: Column) -> Column:
    """Five-year age bands: '19 and under', '20 - 24' ... '55 - 59', '60 and over'.

    NULL or negative ages give 'Unknown Age'.
    """
    lower = (F.floor(age / 5) * 5).cast("int")
    five_year = F.concat(lower.cast("string"), F.lit(" - "), (lower + 4).cast("string"))
    return (
        F.when(age.isNull() | (age < 0), F.lit("Unknown Age"))
        .when(age <= 19, F.lit("19 and under"))
        .when(age >= 60, F.lit("60 and over"))
        .otherwise(five_year)
    )


def generation(born: Column) -> Column:
    """Generation by birth year; Unknown outside the named ranges or for NULL."""
    y = F.year(born)
    return (
        F.when(y.between(1946, 1964), F.lit("Baby Boomer"))
        .when(y.between(1965, 1980), F.lit("Gen X"))
        .when(y.between(1981, 1996), F.lit("Millennial"))
        .when(y.between(1997, 2012), F.lit("Gen Z"))
        .otherwise(F.lit("Unknown"))
    )
