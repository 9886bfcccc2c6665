"""Decimal rounding and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column, scale: int, precision: int = 19) -> Column:
    """Round half up to ``scale`` decimals and fix the decimal type.

    Spark's ``round`` rounds half up on decimals; doubles are first cast to a
    wide decimal so the result does not depend on binary representation.
    """
    wide = col.cast(f"decimal(38,{min(scale + 10, 30)})")
    return F.round(wide, scale).cast(f"decimal({precision},{scale})")


def pct(part: Column, whole: Column, scale: int = 2, precision: int = 5) -> Column:
    """100 * part / whole rounded half up; NULL when whole is 0 or NULL."""
    ratio = F.try_divide(part.cast("decimal(19,4)") * F.lit(100), whole.cast("decimal(19,4)"))
    return round_half_up(ratio, scale, precision)
