"""Code normalisation for HR feed values.

Feeds spell the same code in several ways (case, trailing blanks, underscores
or blanks).  These helpers map them onto one canonical form with built-in
column expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_text(col) -> Column:
    """Trimmed upper-case text with NULL read as ''."""
    return F.upper(F.trim(F.coalesce(_c(col), F.lit(""))))


def code_key(col) -> Column:
    """Comparison key for catalogue codes: trimmed, upper case, '_' read as a blank."""
    return F.upper(F.regexp_replace(F.trim(_c(col)), "[_ ]+", " "))


def canonical_status(col, other: str | None = None) -> Column:
    """Canonical worker status label.

    'active', 'on leave' and 'terminated' (trimmed, any case) become Active,
    On Leave and Terminated.  Anything else becomes ``other`` when given,
    else the trimmed value itself.
    """
    key = F.upper(F.trim(_c(col)))
    fallback = F.lit(other) if other is not None else F.trim(_c(col))
    return (
        F.when(key == "ACTIVE", F.lit("Active"))
        .when(key == "ON LEAVE", F.lit("On Leave"))
        .when(key == "TERMINATED", F.lit("Terminated"))
        .otherwise(fallback)
    )


def status_code(
    worker_status="worker_status",
    as_of=None,
    pay_through_date="pay_through_date",
    termination_date="termination_date",
    retired="retired",
    termination_reason="primary_termination_reason",
) -> Column:
    """One-letter employee status at ``as_of`` (a date string or a date column).

    Active gives A and On Leave gives L.  Terminated gives U while the worker
    is still paid (``as_of <= pay_through_date`` and the termination precedes
    the pay-through date), else R if retired, else D for a death reason
    (``TER-DEA``), else T.  Any other status gives ''.
    """
    if as_of is None:
        raise ValueError("as_of is required")
    at = F.to_date(F.lit(as_of)) if isinstance(as_of, str) else as_of
    key = F.upper(F.trim(_c(worker_status)))
    pay_through = _c(pay_through_date)
    unpaid_leaver = (at <= pay_through) & (_c(termination_date) < pay_through)
    terminated = (
        F.when(unpaid_leaver, F.lit("U"))
        .when(F.coalesce(_c(retired), F.lit(False)), F.lit("R"))
        .when(F.upper(F.trim(_c(termination_reason))) == "TER-DEA", F.lit("D"))
        .otherwise(F.lit("T"))
    )
    return (
        F.when(key == "ACTIVE", F.lit("A"))
        .when(key == "ON LEAVE", F.lit("L"))
        .when(key == "TERMINATED", terminated)
        .otherwise(F.lit(""))
    )


def org_type(col="organization_type") -> Column:
    """Normalised organization type: Cost Center, Company, Supervisory or Other."""
    key = F.regexp_replace(F.lower(_c(col)), "[\\s_]", "")
    return (
        F.when(key.isin("costcenter", "costcentre"), F.lit("Cost Center"))
        .when(key == "company", F.lit("Company"))
        .when(key.startswith("supervisory"), F.lit("Supervisory"))
        .otherwise(F.lit("Other"))
    )
