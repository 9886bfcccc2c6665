"""Column expressions shared by the operators and plans."""

from roster.functions.codes import (
    canonical_status,
    clean_text,
    code_key,
    org_type,
    status_code,
)
from roster.functions.dates import (
    age_band,
    completed_years,
    generation,
    last_month_end_on_or_before,
    month_index,
    month_end_of_index,
)
from roster.functions.hashing import row_hash, surrogate_key
from roster.functions.numeric import pct, round_half_up

__all__ = [
    "age_band",
    "canonical_status",
    "clean_text",
    "code_key",
    "completed_years",
    "generation",
    "last_month_end_on_or_before",
    "month_end_of_index",
    "month_index",
    "org_type",
    "pct",
    "round_half_up",
    "row_hash",
    "status_code",
    "surrogate_key",
]
