"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``sql/<query>.sql`` file computes the named query's result over the
extract tables registered as views under their own names.  The SQL is written
in a different form from the Spark plans (correlated subqueries instead of
windows and carry-forward) so that it can serve as an independent check.  ``{{query}}`` in
a file stands for the SQL of another one.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every reference file."""
    texts = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    return {name: re.sub(r"\{\{(\w+)\}\}", lambda other: texts[other[1]], text) for name, text in texts.items()}
