"""Change-detection hashes and deterministic surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(cols: Sequence[str]) -> Column:
    """MD5 digest of the given columns that is equal exactly when the values are.

    Values are serialised as a JSON object of name and value, so a NULL differs
    from '' and ('ab', 'c') differs from ('a', 'bc').  Column order is fixed by
    sorting the names.
    """
    names = sorted(cols)
    payload = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in names]))
    return F.md5(payload)


def surrogate_key(*cols) -> Column:
    """Stable 60-bit integer key from the MD5 of the given columns.

    Identity columns cannot be reproduced across runs and a global
    ``row_number`` would need a single partition, so the key is the first
    15 hex digits of an MD5 digest as a bigint.
    """
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit("␀")) for c in cols]
    digest = F.md5(F.concat_ws("\u001f", *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
