"""Reading delimited feed files into typed staging rows.

The intake chain is ``read_feed`` -> ``sanitize_columns`` -> ``conform``
-> ``clean_strings`` -> ``cast_feed`` -> ``reject_bad_rows`` ->
``stamp_audit`` -> ``overwrite_table``; every step is a projection, so the
whole chain runs in one pass over the files without a shuffle (the error
budget is one extra aggregate).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATE_FORMATS = ["yyyy-MM-dd", "MM/dd/yyyy", "yyyy-MM-dd HH:mm:ss", "yyyyMMdd"]
TIMESTAMP_FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd HH:mm:ss.SSSSSS", "MM/dd/yyyy HH:mm:ss"]


def read_feed(spark: SparkSession, path: str, delimiter: str = "|", infer: bool = False) -> DataFrame:
    """Headed, quoted, single-line delimited files under ``path`` (recursively).

    Everything is read as text unless ``infer``; unparseable lines keep their
    raw text in ``_corrupt_record``.  The source file name is kept.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", delimiter)
        .option("quote", '"')
        .option("escape", '"')
        .option("recursiveFileLookup", True)
        .option("mode", "PERMISSIVE")
        .option("inferSchema", infer)
    )
    df = reader.csv(path)
    return df.withColumn("source_file_name", F.col("_metadata.file_name"))


def read_feed_partition(spark: SparkSession, root: str, feed: str, data_date: str, delimiter: str = "|") -> DataFrame:
    """One day's drop of one feed: files ``root/dt=<date>/<feed>_*`` only."""
    return read_feed(spark, f"{root.rstrip('/')}/dt={data_date}/{feed}_*", delimiter)


def safe_names(raw: Sequence[str]) -> list[str]:
    """Lower case, '-', '/' and blanks to '_', repeats numbered _2, _3 in order."""
    seen: dict[str, int] = {}
    out = []
    for name in raw:
        base = re.sub(r"[-/ ]", "_", name.lower())
        seen[base] = seen.get(base, 0) + 1
        out.append(base if seen[base] == 1 else f"{base}_{seen[base]}")
    return out


def sanitize_columns(df: DataFrame, raw_header: Sequence[str] | None = None) -> DataFrame:
    """Rename columns to safe, unique names (from the raw header when given)."""
    keep = [c for c in df.columns if c in ("source_file_name", "_corrupt_record")]
    data = [c for c in df.columns if c not in keep]
    names = safe_names(raw_header if raw_header is not None else data)
    return df.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(data, names)], *keep)


def clean_strings(df: DataFrame) -> DataFrame:
    """Trailing blanks removed, blank text to NULL, invalid UTF-8 replaced."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType) and f.name not in ("source_file_name", "_corrupt_record"):
            v = F.rtrim(F.make_valid_utf8(F.col(f.name)))
            cols.append(F.when(v == "", F.lit(None)).otherwise(v).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def _cast(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return F.coalesce(*[F.to_date(F.try_to_timestamp(c, F.lit(fmt))) for fmt in DATE_FORMATS])
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.coalesce(*[F.try_to_timestamp(c, F.lit(fmt)) for fmt in TIMESTAMP_FORMATS]).cast(dtype)
    if isinstance(dtype, T.BooleanType):
        u = F.upper(F.trim(c))
        return F.when(u.isin("Y", "YES", "1", "TRUE", "T"), True).when(u.isin("N", "NO", "0", "FALSE", "F"), False)
    return c.try_cast(dtype)


def cast_feed(df: DataFrame, schema: T.StructType, widths: dict[str, int] | None = None) -> DataFrame:
    """Type declared columns; cut over-long text to its width; list failed casts.

    Adds ``_cast_errors``: names of columns whose non-NULL text did not cast.
    Columns missing from the input are NULL.
    """
    widths = widths or {}
    cols, errors = [], []
    for f in schema.fields:
        raw = F.col(f.name) if f.name in df.columns else F.lit(None).cast("string")
        if isinstance(f.dataType, T.StringType):
            typed = F.substring(raw, 1, widths[f.name]) if f.name in widths else raw
        else:
            typed = _cast(raw, f.dataType)
            errors.append(F.when(raw.isNotNull() & typed.isNull(), F.lit(f.name)))
        cols.append(typed.alias(f.name))
    extra = [c for c in ("source_file_name", "_corrupt_record") if c in df.columns]
    err = F.filter(F.array(*errors), lambda x: x.isNotNull()) if errors else F.array().cast("array<string>")
    return df.select(*cols, *extra, err.alias("_cast_errors"))


class TooManyRejects(RuntimeError):
    """More rejected rows than the load tolerates."""


def reject_bad_rows(df: DataFrame, max_errors: int | None = 0) -> tuple[DataFrame, DataFrame]:
    """Good rows and rejects (failed casts or unparseable lines); fail past ``max_errors``."""
    bad = F.size("_cast_errors") > 0
    if "_corrupt_record" in df.columns:
        bad = bad | F.col("_corrupt_record").isNotNull()
    good, rejects = df.filter(~bad), df.filter(bad)
    if max_errors is not None:
        n = rejects.count()
        if n > max_errors:
            raise TooManyRejects(f"{n} rejected rows > {max_errors}")
    drop = [c for c in ("_cast_errors", "_corrupt_record") if c in df.columns]
    return good.drop(*drop), rejects


def dedupe_dimension(dim: DataFrame, keys: Sequence[str], keep: str = "highest", order: str = "surrogate_key") -> DataFrame:
    """One row per natural key: the row with the highest (or lowest) ``order`` value.

    A grouped ``max_by``/``min_by`` with partial aggregation, not a window.
    """
    others = [c for c in dim.columns if c not in keys]
    pick = F.max_by if keep == "highest" else F.min_by
    return dim.groupBy(*keys).agg(pick(F.struct(*others), F.col(order)).alias("_r")).select(*keys, "_r.*")
