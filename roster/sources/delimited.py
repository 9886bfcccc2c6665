"""Delimited feed text: header sanitising and quote-aware field splitting.

Feeds arrive as text lines (one row per line, line 1 the header).  Lines are
split on the delimiter outside double quotes in one pass from the left, then
bound to the file's own sanitised header names through a map, so a file
whose columns are reordered, renamed or extra still binds by name.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def field_pattern(delimiter: str = "|") -> str:
    """Regex of one field with the one-character delimiter before it.

    Read from the left, a quote opens a quoted part and the next one closes it;
    a part that is never closed reaches to the end of the line.  No character
    is looked at twice, however many quotes a line has.
    """
    d = re.escape(delimiter)
    return rf'{d}((?:[^{d}"]++|"[^"]*+"?+)*+)'


def clean_field(x: Column) -> Column:
    """Unquote a field (a doubled quote is one quote), drop trailing blanks, '' to NULL."""
    t = F.rtrim(x)
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    inner = F.replace(F.substring(t, F.lit(2), F.length(t) - 2), F.lit('""'), F.lit('"'))
    v = F.rtrim(F.when(quoted, inner).otherwise(t))
    return F.when(v == "", F.lit(None)).otherwise(v)


def split_fields(line: Column, delimiter: str = "|") -> Column:
    fields = F.regexp_extract_all(F.concat(F.lit(delimiter), line), F.lit(field_pattern(delimiter)), F.lit(1))
    return F.transform(fields, clean_field)


def sanitize_name(raw: Column) -> Column:
    """Lower case, with '-', '/' and blanks replaced by '_'."""
    return F.regexp_replace(F.lower(raw), "[-/ ]", "_")


def header_columns(lines: DataFrame, file_col: str = "source_file_name", delimiter: str = "|") -> DataFrame:
    """One row per file and header position with the raw and the safe, unique name.

    A name that an earlier column of the same header has gets the first free of
    ``_2``, ``_3`` ..., so case-only differences stay distinct.
    """
    heads = lines.filter(F.col("line_number") == 1).select(
        file_col, F.split(F.col("line"), re.escape(delimiter), -1).alias("_raw")
    )

    def add(names: Column, raw: Column) -> Column:
        base = sanitize_name(raw)
        numbered = F.transform(F.sequence(F.lit(2), F.size("_raw") + 1), lambda n: F.concat(base, F.lit("_"), n.cast("string")))
        free = F.filter(F.concat(F.array(base), numbered), lambda name: ~F.array_contains(names, name))
        return F.concat(names, F.slice(free, 1, 1))

    named = F.arrays_zip("_raw", F.aggregate("_raw", F.array().cast("array<string>"), add).alias("_names"))
    return heads.select(file_col, F.posexplode(named).alias("_pos", "_name")).select(
        file_col, (F.col("_pos") + 1).cast("int").alias("position"), F.col("_name._raw").alias("raw_name"), F.col("_name._names").alias("column_name")
    )


def header_arrays(lines: DataFrame, file_col: str = "source_file_name", delimiter: str = "|") -> DataFrame:
    """One row per file with its ordered sanitised column names (bounded by header width)."""
    cols = header_columns(lines, file_col, delimiter)
    return cols.groupBy(file_col).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("position", "column_name"))), lambda s: s["column_name"]).alias(
            "_names"
        )
    )


def bind_lines(lines: DataFrame, file_col: str = "source_file_name", delimiter: str = "|") -> DataFrame:
    """Data lines (line_number > 1) with ``_fields`` (map name -> value) and ``_field_count_ok``."""
    heads = header_arrays(lines, file_col, delimiter)
    data = lines.filter(F.col("line_number") > 1)
    rows = data.join(heads, file_col, "left")
    fields = split_fields(F.col("line"), delimiter)
    rows = rows.withColumn("_values", fields)
    ok = F.coalesce(F.size("_values") == F.size("_names"), F.lit(False))
    rows = rows.withColumn("_field_count_ok", ok)
    return rows.withColumn(
        "_fields", F.when(F.col("_field_count_ok"), F.map_from_arrays(F.col("_names"), F.col("_values")))
    )


def parse_flexible_date(raw: Column) -> Column:
    """A real calendar date written yyyy-MM-dd, MM/dd/yyyy or yyyy-MM-dd HH:mm:ss; else NULL."""
    return F.coalesce(
        F.when(raw.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(raw, "yyyy-MM-dd")),
        F.when(raw.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(raw, "MM/dd/yyyy")),
        F.when(
            raw.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
            F.to_date(F.try_to_timestamp(raw, F.lit("yyyy-MM-dd HH:mm:ss"))),
        ),
    )
