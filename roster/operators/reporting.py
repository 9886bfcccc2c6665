"""Small reporting operators: shares, ranked top-k and bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roster.functions.numeric import pct


def share_of_group(counts: DataFrame, count_col: str, group: Sequence[str] = (), out: str = "percent", precision: int = 5) -> DataFrame:
    """Add ``out`` = 100 * count / the group's total (or the overall total), 2 decimals.

    Runs on already aggregated rows, so the window holds one row per category.
    """
    w = Window.partitionBy(*group) if group else Window.partitionBy()
    return counts.withColumn(out, pct(F.col(count_col), F.sum(count_col).over(w), 2, precision))


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    ``order`` must break every tie.  Spark plans ``orderBy().limit()`` as a
    distributed top-k; the rank is numbered over the ``k`` survivors only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def band(value: Column, edges: Sequence[tuple[str, float | None]], unknown: str | None = None) -> tuple[Column, Column]:
    """Label and 1-based order of the first band whose upper bound exceeds ``value``.

    ``edges`` is a list of (label, exclusive upper bound); the last bound may
    be None for an open band.  NULL values get ``unknown`` (order len+1).
    """
    label, order = None, None
    for i, (name, upper) in enumerate(edges):
        cond = value < F.lit(upper) if upper is not None else F.lit(True)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
        order = F.when(cond, F.lit(i + 1)) if order is None else order.when(cond, F.lit(i + 1))
    if unknown is not None:
        label = F.when(value.isNull(), F.lit(unknown)).otherwise(label)
        order = F.when(value.isNull(), F.lit(len(edges) + 1)).otherwise(order)
    return label, order.cast("int")


def key_set_diff(a: DataFrame, b: DataFrame, key: str, a_label: str, b_label: str) -> DataFrame:
    """Each key of A or B with the side it is on: 'both', ``a_label`` or ``b_label``.

    One full outer join of the two distinct key sets.
    """
    ka = a.select(F.col(key).alias("_a")).distinct()
    kb = b.select(F.col(key).alias("_b")).distinct()
    j = ka.join(kb, ka["_a"] == kb["_b"], "full_outer")
    side = F.when(F.col("_a").isNotNull() & F.col("_b").isNotNull(), F.lit("both")).when(
        F.col("_a").isNotNull(), F.lit(a_label)
    ).otherwise(F.lit(b_label))
    return j.select(F.coalesce("_a", "_b").alias(key), side.alias("side"))
