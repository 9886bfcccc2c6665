"""Pages of large ordered tables, by row numbers that need no single task.

A table is sorted over range partitions once and stored with each row's
partition and its place there.  The row counts of the partitions then give
every row its number, so a page reads only the partitions that it lies in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the place within a partition in its low bits


def store_ordered(df: DataFrame, order: list[str], path: str) -> None:
    """Store ``df`` at ``path``, sorted, for ``read_page``.

    Rows that are equal in all ``order`` columns share a partition, so add
    columns that tell repeated keys apart.
    """
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    ordered = df.orderBy(*order).select("*", F.spark_partition_id().alias("_range"), place.alias("_place"))
    ordered.write.mode("errorifexists").parquet(path)


def read_page(spark: SparkSession, path: str, limit: int, offset: int) -> DataFrame:
    """The rows numbered ``offset + 1`` to ``offset + limit``, with ``row_number``; fewer or none near the end.

    Only one count per range partition reaches the driver.
    """
    rows = spark.read.parquet(path)
    counts = sorted(map(tuple, rows.groupBy("_range").count().collect()))
    before, starts = 0, {}
    for part, count in counts:
        if before < offset + limit and before + count > offset:
            starts[part] = before
        before += count
    start = F.lit(None).cast("bigint")
    for part, rows_before in starts.items():
        start = F.when(F.col("_range") == part, F.lit(rows_before).cast("bigint")).otherwise(start)
    page = rows.filter(F.col("_range").isin(list(starts))).withColumn("row_number", start + F.col("_place") + 1)
    return page.filter(F.col("row_number").between(offset + 1, offset + limit)).drop("_range", "_place")
