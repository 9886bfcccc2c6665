"""Exact medians of large groups, found by counting and not by sorting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BINS = 1 << 16


def exact_medians(values: DataFrame, group: str, value: str) -> DataFrame:
    """The exact median of ``value`` per ``group``, as a double: the mean of the middle two of an even count.

    A group's range of values is cut into bins, which are counted; only the bins that hold
    the middle values are cut again, until a bin has a single value.  A task sees counts of
    bins and never a whole group.  Null values don't count, and a null group is a group.

    ``values`` is read once per round, so pass a stored table.  Two rows of every group are
    kept by the calling program: groups are to be few, such as grades.
    """
    spark = values.sparkSession
    valued = values.filter(F.col(value).isNotNull()).select(F.col(group).alias("g"), F.col(value).cast("double").alias("v"))
    sizes = valued.groupBy("g").agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count("*").alias("size"))
    middle = F.posexplode(F.array(F.floor((F.col("size") + 1) / 2), F.floor(F.col("size") / 2) + 1)).alias("side", "rank")
    # a rank is counted from the smallest value of its range on
    ranges = sizes.select("g", "lo", "hi", middle)
    schema, wanted, found = ranges.schema, ranges.collect(), []
    while wanted:
        found += [row for row in wanted if row["lo"] == row["hi"]]
        wanted = [row for row in wanted if row["lo"] != row["hi"]]
        if wanted:
            within = spark.createDataFrame(wanted, schema).withColumnRenamed("g", "of")
            inside = valued.join(F.broadcast(within), F.col("g").eqNullSafe(F.col("of")) & F.col("v").between(F.col("lo"), F.col("hi")))
            place = F.least(F.floor((F.col("v") - F.col("lo")) / (F.col("hi") - F.col("lo")) * BINS), F.lit(BINS - 1))
            bins = inside.groupBy("g", "side", "rank", place.alias("bin")).agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count("*").alias("n"))
            before = F.sum("n").over(Window.partitionBy("g", "side").orderBy("bin")) - F.col("n")
            left = bins.withColumn("rank", F.col("rank") - before).filter((F.col("rank") > 0) & (F.col("rank") <= F.col("n")))
            wanted = left.select(*schema.names).collect()
    return spark.createDataFrame(found, schema).groupBy(F.col("g").alias(group)).agg(F.avg("lo").alias("median"))
