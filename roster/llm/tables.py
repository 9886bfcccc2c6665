"""Intermediate tables in the cluster's shared folder, and reading the text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roster.session import run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return it as read from there.

    Cuts the lineage: if an executor is lost later, its part is read again and
    not computed again.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
