"""Access to the nightly extract tables stored as Parquet under one root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables of the nightly extract and the layer each belongs to.
FEED_TABLES = ["worker_job", "worker_organization", "worker_compensation", "rescinds", "worker_profile", "feed_lines"]
REFERENCE_TABLES = ["departments", "job_profiles", "grade_profiles", "locations"]
FLAT_TABLES = ["employees", "employee_transactions"]
LAYERS = {"feed": FEED_TABLES, "reference": REFERENCE_TABLES, "flat": FLAT_TABLES}


class Tables:
    """Lazy accessor: ``Tables(spark, root).worker_job`` reads ``root/worker_job.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        """The table as one DataFrame object, shared by every use within this job."""
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(f"{self.root}/{name}.parquet")
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)

    def drop(self, name: str, dt: str) -> DataFrame:
        """One dated drop of a reference table (partition filter on ``dt``)."""
        return self.read(name).filter(F.col("dt") == F.to_date(F.lit(dt)))

    def latest_drop(self, name: str) -> DataFrame:
        """Rows of the newest ``dt`` of a reference table."""
        df = self.read(name)
        newest = df.agg(F.max("dt").alias("_newest"))
        return df.join(newest, df["dt"] == newest["_newest"], "left_semi")
