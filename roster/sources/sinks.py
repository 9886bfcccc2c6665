"""Table sinks: versioned overwrite, window restatement, insert-only append, exports.

Tables are Parquet folders.  A replaced table is written as a new version
folder and becomes visible only when a commit marker is written after the
data, so a failed or stopped load leaves the previous version readable and
nothing is ever deleted by this code.  Commit markers are tiny Parquet rows
written through Spark, so the same code works on a shared object store.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _new_version() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is no such path; any other error is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def overwrite_table(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> str:
    """Truncate-and-load: write ``df`` as the table's next version, then commit it.

    Returns the version folder.  Until the commit marker is written, readers
    keep seeing the previous version.
    """
    spark = df.sparkSession
    version = _new_version()
    path = f"{table}/v={version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark.createDataFrame([(version,)], "version string").write.mode("append").parquet(f"{table}/_commits")
    return path


def current_version_path(spark: SparkSession, table: str) -> str | None:
    commits = read_if_present(spark, f"{table}/_commits")
    if commits is None:
        return None
    row = commits.agg(F.max("version").alias("v")).first()
    return None if row["v"] is None else f"{table}/v={row['v']}"


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The committed current version of a table written by ``overwrite_table``."""
    path = current_version_path(spark, table)
    if path is None:
        raise FileNotFoundError(f"no committed version of {table}")
    return spark.read.parquet(path)


def restate_window(df: DataFrame, table: str, partition_col: str, window_values: Sequence[str]) -> None:
    """Replace exactly the window's partitions of a partitioned table; keep the others.

    Partitions with new rows are replaced by dynamic partition overwrite.  A
    window partition without new rows is overwritten with an empty file set, so
    no old row of the window survives.  The rows are computed once, into a staging
    folder beside the table.  Rerunning with the same rows gives the
    same table.
    """
    spark = df.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    staged = f"{table}_staged/{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(staged)
    df = spark.read.parquet(staged)
    df.write.mode("overwrite").partitionBy(partition_col).parquet(table)
    present = {str(r[0]) for r in df.select(partition_col).distinct().collect()}
    empty = df.drop(partition_col).limit(0)
    for value in window_values:
        if value not in present:
            empty.write.mode("overwrite").parquet(f"{table}/{partition_col}={value}")


def append_new(incoming: DataFrame, table: str, keys: Sequence[str]) -> int:
    """Insert-only load: append the incoming rows whose key is not yet in the table.

    Returns the number of rows appended.  Appending the same input again adds
    nothing.
    """
    spark = incoming.sparkSession
    existing = read_if_present(spark, table)
    fresh = incoming if existing is None else incoming.join(existing.select(*keys).distinct(), list(keys), "left_anti")
    fresh = fresh.dropDuplicates(list(keys))
    staged = f"{table}_staged/{uuid.uuid4().hex[:12]}"
    fresh.write.mode("errorifexists").parquet(staged)
    rows = spark.read.parquet(staged)
    n = rows.count()
    if n:
        rows.write.mode("append").parquet(table)
    return n


def write_feed(df: DataFrame, path: str, delimiter: str = "|", rows_per_file: int = 0) -> None:
    """Headed delimited export with NULL written as an empty field.

    Rows sorted with ``orderBy`` stay in order over the files by name, each of
    at most ``rows_per_file`` rows (0: no limit) and with its own header.
    """
    df.write.mode("errorifexists").option("header", True).option("sep", delimiter).option("nullValue", "").option(
        "emptyValue", ""
    ).option("escape", '"').option("maxRecordsPerFile", rows_per_file).csv(path)
