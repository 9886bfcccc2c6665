"""Staging of the raw daily position feed and feed-level bookkeeping."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roster.session import run_dir
from roster.sources.delimited import bind_lines, header_columns, parse_flexible_date
from roster.sources.sinks import overwrite_table, read_if_present, read_table, write_feed
from roster.sources.tables import Tables

# Declared position staging schema (sanitised header names, in feed order).
POSITION_FIELDS = [
    "position_id",
    "supervisory_organization",
    "effective_date",
    "reason",
    "worker_type",
    "worker_sub_type",
    "job_profile",
    "job_title",
    "business_title",
    "time_type",
    "location",
    "job_title_2",
]
# Older and newer spellings of position columns, mapped onto the declared names.
POSITION_RENAMES = {
    "position": "position_id",
    "sup_org": "supervisory_organization",
    "supervisory_org": "supervisory_organization",
    "effective_dt": "effective_date",
    "worker_subtype": "worker_sub_type",
    "job_profile_id": "job_profile",
    "location_id": "location",
}


class FeedRejected(RuntimeError):
    """A file had more rejected lines than the load tolerates; nothing was written."""


def parse_position_lines(lines: DataFrame) -> DataFrame:
    """Every data line, bound by header name, with its parse outcome.

    Columns: file, dt, line number, raw line, the declared fields (text, with
    ``effective_date`` parsed), and ``reject_reason`` (NULL when accepted).
    """
    rows = bind_lines(lines)
    field = {c: F.try_element_at(F.col("_fields"), F.lit(c)) for c in POSITION_FIELDS}
    raw_date = field["effective_date"]
    parsed = parse_flexible_date(raw_date)
    reason = F.when(~F.col("_field_count_ok"), F.lit("field_count")).when(
        raw_date.isNotNull() & parsed.isNull(), F.lit("bad_date")
    )
    record = F.struct(*[(parsed if c == "effective_date" else field[c]).alias(c) for c in POSITION_FIELDS], reason.alias("reject_reason"))
    # The record is produced by a generator: filters on its fields stay above
    # it, so the line is split and bound once rather than once per reference.
    return rows.select("source_file_name", "dt", "line_number", "line", F.inline(F.array(record)))


def stamp_audit(df: DataFrame, batch_id: str, ts: _dt.datetime | None = None) -> DataFrame:
    """Add ingest, insert and update times and the batch id (source file is already a column)."""
    ts = ts or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    stamp = F.lit(ts).cast("timestamp")
    return df.select(
        "*",
        stamp.alias("ingest_timestamp"),
        stamp.alias("insert_datetime"),
        stamp.alias("update_datetime"),
        F.lit(batch_id).alias("etl_batch_id"),
    )


def stage_lines(
    lines: DataFrame, max_errors: int | None = None, batch_id: str | None = None, max_error_share: float | None = None
) -> tuple[DataFrame, DataFrame]:
    """Accepted staging rows and rejected lines of a set of feed files.

    With ``max_errors`` set, a file with more rejects fails the whole load
    (``FeedRejected``) before anything is written; with ``max_error_share``, one
    whose rejects exceed that share of its lines, however long it is.
    """
    parsed = parse_position_lines(lines)
    rejects = parsed.filter(F.col("reject_reason").isNotNull()).select(
        "source_file_name", "dt", "line_number", "line", "reject_reason"
    )
    if max_errors is not None:
        over = rejects.groupBy("source_file_name").count().filter(F.col("count") > max_errors).limit(1).collect()
        if over:
            raise FeedRejected(f"{over[0]['source_file_name']}: {over[0]['count']} rejected lines > {max_errors}")
    if max_error_share is not None:
        shares = parsed.groupBy("source_file_name").agg(F.avg(F.col("reject_reason").isNotNull().cast("int")).alias("share"))
        over = shares.filter(F.col("share") > max_error_share).limit(1).collect()
        if over:
            raise FeedRejected(f"{over[0]['source_file_name']}: {over[0]['share']:.0%} of the lines rejected")
    accepted = parsed.filter(F.col("reject_reason").isNull()).drop("reject_reason", "line")
    batch = batch_id or uuid.uuid4().hex
    return stamp_audit(accepted, batch), rejects


STAGED_COLUMNS = ["source_file_name", "dt", "line_number", *POSITION_FIELDS, "ingest_timestamp", "etl_batch_id"]


def stage_position_feed(spark: SparkSession, root: str) -> DataFrame:
    """Typed staging rows of the raw position feed, stored as a table beside the quarantined rejects."""
    accepted, rejects = stage_lines(Tables(spark, root).feed_lines)
    folder = run_dir(spark, "stg-position")
    overwrite_table(rejects, f"{folder}/stg_position_rejects")
    overwrite_table(accepted, f"{folder}/stg_position")
    return read_table(spark, f"{folder}/stg_position").select(*STAGED_COLUMNS)


def position_feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Raw position-feed lines the staging load rejects, with the reason."""
    _, rejects = stage_lines(Tables(spark, root).feed_lines)
    return rejects


def sanitize_feed_headers(spark: SparkSession, root: str) -> DataFrame:
    """Each feed file's header turned into safe, unique column names."""
    return header_columns(Tables(spark, root).feed_lines)


def stage_partition(lines: DataFrame, data_date: str) -> tuple[DataFrame, DataFrame]:
    """Stage one data date's drop only; the date filter reaches the scan."""
    return stage_lines(lines.filter(F.col("dt") == F.to_date(F.lit(data_date))))


def write_date_partition(accepted: DataFrame, rejects: DataFrame, table: str) -> None:
    """Replace one date's staging partition (dynamic overwrite) and quarantine its rejects."""
    spark = accepted.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    accepted.write.mode("overwrite").partitionBy("dt").parquet(f"{table}/accepted")
    rejects.write.mode("overwrite").partitionBy("dt").parquet(f"{table}/rejects")


def stage_feed_partition(spark: SparkSession, root: str, data_date: str = "2025-12-31") -> DataFrame:
    """Staging rows of one data date's position drop, as a daily run would produce.

    Only that date's lines are read (the date filter reaches the scan); the
    date's staging partition is replaced and its rejects quarantined.
    """
    accepted, rejects = stage_partition(Tables(spark, root).feed_lines, data_date)
    table = f"{run_dir(spark, 'stg-position-daily')}/stg_position"
    write_date_partition(accepted, rejects, table)
    accepted = spark.read.parquet(f"{table}/accepted").filter(F.col("dt") == F.to_date(F.lit(data_date)))
    return accepted.select(
        "source_file_name",
        "dt",
        "line_number",
        "position_id",
        "supervisory_organization",
        "effective_date",
        "reason",
        "job_profile",
        "business_title",
        "location",
    )


def feed_manifest(lines: DataFrame, feeds: list[str], first: str, last: str) -> DataFrame:
    """Which expected (data date, feed) drops are present, with file and data-line counts."""
    spark = lines.sparkSession
    d0, d1 = _dt.date.fromisoformat(first), _dt.date.fromisoformat(last)
    days = [(d0 + _dt.timedelta(days=i)) for i in range((d1 - d0).days + 1)]
    expected = spark.createDataFrame([(d, f) for d in days for f in feeds], "dt date, feed_code string")
    files = lines.select(
        "source_file_name",
        F.regexp_extract("source_file_name", r"^dt=(\d{4}-\d{2}-\d{2})/", 1).alias("_d"),
        F.regexp_extract("source_file_name", r"^dt=\d{4}-\d{2}-\d{2}/([^/]*)$", 1).alias("_base"),
        (F.col("line_number") > 1).alias("_data"),
    )
    files = files.withColumn("_dt", F.try_to_date(F.col("_d"), "yyyy-MM-dd"))
    matched = files.join(
        expected,
        (files["_dt"] == expected["dt"]) & files["_base"].startswith(F.concat(expected["feed_code"], F.lit("_"))),
        "inner",
    )
    counts = matched.groupBy("dt", "feed_code").agg(
        F.countDistinct("source_file_name").alias("file_count"), F.count(F.when(F.col("_data"), 1)).alias("data_lines")
    )
    out = expected.join(counts, ["dt", "feed_code"], "left")
    return out.select(
        "dt",
        "feed_code",
        (F.coalesce(F.col("file_count"), F.lit(0)) > 0).alias("present"),
        F.coalesce("file_count", F.lit(0)).cast("bigint").alias("file_count"),
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
    )


def feed_drop_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Presence, file count and data lines of each expected position drop."""
    return feed_manifest(Tables(spark, root).feed_lines, ["INT6032"], "2025-12-29", "2025-12-31")


def conform(df: DataFrame, declared: T.StructType, renames: dict[str, str]) -> DataFrame:
    """Map a layout onto a declared schema: missing columns NULL, extras dropped.

    Where a column is present under its own and older names, the first that has a value counts.
    """
    present = set(df.columns)
    cols = []
    for f in declared.fields:
        sources = [f.name] + [old for old, new in renames.items() if new == f.name]
        found = [s for s in sources if s in present]
        expr = F.coalesce(*map(F.col, found)) if found else F.lit(None)
        cols.append(expr.cast(f.dataType).alias(f.name))
    return df.select(*cols)


POSITION_SCHEMA = T.StructType(
    [T.StructField("source_file_name", T.StringType()), T.StructField("dt", T.DateType()), T.StructField("line_number", T.IntegerType())]
    + [T.StructField(c, T.DateType() if c == "effective_date" else T.StringType()) for c in POSITION_FIELDS if c != "job_title_2"]
)


def conform_feed_layout(spark: SparkSession, root: str) -> DataFrame:
    """Position rows of every file bound by their own header, conformed to the declared schema."""
    lines = Tables(spark, root).feed_lines
    rows = bind_lines(lines).filter("_field_count_ok")
    names = sorted({*POSITION_FIELDS, *POSITION_RENAMES})
    wide = rows.select(
        "source_file_name", "dt", "line_number", *[F.try_element_at(F.col("_fields"), F.lit(n)).alias(n) for n in names]
    )
    wide = wide.withColumn("effective_date", parse_flexible_date(F.col("effective_date")))
    return conform(wide, POSITION_SCHEMA, POSITION_RENAMES)


def export_position_feed(spark: SparkSession, root: str) -> DataFrame:
    """Write staged position rows as headed pipe-delimited feed files; return the written lines.

    The files follow each other in order of position, and staging them gives the same rows.
    """
    staged = stage_position_feed(spark, root).orderBy("position_id", "source_file_name", "line_number")
    out = f"{run_dir(spark, 'position-export')}/INT6032_Position"
    write_feed(staged.select(*POSITION_FIELDS), out, "|", rows_per_file=1_000_000)
    text = spark.read.text(out)
    return text.select(F.input_file_name().alias("file"), F.col("value").alias("line"))


def stage_incremental(lines: DataFrame, table: str) -> int:
    """Restartable staging: stage only files not yet recorded as completely staged.

    Each run writes its files' rows to a new batch folder, then records those
    files in the table's completion log.  Readers see only logged batches, so a
    run stopped part-way leaves the previous table readable, and on restart
    the unlogged files are staged again whole (never appended twice).
    Returns the number of files staged by this run.
    """
    spark = lines.sparkSession
    done = completed_files(spark, table)
    todo = lines if done is None else lines.join(done.select("source_file_name"), "source_file_name", "left_anti")
    if todo.limit(1).count() == 0:
        return 0
    batch = uuid.uuid4().hex
    accepted, _ = stage_lines(todo, batch_id=batch)
    accepted.write.mode("errorifexists").parquet(f"{table}/batch={batch}")
    files = todo.select("source_file_name").distinct().withColumn("batch", F.lit(batch))
    files.write.mode("append").parquet(f"{table}/_completed")
    return spark.read.parquet(f"{table}/_completed").filter(F.col("batch") == batch).count()


def completed_files(spark: SparkSession, table: str) -> DataFrame | None:
    return read_if_present(spark, f"{table}/_completed")


def read_staged(spark: SparkSession, table: str) -> DataFrame:
    """The staging table: rows of completely staged files only."""
    done = completed_files(spark, table)
    if done is None:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in ["source_file_name"]))
    rows = spark.read.option("basePath", table).parquet(f"{table}/batch=*")
    return rows.join(done, ["source_file_name", "batch"], "left_semi").drop("batch")
