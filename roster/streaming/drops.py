"""Stream delimited feed files as they land and stage each file once.

Extract files land under ``<landing>/dt=YYYY-MM-DD/<FEED>_<name>.<stamp>.csv``.
A stream of their lines feeds ``foreachBatch``, which numbers the lines of each
file, parses them and appends the accepted rows.  The stream's checkpoint
records which files were consumed, and the append skips lines already present,
so a stopped intake can be restarted at any time and every file is staged
exactly once, even if it is delivered again under the same name.
``availableNow`` processes what has landed and stops, which fits a nightly
schedule.

Large files are read in blocks by many tasks; no task holds a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roster.plans.feeds import stage_lines
from roster.session import run_dir
from roster.sources.sinks import append_new


def number_lines(landed: DataFrame) -> DataFrame:
    """Feed lines (source_file_name, dt, line_number, line) of stored file blocks.

    ``landed`` holds ``path``, ``block`` (its first byte), ``seq`` (ascending
    within a block) and ``line``.  A line's number is its place in its block
    plus the lines of the blocks before it.
    """
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = landed.groupBy("path", "block").agg(F.min("seq").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    name = F.regexp_extract("path", r"(dt=\d{4}-\d{2}-\d{2}/[^/]+)$", 1)
    return landed.join(blocks, ["path", "block"]).select(
        name.alias("source_file_name"),
        F.to_date(F.regexp_extract(name, r"^dt=(\d{4}-\d{2}-\d{2})/", 1)).alias("dt"),
        (F.col("_before") + F.col("seq") - F.col("_first") + 1).cast("int").alias("line_number"),
        "line",
    )


def stage_stream(spark: SparkSession, landing: str, table: str, rejects_table: str, checkpoint: str) -> None:
    """Stage every landed file not yet staged, then stop (restartable, exactly once per file)."""
    lines = (
        spark.readStream.format("text")
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", True)
        .load(landing)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("value").alias("line"),
        )
    )

    def stage_batch(batch: DataFrame, batch_id: int) -> None:
        # Stored first: blocks and sequence numbers may differ if the files are read again.
        landed = f"{run_dir(spark, 'landed')}/lines"
        batch.withColumn("seq", F.monotonically_increasing_id()).write.parquet(landed)
        accepted, rejects = stage_lines(number_lines(spark.read.parquet(landed)), batch_id=f"stream-{batch_id}")
        append_new(accepted, table, ["source_file_name", "line_number"])
        append_new(rejects, rejects_table, ["source_file_name", "line_number"])

    query = (
        lines.writeStream.foreachBatch(stage_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
