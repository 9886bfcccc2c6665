"""The fate of every source row: loaded, or why not.

A load that silently drops rows is found by accounts that must balance: every
stored row of a feed is a re-sent copy, rejected, rescinded, superseded by a
later correction, or loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster.plans.feeds import stage_lines
from roster.plans.source_layer import comp_source, job_source, org_source, stored
from roster.sources.tables import Tables

FATES = {"copy": "copies", "rejected": "rejected", "rescinded": "rescinded", "superseded": "superseded", "loaded": "loaded"}


def _copies(rows: DataFrame, *shown: str) -> DataFrame:
    """The ``shown`` columns of rows stored more than once, with ``_extra``, the number of copies beyond the first.

    The other columns are compared by two hashes of theirs, so that whole rows aren't
    shuffled.  Hashes pass over nulls, so which columns are null is hashed as well.
    """
    rest = [F.col(c) for c in rows.columns if c not in shown]
    nulls = F.concat(*[F.when(c.isNull(), "1").otherwise("0") for c in rest])
    hashes = [F.xxhash64(nulls, *rest).alias("_hash"), F.hash(*reversed(rest), nulls).alias("_check")]
    return rows.select(*shown, *hashes).groupBy(*shown, "_hash", "_check").agg((F.count(F.lit(1)) - 1).alias("_extra")).filter("_extra > 0")


def _audit_rows(rows: DataFrame, feed: str, date: str, row_id, fate, count=1) -> DataFrame:
    count = F.lit(count) if isinstance(count, int) else count
    return rows.select(
        F.lit(feed).alias("feed"),
        F.trunc(date, "month").alias("month"),
        row_id.alias("row_id"),
        fate.alias("fate"),
        count.cast("bigint").alias("stored_rows"),
    )


def transaction_fates(feed: str, raw: DataFrame, annotated: DataFrame) -> DataFrame:
    """Audit rows of a worker feed from its stored rows and its annotated source."""
    fate = F.when(F.col("idp_obsolete_date").isNotNull(), "rescinded").when(F.col("is_winner"), "loaded").otherwise("superseded")
    wid, date = F.col("transaction_wid"), "transaction_effective_date"
    return _audit_rows(annotated, feed, date, wid, fate).unionByName(
        _audit_rows(_copies(raw, "transaction_wid", date), feed, date, wid, F.lit("copy"), F.col("_extra"))
    )


def position_fates(lines: DataFrame) -> DataFrame:
    """Audit rows of the position feed's data lines; the last line of a position in a drop is loaded."""
    accepted, rejects = stage_lines(lines.distinct())
    place = F.struct("line_number", "source_file_name")
    last = accepted.groupBy(F.col("dt").alias("_dt"), F.col("position_id").alias("_id")).agg(F.max(place).alias("_last"))
    same = F.col("dt").eqNullSafe(F.col("_dt")) & (F.col("position_id") == F.col("_id"))
    fate = F.when(F.col("position_id").isNull(), "rejected").when(place == F.col("_last"), "loaded").otherwise("superseded")
    row_id = F.concat_ws(":", "source_file_name", "line_number")
    copies = _copies(lines.filter("line_number > 1"), "source_file_name", "line_number", "dt")
    return (
        _audit_rows(accepted.join(last, same, "left"), "position", "dt", row_id, fate)
        .unionByName(_audit_rows(rejects, "position", "dt", row_id, F.lit("rejected")))
        .unionByName(_audit_rows(copies, "position", "dt", row_id, F.lit("copy"), F.col("_extra")))
    )


def account_for_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each feed and month by their fate, from a stored audit table of every source row."""
    t = Tables(spark, root)
    audit = (
        transaction_fates("job", t.worker_job, job_source(t.worker_job, t.rescinds))
        .unionByName(transaction_fates("organization", t.worker_organization, org_source(t.worker_organization, t.rescinds)))
        .unionByName(transaction_fates("pay", t.worker_compensation, comp_source(t.worker_compensation, t.rescinds)))
        .unionByName(position_fates(t.feed_lines))
    )
    counts = [
        F.coalesce(F.sum(F.when(F.col("fate") == fate, F.col("stored_rows"))), F.lit(0)).alias(name) for fate, name in FATES.items()
    ]
    return stored(audit, "audit_feed_rows").groupBy("feed", "month").agg(F.sum("stored_rows").alias("received"), *counts)
