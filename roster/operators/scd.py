"""Type-2 slowly changing dimensions without MERGE: each merge returns the next state.

Parquet has no in-place MERGE, so a merge is a pure function from the current
dimension and a snapshot to the next dimension, written to a new location
(never over its own input).  One full outer join of the current versions with
the snapshot classifies every key; each joined row then emits up to two
versions in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roster import OPEN_END
from roster.functions.hashing import row_hash, surrogate_key

INITIAL_VALID_FROM = "1900-01-01"
SCD_COLUMNS = ["valid_from", "valid_to", "is_current", "hash_diff"]


def _version(cols: Sequence[str], side: str, valid_from, valid_to, is_current) -> F.Column:
    return F.struct(
        *[F.col(f"{side}.{c}").alias(c) for c in cols],
        valid_from.alias("valid_from"),
        valid_to.alias("valid_to"),
        is_current.alias("is_current"),
        F.col(f"{side}.hash_diff").alias("hash_diff"),
    )


def scd2_merge(
    dim: DataFrame | None,
    snapshot: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    load_date: str,
    initial_valid_from: str | None = INITIAL_VALID_FROM,
) -> DataFrame:
    """Merge one full snapshot into a type-2 dimension as of ``load_date``.

    Changed hash: the current version is closed the day before the load and a
    new one opens on it (a change on the version's own start day replaces the
    version).  New key: inserted from the load date.  Missing key: closed.
    Unchanged: kept.  NULL keys are dropped.  On the first load (``dim`` is
    None) versions start at ``initial_valid_from``.  ``snapshot`` must hold one
    row per key.  Result columns: ``surrogate_key``, keys, tracked,
    ``valid_from``, ``valid_to``, ``is_current``, ``hash_diff``.
    """
    cols = list(keys) + [c for c in tracked if c not in keys]
    snap = snapshot.select(*cols)
    for k in keys:
        snap = snap.filter(F.col(k).isNotNull())
    snap = snap.withColumn("hash_diff", row_hash(tracked))
    open_end = F.to_date(F.lit(OPEN_END))
    d = F.to_date(F.lit(load_date))
    if dim is None:
        start = F.to_date(F.lit(initial_valid_from or load_date))
        out = snap.select(*cols, start.alias("valid_from"), open_end.alias("valid_to"), F.lit(True).alias("is_current"), "hash_diff")
        return out.withColumn("surrogate_key", surrogate_key(*keys, "valid_from")).select("surrogate_key", *cols, *SCD_COLUMNS)
    closed = dim.filter(~F.col("is_current")).select(*cols, *SCD_COLUMNS)
    cur = dim.filter(F.col("is_current")).select(F.struct(*cols, *SCD_COLUMNS).alias("c"), *[F.col(k).alias(f"_k_{k}") for k in keys])
    new = snap.select(F.struct(*cols, "hash_diff").alias("n"), *[F.col(k).alias(f"_n_{k}") for k in keys])
    cond = None
    for k in keys:
        e = cur[f"_k_{k}"] == new[f"_n_{k}"]
        cond = e if cond is None else cond & e
    j = cur.join(new, cond, "full_outer")
    has_c, has_n = F.col("c").isNotNull(), F.col("n").isNotNull()
    same = has_c & has_n & (F.col("c.hash_diff") == F.col("n.hash_diff"))
    same_day = has_c & (F.col("c.valid_from") >= d)
    day_before = F.date_sub(d, 1)
    keep_old = _version(cols, "c", F.col("c.valid_from"), F.col("c.valid_to"), F.col("c.is_current"))
    close_old = _version(cols, "c", F.col("c.valid_from"), day_before, F.lit(False))
    open_new = _version(cols, "n", d, open_end, F.lit(True))
    first = F.when(same, keep_old).when(has_c & ~same_day, close_old)
    second = F.when(has_n & ~same, open_new)
    versions = j.select(F.explode(F.filter(F.array(first, second), lambda v: v.isNotNull())).alias("v")).select("v.*")
    out = closed.unionByName(versions)
    return out.withColumn("surrogate_key", surrogate_key(*keys, "valid_from")).select("surrogate_key", *cols, *SCD_COLUMNS)


def merge_drops(
    drops: DataFrame,
    drop_col: str,
    keys: Sequence[str],
    tracked: Sequence[str],
    out_dir: str,
    initial_valid_from: str = INITIAL_VALID_FROM,
) -> DataFrame:
    """Merge every dated drop of a reference feed in order, writing each state anew.

    Only the list of drop dates reaches the Spark driver.  Each state is written to
    ``out_dir/state_<n>`` and re-read, so a merge never reads the location it
    writes and the plan does not grow with the number of drops.
    """
    spark = drops.sparkSession
    dates = [r[0] for r in drops.select(drop_col).distinct().orderBy(drop_col).collect()]
    dim = None
    for i, d in enumerate(dates):
        snap = drops.filter(F.col(drop_col) == F.lit(d))
        dim = scd2_merge(dim, snap, keys, tracked, d.isoformat(), initial_valid_from)
        path = f"{out_dir}/state_{i:04d}"
        dim.write.mode("errorifexists").parquet(path)
        dim = spark.read.parquet(path)
    return dim


def history_of_drops(
    drops: DataFrame,
    drop_col: str,
    keys: Sequence[str],
    tracked: Sequence[str],
    initial_valid_from: str = INITIAL_VALID_FROM,
) -> DataFrame:
    """The dimension that merging every dated drop in order gives, found in one pass.

    A version is a run of neighbouring drops that hold a key with the same tracked
    values; one sort per key finds where runs start and end.  Nothing is written, and
    no state is read again.  ``drops`` holds at most one row per key and drop.
    """
    dates = drops.agg(F.sort_array(F.collect_set(drop_col))).scalar()
    cols = list(keys) + [c for c in tracked if c not in keys]
    rows = drops.dropna(subset=list(keys)).select(*cols, drop_col, row_hash(tracked).alias("hash_diff"))
    rows = rows.withColumn("_dates", dates).withColumn("_place", F.array_position("_dates", F.col(drop_col)).cast("int"))
    w = Window.partitionBy(*keys).orderBy("_place")
    goes_on = (F.lead("_place").over(w) == F.col("_place") + 1) & (F.lead("hash_diff").over(w) == F.col("hash_diff"))
    came_on = (F.lag("_place").over(w) == F.col("_place") - 1) & (F.lag("hash_diff").over(w) == F.col("hash_diff"))
    rows = rows.select("*", F.coalesce(goes_on, F.lit(False)).alias("_goes_on"), F.coalesce(came_on, F.lit(False)).alias("_came_on"))
    last = F.min(F.when(~F.col("_goes_on"), F.col("_place"))).over(w.rowsBetween(0, Window.unboundedFollowing))
    runs = rows.withColumn("_next", F.get("_dates", last)).filter(~F.col("_came_on"))
    first = F.when(F.col("_place") == 1, F.to_date(F.lit(initial_valid_from))).otherwise(F.col(drop_col))
    runs = runs.withColumns(
        {
            "valid_from": first,
            "valid_to": F.coalesce(F.date_sub("_next", 1), F.to_date(F.lit(OPEN_END))),
            "is_current": F.col("_next").isNull(),
        }
    )
    return runs.withColumn("surrogate_key", surrogate_key(*keys, "valid_from")).select("surrogate_key", *cols, *SCD_COLUMNS)


def versions_from_updates(
    rows: DataFrame,
    keys: Sequence[str],
    updated_col: str,
    initial_valid_from: str = INITIAL_VALID_FROM,
) -> DataFrame:
    """Type-2 versions where each row is a dated update of its key.

    Versions are ordered by ``updated_col``; a version starts on the date of
    its update (the first at ``initial_valid_from``); two updates on one date
    keep the later.  A grouped ``max_by`` per key and date reduces the rows
    before the per-key window.
    """
    day = F.to_date(F.col(updated_col))
    others = [c for c in rows.columns if c not in keys]
    per_day = rows.groupBy(*keys, day.alias("_day")).agg(F.max_by(F.struct(*others), F.col(updated_col)).alias("x"))
    per_day = per_day.select(*keys, "_day", "x.*")
    w = Window.partitionBy(*keys).orderBy("_day")
    first = F.lag("_day").over(w).isNull()
    out = per_day.withColumn("valid_from", F.when(first, F.to_date(F.lit(initial_valid_from))).otherwise(F.col("_day")))
    nxt = F.lead("_day").over(w)
    out = out.withColumn("valid_to", F.coalesce(F.date_sub(nxt, 1), F.to_date(F.lit(OPEN_END))))
    out = out.withColumn("is_current", nxt.isNull()).drop("_day")
    return out.withColumn("surrogate_key", surrogate_key(*keys, "valid_from"))
