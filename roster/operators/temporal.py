"""Transaction resolution and time-travel operators.

Every operator here is a composition of joins, aggregates and windows.  The
windows that order an entity's history are partitioned by the entity key and
run on resolved rows (one per entity and business date), so a group's size is
bounded by the number of distinct dates, even for an entity that carries a
large share of the raw rows.  Raw rows are only ever grouped by the finer
(entity, business date) key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roster import OPEN_END
from roster.functions.dates import month_end_of_index, month_index

_UNBOUNDED = Window.unboundedPreceding


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def rescind_moments(rescinds: DataFrame, table_code: str, id_col: str = "workday_id") -> DataFrame:
    """One row per rescinded id of one feed: ``(workday_id, idp_obsolete_date)``.

    The list is reduced to the earliest rescind per id before it is joined, so
    repeated rescinds never multiply transactions.  Only rows whose trimmed,
    upper-cased ``idp_table`` equals ``table_code`` apply.
    """
    return (
        rescinds.filter(F.upper(F.trim(F.col("idp_table"))) == table_code)
        .groupBy(F.col(id_col).alias("workday_id"))
        .agg(F.min("rescinded_moment").alias("idp_obsolete_date"))
    )


def apply_rescinds(txns: DataFrame, rescinds: DataFrame, table_code: str, id_col: str = "transaction_wid") -> DataFrame:
    """Add ``idp_obsolete_date``: when this feed's rescind list cancels the row.

    Rows are kept; a row is live when the column is NULL.  The reduced rescind
    list is joined on the transaction id; the planner broadcasts it when its
    size allows and sort-merges otherwise.
    """
    r = rescind_moments(rescinds, table_code)
    joined = txns.join(r, txns[id_col] == r["workday_id"], "left")
    return joined.drop(r["workday_id"])


def annotate_corrections(
    txns: DataFrame,
    keys: Sequence[str],
    entry_col: str,
    seq_col: str | None,
    history_keys: Sequence[str],
    date_col: str = "transaction_effective_date",
    id_col: str = "transaction_wid",
) -> DataFrame:
    """Mark the row that wins each group of corrections, and end it before the next winner.

    Within each ``keys`` group (entity and business date), among live rows:
    ``idp_max_entry_ts`` is the latest entry time, ``idp_min_seq_num`` the
    lowest sequence number at that time, and ``is_winner`` marks the live row
    with both and the lowest id.  Rescinded rows never win and never move the
    maxima, so rescinding a correction brings back the row it replaced.
    ``idp_calc_end_date``, on winners only, is the day before the next winner's
    date of the same ``history_keys``, else ``9999-12-31``.

    The winners come from one partial aggregate, so no task sorts a whole
    group.  They are joined back to the transactions, where adaptive execution
    splits the rows of an entity that holds a large share of them.
    """
    age = F.to_timestamp_ntz(F.lit("9999-12-31 00:00:00")) - F.col(entry_col)
    seq = F.lit(0) if seq_col is None else F.col(seq_col)
    nulls_last = [part for c in (age, seq, F.col(id_col)) for part in (c.isNull(), c)]
    best = F.min(F.struct(F.struct(*nulls_last).alias("order"), F.col(entry_col).alias("entry"), seq.alias("seq"), F.col(id_col).alias("id")))
    live = txns.filter(F.col("idp_obsolete_date").isNull())
    groups = live.groupBy(*keys).agg(best.alias("_best")).select(
        *keys,
        F.col("_best.entry").alias("idp_max_entry_ts"),
        F.when(F.col("_best.entry").isNotNull(), F.col("_best.seq")).alias("idp_min_seq_num"),
        F.col("_best.id").alias("_winner"),
    )
    won = F.col("idp_max_entry_ts").isNotNull() & F.col("idp_min_seq_num").isNotNull() & F.col("_winner").isNotNull()
    ended = effective_intervals(groups.withColumn("_won", won), [*history_keys, "_won"], date_col, "_end")
    ended = ended.select(*[F.col(k).alias(f"_group_{k}") for k in keys], "idp_max_entry_ts", "idp_min_seq_num", "_winner", "_end")
    same_group = [F.col(k).eqNullSafe(F.col(f"_group_{k}")) for k in keys]
    rows = txns.join(ended, same_group, "left")
    wins = F.col("idp_obsolete_date").isNull() & (F.col(entry_col) == F.col("idp_max_entry_ts")) & (F.col(id_col) == F.col("_winner"))
    if seq_col is not None:
        wins = wins & (F.col(seq_col) == F.col("idp_min_seq_num"))
    rows = rows.withColumn("is_winner", F.coalesce(wins, F.lit(False)))
    rows = rows.withColumn("idp_calc_end_date", F.when(F.col("is_winner"), F.col("_end")))
    return rows.drop("_winner", "_end", *[f"_group_{k}" for k in keys], *(["idp_min_seq_num"] if seq_col is None else []))


def drop_copies(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Keep one row per id where re-sent copies repeat a row exactly."""
    w = Window.partitionBy(*id_cols).orderBy(*_cols(id_cols))
    return df.withColumn("_copy", F.row_number().over(w)).filter(F.col("_copy") == 1).drop("_copy")


def effective_intervals(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    end_col: str = "effective_to",
) -> DataFrame:
    """End each row the day before the key's next row, else ``9999-12-31``.

    Run this on resolved rows only (one per key and date), so the next date is
    the next *winning* date.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(date_col))
    nxt = F.lead(F.col(date_col)).over(w)
    return df.withColumn(end_col, F.coalesce(F.date_sub(nxt, 1), F.to_date(F.lit(OPEN_END))))


def flag_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column], flag: str = "is_current_job_row") -> DataFrame:
    """True on exactly one row per key: the first by ``order`` (give descending orders)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(flag, F.row_number().over(w) == 1)


def prior_values(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str], prefix: str = "prior_") -> DataFrame:
    """Add ``prior_<col>`` from the key's previous row; all lags share one sort."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.select("*", *[F.lag(F.col(c)).over(w).alias(prefix + c) for c in cols])


def asof_join(
    left: DataFrame,
    rights: dict[str, DataFrame],
    keys: Sequence[str],
    left_date: str,
    right_dates: dict[str, str],
) -> DataFrame:
    """Attach to each left row the latest row of each right side dated on or before it.

    Each right side must hold at most one row per key and date.  The result
    has the left columns plus one struct column per right side (NULL when no
    right row qualifies).  Right rows are carried whole as structs, so a newer
    row's NULL field replaces an older value; left rows are never multiplied.

    Implementation: all sides are unioned and one window per key, ordered by
    date with right rows before left rows on the same day, carries the last
    non-NULL struct of each side forward.  This replaces a range join, which
    would compare every pair of rows of a key.
    """
    names = list(rights)
    left_struct = F.struct(*[F.col(c) for c in left.columns])
    left_type = left.select(left_struct.alias("s")).schema["s"].dataType
    key_cols = [F.col(k) for k in keys]
    pieces = [
        left.select(
            *key_cols,
            F.col(left_date).alias("_d"),
            F.lit(1).alias("_tag"),
            left_struct.alias("_left"),
            *[F.lit(None).alias(n) for n in names],
        )
    ]
    right_types = {}
    for n in names:
        r = rights[n]
        right_types[n] = r.select(F.struct(*[F.col(c) for c in r.columns]).alias("s")).schema["s"].dataType
    for n in names:
        r = rights[n]
        pieces.append(
            r.select(
                *[F.col(k) for k in keys],
                F.col(right_dates[n]).alias("_d"),
                F.lit(0).alias("_tag"),
                F.lit(None).cast(left_type).alias("_left"),
                *[
                    (F.struct(*[F.col(c) for c in r.columns]) if m == n else F.lit(None).cast(right_types[m])).alias(m)
                    for m in names
                ],
            )
        )
    pieces[0] = pieces[0].select(
        *keys, "_d", "_tag", "_left", *[F.col(n).cast(right_types[n]).alias(n) for n in names]
    )
    stacked = pieces[0]
    for p in pieces[1:]:
        stacked = stacked.unionByName(p)
    w = Window.partitionBy(*keys).orderBy(F.col("_d"), F.col("_tag")).rowsBetween(_UNBOUNDED, Window.currentRow)
    carried = stacked.select(
        "_tag", "_left", *[F.last(F.col(n), ignorenulls=True).over(w).alias(n) for n in names]
    ).filter(F.col("_tag") == 1)
    return carried.select("_left.*", *names)


def month_end_spine(as_of: str, n: int = 24) -> list[str]:
    """The last ``n`` month-ends on or before ``as_of``, oldest first (ISO strings)."""
    import datetime as _dt

    d = _dt.date.fromisoformat(as_of)
    nxt = (d.replace(day=1) + _dt.timedelta(days=32)).replace(day=1)
    end = d if nxt - _dt.timedelta(days=1) == d else d.replace(day=1) - _dt.timedelta(days=1)
    out = []
    y, m = end.year, end.month
    for _ in range(n):
        first_next = _dt.date(y + (m // 12), m % 12 + 1, 1)
        out.append((first_next - _dt.timedelta(days=1)).isoformat())
        y, m = (y, m - 1) if m > 1 else (y - 1, 12)
    return sorted(out)


def snapshot_expand(
    history: DataFrame,
    from_col: str,
    to_col: str,
    first_snapshot: str,
    last_snapshot: str,
    out_col: str = "snapshot_date",
) -> DataFrame:
    """Repeat each history row once per month-end inside its interval and the window.

    The window is the month-ends from ``first_snapshot`` to ``last_snapshot``.
    The month-ends covered by ``[from, to]`` are generated with ``sequence`` and
    exploded, which replaces a range join between snapshot dates and history.
    Intervals are clipped to the window before ``sequence`` so open ends never
    reach year 10000.
    """
    lo = F.greatest(F.col(from_col), F.to_date(F.lit(first_snapshot)))
    hi = F.least(F.col(to_col), F.to_date(F.lit(last_snapshot)))
    first_i = month_index(lo)
    last_i = month_index(hi) - F.when(F.last_day(hi) == hi, 0).otherwise(1)
    months = F.when(first_i <= last_i, F.sequence(first_i, last_i)).otherwise(F.array().cast("array<int>"))
    exploded = history.withColumn("_m", F.explode(months))
    return exploded.withColumn(out_col, month_end_of_index(F.col("_m"))).drop("_m")


def interval_overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_from: str,
    left_to: str,
    right_from: str,
    right_to: str,
) -> DataFrame:
    """Left join of two histories on overlapping intervals, giving each intersection.

    Each side must have non-overlapping intervals per key (a history).  Output
    columns: the keys, ``overlap_from``, ``overlap_to``, struct columns ``l``
    and ``r``.  A left interval that overlaps nothing gives one row with its
    own bounds and ``r`` NULL.

    Implementation: a sweep.  Every start, and every day after an end, on
    either side is a breakpoint; each side is read once, as its start rows
    (carrying the row) and end markers.  ``asof_merge`` carries the rows in
    force to every breakpoint, and consecutive breakpoints bound the
    segments.  No pair of rows of a key is ever enumerated.
    """
    k = list(keys)

    def side(df: DataFrame, f: str, t: str, name: str) -> DataFrame:
        row = F.struct(*[F.col(c) for c in df.columns])
        marks = F.array(
            F.struct(F.col(f).alias("_b"), row.alias(name)),
            F.struct(F.date_add(F.col(t), 1).alias("_b"), F.lit(None).cast(row_type(df)).alias(name)),
        )
        return df.select(*k, F.inline(marks)).filter(F.col("_b").isNotNull())

    def row_type(df: DataFrame):
        return df.select(F.struct(*[F.col(c) for c in df.columns]).alias("s")).schema["s"].dataType

    merged = asof_merge({"l": side(left, left_from, left_to, "l"), "r": side(right, right_from, right_to, "r")}, k, "_b", "_b")
    l_in = F.col("l").isNotNull() & (F.col("_b") <= F.col(f"l.{left_to}"))
    r_in = F.col("r").isNotNull() & (F.col("_b") <= F.col(f"r.{right_to}"))
    seg = merged.select(*k, "_b", F.when(l_in, F.col("l")).alias("l"), F.when(r_in, F.col("r")).alias("r"))
    w = Window.partitionBy(*k).orderBy("_b")
    seg = seg.withColumn("_next", F.lead("_b").over(w)).filter(F.col("l").isNotNull())
    per_left = Window.partitionBy(*k, F.col(f"l.{left_from}"))
    seg = seg.select(
        "*",
        F.max(F.col("r").isNotNull()).over(per_left).alias("_any"),
        F.row_number().over(per_left.orderBy("_b")).alias("_nth"),
    )
    hit = F.col("r").isNotNull()
    keep = hit | (~F.col("_any") & (F.col("_nth") == 1))
    seg_end = F.least(F.coalesce(F.date_sub(F.col("_next"), 1), F.to_date(F.lit(OPEN_END))), F.col(f"l.{left_to}"))
    return seg.filter(keep).select(
        *k,
        F.when(hit, F.col("_b")).otherwise(F.col(f"l.{left_from}")).alias("overlap_from"),
        F.when(hit, seg_end).otherwise(F.col(f"l.{left_to}")).alias("overlap_to"),
        "l",
        "r",
    )


def fill_interval_gaps(
    history: DataFrame,
    keys: Sequence[str],
    from_col: str,
    is_out: Column,
    is_in: Column,
) -> DataFrame:
    """Filler intervals between spells: each run of 'out' rows followed by an 'in' row.

    Returns keys, ``gap_from`` (first 'out' row's date + 1 day), ``gap_to``
    (returning row's date - 1 day) and ``return_date``.  Runs not followed by a
    return give nothing; empty gaps are dropped.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("_f"))
    df = history.select(*keys, F.col(from_col).alias("_f"), is_out.alias("_out"), is_in.alias("_in"))
    df = df.withColumn("_prev_out", F.coalesce(F.lag("_out").over(w), F.lit(False)))
    run_start = F.when(F.col("_out") & ~F.col("_prev_out"), F.col("_f"))
    df = df.withColumn("_run_start", run_start)
    df = df.withColumn(
        "_last_start",
        F.last("_run_start", ignorenulls=True).over(
            Window.partitionBy(*keys).orderBy(F.col("_f")).rowsBetween(_UNBOUNDED, Window.currentRow)
        ),
    )
    ret = df.filter(F.col("_in") & F.col("_prev_out"))
    out = ret.select(
        *keys,
        F.date_add(F.col("_last_start"), 1).alias("gap_from"),
        F.date_sub(F.col("_f"), 1).alias("gap_to"),
        F.col("_f").alias("return_date"),
    )
    return out.filter(F.col("gap_from") <= F.col("gap_to"))


def run_start_of_last(
    history: DataFrame,
    keys: Sequence[str],
    from_col: str,
    attrs: dict[str, str],
) -> DataFrame:
    """For each key, the date its final unbroken run of each attribute began.

    ``attrs`` maps an output column to an attribute column.  Values compare
    exactly with NULL equal to NULL; a change away and back starts a new run.
    Returns one row per key (its latest row).
    """
    w = Window.partitionBy(*keys).orderBy(F.col(from_col))
    run = Window.partitionBy(*keys).orderBy(F.col(from_col)).rowsBetween(_UNBOUNDED, Window.currentRow)
    df = history
    outs = []
    for out, a in attrs.items():
        changed = ~F.coalesce(F.col(a).eqNullSafe(F.lag(F.col(a)).over(w)), F.lit(False))
        first = F.lag(F.col(from_col)).over(w).isNull()
        df = df.withColumn(f"_chg_{out}", first | changed)
    for out, a in attrs.items():
        df = df.withColumn(out, F.last(F.when(F.col(f"_chg_{out}"), F.col(from_col)), ignorenulls=True).over(run))
        outs.append(out)
    latest = Window.partitionBy(*keys).orderBy(F.col(from_col).desc())
    df = df.withColumn("_rn", F.row_number().over(latest)).filter(F.col("_rn") == 1)
    return df.select(*keys, *outs)


def asof_merge(
    sides: dict[str, DataFrame],
    keys: Sequence[str],
    date_col: str,
    date_out: str = "effective_date",
) -> DataFrame:
    """One row per key and date found on any side, with each carried column in force.

    Each side is a DataFrame with the keys, ``date_col`` and one or more struct
    columns (NULL where the row does not set that column).  Each side holds at
    most one row per key and date.  For every date on some side, the result
    carries the latest non-NULL value of every struct column dated on or before
    it.  One union, one window per key: the change-date spine and all as-of
    lookups come out of the same sort.
    """
    stacked = None
    carried: list[str] = []
    for i, (name, df) in enumerate(sides.items()):
        cols = [c for c in df.columns if c not in (*keys, date_col)]
        carried += [c for c in cols if c not in carried]
        part = df.select(*keys, F.col(date_col).alias(date_out), F.lit(i).alias("_tag"), *cols)
        stacked = part if stacked is None else stacked.unionByName(part, allowMissingColumns=True)
    # A range frame makes all rows of one date peers, so every row of that date
    # sees every same-day value; each column is set by at most one row a day.
    run = Window.partitionBy(*keys).orderBy(F.col(date_out)).rangeBetween(_UNBOUNDED, Window.currentRow)
    last_of_day = Window.partitionBy(*keys, date_out).orderBy(F.col("_tag"))
    out = stacked.select(
        *keys,
        date_out,
        F.row_number().over(last_of_day).alias("_rn"),
        *[F.last(F.col(n), ignorenulls=True).over(run).alias(n) for n in carried],
    )
    return out.filter(F.col("_rn") == 1).drop("_rn")
