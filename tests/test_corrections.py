"""Winners among corrections against a plain loop over made-up transactions."""

import datetime as dt
import random
from collections import defaultdict

from roster.operators.temporal import annotate_corrections

SCHEMA = (
    "transaction_wid string, employee_id string, transaction_effective_date date, "
    "entered timestamp_ntz, seq int, idp_obsolete_date timestamp_ntz"
)


def _expected(rows):
    """(entry, sequence, wins, end date) by transaction id."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[1], row[2]].append(row)
    best = {}
    for key, members in groups.items():
        live = [r for r in members if r[5] is None]
        entry = max((r[3] for r in live if r[3]), default=None)
        seq = min((r[4] for r in live if r[3] == entry and entry and r[4] is not None), default=None)
        ids = [r[0] for r in live if entry and r[3] == entry and seq is not None and r[4] == seq]
        best[key] = (entry, seq, min(ids, default=None))
    out = {}
    for wid, worker, day, *_ in rows:
        entry, seq, winner = best[worker, day]
        later = [d for (w, d), b in best.items() if w == worker and d > day and b[2] is not None]
        end = min(later) - dt.timedelta(days=1) if later else dt.date(9999, 12, 31)
        out[wid] = (entry, seq, wid == winner, end if wid == winner else None)
    return out


def test_winners_and_end_dates_equal_a_plain_loop(spark):
    rng = random.Random(11)
    moments = [dt.datetime(2024, 1, day, 8, 0, 0, micro) for day in (1, 2) for micro in (0, 1)]
    rows = [
        (
            f"t{i:03d}",
            rng.choice(["pooled", "pooled", "pooled", "e1", "e2"]),
            dt.date(2024, 1, rng.randint(1, 12)),
            rng.choice([*moments, None]),
            rng.choice([1, 2, None]),
            rng.choice([None, None, None, moments[0]]),
        )
        for i in range(300)
    ]
    got = annotate_corrections(
        spark.createDataFrame(rows, SCHEMA), ["employee_id", "transaction_effective_date"], "entered", "seq", ["employee_id"]
    )
    found = {r["transaction_wid"]: (r["idp_max_entry_ts"], r["idp_min_seq_num"], r["is_winner"], r["idp_calc_end_date"]) for r in got.collect()}
    assert found == _expected(rows)
