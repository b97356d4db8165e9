"""Outcome feed jobs match their reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from creditlens.plans import outcome_jobs as O
from helpers import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    (O.outcome_change_history, O.OUTCOME_CHANGE_HISTORY_SQL, False),
    (O.apply_default_updates, O.APPLY_DEFAULT_UPDATES_SQL, False),
    (O.outcome_transition_matrix, O.OUTCOME_TRANSITION_MATRIX_SQL, False),
    (O.default_update_audit, O.DEFAULT_UPDATE_AUDIT_SQL, False),
    (O.outcome_update_lag_by_source, O.OUTCOME_UPDATE_LAG_BY_SOURCE_SQL, True),
    (O.outcome_update_reconciliation, O.OUTCOME_UPDATE_RECONCILIATION_SQL, True),
    (O.money_weighted_vintage_curves, O.MONEY_WEIGHTED_VINTAGE_CURVES_SQL, True),
    (O.npl_movement_statement, O.NPL_MOVEMENT_STATEMENT_SQL, True),
    (O.vintage_default_curves, O.VINTAGE_DEFAULT_CURVES_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium_dir, job, sql, ordered):
    actual = spark_rows(job(spark, medium_dir))
    expected = duck_rows(duck(medium_dir), sql)
    assert_same_rows(actual, expected, ordered=ordered)


def test_replaying_updates_changes_nothing(spark, small_dir):
    first = spark_rows(O.apply_default_updates(spark, small_dir))
    again = spark_rows(O.apply_default_updates(spark, small_dir))
    assert_same_rows(again, first)


def test_vintage_curves_never_fall(spark, small_dir):
    rows = O.vintage_default_curves(spark, small_dir).collect()
    by_cohort = {}
    for r in rows:
        by_cohort.setdefault(r["cohort_month"], []).append(r["defaulted"])
    assert all(v == sorted(v) and len(v) == 18 for v in by_cohort.values())


def test_outcome_history_matches_brute_force_on_a_hot_loan(spark):
    import datetime as dt
    import random

    from creditlens.operators.outcomes import outcome_history

    # Made-up feed: one loan with many updates spread over hours and crowded into one hour,
    # a same-instant conflict, a redelivered copy, a null outcome and a single-update loan.
    rng = random.Random(7)
    base = dt.datetime(2025, 3, 1, 10, 0, 0)
    rows = []
    uid = 0
    for i in range(400):
        uid += 1
        minutes = rng.choice([rng.randrange(0, 60), rng.randrange(0, 60 * 48)])
        rows.append((uid, 1, rng.choice([0, 1]), base + dt.timedelta(minutes=minutes), "servicing"))
    rows.append((uid + 1, 1, 1, base, "bureau"))
    rows.append((uid + 2, 1, 0, base, "manual"))
    rows.append(rows[5])
    rows.append((uid + 3, 1, None, base + dt.timedelta(hours=3), "manual"))
    rows.append((uid + 4, 2, 0, base, "servicing"))
    df = spark.createDataFrame(rows, "update_id long, ID long, IsDefault int, observed_at timestamp, source string")

    expected = {}
    messages = {r[0]: r for r in rows if r[2] is not None}
    for loan in {r[1] for r in messages.values()}:
        seq = sorted((r for r in messages.values() if r[1] == loan), key=lambda r: (r[3], r[0]))
        flips = sum(1 for a, b in zip(seq, seq[1:]) if a[2] != b[2])
        expected[loan] = (len(seq), seq[0][3], seq[-1][3], flips, any(r[2] == 1 for r in seq), seq[-1][2])
    got = {
        r["ID"]: (r["updates"], r["first_observed_at"], r["last_observed_at"], r["flips"], r["ever_defaulted"],
                  r["last_is_default"])
        for r in outcome_history(df).collect()
    }
    assert got == expected
