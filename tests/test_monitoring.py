"""Drift, survival and as-of joins against plain Python over the test tables and small made-up frames."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from creditlens.operators import drift, history, survival
from creditlens.plans import book_jobs, cleaning_jobs, monitoring_jobs
from creditlens.schema import APPLICATION_COLUMNS, APPLICATION_SCHEMA

DAY = timedelta(days=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def table_dir(request, data_root):
    return f"{data_root}/{request.param}"


def _at_or_below(values: list[float], k: int) -> float:
    ordered = sorted(values, key=lambda v: (math.isnan(v), v))
    return ordered[math.ceil(k * len(ordered) / 10) - 1]


def _index(baseline: list, later: list, numeric: bool) -> float:
    """The stability index from its definition, bin by bin."""
    if numeric:
        baseline, later = ([None if v is None else float(v) for v in side] for side in (baseline, later))
        known = [v for v in baseline if v is not None]
        cuts = [_at_or_below(known, k) for k in range(1, 10)] if known else []

        def below(v):
            return None if v is None else sum(c < v or (math.isnan(v) and not math.isnan(c)) for c in cuts)

        baseline, later = [below(v) for v in baseline], [below(v) for v in later]
    a, b = Counter(later), Counter(baseline)
    shares = [(max(a[x] / len(later), 0.0001), max(b[x] / max(len(baseline), 1), 0.0001)) for x in a | b]
    return sum((x - y) * math.log(x / y) for x, y in shares)


def test_feature_drift_equals_its_definition(spark, table_dir):
    clean = cleaning_jobs.clean_frame(spark, table_dir).collect()
    baseline = [r for r in clean if r["applied_at"] < datetime(2025, 10, 1)]
    months = defaultdict(list)
    for r in clean:
        if r["applied_at"] >= datetime(2025, 10, 1):
            months[r["applied_at"].date().replace(day=1)].append(r)
    found = {(r["feature"], r["month"]): r for r in monitoring_jobs.feature_drift_by_month(spark, table_dir).collect()}
    assert len(found) == 38 * len(months)
    text = {f.name for f in APPLICATION_SCHEMA if f.dataType.simpleString() == "string"}
    for (feature, month), r in found.items():
        assert r["loans"] == len(months[month])
        expected = _index([x[feature] for x in baseline], [x[feature] for x in months[month]], feature not in text)
        assert r["stability_index"] == pytest.approx(expected, abs=1e-9), feature


def test_drift_with_nan_ties_and_bins_found_on_one_side(spark):
    nan = float("nan")
    rows = [(None, v, t) for v, t in zip([1.0, 1.0, 1.0, 2.0, nan, None, 5.0, 5.0], "aabbb c")] + [
        (p, v, t) for p in (1, 2) for v, t in [(nan, "a"), (9.0, None), (0.5 * p, "new"), (1.0, "a")]
    ]
    found = drift.stability_by_period(spark.createDataFrame(rows, "p int, number double, text string"), ["number", "text"], F.col("p"))
    for r in found.collect():
        column = 1 if r["feature"] == "number" else 2
        expected = _index([x[column] for x in rows if x[0] is None], [x[column] for x in rows if x[0] == r["period"]], column == 1)
        assert r["stability_index"] == pytest.approx(expected, abs=1e-12) and r["rows"] == 4


def test_drift_without_a_baseline(spark):
    found = drift.stability_by_period(spark.createDataFrame([(1, 2.0)], "p int, number double"), ["number"], F.col("p")).collect()
    assert [r["stability_index"] for r in found] == [pytest.approx((1 - 0.0001) * math.log(10_000))]


def test_survival_curves_follow_every_loan(spark, table_dir):
    clean = {r["ID"]: r for r in cleaning_jobs.clean_frame(spark, table_dir).collect()}
    seen = defaultdict(list)
    for r in spark.read.parquet(f"{table_dir}/default_updates.parquet").collect():
        if r["ID"] in clean and r["IsDefault"] in (0, 1) and r["observed_at"] >= clean[r["ID"]]["applied_at"]:
            seen[r["ID"]].append((r["observed_at"], r["IsDefault"]))
    lives = defaultdict(list)
    for i, outcomes in seen.items():
        defaults = [at for at, d in outcomes if d]
        end = min(defaults) if defaults else max(at for at, _ in outcomes)
        lives[clean[i]["Loan_Contract_Type"]].append(((end - clean[i]["applied_at"]) // DAY, bool(defaults)))
    expected = {}
    for kind, ends in lives.items():
        left = 1.0
        for day in sorted({d for d, defaulted in ends if defaulted}):
            at_risk, defaults = sum(d >= day for d, _ in ends), sum(d == day and x for d, x in ends)
            left *= 1 - defaults / at_risk
            expected[kind, day] = (at_risk, defaults, pytest.approx(left))
    found = monitoring_jobs.default_survival_curves(spark, table_dir).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in found} == expected and len(found) == len(expected)


def test_survival_ignores_updates_before_the_application_and_repeats(spark):
    start = datetime(2025, 1, 1)
    loans = spark.createDataFrame([(1, start, "x"), (2, start, "x"), (3, start, "x"), (4, start, None)], "ID long, applied_at timestamp, kind string")
    updates = [(1, 1, start - DAY), (1, 0, start + 9 * DAY), (2, 1, start + 3 * DAY), (2, 1, start + 2 * DAY), (3, 0, start + 2 * DAY), (3, None, start + 9 * DAY), (4, 1, start)]
    feed = spark.createDataFrame(updates * 2, "ID long, IsDefault int, observed_at timestamp")
    found = survival.survival_curves(survival.observed_lifetimes(loans, feed, ["kind"]), "kind").collect()
    assert {tuple(r)[:4]: r[4] for r in found} == {("x", 2, 3, 1): pytest.approx(2 / 3), (None, 0, 1, 1): 0.0}


def _nulls_first(row) -> tuple:
    return tuple((v is not None, v.encode() if isinstance(v, str) else v or 0) for v in row)


def test_outcomes_meet_the_application_of_their_time(spark, table_dir):
    versions = defaultdict(list)
    for r in spark.read.parquet(f"{table_dir}/loan_applications.parquet").select(*APPLICATION_COLUMNS).collect():
        versions[r["ID"]].append(r)
    updates = {r["update_id"]: r for r in spark.read.parquet(f"{table_dir}/default_updates.parquet").collect() if r["IsDefault"] is not None}
    found = book_jobs.application_as_of_outcome(spark, table_dir)
    features = [c for c in APPLICATION_COLUMNS if c not in ("ID", "applied_at", "IsDefault")]
    assert found.columns == ["update_id", "ID", "observed_at", "source", "outcome", "applied_at", *features]
    rows = found.collect()
    assert len(rows) == len(updates)
    for r in rows:
        u = updates[r["update_id"]]
        assert tuple(r)[:5] == (u["update_id"], u["ID"], u["observed_at"], u["source"], u["IsDefault"])
        known = [v for v in versions[u["ID"]] if v["applied_at"] <= u["observed_at"]]
        latest = max((v["applied_at"] for v in known), default=None)
        then = min((v for v in known if v["applied_at"] == latest), key=_nulls_first, default=None)
        assert tuple(r)[5:] == tuple(then[c] if then else None for c in ["applied_at", *features])


def test_versions_carry_over_quiet_months(spark):
    # Made-up versions and events of one ID, months apart, at the same instant, and before any version.
    start = datetime(2025, 1, 31, 12)
    versions = [(start, 1), (start + 200 * DAY, 2), (start + 201 * DAY, 3)]
    blank = {c: None for c in APPLICATION_COLUMNS}
    applications = spark.createDataFrame([tuple({**blank, "ID": 5, "applied_at": at, "Child_Count": n}.values()) for at, n in versions], APPLICATION_SCHEMA)
    expected = [(start - DAY, None), (start, 1), (start + 150 * DAY, 1), (start + 200 * DAY, 2), (start + 900 * DAY, 3)]
    events = spark.createDataFrame([(5, at, n) for at, n in expected], "ID long, seen_at timestamp, expected int")
    rows = history.version_in_force(events, applications, "seen_at").collect()
    assert len(rows) == 5 and all(r["Child_Count"] == r["expected"] for r in rows)
