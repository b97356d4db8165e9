"""Borrower linkage on made-up people whose loans are known."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np

from creditlens.operators import linkage
from creditlens.sources.storage import cut_lineage

DATES = list(linkage.PERSONAL_DATES)
LOANS = "ID long, applied_at timestamp, Age_Days int, ID_Days int, Registration_Days int, Phone_Change int, " + (
    "Client_Gender string, Population_Region_Relative double, Client_Education string, Client_Marital_Status string"
)


def _loans(rng: random.Random, people: int) -> tuple[list[tuple], dict[int, int]]:
    """Made-up loans of ``people`` borrowers, every seventh with three, and each loan's first ID."""
    rows, owner = [], {}
    for person in range(people):
        born, document, registered, phone = rng.randint(8000, 25000), rng.randint(0, 7000), rng.randint(0, 9000), rng.randint(0, 3000)
        traits = (rng.choice("MF"), rng.choice([0.01, 0.02, 0.03]), rng.choice("abc"), rng.choice("MS"))
        for loan in range(3 if person % 7 == 0 else 1):
            days = rng.randint(0, 300)
            past = [born + days, document + days, registered + days, phone + days]
            if loan == 1:
                past[3] = 0
            if loan == 2:
                past[2] = None
            rows.append((1000 * loan + 10_000 * person, datetime(2025, 1, 1, 12) + timedelta(days=days), *past, *traits))
            owner[rows[-1][0]] = 10_000 * person
    return rows, owner


def test_loans_of_one_person_come_together(spark):
    rows, owner = _loans(random.Random(2), 1400)
    found = {r["ID"]: r for r in linkage.link_borrowers(spark.createDataFrame(rows, LOANS)).collect()}
    several = {i for i, first in owner.items() if first // 10_000 % 7 == 0}
    assert set(found) <= several and len(found) >= 0.98 * len(several)
    assert all(r["borrower_id"] == owner[i] and r["loans"] <= 3 and r["probability"] >= 0.95 for i, r in found.items())


def test_strangers_are_not_linked(spark):
    rows = [r for r in _loans(random.Random(4), 1400)[0] if r[0] % 10_000 == 0]
    # 200 of them registered and got their document on the day they applied.
    rows = [(*r[:3], 0, 0, *r[5:]) if i < 200 else r for i, r in enumerate(rows)]
    assert linkage.link_borrowers(spark.createDataFrame(rows, LOANS)).collect() == []
    for few in ([], rows[:1]):
        assert linkage.link_borrowers(spark.createDataFrame(few, LOANS)).collect() == []


def test_compared_pairs_agree_in_two_dates_or_three_in_a_crowd(spark):
    rng = random.Random(5)
    crowd, people = linkage.CROWD + 10, {}
    for i in range(300):
        people[i] = [rng.choice([None, *range(9)]) for _ in DATES]
    for i in range(300, 300 + crowd):
        people[i] = [50, 51, 100 + i // 2, None]
    for i in range(500, 500 + crowd):
        people[i] = [60, 61, 62, 63]
    df = spark.createDataFrame([(i, *dates) for i, dates in people.items()], ["ID", *DATES])
    found = {tuple(r) for r in linkage._meeting_pairs(df, DATES).collect()}

    def crowded(dates: list, same: tuple) -> bool:
        return sum(all(other[k] == dates[k] for k in same) for other in people.values()) > linkage.CROWD

    expected = set()
    for a, b in combinations(people, 2):
        same = [k for k in range(4) if people[a][k] is not None and people[a][k] == people[b][k]]
        subsets = [s for n in range(2, len(same) + 1) for s in combinations(same, n)]
        if any(not crowded(people[a], s) for s in subsets) or (a == 500 and len(same) == 4):
            expected.add((a, b))
    assert found == expected and len(found) > 100


def test_model_learns_how_often_one_person_agrees():
    rng = np.random.default_rng(1)
    same, chance = np.array([0.95, 0.8, 0.7, 0.99]), np.array([0.01, 0.02, 0.3, 0.05])
    pairs = np.vstack([rng.random((4000, 4)) < same, rng.random((36_000, 4)) < chance]).astype(int)
    patterns, counts = np.unique(pairs, axis=0, return_counts=True)
    model = linkage.fit_match_model(patterns, counts.astype(float), chance, 40_000.0)
    assert np.allclose(model.same, same, atol=0.03) and abs(model.prior - 0.1) < 0.01


def test_keys_of_loans_are_shuffled_once(spark, monkeypatch):
    plans = []

    def recorded(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return cut_lineage(df)

    monkeypatch.setattr(linkage, "cut_lineage", recorded)
    rows, _ = _loans(random.Random(4), 40)
    people = linkage.personal_traits(spark.createDataFrame(rows, LOANS))
    pairs = {tuple(r) for r in linkage._meeting_pairs(people, DATES).collect()}
    dates = {r["ID"]: r[1:5] for r in people.collect()}
    agree = {(a, b) for a, b in combinations(sorted(dates), 2) if sum(x is not None and x == y for x, y in zip(dates[a], dates[b])) >= 2}
    assert pairs == agree and len(plans) == 1 and plans[0].count("Exchange hashpartitioning") == 1
