"""Distributed exact ranks and percentiles against brute force, and their reports against SQL."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from creditlens.operators.ranking import exact_percentiles, value_ranks
from creditlens.plans import distribution_jobs as D
from helpers import assert_same_rows, duck, duck_rows, spark_rows


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(3000):
        g = rng.choice([0, 1, None])
        r = rng.random()
        if r < 0.33:
            v = 5.0  # one hot value holding a third of the rows
        elif r < 0.36:
            v = float("nan")
        elif r < 0.40:
            v = None
        else:
            v = round(rng.uniform(-50, 50), 1)
        rows.append((g, v))
    return spark.createDataFrame(rows, "g int, v double"), rows


def test_ranks_match_brute_force(skewed):
    df, rows = skewed
    got = {(r["g"], r["v"] if not math.isnan(r["v"]) else "nan"): (r["__count"], r["__before"])
           for r in value_ranks(df, "v", ["g"], ranges=16).collect()}

    def key(v):
        return (1, 0.0) if math.isnan(v) else (0, v)

    for g in (0, 1, None):
        vals = [v for gg, v in rows if gg == g and v is not None]
        for v in set(key(x) for x in vals):
            count = sum(1 for x in vals if key(x) == v)
            before = sum(1 for x in vals if key(x) < v)
            name = "nan" if v[0] == 1 else v[1]
            assert got[(g, name)] == (count, before)


def test_percentiles_match_numpy(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b"]), float(rng.choice([1, 2, 2, 3, 10, 50, rng.randint(0, 1000)]))) for _ in range(2001)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.1, 0.25, 0.5, 0.9, 0.99]
    got = {(r["g"], r["p"]): r["value"] for r in exact_percentiles(df, "v", probs, ["g"], ranges=8).collect()}
    for g in ("a", "b"):
        vals = np.array([v for gg, v in rows if gg == g])
        for p in probs:
            assert math.isclose(got[(g, p)], float(np.percentile(vals, 100 * p)), rel_tol=1e-12)


@pytest.mark.parametrize(
    "job,sql",
    [
        (D.income_percentiles_by_outcome, D.INCOME_PERCENTILES_BY_OUTCOME_SQL),
        (D.default_by_score_decile, D.DEFAULT_BY_SCORE_DECILE_SQL),
    ],
    ids=["income_percentiles_by_outcome", "default_by_score_decile"],
)
def test_matches_reference_sql(spark, medium_dir, job, sql):
    assert_same_rows(spark_rows(job(spark, medium_dir)), duck_rows(duck(medium_dir), sql), ordered=True)
