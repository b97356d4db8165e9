"""Risky groups, intervals, breaks, outlooks, periods and silences against plain Python."""

from __future__ import annotations

import math
import os
import random
import tempfile
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlens.operators import breaks, resampling, subgroups, summaries
from creditlens.plans import approx_jobs, cleaning_jobs, monitoring_jobs
from creditlens.plans.segment_jobs import INTERACTION_ATTRIBUTES
from creditlens.streaming import jobs as streaming_jobs

DAY = timedelta(days=1)


def _half_up(d: int, n: int) -> float:
    return (20000 * d + n) // (2 * n) / 100


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def table_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_outlook_follows_the_transitions(spark, table_dir):
    updates = {r["update_id"]: r for r in spark.read.parquet(f"{table_dir}/default_updates.parquet").collect() if r["IsDefault"] in (0, 1)}
    loans = defaultdict(list)
    for r in sorted(updates.values(), key=lambda r: (r["observed_at"], r["update_id"])):
        loans[r["ID"]].append(r)
    moves, now = Counter(), defaultdict(list)
    for seen in loans.values():
        moves.update((b["source"], a["IsDefault"], b["IsDefault"]) for a, b in zip(seen, seen[1:]))
        now[seen[-1]["source"]].append(seen[-1]["IsDefault"])
    found = defaultdict(list)
    for r in monitoring_jobs.default_outlook_by_source(spark, table_dir).orderBy("source", "updates_ahead").collect():
        assert r["updates_ahead"] == len(found[r["source"]])
        found[r["source"]].append(r["expected_default_share"])
    assert set(found) == {r["source"] for r in updates.values()}
    for source, path in found.items():
        stay, up, down, back = (moves[source, a, b] for a, b in ((0, 0), (0, 1), (1, 0), (1, 1)))
        share = sum(now[source]) / len(now[source]) if now[source] else None
        for value in path:
            assert value == pytest.approx(share)
            known = share is not None and stay + up and down + back
            share = share * (1 - down / (down + back)) + (1 - share) * up / (stay + up) if known else None
        assert len(path) == 13


def test_intervals_match_redrawn_loans(spark):
    # Made-up loans: a few large ones, defaults rare, frequent and linked to the amount.
    rng = np.random.default_rng(7)
    groups = {}
    for name, n, share in (("few", 400, 0.08), ("many", 3000, 0.3), ("large", 600, 0.1)):
        amounts = np.round(np.exp(rng.normal(13, 1.0 if name == "large" else 0.6, n)), 2)
        groups[name] = amounts, rng.random(n) < share * (1 + (amounts > np.median(amounts)))
    rows = [(g, float(a), int(d)) for g, (amounts, bad) in groups.items() for a, d in zip(amounts, bad)]
    rows += [("none", 5.0, 0), ("none", 7.0, None), ("all", 5.0, 1), ("zero", 0.0, 1), ("one", 5.0, 1), ("one", 5.0, 0)]
    loans = spark.createDataFrame(rows, "Type_Organization string, amount double, IsDefault int").withColumn("Credit_Amount", F.col("amount").cast("decimal(18,2)"))
    found = {r[0]: tuple(r)[1:] for r in resampling.exposure_intervals(loans, "Type_Organization").collect()}
    assert found == {r[0]: tuple(r)[1:] for r in resampling.exposure_intervals(loans.repartition(7).sort("amount"), "Type_Organization").collect()}
    for name, (amounts, bad) in groups.items():
        draws = rng.multinomial(len(amounts), np.full(len(amounts), 1 / len(amounts)), 20_000)
        low, high = np.quantile((draws @ (amounts * bad)) / (draws @ amounts), [0.025, 0.975])
        n, rate, lower, upper = found[name]
        assert n == len(amounts) and rate == pytest.approx(amounts[bad].sum() / amounts.sum())
        assert max(abs(lower - low), abs(upper - high)) < 0.05 * (high - low), name
    assert found["none"] == (2, 0.0, 0.0, 0.0) and found["all"] == (1, 1.0, 1.0, 1.0) and found["zero"] == (1, None, None, None)
    assert 0 <= found["one"][2] <= found["one"][3] <= 1


def _brute_groups(rows: list[dict], attributes: list[str]) -> dict:
    n, d = Counter(), Counter()
    for r in rows:
        held = [(a, r[a]) for a in attributes if r[a] is not None]
        for k in range(2, len(held) + 1):
            for group in combinations(held, k):
                n[group] += 1
                d[group] += r["IsDefault"] or 0
    total, bad = len(rows), sum(r["IsDefault"] or 0 for r in rows)
    return {
        group: (n[group], d[group])
        for group in n
        if len(group) > 2 and 100 * n[group] >= total and 2 * d[group] * total >= 3 * bad * n[group]
        and all(d[group] * n[p] > d[p] * n[group] for p in combinations(group, len(group) - 1))
    }


def test_risky_groups_of_six_attributes(spark, table_dir):
    attributes = INTERACTION_ATTRIBUTES[-6:]
    clean = cleaning_jobs.clean_frame(spark, table_dir)
    found = subgroups.risky_subgroups(clean, attributes).collect()
    got = {tuple((a, r[a]) for a in attributes if r[a] is not None): (r["total_loans"], r["total_defaults"]) for r in found}
    assert len(got) == len(found) > 0
    assert got == _brute_groups([r.asDict() for r in clean.collect()], attributes)


def test_risky_groups_job_has_typed_columns(spark, small_dir):
    found = monitoring_jobs.risk_subgroups(spark, small_dir)
    assert found.columns == [*INTERACTION_ATTRIBUTES, "total_loans", "total_defaults", "default_rate"]
    rows = found.collect()
    assert rows and all(r["default_rate"] == _half_up(r["total_defaults"], r["total_loans"]) for r in rows)
    nothing = subgroups.risky_subgroups(cleaning_jobs.clean_frame(spark, small_dir).limit(0), INTERACTION_ATTRIBUTES)
    assert nothing.collect() == []


def _cost(series: list[tuple[int, int]]) -> float:
    n, d = map(sum, zip(*series))
    return 3 - sum(x * math.log(x / n) for x in (d, n - d) if x)


def test_stretches_are_the_cheapest_division():
    rng = random.Random(3)
    for _ in range(150):
        months = rng.randint(1, 9)
        series = [(n := rng.randint(1, 60), rng.randint(0, n) if rng.random() < 0.3 else n // 9) for _ in range(months)]
        divisions = []
        for cuts in range(months):
            for inner in combinations(range(1, months), cuts):
                edges = [0, *inner, months]
                divisions.append((round(sum(_cost(series[a:b]) for a, b in zip(edges, edges[1:])), 8), cuts, edges))
        found = breaks.steady_stretches(*map(np.array, zip(*series)))
        edges = [0, *[b + 1 for _, b in found]]
        assert (round(sum(_cost(series[a:b]) for a, b in zip(edges, edges[1:])), 8), len(found) - 1) == min(divisions)[:2]


def test_rate_breaks_cover_every_month_once(spark, table_dir):
    months = defaultdict(Counter)
    for r in cleaning_jobs.clean_frame(spark, table_dir).where("IsDefault IS NOT NULL").collect():
        months[r["Type_Organization"]][r["applied_at"].date().replace(day=1)] += 1
    found = defaultdict(list)
    for r in monitoring_jobs.default_rate_breaks(spark, table_dir).orderBy("from_month").collect():
        found[r["Type_Organization"]].append(r)
        assert r["default_rate"] == _half_up(r["total_defaults"], r["total_loans"])
    assert set(found) == set(months)
    for name, stretches in found.items():
        for r in stretches:
            assert r["total_loans"] == sum(n for m, n in months[name].items() if r["from_month"] <= m <= r["to_month"])
        assert sum(r["total_loans"] for r in stretches) == months[name].total()


def test_distinct_ids_of_every_period(spark, table_dir):
    months = defaultdict(list)
    for r in spark.read.parquet(f"{table_dir}/loan_applications.parquet").select("ID", "applied_at").collect():
        months[r["applied_at"].date().replace(day=1)].append(r["ID"])
    found = {(r[0], r[1]): (r[2], r[3]) for r in approx_jobs.distinct_ids_any_period(spark, table_dir).collect()}
    assert set(found) == {(a, b) for a in months for b in months if a <= b}
    for (a, b), (estimate, rows) in found.items():
        ids = [i for m, of_month in months.items() if a <= m <= b for i in of_month]
        assert rows == len(ids) and abs(estimate - len(set(ids))) <= max(0.05 * len(set(ids)), 1)


def test_repeated_rows_change_only_the_row_count(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/loan_applications.parquet").select("ID", "applied_at")
    once = summaries.daily_summaries(rows)
    twice = summaries.add_applications(once, rows)
    (a, n), (b, m) = (summaries.distinct_ids_between(s, "2025-02-10", "2025-03-20").first() for s in (once, twice))
    assert a == b > 0 and m == 2 * n
    assert tuple(summaries.distinct_ids_between(once, "1999-01-01", "1999-12-31").first()) == (0.0, 0)


def _silences(applications: list, updates: list) -> set:
    signs, now = {}, max(r["observed_at"] for r in updates)
    for r in applications:
        signs[r["ID"]] = min(signs.get(r["ID"], r["applied_at"]), r["applied_at"])
    heard = {i: {at} for i, at in signs.items()}
    for r in updates:
        if r["ID"] in signs and r["IsDefault"] is not None and r["observed_at"] > signs[r["ID"]]:
            heard[r["ID"]].add(r["observed_at"])
    found = set()
    for i, times in heard.items():
        ordered = [*sorted(times), None]
        found |= {(i, a, b) for a, b in zip(ordered, ordered[1:]) if (b or now) - a > 60 * DAY}
    return found


def test_silent_loans_over_batches_and_a_restart(spark, small_dir):
    # The tables arrive in four files of shuffled rows: two, then the rest after a stop.
    tables, folder = ("loan_applications", "default_updates"), tempfile.mkdtemp(prefix="silent-")
    for stop in (2, 4):
        kept = []
        for table in tables:
            parts = spark.read.parquet(f"{small_dir}/{table}.parquet").randomSplit([1.0] * 4, seed=3)
            for i in range(stop - 2, stop):
                parts[i].coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{table}.parquet"))
            kept.append([r for part in parts[:stop] for r in part.collect()])
        found = streaming_jobs.stream_silent_loans(spark, folder, max_files=1).collect()
        assert {tuple(r) for r in found} == _silences(*kept) and len({r[:2] for r in found}) == len(found) > 0


def test_silence_of_exactly_sixty_days_does_not_count(spark, tmp_path):
    start = datetime(2025, 1, 1)
    submitted = spark.createDataFrame([(1, start), (2, start), (3, start + 100 * DAY)], "ID long, applied_at timestamp")
    second = timedelta(microseconds=1)
    updates = [(1, 0, start + 60 * DAY), (1, None, start + 90 * DAY), (1, 1, start + 120 * DAY + second), (2, 0, start - DAY), (3, 0, start + 20 * DAY), (9, 0, start + 180 * DAY)]
    submitted.write.parquet(str(tmp_path / "a"))
    full = spark.read.parquet(str(tmp_path / "a"))
    feed = spark.createDataFrame(updates, "ID long, IsDefault int, observed_at timestamp")
    stretches = feed.groupBy("ID", F.floor(F.unix_micros("observed_at") / (60 * 86_400_000_000)).alias("stretch")).agg(
        *[f(F.when(F.col("IsDefault").isNotNull(), F.col("observed_at"))).alias(n) for f, n in ((F.min, "first_at"), (F.max, "last_at"))],
        F.max("observed_at").alias("newest"),
    )
    found = {tuple(r) for r in streaming_jobs.silences(full, stretches).collect()}
    assert found == {(1, start + 60 * DAY, start + 120 * DAY + second), (2, start, None), (3, start + 100 * DAY, None)}
