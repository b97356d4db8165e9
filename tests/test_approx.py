"""Approximate monitoring views stay inside their stated error bounds; incremental merge
equals a full rebuild."""

from __future__ import annotations

import math

from creditlens.plans import approx_jobs as A
from creditlens.plans import cleaning_jobs as C
from helpers import assert_same_rows, duck, duck_rows, spark_rows


def test_distinct_ids_within_five_percent(spark, medium_dir):
    row = A.approx_distinct_application_ids(spark, medium_dir).collect()[0]
    exact = duck(medium_dir).sql("SELECT count(DISTINCT ID), count(*) FROM loan_applications").fetchall()[0]
    assert abs(row["approx_distinct_ids"] - exact[0]) <= 0.05 * exact[0]
    assert row["rows"] == exact[1]


def test_daily_distinct_ids_bounds(spark, medium_dir):
    got = {r["application_date"]: r for r in A.approx_daily_distinct_ids(spark, medium_dir).collect()}
    exact = duck(medium_dir).sql(
        "SELECT CAST(applied_at AT TIME ZONE 'UTC' AS DATE), count(DISTINCT ID), count(*) FROM loan_applications GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for day, ids, rows in exact:
        r = got[day]
        assert r["rows"] == rows
        bound = 1 if ids < 20 else 0.05 * ids
        assert abs(r["approx_distinct_ids"] - ids) <= bound


def test_income_quantile_ranks(spark, medium_dir):
    rows = A.approx_income_quantiles(spark, medium_dir).collect()
    con = duck(medium_dir)
    clean = duck_rows(con, f"SELECT IsDefault, CAST(Client_Income AS DOUBLE) FROM ({C.LATEST_COMPLETE_ROW_PER_ID_SQL})")
    for r in rows:
        vals = sorted(v for g, v in clean if g == r["IsDefault"] and v is not None)
        n = len(vals)
        if n == 0:
            assert r["income"] is None
            continue
        assert r["income"] in vals
        lo = vals.index(r["income"]) + 1
        hi = n - vals[::-1].index(r["income"])
        target = r["p"] * n
        # Ranks are whole numbers, so a group of fewer than 100 values allows one rank of slack.
        slack = max(0.01 * n, 1.0)
        assert lo - slack <= target <= hi + slack


def test_top_organizations_bounds(spark, medium_dir):
    got = A.approx_top_organizations(spark, medium_dir).collect()
    exact = duck(medium_dir).sql(
        "SELECT Type_Organization, count(*) c FROM loan_applications WHERE Type_Organization IS NOT NULL "
        "GROUP BY 1 ORDER BY 2 DESC"
    ).fetchall()
    total = duck(medium_dir).sql("SELECT count(*) FROM loan_applications").fetchall()[0][0]
    assert len(got) == min(10, len(exact))
    counts = dict(exact)
    tenth = exact[min(10, len(exact)) - 1][1]
    names = {r["Type_Organization"] for r in got}
    for name, c in exact:
        if c > tenth + 0.01 * total:
            assert name in names
    for r in got:
        assert abs(r["approx_rows"] - counts[r["Type_Organization"]]) <= 0.01 * total


def test_sampled_rates_within_four_standard_errors(spark, data_root):
    import os

    big = os.path.join(data_root, "sf0.1")
    got = {r["Type_Organization"]: r for r in A.sampled_npl_by_organization(spark, big).collect()}
    exact = duck(big).sql(
        f"SELECT Type_Organization, count(*), sum(IsDefault) FROM ({C.LATEST_COMPLETE_ROW_PER_ID_SQL}) GROUP BY 1"
    ).fetchall()
    total_sampled = sum(r["sampled_loans"] for r in got.values())
    total = sum(n for _, n, _ in exact)
    assert abs(total_sampled - 0.1 * total) < 5 * math.sqrt(0.09 * total)
    for name, n, d in exact:
        if n >= 2000:
            r = (d or 0) / n
            se = 100 * math.sqrt(r * (1 - r) / (0.1 * n))
            assert abs(got[name]["est_rate"] - 100 * r) <= 4 * se


def test_incremental_merge_equals_full_rebuild(spark, medium_dir):
    merged = spark_rows(C.incremental_clean_loans(spark, medium_dir))
    assert_same_rows(merged, duck_rows(duck(medium_dir), C.LATEST_COMPLETE_ROW_PER_ID_SQL))


def test_merging_a_batch_twice_changes_nothing(spark, small_dir):
    from pyspark.sql import functions as F

    raw = C.positioned_applications(spark, small_dir)
    batch = raw.where(F.col("applied_at") >= F.lit("2025-10-01").cast("timestamp"))
    full = C.clean_frame(spark, small_dir)
    once = C.merge_into_clean(full, batch)
    twice = C.merge_into_clean(once, batch)
    assert_same_rows(spark_rows(twice), spark_rows(full))
