"""Model jobs: score coverage and quality on held-out rows, coefficient and cluster shapes,
monotone scorecard bins and information values."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from creditlens.operators.models import area_under_roc, monotone_bins, score_quality, weight_of_evidence
from creditlens.plans import cleaning_jobs as C
from creditlens.plans import model_jobs as M
from creditlens.schema import NUMERIC_FEATURES


def test_risk_scores_quality(spark, data_root):
    big = os.path.join(data_root, "sf0.1")
    scores = M.default_risk_scores(spark, big)
    clean = C.clean_frame(spark, big).select("ID", "IsDefault")
    joined = scores.join(clean, "ID")
    stats = joined.agg(
        F.count(F.lit(1)).alias("n"),
        F.count("default_probability").alias("scored"),
        F.min("default_probability").alias("lo"),
        F.max("default_probability").alias("hi"),
        F.avg("default_probability").alias("mean_p"),
        F.avg("IsDefault").alias("share"),
    ).collect()[0]
    assert stats["n"] == clean.count() == stats["scored"]
    assert 0.0 <= stats["lo"] <= stats["hi"] <= 1.0
    assert abs(stats["mean_p"] - stats["share"]) <= 0.03
    held = joined.where((F.col("ID") % 5 == 0) & F.col("IsDefault").isNotNull())
    if held.where("IsDefault = 1").count() >= 200:
        assert area_under_roc(held).collect()[0]["auc"] >= 0.62


def test_auc_of_a_perfect_and_a_useless_score(spark):
    perfect = spark.createDataFrame([(0.1, 0), (0.2, 0), (0.8, 1), (0.9, 1)], "default_probability double, IsDefault int")
    flat = spark.createDataFrame([(0.5, 0), (0.5, 1)], "default_probability double, IsDefault int")
    assert area_under_roc(perfect).collect()[0]["auc"] == 1.0
    assert area_under_roc(flat).collect()[0]["auc"] == 0.5


def test_score_quality_matches_brute_force(spark):
    # Made-up scores with tied values across both outcomes, a null score and a null label.
    rows = [(0.1, 0), (0.1, 1), (0.3, 0), (0.3, 0), (0.3, 1), (0.7, 1), (0.7, 0), (0.9, 1), (0.05, 0),
            (0.9, 1), (None, 1), (0.4, None)]
    df = spark.createDataFrame(rows, "default_probability double, IsDefault int")
    got = score_quality(df).collect()[0]
    known = [(p, y) for p, y in rows if p is not None and y is not None]
    pos = [p for p, y in known if y == 1]
    neg = [p for p, y in known if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    auc = wins / (len(pos) * len(neg))
    brier = sum((p - y) ** 2 for p, y in known) / len(known)
    log_loss = -sum(y * math.log(p) + (1 - y) * math.log(1 - p) for p, y in known) / len(known)
    assert (got["loans"], got["defaults"]) == (len(known), len(pos))
    assert math.isclose(got["auc"], auc, rel_tol=1e-12)
    assert math.isclose(got["gini"], 2 * auc - 1, rel_tol=1e-12, abs_tol=1e-12)
    assert math.isclose(got["brier"], brier, rel_tol=1e-12)
    assert math.isclose(got["log_loss"], log_loss, rel_tol=1e-12)
    assert math.isclose(got["mean_probability"], sum(p for p, _ in known) / len(known), rel_tol=1e-12)


def test_model_evaluation_on_held_out_loans(spark, data_root):
    big = os.path.join(data_root, "sf0.1")
    row = M.default_model_evaluation(spark, big).collect()[0]
    clean = C.clean_frame(spark, big)
    held = clean.where((F.col("ID") % 5 == 0) & F.col("IsDefault").isNotNull())
    assert row["held_out_loans"] == held.count()
    assert row["held_out_defaults"] == held.where("IsDefault = 1").count()
    assert row["auc"] >= 0.62
    assert 0.0 < row["brier"] < 0.25
    assert abs(row["mean_probability"] - row["observed_default_share"]) <= 0.03


def test_coefficients_and_clusters(spark, medium_dir):
    coefs = M.default_logistic_coefficients(spark, medium_dir).collect()
    assert [r["feature"] for r in coefs] == ["(intercept)"] + NUMERIC_FEATURES
    assert all(math.isfinite(r["coefficient"]) for r in coefs)
    clusters = M.borrower_kmeans_segments(spark, medium_dir).collect()
    assert sum(r["borrowers"] for r in clusters) == C.clean_frame(spark, medium_dir).count()


def test_monotone_merge_on_made_up_bins(spark):
    fine = spark.createDataFrame(
        [("x", 0, 0.0, 1.0, 100, 5), ("x", 1, 1.0, 2.0, 100, 9), ("x", 2, 2.0, 3.0, 100, 7),
         ("x", 3, 3.0, 4.0, 100, 20), ("x", -1, None, None, 50, 10)],
        "feature string, bin int, lower double, upper double, loans long, defaults long",
    )
    bins = sorted(monotone_bins(fine).collect(), key=lambda r: r["bin"])
    rates = [r["defaults"] / r["loans"] for r in bins if r["bin"] >= 0]
    assert rates == sorted(rates)
    assert sum(r["loans"] for r in bins) == 450
    woe = weight_of_evidence(monotone_bins(fine)).collect()
    assert all(math.isfinite(r["woe"]) for r in woe)


def test_scorecard_bins_are_monotone(spark, medium_dir):
    rows = M.scorecard_binning(spark, medium_dir).collect()
    by_feature = {}
    for r in rows:
        if r["bin"] >= 0:
            by_feature.setdefault(r["feature"], []).append((r["bin"], r["default_rate"]))
    for bins in by_feature.values():
        rates = [rate for _, rate in sorted(bins)]
        assert rates == sorted(rates) or rates == sorted(rates, reverse=True)


def test_information_values(spark, medium_dir):
    rows = M.information_value_by_feature(spark, medium_dir).collect()
    assert {r["feature"] for r in rows} >= set(NUMERIC_FEATURES)
    assert all(r["information_value"] >= 0 for r in rows)
