"""Erasure on request and the loan book without rare combinations."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from creditlens.operators import anonymity
from creditlens.operators.anonymity import withhold_rare_values
from creditlens.plans import cleaning_jobs as C
from creditlens.plans import model_jobs as M
from creditlens.plans import privacy_jobs as P
from creditlens.sources.intake import line_id
from creditlens.sources.sinks import read_stored, store_table
from creditlens.sources.storage import cut_lineage, store_location
from creditlens.sources.tables import read_table


def _erased_by_hand(rows, table, ids):
    def borrower(row):
        if table != "application_files":
            return row["ID"]
        first = row["line"].removesuffix("\r").split(",")[0].strip('"')
        return int(float(first)) if first.lstrip("+-").replace(".", "", 1).isdigit() and float(first) % 1 == 0 else None

    return [r for r in rows if borrower(r) not in ids]


def test_erased_borrowers_are_in_no_table_and_all_other_rows_stay(spark, odd_dir, tmp_path):
    C.clean_loan_applications(spark, odd_dir)
    known = [read_table(spark, odd_dir, "loan_applications").select("ID"), read_table(spark, odd_dir, "application_files").select(line_id("line").alias("ID"))]
    ids = [r[0] for rows in known for r in rows.where("ID IS NOT NULL").distinct().orderBy("ID").limit(40).collect()]
    requests = spark.createDataFrame([(i,) for i in [*ids, ids[0], None, -5]], "ID bigint")
    target = os.path.join(tmp_path, "left")
    counts = {r["table_name"]: r for r in P.erase_borrowers(spark, odd_dir, requests, target).collect()}
    for table, count in counts.items():
        rows = read_table(spark, odd_dir, table).collect()
        expected = _erased_by_hand(rows, table, set(ids))
        assert Counter(map(repr, read_table(spark, target, table).collect())) == Counter(map(repr, expected))
        assert tuple(count)[1:] == (len(rows), len(rows) - len(expected), len(expected))
    assert counts["loan_applications"]["rows_erased"] >= 40 and counts["application_files"]["rows_erased"] > 0
    clean = read_stored(spark, store_location(spark, odd_dir, C.CLEAN_TABLE))
    assert clean.count() > 0 and not {r["ID"] for r in clean.select("ID").collect()} & set(ids)
    again = P.erase_borrowers(spark, target, requests, os.path.join(tmp_path, "again")).collect()
    assert [r["rows_erased"] for r in again] == [0, 0, 0]


@pytest.mark.parametrize("n", [0, 9, 10, 13, 400])
def test_no_combination_is_rare_and_nothing_else_changes(spark, n):
    # Two thirds of the rows are alike; the others differ more or less, some with nulls.
    data = [(i, "a" if i % 3 else "b", i % 7 if i % 3 == 0 else 1, None if i % 11 == 0 else i % 2) for i in range(n)]
    rows = spark.createDataFrame(data, "row int, x string, y int, z int")
    shown = withhold_rare_values(rows, ["x", "y", "z"], 10).collect()
    assert sorted(r["row"] for r in shown) == (list(range(n)) if n >= 10 else [])
    assert all(v is None or v == own for r in shown for v, own in zip(r[1:], data[r["row"]][1:]))
    assert all(count >= 10 for count in Counter(tuple(r)[1:] for r in shown).values())


def test_shared_loans_keep_most_values_and_all_bands(spark, medium_dir):
    book = P.shareable_loan_book(spark, medium_dir).collect()
    clean = C.clean_frame(spark, medium_dir).selectExpr("int(Age_Days / 365) AS Age", *P.PERSONAL[1:], "IsDefault").collect()
    assert len(book) == len(clean) >= 3000
    assert Counter(r["IsDefault"] for r in book) == Counter(r["IsDefault"] for r in clean)
    assert min(Counter(tuple(r[c] for c in P.PERSONAL) for r in book).values()) >= 10
    shown, known = (sum(r[c] is not None for r in rows for c in P.PERSONAL) for rows in (book, clean))
    assert shown >= 0.55 * known


def test_contributions_add_up_and_follow_the_score(spark, small_dir):
    import math

    from pyspark.sql import functions as F

    from creditlens.operators.models import MODEL_CATEGORIES, MODEL_NUMERIC, score

    def log_odds(p):
        return math.log(p / (1 - p))

    clean = C.clean_frame(spark, small_dir)
    model = M.stored_risk_model(spark, small_dir)
    loans = {}
    for r in M.explain_default_scores(spark, small_dir).collect():
        loans.setdefault(r["ID"], {"base": r["base_log_odds"], "p": r["default_probability"]})[r["feature"]] = r["contribution"]
    features = [*MODEL_NUMERIC, *MODEL_CATEGORIES]
    scores = {r["ID"]: r["default_probability"] for r in score(model, clean).collect()}
    assert loans.keys() == scores.keys()
    for key, loan in loans.items():
        assert len(loan) == len(features) + 2 and math.isclose(loan["p"], scores[key])
        assert math.isclose(loan["base"] + sum(loan[f] for f in features), log_odds(scores[key]), abs_tol=1e-6)
    assert math.isclose(loan["base"], sum(map(log_odds, scores.values())) / len(scores), abs_tol=1e-9)
    # Giving all loans one loan's value of a feature moves each score by the difference of the contributions.
    one = clean.orderBy("ID").first()
    for feature in ("Score_Source_2", "Type_Organization", "Client_Occupation"):
        same = clean.withColumn(feature, F.lit(one[feature]).cast(clean.schema[feature].dataType))
        for r in score(model, same).collect():
            moved = loans[one["ID"]][feature] - loans[r["ID"]][feature]
            assert math.isclose(log_odds(r["default_probability"]) - log_odds(scores[r["ID"]]), moved, abs_tol=1e-6)


def test_loans_are_read_once_to_explain_their_scores(spark, small_dir, monkeypatch):
    from pyspark.sql import functions as F

    read = spark.sparkContext.accumulator(0)

    def counted(value):
        read.add(1)
        return value

    clean = C.clean_frame(spark, small_dir)
    watched = clean.withColumn("Score_Source_2", F.udf(counted, "double")("Score_Source_2"))
    monkeypatch.setattr(M, "clean_frame", lambda *_: watched)
    M.explain_default_scores(spark, small_dir)
    assert read.value == clean.count()


def test_later_rounds_of_withholding_plan_no_more_than_the_first(spark, monkeypatch):
    leaves = []

    def recorded(df):
        leaves.append(df._jdf.queryExecution().analyzed().collectLeaves().size())
        return cut_lineage(df)

    monkeypatch.setattr(anonymity, "cut_lineage", recorded)
    data = [(i % 2, i % 3, i % 5, i * i % 7, i * i % 11) for i in range(300)]
    withhold_rare_values(spark.createDataFrame(data, "v int, w int, x int, y int, z int"), ["v", "w", "x", "y", "z"], 10)
    assert len(leaves) >= 8 and max(leaves) <= 3


def test_stored_results_are_not_shuffled_to_erase_borrowers(spark, odd_dir, tmp_path, monkeypatch):
    C.clean_loan_applications(spark, odd_dir)
    plans = []

    def recorded(df, target):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store_table(df, target)

    monkeypatch.setattr(P, "store_table", recorded)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        P.erase_borrowers(spark, odd_dir, spark.createDataFrame([(1,), (2,)], "ID bigint"), os.path.join(tmp_path, "left"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plans and not any("hashpartitioning" in plan for plan in plans)
