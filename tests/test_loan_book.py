"""The loan book over time: versions, nightly refresh, catalog tables and scores of new applications."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter

from pyspark.sql import functions as F

from creditlens.operators.history import merge_into_history, version_history
from creditlens.plans import book_jobs as B
from creditlens.plans import cleaning_jobs as C
from creditlens.plans import intake_jobs as I
from creditlens.plans import segment_jobs as S
from creditlens.schema import APPLICATION_COLUMNS
from creditlens.sources.tables import read_applications, read_default_updates
from creditlens.streaming import jobs as J
from helpers import assert_same_rows, duck, duck_rows, spark_rows


def test_merged_history_equals_a_full_build(spark, odd_dir):
    actual = spark_rows(B.application_version_history(spark, odd_dir))
    assert_same_rows(actual, duck_rows(duck(odd_dir), B.APPLICATION_VERSION_HISTORY_SQL))


def test_refreshed_book_takes_intake_rows_then_outcomes(spark, odd_dir):
    book = {r["ID"]: r.asDict() for r in B.refresh_loan_book(spark, odd_dir).collect()}
    expected = {r["ID"]: r.asDict() | {"from_intake": False} for r in C.clean_loan_applications(spark, odd_dir).drop("dup_flag").collect()}
    needed = ("Credit_Amount", "Loan_Annuity", "Client_Occupation", "Type_Organization", "Social_Circle_Default")
    arrived = [r.asDict() for r in I.ingest_application_files(spark, odd_dir).collect()]
    for row in sorted(arrived, key=lambda r: (r["file_name"].encode(), r["line_no"])):
        if all(row[c] is not None for c in needed):
            expected[row["ID"]] = {c: row.get(c) for c in APPLICATION_COLUMNS} | {"from_intake": True}
    updates = [r for r in read_default_updates(spark, odd_dir).collect() if r["IsDefault"] is not None]
    for u in sorted(updates, key=lambda r: (r["observed_at"], r["update_id"])):
        if u["ID"] in expected:
            expected[u["ID"]]["IsDefault"] = u["IsDefault"]
    assert any(r["from_intake"] for r in book.values())
    assert {k: repr(v) for k, v in book.items()} == {k: repr({c: v[c] for c in book[k]}) for k, v in expected.items()}


def test_missing_fields_are_filled_from_other_deliveries(spark, odd_dir):
    needed = ("Credit_Amount", "Loan_Annuity", "Client_Occupation", "Type_Organization", "Social_Circle_Default")
    versions = [((0, r["applied_at"], "", 0), r.asDict()) for r in read_applications(spark, odd_dir).collect()]
    versions += [((1, dt.datetime.min, r["file_name"], r["line_no"]), r.asDict()) for r in I.ingest_application_files(spark, odd_dir).collect()]
    latest, whole = {}, set()
    for place, row in versions:
        known = latest.setdefault(row["ID"], {})
        if all(row[c] is not None for c in needed):
            whole.add(row["ID"])
        for c in APPLICATION_COLUMNS[1:]:
            if row.get(c) is not None:
                # NaN is above all numbers.
                value = row[c].encode() if isinstance(row[c], str) else (row[c] != row[c], 0 if row[c] != row[c] else row[c])
                known[c] = max(known.get(c, ((-1,), None, None)), (place, value, row[c]), key=lambda k: k[:2])
    merged = {r["ID"]: r.asDict() for r in B.consolidate_applications(spark, odd_dir).collect()}
    assert merged.keys() == latest.keys()
    for key, row in merged.items():
        complete = all(c in latest[key] for c in needed)
        expected = {c: latest[key].get(c, (None,))[-1] for c in APPLICATION_COLUMNS[1:]}
        assert repr(row) == repr({"ID": key} | expected | {"is_complete": complete, "is_recovered": complete and key not in whole})
    assert any(r["is_recovered"] for r in merged.values())


def test_catalog_report_counts_every_clean_loan_and_can_be_rebuilt(spark, odd_dir):
    first = B.build_risk_catalog(spark, odd_dir, "test_risk_")
    rows = spark_rows(first)
    assert_same_rows(spark_rows(B.build_risk_catalog(spark, odd_dir, "test_risk_")), rows, ordered=True)
    assert spark_rows(first) == rows
    assert sum(r[1] for r in rows) == C.clean_frame(spark, odd_dir).count() == spark.table("test_risk_clean_loans").count()


def test_every_intake_row_is_scored_by_the_stored_model(spark, small_dir):
    scores = B.score_intake_applications(spark, small_dir)
    assert scores.count() == I.ingest_application_files(spark, small_dir).count()
    assert scores.where("default_probability BETWEEN 0 AND 1").count() == scores.count()
    assert_same_rows(spark_rows(B.score_intake_applications(spark, small_dir)), spark_rows(scores))


def test_risk_interactions_match_reference_sql(spark, small_dir):
    assert_same_rows(spark_rows(S.risk_interactions(spark, small_dir)), duck_rows(duck(small_dir), S.RISK_INTERACTIONS_SQL))


def test_early_defaults_match_reference_sql(spark, odd_dir):
    expected = """
    WITH a AS (SELECT ID, min(applied_at) AS applied_at FROM loan_applications GROUP BY 1),
    d AS (SELECT ID, arg_min((observed_at, source), (observed_at, -update_id)) AS f FROM default_updates WHERE IsDefault = 1 GROUP BY 1)
    SELECT ID, applied_at, f[1], f[2] FROM a JOIN d USING (ID) WHERE f[1] < applied_at + INTERVAL 2160 HOUR
    """
    assert_same_rows(spark_rows(J.stream_early_defaults(spark, odd_dir)), duck_rows(duck(odd_dir), expected))


def test_csv_folder_import_takes_only_new_files(spark, tmp_path):
    # Made up for the test: two files with other columns, one line with too few fields.
    folder = tmp_path / "files"
    folder.mkdir()
    (folder / "a.csv").write_bytes(b"ID,Default,Credit_Amount\r\n7,1,$20.50\r\n8,0\r\n\r\n")
    first = J.import_csv_folder(spark, str(folder), str(tmp_path / "table"))
    assert [(r["file_name"], r["ID"], r["IsDefault"], float(r["Credit_Amount"])) for r in first.collect()] == [("a.csv", 7, 1, 20.5)]
    (folder / "b 1.csv").write_bytes(b"ID,Loan_Annuity\n9,3\n9,3\n")
    rows = J.import_csv_folder(spark, str(folder), str(tmp_path / "table"))
    assert sorted((r["file_name"], r["ID"]) for r in rows.collect()) == [("a.csv", 7), ("b 1.csv", 9), ("b 1.csv", 9)]
    bad = spark.read.parquet(os.path.join(tmp_path, "table", "quarantine"))
    assert [(r["file_name"], r["text"], r["reason"]) for r in bad.select(F.col("*")).collect()] == [("a.csv", "8,0", "field_count")]


def test_wide_rows_are_dealt_out_once_for_the_history(spark, odd_dir):
    rows = read_applications(spark, odd_dir)
    plan = version_history(rows)._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert keys and not any("Client_Income" in k for k in keys)


def test_other_ids_are_not_shuffled_when_a_batch_is_merged(spark, odd_dir, tmp_path):
    rows = read_applications(spark, odd_dir).where("ID IS NOT NULL AND applied_at IS NOT NULL")
    batch = rows.where("ID % 50 = 0")
    version_history(rows.where("ID % 50 <> 0")).write.parquet(os.path.join(tmp_path, "history"))
    history = spark.read.parquet(os.path.join(tmp_path, "history"))
    merged = merge_into_history(history, batch)
    assert Counter(map(repr, merged.collect())) == Counter(map(repr, version_history(rows).collect()))
    branches = merged._jdf.queryExecution().optimizedPlan().children()
    plan = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(spark._jsparkSession, branches.head()).queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
