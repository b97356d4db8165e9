"""Data-quality jobs: reference SQL agreement and the schema gate."""

from __future__ import annotations

import pytest

from creditlens.sources import tables
from creditlens.plans import quality_jobs as Q
from helpers import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    (Q.application_null_profile, Q.APPLICATION_NULL_PROFILE_SQL, False),
    (Q.invalid_code_audit, Q.INVALID_CODE_AUDIT_SQL, False),
    (Q.category_variant_audit, Q.CATEGORY_VARIANT_AUDIT_SQL, False),
    (Q.resubmission_field_changes, Q.RESUBMISSION_FIELD_CHANGES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, odd_dir, job, sql, ordered):
    actual = spark_rows(job(spark, odd_dir))
    expected = duck_rows(duck(odd_dir), sql)
    assert_same_rows(actual, expected, ordered=ordered)


def test_schema_check_on_the_raw_table(spark, small_dir):
    rows = Q.validate_application_schema(spark, small_dir).collect()
    assert len(rows) == 41
    assert rows[0]["column_name"] == "ID" and rows[-1]["column_name"] == "applied_at"
    assert all(r["ok"] for r in rows)


def test_schema_gate_stops_on_a_changed_type(spark, small_dir):
    from pyspark.sql import functions as F

    raw = spark.read.parquet(f"{small_dir}/loan_applications.parquet")
    changed = raw.withColumn("Credit_Amount", F.col("Credit_Amount").cast("double")).drop("IsDefault")
    rows = {r["column_name"]: r for r in Q.schema_check(changed).collect()}
    assert rows["Credit_Amount"]["found_type"] == "double" and not rows["Credit_Amount"]["ok"]
    assert rows["IsDefault"]["found_type"] is None and not rows["IsDefault"]["ok"]
    with pytest.raises(tables.SchemaMismatch):
        tables.require_valid_schema(changed)
    assert tables.require_valid_schema(raw) is raw


def test_variant_audit_catches_unicode_forms(spark):
    from creditlens.plans.quality_jobs import _normal_form
    import pandas as pd

    composed, decomposed = "Café", "Café"
    out = _normal_form(pd.Series([composed, decomposed, " CAFÉ ", None]))
    assert list(out[:3]) == ["café", "café", "café"] and out[3] is None
