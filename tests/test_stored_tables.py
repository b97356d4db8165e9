"""Stored tables and CSV exports keep every row and value."""

from __future__ import annotations

import os

import pytest

from creditlens.plans import cleaning_jobs, outcome_jobs, report_jobs
from creditlens.sources import sinks
from helpers import assert_same_rows, spark_rows


def test_a_table_can_be_replaced_by_a_job_that_reads_it(spark, tmp_path):
    target = f"file://{tmp_path}/table"
    first = sinks.store_table(spark.range(10), target)
    second = sinks.store_table(first.union(first), target)
    assert (first.count(), second.count(), sinks.read_stored(spark, target).count()) == (10, 20, 20)
    unfinished = tmp_path / "table" / "version=3"
    unfinished.mkdir()
    assert sinks.read_stored(spark, target).count() == 20
    with pytest.raises(FileNotFoundError):
        sinks.read_stored(spark, f"{target}/none")


def test_outcomes_are_applied_on_a_uri(spark, small_dir):
    clean = cleaning_jobs.clean_loan_applications(spark, f"file://{small_dir}")
    applied = outcome_jobs.apply_default_updates(spark, f"file://{small_dir}")
    assert applied.count() == clean.count() > 0


def test_exported_reports_read_back_equal(spark, medium_dir, tmp_path):
    export_dir = str(tmp_path)
    report_jobs.publish_risk_reports(spark, medium_dir, export_dir=export_dir)
    for name in ("npl_by_organization", "npl_by_marital_status", "default_by_segment_combination", "npl_by_age"):
        report = getattr(report_jobs, name)(spark, medium_dir)
        back = sinks.read_exported_csv(spark, os.path.join(export_dir, name), report.schema)
        assert_same_rows(spark_rows(back), spark_rows(report))
