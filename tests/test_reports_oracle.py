"""Each report and cleaning job matches its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from creditlens.plans import cleaning_jobs as C
from creditlens.plans import report_jobs as R
from helpers import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    (C.complete_applications, C.COMPLETE_ROWS_SQL, False),
    (C.dedup_applications, C.LATEST_ROW_PER_ID_SQL, False),
    (C.clean_loan_applications, C.LATEST_COMPLETE_ROW_PER_ID_SQL, False),
    (C.quarantine_incomplete_applications, C.INCOMPLETE_ROWS_SQL, False),
    (C.cleaning_funnel, C.CLEANING_FUNNEL_SQL, False),
    (C.duplicate_application_ids, C.DUPLICATE_IDS_SQL, False),
    (R.raw_portfolio_summary, R.RAW_PORTFOLIO_SUMMARY_SQL, False),
    (R.raw_default_exposure, R.RAW_DEFAULT_EXPOSURE_SQL, False),
    (R.npl_total, R.NPL_TOTAL_SQL, False),
    (R.npl_by_age, R.NPL_BY_AGE_SQL, True),
    (R.npl_by_income_band, R.NPL_BY_INCOME_BAND_SQL, True),
    (R.npl_by_loan_type, R.NPL_BY_LOAN_TYPE_SQL, True),
    (R.npl_by_organization, R.NPL_BY_ORGANIZATION_SQL, True),
    (R.npl_by_marital_status, R.NPL_BY_MARITAL_STATUS_SQL, True),
    (R.borrower_profile_by_outcome, R.BORROWER_PROFILE_BY_OUTCOME_SQL, False),
    (R.default_by_segment_combination, R.DEFAULT_BY_SEGMENT_COMBINATION_SQL, True),
    (R.default_by_weekday, R.DEFAULT_BY_WEEKDAY_SQL, True),
    (R.default_by_hour, R.DEFAULT_BY_HOUR_SQL, True),
    (R.default_by_loan_bracket, R.DEFAULT_BY_LOAN_BRACKET_SQL, True),
    (R.publish_risk_reports, R.PUBLISH_RISK_REPORTS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, job, sql, ordered):
    actual = spark_rows(job(spark, small_dir))
    expected = duck_rows(duck(small_dir), sql)
    assert_same_rows(actual, expected, ordered=ordered)
