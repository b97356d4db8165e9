"""Segment, cohort and statistics reports match their reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from creditlens.plans import segment_jobs as S
from helpers import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    (S.default_by_missing_fields, S.DEFAULT_BY_MISSING_FIELDS_SQL, True),
    (S.default_by_income_type, S.DEFAULT_BY_INCOME_TYPE_SQL, True),
    (S.default_by_education, S.DEFAULT_BY_EDUCATION_SQL, True),
    (S.default_by_occupation, S.DEFAULT_BY_OCCUPATION_SQL, True),
    (S.default_by_city_rating, S.DEFAULT_BY_CITY_RATING_SQL, True),
    (S.default_by_housing_type, S.DEFAULT_BY_HOUSING_TYPE_SQL, True),
    (S.default_by_gender, S.DEFAULT_BY_GENDER_SQL, True),
    (S.default_by_children, S.DEFAULT_BY_CHILDREN_SQL, True),
    (S.default_by_credit_bureau_enquiries, S.DEFAULT_BY_CREDIT_BUREAU_SQL, True),
    (S.default_by_employment_years, S.DEFAULT_BY_EMPLOYMENT_YEARS_SQL, True),
    (S.default_by_credit_to_income_band, S.DEFAULT_BY_CREDIT_TO_INCOME_BAND_SQL, True),
    (S.default_by_weekday_hour, S.DEFAULT_BY_WEEKDAY_HOUR_SQL, True),
    (S.default_by_asset_ownership, S.DEFAULT_BY_ASSET_OWNERSHIP_SQL, True),
    (S.npl_by_income_band_and_loan_bracket, S.NPL_BY_INCOME_BAND_AND_LOAN_BRACKET_SQL, True),
    (S.exposure_by_loan_bracket, S.EXPOSURE_BY_LOAN_BRACKET_SQL, True),
    (S.exposure_by_organization, S.EXPOSURE_BY_ORGANIZATION_SQL, True),
    (S.borrower_profile_by_contract_type, S.BORROWER_PROFILE_BY_CONTRACT_TYPE_SQL, True),
    (S.npl_by_dimension, S.NPL_BY_DIMENSION_SQL, False),
    (S.top_organizations_by_npl, S.TOP_ORGANIZATIONS_BY_NPL_SQL, True),
    (S.monthly_application_cohorts, S.MONTHLY_APPLICATION_COHORTS_SQL, True),
    (S.cumulative_npl_by_month, S.CUMULATIVE_NPL_BY_MONTH_SQL, True),
    (S.daily_application_volume, S.DAILY_APPLICATION_VOLUME_SQL, True),
    (S.segment_rate_confidence_intervals, S.SEGMENT_RATE_CONFIDENCE_INTERVALS_SQL, True),
    (S.default_rate_lift_by_organization, S.DEFAULT_RATE_LIFT_BY_ORGANIZATION_SQL, True),
    (S.feature_correlation_with_default, S.FEATURE_CORRELATION_WITH_DEFAULT_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium_dir, job, sql, ordered):
    actual = spark_rows(job(spark, medium_dir))
    expected = duck_rows(duck(medium_dir), sql)
    assert_same_rows(actual, expected, ordered=ordered)
