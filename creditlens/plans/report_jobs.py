"""Batch jobs for the portfolio risk reports and the end-to-end publishing run.

Single-report jobs plan the report over the clean table computed on the fly; the
publishing run stores the clean table once and lets all thirteen reports read it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from creditlens.plans import reports
from creditlens.plans.cleaning_jobs import LATEST_COMPLETE_ROW_PER_ID_SQL, build_clean_table, clean_frame
from creditlens.sources.sinks import export_csv
from creditlens.sources.storage import store_location
from creditlens.sources.tables import read_applications


def raw_portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio totals over the raw applications, before cleaning."""
    return reports.raw_portfolio_summary(read_applications(spark, data_dir))


def raw_default_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defaulted share of all lent money over the raw applications."""
    return reports.raw_default_exposure(read_applications(spark, data_dir))


def npl_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall default rate of the clean book."""
    return reports.npl_total(clean_frame(spark, data_dir))


def npl_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per whole year of borrower age."""
    return reports.npl_by_age(clean_frame(spark, data_dir))


def npl_by_income_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per income band."""
    return reports.npl_by_income_band(clean_frame(spark, data_dir))


def npl_by_loan_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per loan contract type."""
    return reports.npl_by_loan_type(clean_frame(spark, data_dir))


def npl_by_organization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per employer organization type."""
    return reports.npl_by_organization(clean_frame(spark, data_dir))


def npl_by_marital_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per marital status."""
    return reports.npl_by_marital_status(clean_frame(spark, data_dir))


def borrower_profile_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average borrower features of defaulters against non-defaulters."""
    return reports.borrower_profile_by_outcome(clean_frame(spark, data_dir))


def default_by_segment_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per four-way borrower segment."""
    return reports.default_by_segment_combination(clean_frame(spark, data_dir))


def default_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per application weekday."""
    return reports.default_by_weekday(clean_frame(spark, data_dir))


def default_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per application hour."""
    return reports.default_by_hour(clean_frame(spark, data_dir))


def default_by_loan_bracket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per loan size bracket."""
    return reports.default_by_loan_bracket(clean_frame(spark, data_dir))


def publish_risk_reports(spark: SparkSession, data_dir: str, export_dir: str | None = None) -> DataFrame:
    """Clean and store the loans, then export every risk report as a CSV folder.

    The clean table is written once and each report scans the stored copy, so the
    deduplication shuffle runs a single time.  Each export has a header and writes nulls as
    ``NULL``.  Returns one row per report with the number of data rows written.
    """
    clean = build_clean_table(spark, data_dir)
    raw = read_applications(spark, data_dir)
    export_dir = export_dir or store_location(spark, data_dir, "risk_reports")
    written = []
    for name, report, reads_raw in reports.RISK_REPORTS:
        frame = report(raw if reads_raw else clean)
        written.append((name, export_csv(frame, os.path.join(export_dir, name))))
    schema = T.StructType(
        [T.StructField("report_name", T.StringType()), T.StructField("rows_written", T.LongType())]
    )
    return spark.createDataFrame(written, schema)


# Reference SQL (DuckDB dialect) for the risk reports, over the raw table registered as
# ``loan_applications``.  Rates use exact integer half-up rounding; money is summed as
# decimals and cast to double at the end.
def _pct(num: str, den: str) -> str:
    return (
        f"CASE WHEN ({den}) = 0 OR ({num}) IS NULL THEN NULL ELSE "
        f"CAST((20000 * CAST(({num}) AS HUGEINT) + CAST(({den}) AS HUGEINT)) // (2 * CAST(({den}) AS HUGEINT)) AS DOUBLE)"
        f" / 100.0 END"
    )


def _money_pct(num: str, den: str) -> str:
    return _pct(f"CAST(({num}) * 100 AS HUGEINT)", f"CAST(({den}) * 100 AS HUGEINT)")


CLEAN_SQL = LATEST_COMPLETE_ROW_PER_ID_SQL
_RATE = _pct("sum(IsDefault)", "count(*)")
_BAD = "sum(CASE WHEN IsDefault = 1 THEN Credit_Amount ELSE 0 END)"
_INCOME_BAND = (
    "CASE WHEN Client_Income < 50000 THEN 'Under 50k' WHEN Client_Income < 100000 THEN '50k - 100k' "
    "WHEN Client_Income < 200000 THEN '100k - 200k' ELSE '200k+' END"
)
_LOAN_BRACKET = (
    "CASE WHEN Credit_Amount < 200000 THEN 'Small (< 200K)' "
    "WHEN Credit_Amount >= 200000 AND Credit_Amount <= 500000 THEN 'Medium (200K - 500K)' "
    "WHEN Credit_Amount >= 500001 AND Credit_Amount <= 1000000 THEN 'Large (500K - 1M)' "
    "ELSE 'Very Large (> 1M)' END"
)

RAW_PORTFOLIO_SUMMARY_SQL = f"""
SELECT count(*) AS total_loans, CAST({_BAD} AS DOUBLE) AS total_loan_amount_defaulted,
       CAST(sum(IsDefault) AS BIGINT) AS total_defaults, {_RATE} AS npl_rate
FROM loan_applications
"""

RAW_DEFAULT_EXPOSURE_SQL = f"""
SELECT count(*) AS total_loans, CAST(sum(Credit_Amount) AS DOUBLE) AS total_loan_amount,
       CAST({_BAD} AS DOUBLE) AS total_loan_amount_defaulted,
       CAST(sum(IsDefault) AS BIGINT) AS total_defaults,
       {_money_pct(_BAD, "sum(Credit_Amount)")} AS pct_amount_defaulted
FROM loan_applications
"""

NPL_TOTAL_SQL = f"""
SELECT count(*) AS total_loans, CAST(sum(IsDefault) AS BIGINT) AS total_defaults, {_RATE} AS npl_rate
FROM ({CLEAN_SQL})
"""

NPL_BY_AGE_SQL = f"""
SELECT CAST(trunc(Age_Days / 365.0) AS INTEGER) AS Age, count(*) AS total_loans,
       CAST(sum(IsDefault) AS BIGINT) AS total_defaults, {_RATE} AS npl_rate
FROM ({CLEAN_SQL}) WHERE Age_Days IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

NPL_BY_INCOME_BAND_SQL = f"""
SELECT Income_Band, total_loans, total_defaults, npl_rate FROM (
  SELECT {_INCOME_BAND} AS Income_Band, count(*) AS total_loans,
         CAST(sum(IsDefault) AS BIGINT) AS total_defaults, {_RATE} AS npl_rate,
         min(Client_Income) AS least_income
  FROM ({CLEAN_SQL}) GROUP BY 1
) ORDER BY least_income NULLS FIRST, Income_Band
"""

NPL_BY_LOAN_TYPE_SQL = f"""
SELECT Loan_Contract_Type, count(*) AS total_loans, CAST(sum(IsDefault) AS BIGINT) AS total_defaults,
       {_RATE} AS npl_rate
FROM ({CLEAN_SQL}) WHERE Loan_Contract_Type IS NOT NULL
GROUP BY 1 ORDER BY npl_rate DESC NULLS LAST, Loan_Contract_Type
"""

NPL_BY_ORGANIZATION_SQL = f"""
SELECT Type_Organization, {_RATE} AS npl_rate, count(*) AS total
FROM ({CLEAN_SQL}) GROUP BY 1 ORDER BY npl_rate DESC NULLS LAST, Type_Organization
"""

NPL_BY_MARITAL_STATUS_SQL = f"""
SELECT Client_Marital_Status, {_RATE} AS npl_rate, count(*) AS total
FROM ({CLEAN_SQL}) WHERE Client_Marital_Status IS NOT NULL
GROUP BY 1 ORDER BY npl_rate DESC NULLS LAST, Client_Marital_Status
"""


def _mean(col: str) -> str:
    return f"CAST(sum({col}) AS DOUBLE) / count({col})"


BORROWER_PROFILE_BY_OUTCOME_SQL = f"""
SELECT IsDefault, count(*) AS total_borrowers,
  {_mean("Client_Income")} AS avg_income,
  {_mean("Credit_Amount")} AS avg_loan_amount,
  {_mean("Loan_Annuity")} AS avg_monthly_repayment,
  {_mean("Age_Days")} / 365.0 AS avg_age_years,
  {_mean("Employed_Days")} / 365.0 AS avg_years_employed,
  {_mean("Child_Count")} AS avg_children,
  {_mean("Client_Family_Members")} AS avg_family_size,
  {_mean("Score_Source_1")} AS avg_credit_score_1,
  {_mean("Score_Source_2")} AS avg_credit_score_2,
  {_mean("Score_Source_3")} AS avg_credit_score_3,
  {_mean("Social_Circle_Default")} AS avg_social_circle_defaults,
  {_mean("Credit_Bureau")} AS avg_credit_bureau_enquiries
FROM ({CLEAN_SQL}) GROUP BY IsDefault
"""

DEFAULT_BY_SEGMENT_COMBINATION_SQL = f"""
SELECT Client_Income_Type, Client_Education, Client_Marital_Status, Loan_Contract_Type,
       count(*) AS total, CAST(sum(IsDefault) AS BIGINT) AS total_defaults, {_RATE} AS default_rate
FROM ({CLEAN_SQL}) GROUP BY 1, 2, 3, 4
ORDER BY default_rate DESC NULLS LAST, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST
"""

DEFAULT_BY_WEEKDAY_SQL = f"""
SELECT CASE Application_Process_Day WHEN 0 THEN 'Sunday' WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday'
         WHEN 3 THEN 'Wednesday' WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday' END
         AS application_day,
       total_loans, total_defaults, default_rate FROM (
  SELECT Application_Process_Day, count(*) AS total_loans, CAST(sum(IsDefault) AS BIGINT) AS total_defaults,
         {_RATE} AS default_rate
  FROM ({CLEAN_SQL}) GROUP BY 1
) ORDER BY Application_Process_Day NULLS FIRST
"""

DEFAULT_BY_HOUR_SQL = f"""
SELECT Application_Process_Hour, count(*) AS total_loans, CAST(sum(IsDefault) AS BIGINT) AS total_defaults,
       {_RATE} AS default_rate
FROM ({CLEAN_SQL}) GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

DEFAULT_BY_LOAN_BRACKET_SQL = f"""
SELECT {_LOAN_BRACKET} AS loan_bracket, count(*) AS total_loans,
       CAST(sum(IsDefault) AS BIGINT) AS total_defaults, {_RATE} AS default_rate
FROM ({CLEAN_SQL}) GROUP BY 1 ORDER BY default_rate DESC NULLS LAST, loan_bracket
"""

PUBLISH_RISK_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report_name, count(*) AS rows_written FROM ({sql})"
    for name, sql in [
        ("raw_portfolio_summary", RAW_PORTFOLIO_SUMMARY_SQL),
        ("raw_default_exposure", RAW_DEFAULT_EXPOSURE_SQL),
        ("npl_total", NPL_TOTAL_SQL),
        ("npl_by_age", NPL_BY_AGE_SQL),
        ("npl_by_income_band", NPL_BY_INCOME_BAND_SQL),
        ("npl_by_loan_type", NPL_BY_LOAN_TYPE_SQL),
        ("npl_by_organization", NPL_BY_ORGANIZATION_SQL),
        ("npl_by_marital_status", NPL_BY_MARITAL_STATUS_SQL),
        ("borrower_profile_by_outcome", BORROWER_PROFILE_BY_OUTCOME_SQL),
        ("default_by_segment_combination", DEFAULT_BY_SEGMENT_COMBINATION_SQL),
        ("default_by_weekday", DEFAULT_BY_WEEKDAY_SQL),
        ("default_by_hour", DEFAULT_BY_HOUR_SQL),
        ("default_by_loan_bracket", DEFAULT_BY_LOAN_BRACKET_SQL),
    ]
)
