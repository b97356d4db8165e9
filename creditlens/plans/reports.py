"""The portfolio risk reports, as pure functions of the raw or clean loan table.

Each report is a thin preset of :func:`segment_rate`, :func:`exposure_summary` or
:func:`outcome_profile` with the column names and ordering its readers expect.  Ties in a
ranking are broken by the group keys so the order is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.bands import income_band, loan_bracket, weekday_name, whole_years
from creditlens.functions.rates import default_rate, defaulted_amount, half_up_percent
from creditlens.operators.segments import outcome_profile, segment_rate


def raw_portfolio_summary(raw: DataFrame) -> DataFrame:
    """Loans, defaulted credit, defaults and default rate over raw rows, repeats included."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_loans"),
        defaulted_amount().cast("double").alias("total_loan_amount_defaulted"),
        F.sum("IsDefault").cast("bigint").alias("total_defaults"),
        default_rate().alias("npl_rate"),
    )


def raw_default_exposure(raw: DataFrame) -> DataFrame:
    """Share of all lent money over raw rows that belongs to defaulted loans."""
    total = F.sum("Credit_Amount")
    bad = defaulted_amount()
    return raw.agg(
        F.count(F.lit(1)).alias("total_loans"),
        total.cast("double").alias("total_loan_amount"),
        bad.cast("double").alias("total_loan_amount_defaulted"),
        F.sum("IsDefault").cast("bigint").alias("total_defaults"),
        half_up_percent(bad, total).alias("pct_amount_defaulted"),
    )


def npl_total(clean: DataFrame) -> DataFrame:
    """Overall non-performing loan rate of the clean book."""
    return segment_rate(clean)


def npl_by_age(clean: DataFrame) -> DataFrame:
    """Default rate per whole year of age; rows without an age are left out."""
    aged = clean.where(F.col("Age_Days").isNotNull()).select(
        whole_years("Age_Days").alias("Age"), "IsDefault"
    )
    return segment_rate(aged, ["Age"]).orderBy(F.asc_nulls_first("Age"))


def npl_by_income_band(clean: DataFrame) -> DataFrame:
    """Default rate per income band, bands ordered by their least income (null-only band first)."""
    banded = clean.select(income_band().alias("Income_Band"), "Client_Income", "IsDefault")
    report = segment_rate(
        banded, ["Income_Band"], extra_aggs=[F.min("Client_Income").alias("__least_income")]
    )
    return report.orderBy(F.asc_nulls_first("__least_income"), "Income_Band").drop("__least_income")


def _ranked(report: DataFrame, rate: str, keys: list[str]) -> DataFrame:
    return report.orderBy(F.desc_nulls_last(rate), *[F.asc_nulls_first(k) for k in keys])


def npl_by_loan_type(clean: DataFrame) -> DataFrame:
    """Default rate per contract type, riskiest first; missing types left out."""
    report = segment_rate(clean, ["Loan_Contract_Type"], drop_null_keys=True)
    return _ranked(report, "npl_rate", ["Loan_Contract_Type"])


def npl_by_organization(clean: DataFrame) -> DataFrame:
    """Default rate and loan count per employer organization type, riskiest first."""
    report = segment_rate(clean, ["Type_Organization"], count_name="total", defaults_name=None)
    return _ranked(report, "npl_rate", ["Type_Organization"]).select("Type_Organization", "npl_rate", "total")


def npl_by_marital_status(clean: DataFrame) -> DataFrame:
    """Default rate and loan count per marital status, riskiest first; missing status left out."""
    report = segment_rate(
        clean, ["Client_Marital_Status"], drop_null_keys=True, count_name="total", defaults_name=None
    )
    return _ranked(report, "npl_rate", ["Client_Marital_Status"]).select(
        "Client_Marital_Status", "npl_rate", "total"
    )


def borrower_profile_by_outcome(clean: DataFrame) -> DataFrame:
    """Twelve average borrower features of defaulters and non-defaulters."""
    return outcome_profile(clean, ["IsDefault"])


SEGMENT_KEYS = ["Client_Income_Type", "Client_Education", "Client_Marital_Status", "Loan_Contract_Type"]


def default_by_segment_combination(clean: DataFrame) -> DataFrame:
    """Default rate per observed combination of income type, education, marital status and contract."""
    report = segment_rate(
        clean, SEGMENT_KEYS, count_name="total", rate_name="default_rate"
    )
    return _ranked(report, "default_rate", SEGMENT_KEYS)


def default_by_weekday(clean: DataFrame) -> DataFrame:
    """Default rate per application weekday code, labelled Sunday to Saturday, in code order.

    Grouping is by the stored code, so every invalid code keeps its own (unnamed) row.
    """
    report = segment_rate(clean, ["Application_Process_Day"], rate_name="default_rate")
    return report.orderBy(F.asc_nulls_first("Application_Process_Day")).select(
        weekday_name("Application_Process_Day").alias("application_day"),
        "total_loans",
        "total_defaults",
        "default_rate",
    )


def default_by_hour(clean: DataFrame) -> DataFrame:
    """Default rate per stored application hour, in hour order with null first."""
    report = segment_rate(clean, ["Application_Process_Hour"], rate_name="default_rate")
    return report.orderBy(F.asc_nulls_first("Application_Process_Hour"))


def default_by_loan_bracket(clean: DataFrame) -> DataFrame:
    """Default rate per loan size bracket, riskiest first."""
    bracketed = clean.select(loan_bracket().alias("loan_bracket"), "IsDefault")
    report = segment_rate(bracketed, ["loan_bracket"], rate_name="default_rate")
    return _ranked(report, "default_rate", ["loan_bracket"])


# The thirteen reports of the risk pack: name, report function and whether it reads raw rows.
RISK_REPORTS = [
    ("raw_portfolio_summary", raw_portfolio_summary, True),
    ("raw_default_exposure", raw_default_exposure, True),
    ("npl_total", npl_total, False),
    ("npl_by_age", npl_by_age, False),
    ("npl_by_income_band", npl_by_income_band, False),
    ("npl_by_loan_type", npl_by_loan_type, False),
    ("npl_by_organization", npl_by_organization, False),
    ("npl_by_marital_status", npl_by_marital_status, False),
    ("borrower_profile_by_outcome", borrower_profile_by_outcome, False),
    ("default_by_segment_combination", default_by_segment_combination, False),
    ("default_by_weekday", default_by_weekday, False),
    ("default_by_hour", default_by_hour, False),
    ("default_by_loan_bracket", default_by_loan_bracket, False),
]
