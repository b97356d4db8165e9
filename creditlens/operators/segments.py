"""The three report shapes: default rate per segment, money exposure, outcome profile.

All are single ``groupBy().agg()`` calls: Spark plans a partial aggregate before the
shuffle and a final one after it, so only one row per key and input partition crosses the
network and a hot key (one employer type holding a large share of the rows) is combined
map-side.  Reports are small; their ``orderBy`` sorts a handful of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.rates import (
    default_rate,
    defaulted_amount,
    exact_mean,
    half_up_percent,
)


def segment_rate(
    df: DataFrame,
    by: Sequence[str] = (),
    flag: str = "IsDefault",
    drop_null_keys: bool = False,
    count_name: str = "total_loans",
    defaults_name: str | None = "total_defaults",
    rate_name: str = "npl_rate",
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Loans, defaults and default rate per segment (one row with no keys).

    ``by`` names the key columns; derive computed keys with ``withColumn`` first.  Null keys
    form their own groups unless ``drop_null_keys``.  The rate is ``100 * sum(flag) / count(*)``
    rounded half-up.  Columns come out as keys, count, defaults, rate, then ``extra_aggs``.
    """
    keys = list(by)
    if drop_null_keys:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    aggs = [F.count(F.lit(1)).alias(count_name)]
    if defaults_name is not None:
        aggs.append(F.sum(F.col(flag)).cast("bigint").alias(defaults_name))
    aggs.append(default_rate(flag).alias(rate_name))
    aggs.extend(extra_aggs)
    grouped = df.groupBy(*keys) if keys else df
    return grouped.agg(*aggs)


def exposure_summary(
    df: DataFrame,
    by: Sequence[str] = (),
    flag: str = "IsDefault",
    amount: str = "Credit_Amount",
) -> DataFrame:
    """Loans, lent money, defaulted money and the defaulted share of money per segment.

    Money is summed exactly as decimals and returned as doubles; the share is
    ``100 * defaulted / total`` rounded half-up, null for a zero or null total.
    """
    keys = list(by)
    total = F.sum(F.col(amount))
    bad = defaulted_amount(flag, amount)
    grouped = df.groupBy(*keys) if keys else df
    return grouped.agg(
        F.count(F.lit(1)).alias("total_loans"),
        total.cast("double").alias("total_loan_amount"),
        bad.cast("double").alias("total_loan_amount_defaulted"),
        F.sum(F.col(flag)).cast("bigint").alias("total_defaults"),
        half_up_percent(bad, total).alias("pct_amount_defaulted"),
    )


# Average borrower features compared between outcomes: output name and input column.
PROFILE_FEATURES: list[tuple[str, str]] = [
    ("avg_income", "Client_Income"),
    ("avg_loan_amount", "Credit_Amount"),
    ("avg_monthly_repayment", "Loan_Annuity"),
    ("avg_age_years", "Age_Days"),
    ("avg_years_employed", "Employed_Days"),
    ("avg_children", "Child_Count"),
    ("avg_family_size", "Client_Family_Members"),
    ("avg_credit_score_1", "Score_Source_1"),
    ("avg_credit_score_2", "Score_Source_2"),
    ("avg_credit_score_3", "Score_Source_3"),
    ("avg_social_circle_defaults", "Social_Circle_Default"),
    ("avg_credit_bureau_enquiries", "Credit_Bureau"),
]

# Features reported in years: the mean day count is divided by 365.0 after exact summing.
_DAYS_TO_YEARS = {"avg_age_years", "avg_years_employed"}


def outcome_profile(
    df: DataFrame,
    by: Sequence[str] = ("IsDefault",),
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Row count and mean borrower features per group (defaulters against non-defaulters).

    Each mean covers the group's non-null values and is the exact sum over the count, so the
    result does not depend on summation order; day counts become years by dividing the mean
    by 365.0.
    """
    wanted = [n for n, _ in PROFILE_FEATURES] if features is None else list(features)
    exprs = dict(PROFILE_FEATURES)
    aggs = [F.count(F.lit(1)).alias("total_borrowers")]
    for name in wanted:
        mean = exact_mean(exprs[name])
        if name in _DAYS_TO_YEARS:
            mean = mean / F.lit(365.0)
        aggs.append(mean.alias(name))
    return df.groupBy(*by).agg(*aggs)
