"""Column expressions: exact rates, money aggregates and derived segment keys."""

from creditlens.functions.bands import (
    credit_to_income_band,
    fractional_years,
    income_band,
    loan_bracket,
    month_start,
    utc_date,
    weekday_name,
    whole_years,
)
from creditlens.functions.rates import (
    default_rate,
    defaulted_amount,
    exact_mean,
    fraction,
    half_up_percent,
)

__all__ = [
    "credit_to_income_band",
    "default_rate",
    "defaulted_amount",
    "exact_mean",
    "fraction",
    "fractional_years",
    "half_up_percent",
    "income_band",
    "loan_bracket",
    "month_start",
    "utc_date",
    "weekday_name",
    "whole_years",
]
