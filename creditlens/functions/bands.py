"""Derived segment keys: age in years, income bands, loan brackets, weekday names.

Each function maps a column to a bucket label with built-in ``CASE WHEN`` expressions,
so bucketing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_years(days: ColumnOrName) -> Column:
    """Day count divided by 365 and truncated toward zero (leap years ignored): 364 -> 0, 365 -> 1."""
    return F.call_function("div", _col(days), F.lit(365)).cast("int")


def fractional_years(days: ColumnOrName) -> Column:
    """Day count divided by 365.0, as a double."""
    return _col(days).cast("double") / F.lit(365.0)


# Income band labels and their upper bounds (exclusive), checked in order; null falls to the last.
INCOME_BANDS = [("Under 50k", 50000), ("50k - 100k", 100000), ("100k - 200k", 200000)]
INCOME_BAND_TOP = "200k+"


def income_band(income: ColumnOrName = "Client_Income") -> Column:
    """First matching band of yearly income; null incomes fall through to ``200k+``."""
    c = _col(income)
    expr = None
    for label, upper in INCOME_BANDS:
        cond = c < F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(INCOME_BAND_TOP))


# Loan size brackets: label, inclusive lower and inclusive upper bound, checked in order.
# Amounts strictly between 500000 and 500001 match no range and fall to the last label.
LOAN_BRACKET_SMALL = "Small (< 200K)"
LOAN_BRACKETS = [
    ("Medium (200K - 500K)", 200000, 500000),
    ("Large (500K - 1M)", 500001, 1000000),
]
LOAN_BRACKET_TOP = "Very Large (> 1M)"


def loan_bracket(amount: ColumnOrName = "Credit_Amount") -> Column:
    """First matching loan size bracket of the credit amount, ranges inclusive at both ends."""
    c = _col(amount)
    expr = F.when(c < F.lit(200000), F.lit(LOAN_BRACKET_SMALL))
    for label, low, high in LOAN_BRACKETS:
        expr = expr.when(c.between(F.lit(low), F.lit(high)), F.lit(label))
    return expr.otherwise(F.lit(LOAN_BRACKET_TOP))


# Weekday names of the application day code, 0 being Sunday.
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def weekday_name(code: ColumnOrName = "Application_Process_Day") -> Column:
    """Name of a weekday code 0-6; any other code or null gives null."""
    c = _col(code)
    expr = None
    for i, name in enumerate(WEEKDAY_NAMES):
        expr = F.when(c == i, F.lit(name)) if expr is None else expr.when(c == i, F.lit(name))
    return expr


# Bands of credit amount relative to yearly income: label and exclusive upper bound.
CREDIT_TO_INCOME_BANDS = [("< 2", 2), ("2 - 4", 4), ("4 - 6", 6)]
CREDIT_TO_INCOME_TOP = ">= 6"


def credit_to_income_band(amount: ColumnOrName = "Credit_Amount", income: ColumnOrName = "Client_Income") -> Column:
    """Band of ``amount / income``; null when income is null or 0 (or the amount is null).

    The comparison ``amount < k * income`` is made on the exact decimals, for a positive
    income, so a ratio of exactly 2 lands in ``2 - 4`` without any rounding.
    """
    a, i = _col(amount), _col(income)
    expr = None
    for label, upper in CREDIT_TO_INCOME_BANDS:
        cond = a < i * F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    banded = expr.otherwise(F.lit(CREDIT_TO_INCOME_TOP))
    ratio_band = F.when(i > 0, banded).when(i < 0, _negative_income_band(a, i))
    return F.when(a.isNotNull() & i.isNotNull() & (i != 0), ratio_band)


def _negative_income_band(a: Column, i: Column) -> Column:
    # For a negative income the inequality flips: a / i < k  <=>  a > k * i.
    expr = None
    for label, upper in CREDIT_TO_INCOME_BANDS:
        cond = a > i * F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(CREDIT_TO_INCOME_TOP))


def utc_date(ts: ColumnOrName = "applied_at") -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def month_start(ts: ColumnOrName = "applied_at") -> Column:
    """First day of the UTC calendar month of a timestamp, as a date."""
    return F.trunc(utc_date(ts), "month")
