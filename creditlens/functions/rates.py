"""Exact rate and money expressions.

Rates are shares of loan counts or of money, printed as percentages with two decimals.
They are computed with exact integer or decimal arithmetic so that a share lying exactly
half-way between two hundredths always rounds away from zero, independent of how a
binary double would represent the quotient.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``100 * numerator / denominator`` rounded half-up (away from zero) to 2 decimals.

    Works for integer counts and for exact decimal money sums.  The quotient in hundredths
    is ``(20000*|n| + |d|) div (2*|d|)``: exact integral division of non-negative decimals,
    so it is the floor.  The sign is applied afterwards.  Null when either side is null or
    the denominator is 0.
    """
    n = _col(numerator).cast("decimal(38,2)")
    d = _col(denominator).cast("decimal(38,2)")
    hundredths = F.call_function("div", F.abs(n) * F.lit(20000) + F.abs(d), F.abs(d) * F.lit(2))
    signed = F.when(F.signum(n) * F.signum(d) < 0, -hundredths).otherwise(hundredths)
    return F.when(d != 0, signed.cast("double") / F.lit(100.0))


def default_rate(flag: ColumnOrName = "IsDefault") -> Column:
    """Percentage of rows whose flag is 1: ``sum(flag)`` over ``count(*)``, half-up to 2 places.

    The denominator counts every row, so a null flag counts as a loan but not as a default;
    the rate is null when every flag in the group is null.
    """
    return half_up_percent(F.sum(_col(flag)), F.count(F.lit(1)))


def defaulted_amount(flag: ColumnOrName = "IsDefault", amount: ColumnOrName = "Credit_Amount") -> Column:
    """Exact sum of ``amount`` over rows whose flag is 1 (aggregate expression).

    Every other row adds 0 and a null amount on a defaulted row adds nothing, so the sum
    is null only when no row contributes a number.
    """
    return F.sum(F.when(_col(flag) == 1, _col(amount)).otherwise(F.lit(0).cast("decimal(18,2)")))


def exact_mean(c: ColumnOrName) -> Column:
    """Mean over non-null values as a double: the exact sum divided by the non-null count."""
    col = _col(c)
    return F.try_divide(F.sum(col).cast("double"), F.count(col))


def fraction(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Unrounded ``numerator / denominator`` as a double, null for a zero denominator."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
