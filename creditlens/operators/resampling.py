"""How far a money-weighted rate can be trusted: the interval that redrawing its loans would give.

Drawing a group's loans anew with replacement, and taking the rate of each draw, shows how much the
rate hangs on a few large loans.  The quantiles of those rates need no draws: whether a draw's rate
is at most ``r`` depends on a sum of independent terms, whose distribution follows from the sums of
the first four powers of the amounts (a Cornish-Fisher expansion).  So one aggregate over the loans
is enough, and the same loans always give the same interval.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.functions.rates import defaulted_amount, fraction

POWERS = (1, 2, 3, 4)


def _distance(rate: np.ndarray, n: np.ndarray, bad: np.ndarray, good: np.ndarray, u: float) -> np.ndarray:
    """Negative below the quantile of the redrawn rates that belongs to the normal quantile ``u``.

    A draw's rate is at most ``rate`` if its loans' amount * (defaulted - rate) sum to 0 or less.
    """
    m1, m2, m3, m4 = (((1 - rate) ** k * b + (-rate) ** k * g) / n for k, b, g in zip(POWERS, bad, good))
    variance = m2 - m1**2
    skew = (m3 - 3 * m1 * m2 + 2 * m1**3) / variance**1.5
    excess = (m4 - 4 * m1 * m3 + 6 * m1**2 * m2 - 3 * m1**4) / variance**2 - 3
    bend = (u**2 - 1) * skew / (6 * np.sqrt(n)) + (u**3 - 3 * u) * excess / (24 * n) - (2 * u**3 - 5 * u) * skew**2 / (36 * n)
    return -np.sqrt(n) * m1 / np.sqrt(variance) - u - bend


@F.pandas_udf(T.StructType().add("lower", T.DoubleType()).add("upper", T.DoubleType()))
def _redrawn_interval(n: pd.Series, bad: pd.DataFrame, good: pd.DataFrame) -> pd.DataFrame:
    count, bad, good = n.to_numpy(float), bad.to_numpy(float).T, good.to_numpy(float).T
    bounds = []
    for p in (0.025, 0.975):
        low, high = np.zeros(len(n)), np.ones(len(n))
        with np.errstate(all="ignore"):
            for _ in range(50):
                middle = (low + high) / 2
                below = _distance(middle, count, bad, good, NormalDist().inv_cdf(p)) < 0
                low, high = np.where(below, middle, low), np.where(below, high, middle)
        # Sums of powers differ in their last digits with the order of the rows.
        bounds.append(np.round(low, 9))
    return pd.DataFrame({"lower": np.minimum(*bounds), "upper": np.maximum(*bounds)})


def exposure_intervals(loans: DataFrame, group: str) -> DataFrame:
    """Per group: ``total_loans``, ``exposure_rate`` and its 95 % interval ``lower`` to ``upper``.

    The rate is the defaulted share of all ``Credit_Amount``, null if nothing was lent.  Both bounds
    are 0 if no loan has defaulted and 1 if all have.
    """
    amount, defaulted = F.col("Credit_Amount").cast("double"), F.coalesce(F.col("IsDefault") == 1, F.lit(False))

    def powers(where: Column) -> Column:
        return F.struct(*[F.sum(F.when(where, F.pow(amount, F.lit(k))).otherwise(0.0)).alias(f"p{k}") for k in POWERS])

    sums = loans.groupBy(group).agg(
        F.count(F.lit(1)).alias("total_loans"), F.count_if(defaulted).alias("defaults"),
        fraction(defaulted_amount(), F.sum("Credit_Amount")).alias("exposure_rate"),
        powers(defaulted).alias("bad"), powers(~defaulted).alias("good"),
    )
    interval = _redrawn_interval("total_loans", "bad", "good")

    def bound(name: str) -> Column:
        certain = F.when(F.col("defaults") == 0, 0.0).when(F.col("defaults") == F.col("total_loans"), 1.0)
        return F.when(F.col("exposure_rate").isNotNull(), certain.otherwise(F.col(f"i.{name}"))).alias(name)

    return sums.withColumn("i", interval).select(group, "total_loans", "exposure_rate", bound("lower"), bound("upper"))
