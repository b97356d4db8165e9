"""Lasting shifts of a default rate: the best division of a series of months into steady stretches."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.rates import half_up_percent

#: What each further stretch costs, so that monthly noise makes none.
STRETCH_COST = 3.0
#: Costs this close count as equal.
_EQUAL = 1e-9


def _surprise(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """``-part * ln(part / whole)``, 0 for no part."""
    return -part * np.log(np.where(part > 0, part / whole, 1.0))


def steady_stretches(loans: np.ndarray, defaults: np.ndarray) -> list[tuple[int, int]]:
    """First and last position of each stretch of the cheapest division; of equals, the one with fewest stretches.

    A stretch costs :data:`STRETCH_COST` plus the surprise of its defaults at its own rate.
    """
    n, d = np.append(0, np.cumsum(loans)), np.append(0, np.cumsum(defaults))
    best, stretches, start = np.zeros(len(n)), np.zeros(len(n), int), np.zeros(len(n), int)
    for end in range(1, len(n)):
        rows, bad = n[end] - n[:end], d[end] - d[:end]
        cost = best[:end] + STRETCH_COST + _surprise(bad, rows) + _surprise(rows - bad, rows)
        equal = np.flatnonzero(cost <= cost.min() + _EQUAL)
        start[end] = equal[np.argmin(stretches[equal])]
        best[end], stretches[end] = cost[start[end]], stretches[start[end]] + 1
    found, end = [], len(n) - 1
    while end > 0:
        found.append((int(start[end]), end - 1))
        end = start[end]
    return found[::-1]


def rate_breaks(monthly: DataFrame, group: str) -> DataFrame:
    """One row per group and stretch of months with a steady rate.

    ``monthly`` has ``month``, ``loans`` and ``defaults`` per group, so a task gets one row per month of a
    group, however many loans it has.
    """

    def divide(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("month", ignore_index=True)
        stretches = steady_stretches(months["loans"].to_numpy(float), months["defaults"].to_numpy(float))
        return pd.DataFrame([
            (months[group][a], months["month"][a], months["month"][b], months["loans"][a : b + 1].sum(), months["defaults"][a : b + 1].sum())
            for a, b in stretches
        ], columns=[group, "from_month", "to_month", "total_loans", "total_defaults"])

    kind = monthly.schema[group].dataType.simpleString()
    found = monthly.select(group, "month", "loans", "defaults").groupBy(group).applyInPandas(
        divide, f"`{group}` {kind}, from_month date, to_month date, total_loans long, total_defaults long"
    )
    return found.withColumn("default_rate", half_up_percent("total_defaults", "total_loans"))
