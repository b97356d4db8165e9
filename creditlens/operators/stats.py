"""Statistics for judging segment rates and features: Wilson intervals and correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Two-sided 95% normal quantile used by the Wilson score interval.
Z_95 = 1.959964


def wilson_interval(defaults: Column, loans: Column, z: float = Z_95) -> tuple[Column, Column]:
    """Lower and upper bounds of the Wilson score interval of ``defaults / loans``.

    ``centre = (p + z²/2n) / (1 + z²/n)``, ``half = z·sqrt(p(1-p)/n + z²/4n²) / (1 + z²/n)``,
    clipped to [0, 1] against rounding.  Null for an empty segment.
    """
    n = loans.cast("double")
    p = F.try_divide(defaults.cast("double"), n)
    z2 = F.lit(z * z)
    denom = F.lit(1.0) + z2 / n
    centre = (p + z2 / (F.lit(2.0) * n)) / denom
    half = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / n + z2 / (F.lit(4.0) * n * n)) / denom
    lower = F.when(n > 0, F.greatest(F.lit(0.0), centre - half))
    upper = F.when(n > 0, F.least(F.lit(1.0), centre + half))
    return lower, upper


def pearson_by_feature(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Pearson correlation of each feature with ``target``: one row per feature.

    One scan computes every feature's pair count and correlation in a single global
    aggregate (partial per task, merged once).  Correlation is null below two pairs or when
    either side has no variance.
    """
    aggs = []
    for i, f in enumerate(features):
        x = F.col(f).cast("double")
        y = F.col(target).cast("double")
        both = F.col(f).isNotNull() & F.col(target).isNotNull()
        aggs.append(F.count(F.when(both, F.lit(1))).alias(f"n{i}"))
        aggs.append(F.corr(F.when(both, x), F.when(both, y)).alias(f"r{i}"))
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.col(f"n{i}").cast("bigint").alias("pairs"),
                F.when(
                    (F.col(f"n{i}") >= 2) & ~F.isnan(F.col(f"r{i}")), F.col(f"r{i}")
                ).alias("correlation"),
            )
            for i, f in enumerate(features)
        ]
    )
    return wide.select(F.inline(rows))
