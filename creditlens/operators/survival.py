"""Survival of loans: the share not yet defaulted, with loans that drop out of sight counted fairly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def observed_lifetimes(loans: DataFrame, updates: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Per loan seen since its application: the columns ``keep``, ``days`` and whether it ``defaulted``.

    ``days`` are whole days from ``applied_at`` to the first default, or else to the last outcome.
    ``loans`` has one row per ``ID``.
    """
    seen = updates.where(F.col("IsDefault").isin(0, 1)).select("ID", "observed_at", "IsDefault")
    met = seen.join(loans.select("ID", "applied_at", *keep), "ID").where("observed_at >= applied_at")
    # Grouping by the loan as a whole combines rows before a shuffle of its own.  So Spark may
    # split the join where one loan has very many updates.
    loan = F.struct("ID", "applied_at", *keep).alias("loan")
    ends = met.groupBy(loan).agg(
        F.min(F.when(F.col("IsDefault") == 1, F.col("observed_at"))).alias("default_at"), F.max("observed_at").alias("last_at")
    )
    lasted = F.unix_micros(F.coalesce("default_at", "last_at")) - F.unix_micros("loan.applied_at")
    return ends.select(
        *[f"loan.{c}" for c in keep], F.floor(lasted / _MICROS_PER_DAY).cast("int").alias("days"),
        F.col("default_at").isNotNull().alias("defaulted"),
    )


def survival_curves(lifetimes: DataFrame, group: str) -> DataFrame:
    """Per group and day with defaults: loans ``at_risk``, ``defaults`` and the share that has survived.

    The product-limit estimate: each day's survivors are a share of the loans still in sight then.
    Loans are first counted per day, so the windows see at most one row per group and day.
    """
    by_day = lifetimes.groupBy(group, "days").agg(F.count(F.lit(1)).alias("loans"), F.count_if("defaulted").alias("defaults"))
    onward = Window.partitionBy(group).orderBy("days").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = Window.partitionBy(group).orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        by_day.withColumn("at_risk", F.sum("loans").over(onward)).where("defaults > 0")
        .select(group, "days", "at_risk", "defaults", F.product(1 - F.col("defaults") / F.col("at_risk")).over(so_far).alias("survival"))
    )
