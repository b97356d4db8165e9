"""Jobs that watch the loan book over time: drifting borrowers, survival, risky groups and outlooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.bands import month_start
from creditlens.functions.rates import half_up_percent
from creditlens.operators import breaks, drift, resampling, subgroups, survival
from creditlens.operators.outcomes import outcome_outlook
from creditlens.plans.cleaning_jobs import build_clean_table, clean_frame
from creditlens.plans.segment_jobs import INTERACTION_ATTRIBUTES
from creditlens.schema import ATTRIBUTE_COLUMNS
from creditlens.sources.tables import read_default_updates

#: Clean loans of earlier months are what later ones are compared with.
DRIFT_SINCE = "2025-10-01"
FEATURES = [c for c in ATTRIBUTE_COLUMNS if c not in ("ID", "IsDefault")]


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stability index of every borrower feature per month, to warn when the population drifts.

    Months from October 2025 on are compared with all clean loans before.
    """
    month = month_start("applied_at")
    later = F.when(month >= F.lit(DRIFT_SINCE).cast("date"), month)
    found = drift.stability_by_period(build_clean_table(spark, data_dir), FEATURES, later)
    return found.select("feature", F.col("period").alias("month"), F.col("rows").alias("loans"), "stability_index")


def default_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long loans last before they default, per contract type, from the outcome feed."""
    lifetimes = survival.observed_lifetimes(
        clean_frame(spark, data_dir), read_default_updates(spark, data_dir), ["Loan_Contract_Type"]
    )
    return survival.survival_curves(lifetimes, "Loan_Contract_Type")


def default_outlook_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the default share of each feed source is heading over the next twelve updates."""
    return outcome_outlook(read_default_updates(spark, data_dir))


def exposure_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the defaulted share of lent money can be trusted, per employer type."""
    return resampling.exposure_intervals(clean_frame(spark, data_dir), "Type_Organization")


def risk_subgroups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of three or more borrower attributes that default unusually often."""
    found = subgroups.risky_subgroups(build_clean_table(spark, data_dir), INTERACTION_ATTRIBUTES)
    return found.withColumn("default_rate", half_up_percent("total_defaults", "total_loans"))


def default_rate_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stretches of months over which each employer type's default rate held steady."""
    monthly = (
        clean_frame(spark, data_dir).where("IsDefault IS NOT NULL")
        .groupBy("Type_Organization", month_start("applied_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("loans"), F.sum("IsDefault").alias("defaults"))
    )
    return breaks.rate_breaks(monthly, "Type_Organization")
