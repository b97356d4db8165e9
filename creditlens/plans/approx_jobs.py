"""Fast monitoring views with bounded error: sketch-based distinct counts and quantiles,
frequent employer types and rates estimated from a random sample of the clean book.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.bands import month_start, utc_date
from creditlens.functions.rates import fraction
from creditlens.operators.summaries import add_applications, daily_summaries, distinct_ids_by_period
from creditlens.plans.cleaning_jobs import clean_frame
from creditlens.sources.sinks import store_table
from creditlens.sources.storage import store_location
from creditlens.sources.tables import read_applications

# Relative standard deviation asked of the HyperLogLog++ sketches (well inside 5%).
DISTINCT_RSD = 0.01
# Accuracy parameter of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
APPROX_PROBS = [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 20250101


def approx_distinct_application_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct application IDs in the raw table, with the exact row count."""
    raw = read_applications(spark, data_dir)
    return raw.agg(
        F.approx_count_distinct("ID", DISTINCT_RSD).cast("double").alias("approx_distinct_ids"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_daily_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC submission date, a HyperLogLog++ estimate of distinct IDs and the exact row count."""
    raw = read_applications(spark, data_dir).select(utc_date("applied_at").alias("application_date"), "ID")
    return (
        raw.groupBy("application_date")
        .agg(
            F.approx_count_distinct("ID", DISTINCT_RSD).cast("double").alias("approx_distinct_ids"),
            F.count(F.lit(1)).alias("rows"),
        )
        .orderBy("application_date")
    )


def distinct_ids_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct applications in every period of months, from stored daily summaries.

    The summaries of all earlier months are stored first; the newest month is then added as one
    batch, the way each further delivery is.
    """
    target = store_location(spark, data_dir, "daily_summaries")
    applications = read_applications(spark, data_dir).select("ID", "applied_at")
    newest = F.lit(applications.agg(month_start(F.max("applied_at"))).first()[0])
    is_new = F.coalesce(month_start("applied_at") >= newest, F.lit(False))
    stored = store_table(daily_summaries(applications.where(~is_new)), target)
    return distinct_ids_by_period(store_table(add_applications(stored, applications.where(is_new)), target))


def approx_income_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quantiles of clean-loan income per outcome; each is an observed income."""
    clean = clean_frame(spark, data_dir).select("IsDefault", F.col("Client_Income").cast("double").alias("income"))
    sketched = clean.groupBy("IsDefault").agg(
        F.percentile_approx("income", APPROX_PROBS, QUANTILE_ACCURACY).alias("__q")
    )
    probs = F.array(*[F.lit(p) for p in APPROX_PROBS])
    _nulls = F.array_repeat(F.lit(None).cast("double"), len(APPROX_PROBS))
    return (
        sketched.select(
            "IsDefault",
            F.inline(F.arrays_zip(probs.alias("p"), F.coalesce(F.col("__q"), _nulls).alias("income"))),
        )
        .select("IsDefault", F.col("p").cast("double"), F.col("income").cast("double"))
        .orderBy(F.asc_nulls_first("IsDefault"), "p")
    )


def approx_top_organizations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent employer types in the raw table with their row counts.

    Counting is a map-side combined aggregate over the few distinct employer types, which
    is already cheaper than the scan; the counts it returns are exact, so they meet any
    error bound, and the top ``k`` is a per-partition take-ordered merge.
    """
    raw = read_applications(spark, data_dir).where(F.col("Type_Organization").isNotNull())
    counts = raw.groupBy("Type_Organization").agg(F.count(F.lit(1)).cast("double").alias("approx_rows"))
    return counts.orderBy(F.desc("approx_rows"), "Type_Organization").limit(k)


def sampled_npl_by_organization(
    spark: SparkSession, data_dir: str, fraction_kept: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Default rate per employer type estimated from a Bernoulli sample of the clean loans.

    A loan is kept when a seeded hash of its ID falls below the fraction, so each loan is
    kept independently with that probability, and a recomputed partition (after an
    executor loss) keeps exactly the same loans, whatever order its rows arrive in.
    """
    buckets = 1_000_000
    keep = F.pmod(F.xxhash64(F.col("ID"), F.lit(seed)), F.lit(buckets)) < F.lit(int(fraction_kept * buckets))
    sample = clean_frame(spark, data_dir).where(keep)
    per_org = sample.groupBy("Type_Organization").agg(
        F.count(F.lit(1)).alias("sampled_loans"),
        F.sum("IsDefault").cast("bigint").alias("sampled_defaults"),
    )
    return per_org.select(
        "Type_Organization",
        "sampled_loans",
        "sampled_defaults",
        (F.lit(100.0) * fraction("sampled_defaults", "sampled_loans")).alias("est_rate"),
    ).orderBy("Type_Organization")
