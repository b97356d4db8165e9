"""Model jobs on the clean book: a stored default-risk model and its scores, logistic
coefficients, k-means borrower segments, monotone scorecard bins with weights of
evidence, information values and a calibration table of model scores.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.rates import half_up_percent
from creditlens.operators.models import (
    MODEL_CATEGORIES,
    MODEL_NUMERIC,
    explain_scores,
    fine_bins,
    fit_risk_model,
    kmeans_segments,
    log_odds_terms,
    logistic_coefficients,
    monotone_bins,
    score,
    score_quality,
    weight_of_evidence,
)
from creditlens.plans.cleaning_jobs import clean_frame
from creditlens.schema import CATEGORY_COLUMNS, NUMERIC_FEATURES
from creditlens.sources.sinks import store_table
from creditlens.sources.storage import file_system, store_location

HOLDOUT_MODULUS = 5


def training_rows(clean: DataFrame) -> DataFrame:
    """Clean rows used to fit models: known outcome and ID not in the held-out fifth."""
    return clean.where(F.col("IsDefault").isNotNull() & (F.col("ID") % HOLDOUT_MODULUS != 0))


def held_out_rows(clean: DataFrame) -> DataFrame:
    """Clean rows kept out of model fitting to measure it: known outcome, ID in the held-out fifth."""
    return clean.where(F.col("IsDefault").isNotNull() & (F.col("ID") % HOLDOUT_MODULUS == 0))


def train_and_store_risk_model(
    spark: SparkSession, data_dir: str, clean: DataFrame | None = None
) -> tuple[PipelineModel, str]:
    """Fit the default-risk pipeline on the training rows and save it for later scoring.

    ``clean`` is the clean loan table when the caller already has it; by default it is
    planned from the raw applications.
    """
    clean = clean if clean is not None else clean_frame(spark, data_dir)
    model = fit_risk_model(training_rows(clean))
    path = store_location(spark, data_dir, "models/default_risk")
    model.write().overwrite().save(path)
    return PipelineModel.load(path), path


def stored_risk_model(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> PipelineModel:
    """The stored default-risk model, trained (on ``clean``, if given) and stored first only if there is none."""
    path = store_location(spark, data_dir, "models/default_risk")
    files, finished = file_system(spark, f"{path}/metadata/_SUCCESS")
    return PipelineModel.load(path) if files.exists(finished) else train_and_store_risk_model(spark, data_dir, clean)[0]


def explain_default_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each borrower feature raised or lowered the default score of each clean loan."""
    # Training and scoring read the same loans, and the terms of the scores are read for their means
    # and for the result: both are worked out once and kept until the result is written.
    clean = clean_frame(spark, data_dir).select("ID", "IsDefault", *MODEL_NUMERIC, *MODEL_CATEGORIES)
    kept = [clean.persist(StorageLevel.MEMORY_AND_DISK)]
    try:
        model = stored_risk_model(spark, data_dir, clean)
        terms = log_odds_terms(model, clean).persist(StorageLevel.MEMORY_AND_DISK)
        kept.append(terms)
        return store_table(explain_scores(model, terms), store_location(spark, data_dir, "score_explanations"))
    finally:
        for frame in kept:
            frame.unpersist()


def default_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default probability of every clean loan from a stored logistic-regression model."""
    # Training and scoring both read the clean table: keep it for the job so the
    # deduplication shuffle of the raw applications runs once.  A lost cached block is
    # recomputed from its lineage, and the scores are written before it is released.
    clean = clean_frame(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model, _ = train_and_store_risk_model(spark, data_dir, clean)
        scores = score(model, clean, keep=("ID",))
        return store_table(scores, store_location(spark, data_dir, "risk_scores"))
    finally:
        clean.unpersist()


def default_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic-regression coefficient (per standard deviation) of each numeric borrower feature."""
    return logistic_coefficients(training_rows(clean_frame(spark, data_dir)))


KMEANS_K = 5


def borrower_kmeans_segments(spark: SparkSession, data_dir: str, k: int = KMEANS_K) -> DataFrame:
    """Size, default rate and feature means of each k-means cluster of clean borrowers."""
    assigned, _ = kmeans_segments(clean_frame(spark, data_dir), k=k)
    return (
        assigned.groupBy(F.col("cluster").cast("int").alias("cluster"))
        .agg(
            F.count(F.lit(1)).alias("borrowers"),
            F.sum("IsDefault").cast("bigint").alias("defaults"),
            half_up_percent(F.sum("IsDefault"), F.count(F.lit(1))).alias("default_rate"),
            F.avg("Client_Income").cast("double").alias("avg_income"),
            F.avg("Credit_Amount").cast("double").alias("avg_loan_amount"),
            (F.avg("Age_Days") / 365.0).alias("avg_age_years"),
            F.avg("Score_Source_2").alias("avg_credit_score_2"),
        )
        .orderBy("cluster")
    )


SCORECARD_FEATURES = [
    "Client_Income",
    "Credit_Amount",
    "Loan_Annuity",
    "Age_Days",
    "Employed_Days",
    "Score_Source_1",
    "Score_Source_2",
    "Score_Source_3",
    "Social_Circle_Default",
    "Credit_Bureau",
]


def scorecard_binning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monotone risk bins per feature with bounds, counts and weight of evidence."""
    fine = fine_bins(clean_frame(spark, data_dir), SCORECARD_FEATURES)
    return weight_of_evidence(monotone_bins(fine)).orderBy("feature", "bin")


def information_value_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Information value of each numeric feature (decile bins plus missing) and each category.

    Conventional reading: below 0.02 useless, 0.02-0.1 weak, 0.1-0.3 medium, above 0.3 strong.
    """
    clean = clean_frame(spark, data_dir)
    numeric = weight_of_evidence(fine_bins(clean, NUMERIC_FEATURES, bins=10))
    known = clean.where(F.col("IsDefault").isNotNull())
    cats = known.select(
        F.col("IsDefault").cast("int").alias("__y"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in CATEGORY_COLUMNS])),
    )
    cat_bins = cats.groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("__y").alias("defaults")
    ).select(
        "feature",
        F.lit(0).alias("bin"),
        F.lit(None).cast("double").alias("lower"),
        F.lit(None).cast("double").alias("upper"),
        "loans",
        "defaults",
    )
    categorical = weight_of_evidence(cat_bins)
    kinds = numeric.withColumn("kind", F.lit("numeric")).unionByName(categorical.withColumn("kind", F.lit("categorical")))
    return (
        kinds.groupBy("feature", "kind")
        .agg(F.count(F.lit(1)).alias("bins"), F.sum("iv_contribution").alias("information_value"))
        .orderBy(F.desc("information_value"), "feature")
    )


CALIBRATION_BANDS = 20


def default_probability_calibration(spark: SparkSession, data_dir: str, bands: int = CALIBRATION_BANDS) -> DataFrame:
    """Observed default share against mean model probability per fixed-width score band.

    Only loans held out from training count.  The observed share of a band is its calibrated probability (histogram binning); the gap
    shows where the model over- or under-states risk.
    """
    clean = clean_frame(spark, data_dir)
    model, _ = train_and_store_risk_model(spark, data_dir)
    scored = score(model, held_out_rows(clean), keep=("ID", "IsDefault"))
    band = F.least(F.floor(F.col("default_probability") * bands), F.lit(bands - 1)).cast("int")
    per_band = (
        scored.where(F.col("IsDefault").isNotNull())
        .withColumn("score_band", band)
        .groupBy("score_band")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.avg("default_probability").alias("mean_probability"),
            F.avg(F.col("IsDefault").cast("double")).alias("observed_default_share"),
        )
    )
    return per_band.select(
        "score_band",
        (F.col("score_band") / F.lit(float(bands))).alias("band_lower"),
        ((F.col("score_band") + 1) / F.lit(float(bands))).alias("band_upper"),
        "loans",
        "mean_probability",
        "observed_default_share",
        F.col("observed_default_share").alias("calibrated_probability"),
        (F.col("observed_default_share") - F.col("mean_probability")).alias("calibration_gap"),
    ).orderBy("score_band")


def default_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the default-risk model on the held-out clean loans, as one row.

    The model is fitted on the training rows only, so these figures measure how it ranks
    and prices loans it has not seen: ``auc`` and ``gini`` for ranking, ``brier`` and
    ``log_loss`` for the probabilities, mean probability against observed default share
    for overall calibration.
    """
    clean = clean_frame(spark, data_dir)
    model, _ = train_and_store_risk_model(spark, data_dir)
    scored = score(model, held_out_rows(clean), keep=("IsDefault",))
    return score_quality(scored).select(
        F.col("loans").alias("held_out_loans"),
        F.col("defaults").alias("held_out_defaults"),
        "auc",
        "gini",
        "brier",
        "log_loss",
        "mean_probability",
        "observed_default_share",
    )
