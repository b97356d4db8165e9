"""Credit-risk models and scorecard statistics on Spark.

Models are Spark ML pipelines, so fitting and scoring run on the executors: imputation
statistics, L-BFGS gradients and k-means updates are all distributed
aggregates.  Scorecard statistics reduce rows to per-bin counts first; only those small
tables (features x bins) are handled group-wise.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.operators.ranking import value_ranks
from creditlens.schema import NUMERIC_FEATURES

# Categorical attributes the risk model one-hot encodes (unseen values get their own slot).
MODEL_CATEGORIES = [
    "Loan_Contract_Type",
    "Client_Income_Type",
    "Client_Education",
    "Client_Marital_Status",
    "Client_Housing_Type",
    "Client_Occupation",
    "Type_Organization",
]
MODEL_NUMERIC = NUMERIC_FEATURES + ["Car_Owned", "House_Own", "Active_Loan", "Client_City_Rating"]


def _numeric_inputs(df: DataFrame, numeric: Sequence[str]) -> DataFrame:
    cols = []
    for c in numeric:
        value = F.col(c).cast("double")
        cols.append(F.when(~F.isnan(value), value).alias(f"__num_{c}"))
        cols.append(F.col(c).isNull().cast("double").alias(f"__miss_{c}"))
    return df.select("*", *cols)


# Category values are hashed to this many features, rare and frequent ones alike, so no
# vocabulary has to be learnt or kept.
CATEGORY_FEATURES = 1 << 11


def risk_pipeline(
    numeric: Sequence[str] = MODEL_NUMERIC,
    categories: Sequence[str] = MODEL_CATEGORIES,
) -> Pipeline:
    """Median imputation with missing flags, standardisation, hashed categories, logistic regression."""
    num_in = [f"__num_{c}" for c in numeric]
    num_out = [f"__imp_{c}" for c in numeric]
    stages = [
        Imputer(inputCols=num_in, outputCols=num_out, strategy="median"),
        VectorAssembler(inputCols=num_out, outputCol="__numeric", handleInvalid="keep"),
        StandardScaler(inputCol="__numeric", outputCol="__scaled", withMean=True, withStd=True),
    ]
    stages.append(
        FeatureHasher(
            inputCols=[f"__cat_{c}" for c in categories], outputCol="__categories", numFeatures=CATEGORY_FEATURES
        )
    )
    stages.append(
        VectorAssembler(
            inputCols=["__scaled", *[f"__miss_{c}" for c in numeric], "__categories"], outputCol="features"
        )
    )
    stages.append(
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001, elasticNetParam=0.0)
    )
    return Pipeline(stages=stages)


def model_inputs(df: DataFrame, numeric: Sequence[str] = MODEL_NUMERIC, categories: Sequence[str] = MODEL_CATEGORIES) -> DataFrame:
    """Columns the risk pipeline reads: cleaned numbers, missing flags, category text."""
    with_num = _numeric_inputs(df, numeric)
    # Feature names are built from category values, which must not be empty.
    text = {c: F.when(F.col(c) == "", F.lit("(empty)")).otherwise(F.col(c)) for c in categories}
    return with_num.select("*", *[F.coalesce(text[c], F.lit("(missing)")).alias(f"__cat_{c}") for c in categories])


def fit_risk_model(train: DataFrame, label: str = "IsDefault") -> PipelineModel:
    """Fit the risk pipeline on rows with a known label."""
    inputs = model_inputs(train.where(F.col(label).isNotNull()))
    read = [c for c in inputs.columns if c.startswith(("__num_", "__miss_", "__cat_"))]
    return _fit_persisted(risk_pipeline(), inputs.select(F.col(label).cast("double").alias("label"), *read))


def _fit_persisted(pipeline: Pipeline, rows: DataFrame) -> PipelineModel:
    # Every stage and optimizer iteration rescans its input; keep it in executor memory
    # (spilling to local disk) for the fit instead of recomputing the cleaning each time.
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(rows)
    finally:
        rows.unpersist()


def _default_probability() -> Column:
    """Probability of default from the log-odds; the model's own is 1 less its opposite, which blurs small ones."""
    return 1 / (1 + F.exp(-vector_to_array("rawPrediction").getItem(1)))


def score(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ("ID",)) -> DataFrame:
    """``keep`` columns plus ``default_probability``, the model's probability of default."""
    scored = model.transform(model_inputs(df))
    return scored.select(*keep, _default_probability().alias("default_probability"))


def log_odds_terms(model: PipelineModel, df: DataFrame) -> DataFrame:
    """What each application column the model reads adds to the log-odds of each loan's default.

    ``ID``, ``default_probability`` and a column for each of them; with the model's intercept they add up to the log-odds.
    """
    scaler, regression = model.stages[2], model.stages[-1]
    weights = [float(w) for w in regression.coefficients]
    n = len(MODEL_NUMERIC)
    terms = []
    for i, c in enumerate(MODEL_NUMERIC):
        deviation = float(scaler.std[i])
        slope = weights[i] / deviation if deviation else 0.0
        terms.append((F.col(f"__imp_{c}") - float(scaler.mean[i])) * slope + F.col(f"__miss_{c}") * weights[n + i])
    rows = model.transform(model_inputs(df))
    # One folded constant instead of thousands of single ones.
    of_slot = F.split(F.lit(",".join(map(repr, weights[2 * n :]))), ",").cast("array<double>")
    for c in MODEL_CATEGORIES:
        # Hashed alone, a category's vector has one entry, in the slot it also takes among the others.
        rows = FeatureHasher(inputCols=[f"__cat_{c}"], outputCol=f"__slot_{c}", numFeatures=CATEGORY_FEATURES).transform(rows)
        terms.append(F.get(of_slot, F.get(F.unwrap_udt(f"__slot_{c}")["indices"], F.lit(0))))
    return rows.select(
        "ID", _default_probability().alias("default_probability"),
        *[term.alias(f) for f, term in zip([*MODEL_NUMERIC, *MODEL_CATEGORIES], terms)],
    )


def explain_scores(model: PipelineModel, terms: DataFrame) -> DataFrame:
    """Shapley values of the model's features: what each adds to the log-odds of each loan's default.

    One row per loan and application column the model reads: ``ID``, ``feature``, ``contribution``,
    ``base_log_odds`` (the mean log-odds of all rows) and ``default_probability``.  A loan's contributions
    and the base add up to its own log-odds.

    ``terms`` are those of :func:`log_odds_terms`; they are read twice, so persist them.  The log-odds are
    a sum of one term per column, so the mean over all orders in which columns can become known is the
    column's own term less its mean over all rows; no orders are tried.
    """
    features = [*MODEL_NUMERIC, *MODEL_CATEGORIES]
    means = [m or 0.0 for m in terms.agg(*[F.avg(f) for f in features]).first()]
    parts = [F.struct(F.lit(f).alias("feature"), (F.col(f) - m).alias("contribution")) for f, m in zip(features, means)]
    base = model.stages[-1].intercept + sum(means)
    return terms.select("ID", "default_probability", F.inline(F.array(*parts))).select(
        "ID", "feature", "contribution", F.lit(base).alias("base_log_odds"), "default_probability"
    )


def score_quality(scored: DataFrame, label: str = "IsDefault", prob: str = "default_probability") -> DataFrame:
    """Quality of probabilities ``prob`` against outcomes ``label`` as one row.

    Columns: ``loans``, ``defaults``, ``auc`` (area under the ROC curve, ties averaged),
    ``gini`` = 2 auc - 1, ``brier`` (mean squared error), ``log_loss`` (mean negative log
    likelihood, probabilities clipped to [1e-15, 1 - 1e-15]), ``mean_probability`` and
    ``observed_default_share``.

    ``auc = (R - P (P + 1) / 2) / (P N)`` where ``R`` is the sum of the positives' average
    ranks among all labelled rows (Mann-Whitney).  Ranks come from :func:`value_ranks`,
    which cuts the sorted scores into value ranges, so no task sorts all scores.  Every
    other measure is a sum over the distinct scores weighted by their row and positive
    counts, so the whole row is one aggregate of the ranked table.
    """
    rows = scored.where(F.col(label).isNotNull() & F.col(prob).isNotNull()).select(
        prob, F.col(label).cast("int").alias("__y")
    )
    ranked = value_ranks(rows, prob, extra_aggs=[F.sum("__y").alias("__pos")])
    p = F.col(prob).cast("double")
    clipped = F.least(F.greatest(p, F.lit(1e-15)), F.lit(1 - 1e-15))
    pos = F.col("__pos")
    neg = F.col("__count") - F.col("__pos")
    average_rank = F.col("__before") + (F.col("__count") + F.lit(1)) / F.lit(2.0)
    sums = ranked.agg(
        F.sum("__count").cast("bigint").alias("loans"),
        F.sum(pos).cast("bigint").alias("defaults"),
        F.sum(pos * average_rank).alias("__rank_sum"),
        F.sum(pos * F.pow(F.lit(1.0) - p, 2) + neg * F.pow(p, 2)).alias("__sq"),
        F.sum(-(pos * F.log(clipped) + neg * F.log(F.lit(1.0) - clipped))).alias("__ll"),
        F.sum(F.col("__count") * p).alias("__p_sum"),
    )
    n_pos = F.col("defaults").cast("double")
    n_neg = (F.col("loans") - F.col("defaults")).cast("double")
    auc = F.try_divide(F.col("__rank_sum") - n_pos * (n_pos + F.lit(1)) / F.lit(2.0), n_pos * n_neg)
    loans = F.col("loans").cast("double")
    return sums.select(
        "loans",
        "defaults",
        auc.alias("auc"),
        (F.lit(2.0) * auc - F.lit(1.0)).alias("gini"),
        F.try_divide(F.col("__sq"), loans).alias("brier"),
        F.try_divide(F.col("__ll"), loans).alias("log_loss"),
        F.try_divide(F.col("__p_sum"), loans).alias("mean_probability"),
        F.try_divide(n_pos, loans).alias("observed_default_share"),
    )


def area_under_roc(scored: DataFrame, label: str = "IsDefault", prob: str = "default_probability") -> DataFrame:
    """Area under the ROC curve as one row (``auc``), ties averaged; see :func:`score_quality`."""
    return score_quality(scored, label, prob).select("auc")


def logistic_coefficients(df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES, label: str = "IsDefault") -> DataFrame:
    """Coefficients of a logistic regression of ``label`` on standardised, median-imputed
    numeric features: one row per feature plus the intercept, with odds ratios per standard
    deviation.
    """
    spark = df.sparkSession
    rows = _numeric_inputs(df.where(F.col(label).isNotNull()), features).withColumn(
        "label", F.col(label).cast("double")
    )
    num_in = [f"__num_{c}" for c in features]
    num_out = [f"__imp_{c}" for c in features]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=num_in, outputCols=num_out, strategy="median"),
            VectorAssembler(inputCols=num_out, outputCol="__numeric", handleInvalid="keep"),
            StandardScaler(inputCol="__numeric", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.0),
        ]
    )
    model = _fit_persisted(pipeline, rows)
    lr = model.stages[-1]
    coefs = [float(x) for x in lr.coefficients.toArray()]
    data = [("(intercept)", float(lr.intercept))] + list(zip(features, coefs))
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("coefficient", T.DoubleType())])
    out = spark.createDataFrame(data, schema)
    return out.withColumn("odds_ratio_per_sd", F.exp("coefficient"))


def kmeans_segments(
    df: DataFrame, k: int = 5, features: Sequence[str] = NUMERIC_FEATURES, seed: int = 17
) -> tuple[DataFrame, list[list[float]]]:
    """Assign every row to one of ``k`` k-means clusters of standardised, imputed features."""
    rows = _numeric_inputs(df, features)
    num_in = [f"__num_{c}" for c in features]
    num_out = [f"__imp_{c}" for c in features]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=num_in, outputCols=num_out, strategy="median"),
            VectorAssembler(inputCols=num_out, outputCol="__numeric", handleInvalid="keep"),
            StandardScaler(inputCol="__numeric", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=40),
        ]
    )
    model = _fit_persisted(pipeline, rows)
    centers = [list(map(float, c)) for c in model.stages[-1].clusterCenters()]
    return model.transform(rows), centers


def fine_bins(df: DataFrame, features: Sequence[str], label: str = "IsDefault", bins: int = 20) -> DataFrame:
    """Per feature, quantile bins of its non-null values plus a missing bin, with counts.

    Edges are sketch quantiles (one small array per feature); each row falls in the bin of
    the last edge not above its value.  Output: feature, bin (-1 for missing), lower, upper,
    loans, defaults.
    """
    rows = df.where(F.col(label).isNotNull())
    probs = [i / bins for i in range(1, bins)]
    edges = rows.agg(
        *[
            F.percentile_approx(F.when(~F.isnan(F.col(f).cast("double")), F.col(f).cast("double")), probs, 10_000).alias(f)
            for f in features
        ]
    )
    long_edges = edges.select(
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.array_distinct(F.col(f)).alias("edges")) for f in features]))
    )
    values = rows.select(
        F.col(label).cast("int").alias("__y"),
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])),
    )
    joined = values.join(F.broadcast(long_edges), "feature")
    bin_id = F.when(F.col("value").isNull() | F.isnan("value"), F.lit(-1)).otherwise(
        F.size(F.filter(F.col("edges"), lambda e: e <= F.col("value")))
    )
    return (
        joined.withColumn("bin", bin_id)
        .groupBy("feature", "bin")
        .agg(
            F.min("value").alias("lower"),
            F.max("value").alias("upper"),
            F.count(F.lit(1)).alias("loans"),
            F.sum("__y").alias("defaults"),
        )
    )


_BIN_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("bin", T.IntegerType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
        T.StructField("loans", T.LongType()),
        T.StructField("defaults", T.LongType()),
    ]
)


def _monotone_merge(pdf: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent bins of one feature until the default rate is monotone (pool adjacent
    violators), in the direction of the overall trend; the missing bin stays apart."""
    missing = pdf[pdf["bin"] < 0]
    bins = pdf[pdf["bin"] >= 0].sort_values("lower")
    blocks = [
        [float(r.lower), float(r.upper), int(r.loans), int(r.defaults)] for r in bins.itertuples(index=False)
    ]
    if len(blocks) > 1:
        rates = np.array([b[3] / b[2] for b in blocks])
        x = np.arange(len(rates))
        increasing = np.corrcoef(x, rates)[0, 1] >= 0 if np.std(rates) > 0 else True
        merged: list[list[float]] = []
        for b in blocks:
            merged.append(list(b))
            while len(merged) > 1:
                prev, cur = merged[-2], merged[-1]
                bad = prev[3] / prev[2] > cur[3] / cur[2] if increasing else prev[3] / prev[2] < cur[3] / cur[2]
                if not bad:
                    break
                merged[-2] = [prev[0], cur[1], prev[2] + cur[2], prev[3] + cur[3]]
                merged.pop()
        blocks = merged
    feature = pdf["feature"].iloc[0]
    out = pd.DataFrame(
        [(feature, i, b[0], b[1], b[2], b[3]) for i, b in enumerate(blocks)],
        columns=["feature", "bin", "lower", "upper", "loans", "defaults"],
    )
    if len(missing):
        out = pd.concat([out, missing[["feature", "bin", "lower", "upper", "loans", "defaults"]]], ignore_index=True)
    return out.astype({"bin": "int32", "loans": "int64", "defaults": "int64"})


def monotone_bins(fine: DataFrame) -> DataFrame:
    """Iteratively merge each feature's fine bins into bins with a monotone default rate.

    Works on the per-feature bin table (at most a few dozen rows per feature), one feature
    per group.
    """
    typed = fine.select(
        "feature",
        F.col("bin").cast("int"),
        F.col("lower").cast("double"),
        F.col("upper").cast("double"),
        F.col("loans").cast("bigint"),
        F.coalesce(F.col("defaults"), F.lit(0)).cast("bigint").alias("defaults"),
    )
    return typed.groupBy("feature").applyInPandas(_monotone_merge, schema=_BIN_SCHEMA)


def weight_of_evidence(bins: DataFrame, smoothing: float = 0.5) -> DataFrame:
    """Adds non-defaults, default rate, weight of evidence and information value per bin.

    ``woe = ln((good_i / good) / (bad_i / bad))`` with ``smoothing`` added to each bin's
    counts so empty cells stay finite; totals come from a per-feature aggregate joined back.
    """
    totals = bins.groupBy("feature").agg(
        F.sum("loans").alias("__loans"), F.sum("defaults").alias("__bad"), F.count(F.lit(1)).alias("__bins")
    )
    j = bins.join(totals, "feature")
    good_i = F.col("loans") - F.col("defaults") + F.lit(smoothing)
    bad_i = F.col("defaults") + F.lit(smoothing)
    good = F.col("__loans") - F.col("__bad") + F.lit(smoothing) * F.col("__bins")
    bad = F.col("__bad") + F.lit(smoothing) * F.col("__bins")
    dist_good = good_i / good
    dist_bad = bad_i / bad
    woe = F.log(dist_good / dist_bad)
    return j.select(
        "feature",
        "bin",
        "lower",
        "upper",
        F.col("loans").cast("bigint"),
        F.col("defaults").cast("bigint"),
        (F.col("loans") - F.col("defaults")).cast("bigint").alias("non_defaults"),
        F.try_divide(F.col("defaults").cast("double"), F.col("loans").cast("double")).alias("default_rate"),
        woe.alias("woe"),
        ((dist_good - dist_bad) * woe).alias("iv_contribution"),
    )
