"""Distribution reports on the clean book: exact income percentiles per outcome and default
rates per decile of an external score, both built on distributed exact ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.rates import half_up_percent
from creditlens.operators.ranking import exact_percentiles, value_ranks
from creditlens.plans.cleaning_jobs import LATEST_COMPLETE_ROW_PER_ID_SQL, clean_frame

INCOME_PERCENTILES = [("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)]


def income_percentiles_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact income percentiles (linear interpolation) of defaulters and non-defaulters."""
    clean = clean_frame(spark, data_dir).select("IsDefault", "Client_Income")
    long = exact_percentiles(clean, "Client_Income", [p for _, p in INCOME_PERCENTILES], ["IsDefault"])
    return (
        long.groupBy("IsDefault")
        .agg(
            F.max("n").alias("incomes"),
            *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(name) for name, p in INCOME_PERCENTILES],
        )
        .orderBy(F.asc_nulls_first("IsDefault"))
    )


def score_deciles(clean: DataFrame, score: str = "Score_Source_2", bins: int = 10) -> DataFrame:
    """Default rate per score decile, decile ``1 + floor(bins * b / n)`` with ``b`` the rows of
    strictly smaller score and ``n`` the rows with a score; null scores form their own row.
    """
    rows = clean.select(score, "IsDefault")
    ranked = value_ranks(
        rows,
        score,
        extra_aggs=[F.sum("IsDefault").alias("__defaults"), F.count("IsDefault").alias("__flags")],
    )
    scored = rows.agg(F.count(score).alias("__n")).withColumn("__one", F.lit(1))
    with_n = ranked.withColumn("__one", F.lit(1)).join(F.broadcast(scored), "__one")
    decile = (F.lit(1) + F.floor(F.lit(bins) * F.col("__before") / F.col("__n"))).cast("int")
    per_decile = (
        with_n.withColumn("score_decile", decile)
        .groupBy("score_decile")
        .agg(
            F.min(score).alias("min_score"),
            F.max(score).alias("max_score"),
            F.sum("__count").alias("total_loans"),
            F.sum("__defaults").alias("total_defaults"),
        )
    )
    missing = (
        rows.where(F.col(score).isNull())
        .agg(F.count(F.lit(1)).alias("total_loans"), F.sum("IsDefault").alias("total_defaults"))
        .where(F.col("total_loans") > 0)
        .select(
            F.lit(None).cast("int").alias("score_decile"),
            F.lit(None).cast("double").alias("min_score"),
            F.lit(None).cast("double").alias("max_score"),
            "total_loans",
            "total_defaults",
        )
    )
    both = per_decile.unionByName(missing)
    return both.select(
        "score_decile",
        "min_score",
        "max_score",
        F.col("total_loans").cast("bigint"),
        F.col("total_defaults").cast("bigint"),
        half_up_percent("total_defaults", "total_loans").alias("default_rate"),
    ).orderBy(F.asc_nulls_first("score_decile"))


def default_by_score_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per decile of the second external credit score."""
    return score_deciles(clean_frame(spark, data_dir), "Score_Source_2")


# Reference SQL (DuckDB dialect) over the raw table registered as ``loan_applications``.
_CLEAN = f"({LATEST_COMPLETE_ROW_PER_ID_SQL})"


def _interp(p: float) -> str:
    # Linear interpolation between the order statistics around (n - 1) * p.
    return f"quantile_cont(CAST(Client_Income AS DOUBLE), {p})"


INCOME_PERCENTILES_BY_OUTCOME_SQL = f"""
SELECT IsDefault, count(Client_Income) AS incomes,
       {", ".join(f"{_interp(p)} AS {name}" for name, p in INCOME_PERCENTILES)}
FROM {_CLEAN} GROUP BY IsDefault ORDER BY IsDefault NULLS FIRST
"""

DEFAULT_BY_SCORE_DECILE_SQL = f"""
WITH c AS (SELECT Score_Source_2 AS s, IsDefault FROM {_CLEAN}),
n AS (SELECT count(s) AS n FROM c),
r AS (SELECT s, IsDefault,
             (SELECT count(*) FROM c c2 WHERE c2.s < c.s OR (isnan(c.s) AND NOT isnan(c2.s))) AS b
      FROM c WHERE s IS NOT NULL),
d AS (SELECT CAST(1 + floor(10 * b / (SELECT n FROM n)) AS INTEGER) AS score_decile, s, IsDefault FROM r
      UNION ALL SELECT NULL, NULL, IsDefault FROM c WHERE s IS NULL)
SELECT score_decile, min(s) AS min_score, max(s) AS max_score, count(*) AS total_loans,
       CAST(sum(IsDefault) AS BIGINT) AS total_defaults,
       CASE WHEN sum(IsDefault) IS NULL THEN NULL ELSE
         CAST((20000 * CAST(sum(IsDefault) AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 100.0 END
         AS default_rate
FROM d GROUP BY 1 ORDER BY 1 NULLS FIRST
"""
