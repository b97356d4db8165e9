"""Batch jobs that clean the raw application table and account for what cleaning removes.

Every job takes a Spark session and the data directory holding the input tables, and
returns a DataFrame.  Jobs that store a table return a fresh scan of what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import cleaning
from creditlens.schema import APPLICATION_COLUMNS, REQUIRED_COLUMNS
from creditlens.sources.sinks import store_table
from creditlens.sources.storage import store_location
from creditlens.sources.tables import APPLICATIONS, read_applications, read_table, require_valid_schema

CLEAN_TABLE = "clean_loans"


def clean_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean loan table as a lazy plan over the raw applications (nothing is stored)."""
    return cleaning.clean_loans(positioned_applications(spark, data_dir))


def positioned_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw applications with their file position, so deduplication can skip row hashing."""
    return cleaning.with_file_position(require_valid_schema(read_table(spark, data_dir, APPLICATIONS))).select(
        *APPLICATION_COLUMNS, *cleaning.POSITION_COLUMNS
    )


def clean_table_location(spark: SparkSession, data_dir: str) -> str:
    """Where the clean table built from ``data_dir`` is stored."""
    return store_location(spark, data_dir, CLEAN_TABLE)


def build_clean_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Clean the raw applications and store the result, replacing an earlier clean table."""
    target = target or clean_table_location(spark, data_dir)
    return store_table(clean_frame(spark, data_dir), target)


def clean_loan_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the clean loan table: complete rows only, the latest row per ID."""
    return build_clean_table(spark, data_dir)


def complete_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose five required fields are all present, repeats kept."""
    return cleaning.require_complete(read_applications(spark, data_dir))


def dedup_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest submitted row per application ID, without any completeness check."""
    return cleaning.dedup_applications(positioned_applications(spark, data_dir))


def quarantine_incomplete_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that cleaning rejects, naming the required fields each one lacks."""
    return cleaning.quarantine_incomplete(read_applications(spark, data_dir))


# Cumulative cleaning stages: stage name and the required columns checked up to it.
FUNNEL_STAGES = [
    ("raw", []),
    ("credit_amount_present", REQUIRED_COLUMNS[:1]),
    ("loan_annuity_present", REQUIRED_COLUMNS[:2]),
    ("job_info_present", REQUIRED_COLUMNS[:4]),
    ("social_circle_present", REQUIRED_COLUMNS[:5]),
]


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct IDs left after each cumulative cleaning stage.

    One pass: rows are first combined per ID (a partial aggregate absorbs repeated IDs),
    giving per stage the ID's surviving row count and whether any row survived; a global sum
    then yields every stage at once.
    """
    raw = read_applications(spark, data_dir).select("ID", *REQUIRED_COLUMNS)
    flags = [
        (cleaning.all_present(cols) if cols else F.lit(True)).cast("int").alias(f"s{i}")
        for i, (_, cols) in enumerate(FUNNEL_STAGES)
    ]
    staged = raw.select("ID", *flags)
    per_id = staged.groupBy("ID").agg(
        *[F.sum(f"s{i}").alias(f"n{i}") for i in range(len(FUNNEL_STAGES))],
        *[F.max(f"s{i}").alias(f"a{i}") for i in range(len(FUNNEL_STAGES))],
    )
    totals = per_id.agg(
        *[F.coalesce(F.sum(f"n{i}"), F.lit(0)).cast("bigint").alias(f"rows{i}") for i in range(len(FUNNEL_STAGES))],
        *[
            F.coalesce(F.sum(F.when(F.col("ID").isNotNull(), F.col(f"a{i}"))), F.lit(0)).cast("bigint").alias(f"ids{i}")
            for i in range(len(FUNNEL_STAGES))
        ],
    )
    last = len(FUNNEL_STAGES) - 1
    stages = [
        F.struct(
            F.lit(name).alias("stage"),
            F.col(f"rows{i}").alias("rows_remaining"),
            F.col(f"ids{i}").alias("distinct_ids"),
        )
        for i, (name, _) in enumerate(FUNNEL_STAGES)
    ]
    stages.append(
        F.struct(
            F.lit("one_per_id").alias("stage"),
            F.col(f"ids{last}").alias("rows_remaining"),
            F.col(f"ids{last}").alias("distinct_ids"),
        )
    )
    return totals.select(F.inline(F.array(*stages)))


def duplicate_application_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDs delivered more than once: copies, distinct versions and first/last submission times.

    Versions are counted by grouping on the whole row first (nulls compare equal in grouping),
    so exact copies of one submission combine map-side before any per-ID work.
    """
    raw = read_applications(spark, data_dir)
    versions = raw.groupBy(*APPLICATION_COLUMNS).agg(F.count(F.lit(1)).alias("__copies"))
    return (
        versions.groupBy("ID")
        .agg(
            F.sum("__copies").cast("bigint").alias("copies"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_versions"),
            F.min("applied_at").alias("first_applied_at"),
            F.max("applied_at").alias("last_applied_at"),
        )
        .where(F.col("copies") > 1)
    )


# Reference SQL (DuckDB dialect) over the raw table registered as ``loan_applications``.
# These restate each job's definition independently of the DataFrame code, for tests.
COMPLETE_ROWS_SQL = """
SELECT * FROM loan_applications
WHERE Credit_Amount IS NOT NULL AND Loan_Annuity IS NOT NULL AND Client_Occupation IS NOT NULL
  AND Type_Organization IS NOT NULL AND Social_Circle_Default IS NOT NULL
"""

LATEST_COMPLETE_ROW_PER_ID_SQL = f"""
SELECT * EXCLUDE (rn), CAST(1 AS BIGINT) AS dup_flag FROM (
  SELECT *, row_number() OVER (PARTITION BY ID ORDER BY applied_at DESC) AS rn
  FROM ({COMPLETE_ROWS_SQL})
) WHERE rn = 1
"""

LATEST_ROW_PER_ID_SQL = """
SELECT * EXCLUDE (rn), CAST(1 AS BIGINT) AS dup_flag FROM (
  SELECT *, row_number() OVER (PARTITION BY ID ORDER BY applied_at DESC) AS rn
  FROM loan_applications
) WHERE rn = 1
"""

INCOMPLETE_ROWS_SQL = """
SELECT ID, applied_at, missing_columns, CAST(len(missing_columns) AS INTEGER) AS missing_count FROM (
  SELECT ID, applied_at, list_filter([
      CASE WHEN Credit_Amount IS NULL THEN 'Credit_Amount' END,
      CASE WHEN Loan_Annuity IS NULL THEN 'Loan_Annuity' END,
      CASE WHEN Client_Occupation IS NULL THEN 'Client_Occupation' END,
      CASE WHEN Type_Organization IS NULL THEN 'Type_Organization' END,
      CASE WHEN Social_Circle_Default IS NULL THEN 'Social_Circle_Default' END], lambda x: x IS NOT NULL)
    AS missing_columns
  FROM loan_applications
) WHERE len(missing_columns) > 0
"""

CLEANING_FUNNEL_SQL = """
WITH s1 AS (SELECT * FROM loan_applications WHERE Credit_Amount IS NOT NULL),
s2 AS (SELECT * FROM s1 WHERE Loan_Annuity IS NOT NULL),
s3 AS (SELECT * FROM s2 WHERE Client_Occupation IS NOT NULL AND Type_Organization IS NOT NULL),
s4 AS (SELECT * FROM s3 WHERE Social_Circle_Default IS NOT NULL)
SELECT 'raw' AS stage, count(*) AS rows_remaining, count(DISTINCT ID) AS distinct_ids FROM loan_applications
UNION ALL SELECT 'credit_amount_present', count(*), count(DISTINCT ID) FROM s1
UNION ALL SELECT 'loan_annuity_present', count(*), count(DISTINCT ID) FROM s2
UNION ALL SELECT 'job_info_present', count(*), count(DISTINCT ID) FROM s3
UNION ALL SELECT 'social_circle_present', count(*), count(DISTINCT ID) FROM s4
UNION ALL SELECT 'one_per_id', count(DISTINCT ID), count(DISTINCT ID) FROM s4
"""

DUPLICATE_IDS_SQL = """
SELECT ID, CAST(sum(c) AS BIGINT) AS copies, count(*) AS distinct_versions,
       min(applied_at) AS first_applied_at, max(applied_at) AS last_applied_at
FROM (SELECT *, count(*) AS c FROM loan_applications GROUP BY ALL)
GROUP BY ID HAVING sum(c) > 1
"""


def merge_into_clean(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of raw applications into a clean table by ID.

    The batch is cleaned on its own (complete rows, latest per ID); IDs it does not touch
    keep their stored row untouched, and each touched ID keeps whichever of its stored row
    and its new row was submitted later.  Only the touched IDs are re-ranked, and the anti
    join that passes the untouched rows through needs just the batch's ID set, which the
    adaptive planner broadcasts when it is small.  Merging the same batch again is a no-op.
    """
    fresh = cleaning.clean_loans(batch)
    touched = fresh.select("ID")
    untouched = stored.join(touched, "ID", "left_anti")
    contenders = stored.join(touched, "ID", "left_semi").unionByName(fresh)
    updated = cleaning.latest_per_key(contenders.drop("dup_flag"), ("ID",), keep=APPLICATION_COLUMNS)
    return untouched.unionByName(updated)


# Applications submitted before this instant form the initial clean table of the
# incremental run; the rest arrive as one new batch.
INCREMENTAL_CUTOFF = "2025-10-01 00:00:00"


def incremental_clean_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean table from the older applications, then merge the newer ones into it."""
    raw = positioned_applications(spark, data_dir)
    cutoff = F.to_utc_timestamp(F.lit(INCREMENTAL_CUTOFF), "UTC")
    target = store_location(spark, data_dir, "clean_loans_incremental")
    stored = store_table(cleaning.clean_loans(raw.where(F.col("applied_at") < cutoff)), target)
    batch = raw.where(F.col("applied_at") >= cutoff)
    return store_table(merge_into_clean(stored, batch), target)
