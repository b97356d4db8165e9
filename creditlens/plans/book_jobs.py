"""Jobs that keep the loan book over time: its version history, the nightly refresh from intake
files and outcomes, the named catalog tables, and scores for newly arrived applications.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.bands import month_start, whole_years
from creditlens.functions.rates import half_up_percent
from creditlens.operators.cleaning import clean_loans, latest_per_key, require_complete
from creditlens.operators.history import consolidate_versions, merge_into_history, version_history, version_in_force
from creditlens.operators.linkage import link_borrowers
from creditlens.operators.models import score
from creditlens.operators.outcomes import distinct_messages
from creditlens.plans.cleaning_jobs import clean_loan_applications, dedup_applications
from creditlens.plans.intake_jobs import ingest_application_files
from creditlens.plans.model_jobs import stored_risk_model
from creditlens.plans.outcome_jobs import merge_latest_outcomes
from creditlens.schema import APPLICATION_COLUMNS, ATTRIBUTE_COLUMNS
from creditlens.sources.sinks import newest_version, store_table
from creditlens.sources.storage import store_location
from creditlens.sources.tables import read_applications, read_default_updates, require_valid_schema


def application_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each application with its period of validity, stored as a table.

    The history of all earlier months is stored first; the newest month is then merged into it
    as one batch, the way each further month is.
    """
    target = store_location(spark, data_dir, "application_history")
    applications = read_applications(spark, data_dir)
    newest = F.lit(applications.agg(month_start(F.max("applied_at"))).first()[0])
    is_new = F.coalesce(month_start("applied_at") >= newest, F.lit(False))
    history = store_table(version_history(applications.where(~is_new)), target)
    return store_table(merge_into_history(history, applications.where(is_new)), target)


def refreshed_book(clean: DataFrame, intake_rows: DataFrame, updates: DataFrame) -> DataFrame:
    """The clean book after one intake delivery and the outcome feed; one row per ID.

    The last complete intake row of an ID replaces its clean row or is added.  ``from_intake``
    marks those rows.  Afterwards ``IsDefault`` takes the latest known outcome.
    """
    arrived = latest_per_key(
        require_complete(intake_rows), ("ID",), order_by=[F.col("file_name").desc(), F.col("line_no").desc()],
        flag=None, tie_breakers=[], keep=ATTRIBUTE_COLUMNS,
    ).select("*", F.lit(None).cast("timestamp").alias("applied_at"), F.lit(True).alias("from_intake"))
    unchanged = clean.join(arrived.select("ID"), "ID", "left_anti").select(*APPLICATION_COLUMNS, F.lit(False).alias("from_intake"))
    book = unchanged.unionByName(arrived)
    return merge_latest_outcomes(book, updates).select(*APPLICATION_COLUMNS, "from_intake")


def refresh_loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly refresh: take in intake files, merge them into the clean book, apply outcomes, store it.

    Malformed intake lines go to quarantine.  Every run starts from the clean loan table, so
    running it again on the same input gives the same book.
    """
    book = refreshed_book(
        clean_loan_applications(spark, data_dir), ingest_application_files(spark, data_dir), read_default_updates(spark, data_dir)
    )
    return store_table(book, store_location(spark, data_dir, "loan_book"))


def consolidate_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each application with its missing fields filled from its other deliveries, stored as a table.

    It recovers applications that cleaning drops because no single delivery is complete.
    """
    merged = consolidate_versions(read_applications(spark, data_dir), ingest_application_files(spark, data_dir))
    return store_table(merged, store_location(spark, data_dir, "consolidated_applications"))


def save_named_table(df: DataFrame, name: str, target: str) -> None:
    """Store ``df`` as the next version at ``target`` and let the catalog table ``name`` show it.

    Only the catalog entry is replaced; frames that read the table before keep their rows.
    """
    spark = df.sparkSession
    store_table(df, target)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=newest_version(spark, target), source="parquet")


def build_risk_catalog(spark: SparkSession, data_dir: str, prefix: str = "risk_") -> DataFrame:
    """Raw applications, clean loans and the age report as catalog tables, each made from the last by name.

    The report has a row for borrowers without an age.  A rerun replaces the three tables.
    """

    def save(df: DataFrame, table: str) -> DataFrame:
        save_named_table(df, prefix + table, store_location(spark, data_dir, f"catalog/{table}"))
        return spark.table(prefix + table)

    save(read_applications(spark, data_dir), "applications")
    save(clean_loans(require_valid_schema(spark.table(prefix + "applications"))), "clean_loans")
    by_age = (
        spark.table(prefix + "clean_loans").groupBy(whole_years("Age_Days").alias("Age"))
        .agg(F.count(F.lit(1)).alias("total_loans"), F.sum("IsDefault").alias("total_defaults"))
        .withColumn("npl_rate", half_up_percent("total_defaults", "total_loans"))
    )
    return save(by_age, "npl_by_age").orderBy(F.asc_nulls_first("Age"))


def score_intake_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default probability of every parsed intake row, from the stored risk model.

    The model is trained and stored only if there is none yet.
    """
    scores = score(stored_risk_model(spark, data_dir), ingest_application_files(spark, data_dir), keep=("file_name", "line_no", "ID"))
    return store_table(scores, store_location(spark, data_dir, "intake_scores"))


# Reference SQL (DuckDB dialect) over the raw table registered as ``loan_applications``.
APPLICATION_VERSION_HISTORY_SQL = """
WITH periods AS (
  SELECT ID, applied_at, row_number() OVER w AS version, lead(applied_at) OVER w AS valid_to
  FROM (SELECT DISTINCT ID, applied_at FROM loan_applications)
  WINDOW w AS (PARTITION BY ID ORDER BY applied_at))
SELECT a.*, version, valid_to, valid_to IS NULL AS is_current
FROM (SELECT DISTINCT * FROM loan_applications) a JOIN periods p ON a.ID = p.ID AND a.applied_at = p.applied_at
"""


def application_as_of_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each observed loan outcome with the application as it was known at that moment.

    A model trained on these rows cannot learn from what was only submitted later.  Outcomes of
    loans unknown at the time stay, with nulls.
    """
    outcomes = distinct_messages(read_default_updates(spark, data_dir).where("IsDefault IS NOT NULL")).select(
        "update_id", "ID", "observed_at", "source", F.col("IsDefault").alias("outcome")
    )
    return version_in_force(outcomes, read_applications(spark, data_dir), "observed_at").drop("IsDefault")


def linked_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers who hold several loans under different application IDs, one row per such loan."""
    return link_borrowers(dedup_applications(spark, data_dir))
