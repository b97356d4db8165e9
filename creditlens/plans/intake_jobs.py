"""Jobs over the raw CSV intake lines: typed ingestion with quarantine, per-file line
accounting, matches against already known applications and verbatim repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.sources import intake
from creditlens.sources.sinks import store_table
from creditlens.sources.storage import store_location
from creditlens.sources.tables import read_applications, read_intake_lines


def ingest_lines(lines: DataFrame, rows_target: str, quarantine_target: str) -> DataFrame:
    """Parse intake lines, store typed rows and quarantined lines, return the stored rows.

    Both outputs are replaced as a whole from the full input, so rerunning after a stop
    neither loses nor repeats a line.  The parse is cached for its two writes.
    """
    parsed = intake.parse_intake(lines).persist()
    try:
        store_table(intake.quarantined_lines(parsed), quarantine_target)
        return store_table(intake.parsed_rows(parsed), rows_target)
    finally:
        parsed.unpersist()


def ingest_application_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed application rows from the CSV intake lines; malformed lines go to quarantine."""
    return ingest_lines(
        read_intake_lines(spark, data_dir),
        store_location(spark, data_dir, "intake_rows"),
        store_location(spark, data_dir, "intake_quarantine"),
    )


def intake_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The malformed intake lines with their reason (without storing anything)."""
    return intake.quarantined_lines(intake.parse_intake(read_intake_lines(spark, data_dir)))


def intake_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per intake file, lines by kind, whether it uses CRLF and how it names the outcome."""
    lines = read_intake_lines(spark, data_dir)
    classified = intake.classify_lines(lines)
    headers = intake.file_headers(classified)
    parsed = intake.parse_intake(lines, headers)
    counts = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("kind") == intake.KIND_HEADER, F.lit(1))).alias("header_lines"),
        F.count(F.when(F.col("kind") == intake.KIND_BLANK, F.lit(1))).alias("blank_lines"),
        F.count(F.when((F.col("kind") == intake.KIND_DATA) & F.col("reason").isNull(), F.lit(1))).alias(
            "parsed_lines"
        ),
        F.count(F.when(F.col("reason").isNotNull(), F.lit(1))).alias("malformed_lines"),
        F.max("has_cr").alias("has_crlf"),
    )
    outcome = headers.select("file_name", intake.outcome_header_name(headers).alias("outcome_header"))
    return counts.join(outcome, "file_name", "left").orderBy("file_name")


def intake_resubmission_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed intake rows whose ID is already in the raw table, and whether an amount matches.

    Known applications are reduced to one count per ID and to distinct (ID, amount) pairs
    before the joins, so an ID delivered many times adds one row, not many.
    """
    rows = intake.parsed_rows(intake.parse_intake(read_intake_lines(spark, data_dir))).select(
        "file_name", "line_no", "ID", "Credit_Amount"
    )
    apps = read_applications(spark, data_dir).select("ID", "Credit_Amount")
    per_id = apps.groupBy("ID").agg(F.count(F.lit(1)).alias("table_rows"))
    amounts = (
        apps.where(F.col("Credit_Amount").isNotNull())
        .select("ID", F.col("Credit_Amount").alias("__amount"), F.lit(True).alias("__same"))
        .dropDuplicates(["ID", "__amount"])
    )
    known = rows.join(per_id, "ID", "inner")
    matched = known.join(
        amounts, (known["ID"] == amounts["ID"]) & (known["Credit_Amount"] == amounts["__amount"]), "left"
    )
    same = F.when(F.col("Credit_Amount").isNotNull(), F.coalesce(F.col("__same"), F.lit(False)))
    return matched.select(
        "file_name", "line_no", known["ID"], "table_rows", same.alias("same_credit_amount")
    ).orderBy("file_name", "line_no")


def csv_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed data lines whose exact text occurs on more than one line, with the first place seen."""
    parsed = intake.parse_intake(read_intake_lines(spark, data_dir))
    data = parsed.where((F.col("kind") == intake.KIND_DATA) & F.col("reason").isNull())
    first = F.min(F.struct("file_name", "line_no"))
    return (
        data.groupBy("text")
        .agg(first.alias("__first"), F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.col("__first.file_name").alias("first_file"),
            F.col("__first.line_no").alias("first_line_no"),
            "occurrences",
        )
        .orderBy("first_file", "first_line_no")
    )
