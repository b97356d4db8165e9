"""Jobs that protect borrowers: erasure on request, and a loan book that outsiders may see."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.bands import income_band, loan_bracket, whole_years
from creditlens.operators.anonymity import withhold_rare_values
from creditlens.plans.cleaning_jobs import CLEAN_TABLE, clean_loan_applications
from creditlens.sources.intake import line_id
from creditlens.sources.sinks import has_stored, read_stored, store_table
from creditlens.sources.storage import cut_lineage, store_location
from creditlens.sources.tables import APPLICATIONS, DEFAULT_UPDATES, INTAKE_FILES, read_table, table_path

#: Stored results with a row per borrower, by the names their jobs store them under.
STORED_RESULTS = (
    CLEAN_TABLE, "application_history", "loan_book", "consolidated_applications", "intake_rows",
    "risk_scores", "intake_scores", "score_explanations",
)


class ErasureIncomplete(RuntimeError):
    """Raised when a table written by an erasure still holds a borrower who was to go."""


def borrower_of(table: str) -> Column:
    """The ID that a row of an input table belongs to; null for CSV lines without one."""
    return line_id("line") if table == INTAKE_FILES else F.col("ID")


#: Up to so many requested IDs (16 MB) go to every executor.  With more of them the tables are shuffled.
SENT_REQUESTS = 2_000_000


def _asked_ids(requests: DataFrame) -> DataFrame:
    """The requested IDs once each, worked out once for all tables and sent to where the tables' rows are."""
    asked = cut_lineage(requests.select(F.col("ID").alias("__asked")).where("__asked IS NOT NULL").distinct())
    return F.broadcast(asked) if asked.count() <= SENT_REQUESTS else asked


def _without(rows: DataFrame, borrower: Column, asked: DataFrame) -> DataFrame:
    return rows.join(asked, borrower == F.col("__asked"), "left_anti")


def _require_erased(rows: DataFrame, borrower: Column, asked: DataFrame, name: str) -> None:
    if not rows.join(asked, borrower == F.col("__asked"), "left_semi").isEmpty():
        raise ErasureIncomplete(name)


def erase_borrowers(spark: SparkSession, data_dir: str, requests: DataFrame, target: str | None = None) -> DataFrame:
    """Take the borrowers whose ``ID`` is in ``requests`` out of the input tables and the stored results.

    The three input tables are written without them to ``target``, a new data folder that every job can
    read in place of ``data_dir``.  Stored results get a next version.  All of it is checked before the
    counts are returned: one row per input table with ``rows_before``, ``rows_erased`` and ``rows_left``.

    Nothing is changed in place, so after a stop the job is simply run again.  Deleting the old data
    folder and the older versions of stored results, once nothing reads them, completes the erasure.
    """
    target = target or store_location(spark, data_dir, f"erased/{uuid.uuid4().hex}")
    asked = _asked_ids(requests)
    counts = []
    for table in (APPLICATIONS, INTAKE_FILES, DEFAULT_UPDATES):
        rows = read_table(spark, data_dir, table)
        _without(rows, borrower_of(table), asked).write.parquet(table_path(target, table))
        left = read_table(spark, target, table)
        _require_erased(left, borrower_of(table), asked, table)
        before, after = rows.count(), left.count()
        counts.append((table, before, before - after, after))
    quarantine = {"intake_quarantine": line_id("text")}
    for name, borrower in ({name: F.col("ID") for name in STORED_RESULTS} | quarantine).items():
        place = store_location(spark, data_dir, name)
        if has_stored(spark, place):
            _require_erased(store_table(_without(read_stored(spark, place), borrower, asked), place), borrower, asked, name)
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_erased bigint, rows_left bigint")


#: Attributes by which someone could recognise a borrower.
PERSONAL = ["Age", "Client_Gender", "Client_Marital_Status", "Client_Education", "Child_Count", "Client_Occupation", "Type_Organization"]
LEAST_ALIKE = 10


class PrivacyRuleBroken(RuntimeError):
    """Raised instead of publishing a table in which a combination of personal attributes is rare."""


def shareable_loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean loans for outside analysts: at least ten loans share every combination of personal attributes.

    Values that would make a combination rare are withheld (null).  The finished table is checked
    against the rule before it is exported as CSV.
    """
    loans = clean_loan_applications(spark, data_dir).select(
        whole_years("Age_Days").alias("Age"), *PERSONAL[1:],
        income_band().alias("Income_Band"), loan_bracket().alias("loan_bracket"), "IsDefault",
    )
    book = store_table(withhold_rare_values(loans, PERSONAL, LEAST_ALIKE), store_location(spark, data_dir, "shareable_book"))
    if not book.groupBy(*PERSONAL).count().where(F.col("count") < LEAST_ALIKE).isEmpty():
        raise PrivacyRuleBroken(f"a combination of {', '.join(PERSONAL)} has fewer than {LEAST_ALIKE} loans")
    export = os.path.join(store_location(spark, data_dir, "shareable_book_csv"), uuid.uuid4().hex)
    book.write.option("header", True).option("nullValue", "NULL").csv(export)
    return book
