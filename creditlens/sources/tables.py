"""Scans of the stored input tables.

A data directory holds one Parquet dataset per table (``loan_applications.parquet``,
``application_files.parquet``, ``default_updates.parquet``).  Scans are plain
``spark.read.parquet`` so Catalyst prunes columns and pushes filters into the reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from creditlens.schema import APPLICATION_COLUMNS, APPLICATION_SCHEMA

APPLICATIONS = "loan_applications"
INTAKE_FILES = "application_files"
DEFAULT_UPDATES = "default_updates"


def table_path(data_dir: str, table: str) -> str:
    """Location of a named table inside a data directory."""
    return os.path.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Scan one stored table of a data directory."""
    return spark.read.parquet(table_path(data_dir, table))


class SchemaMismatch(ValueError):
    """Raised when a table lacks an expected column or holds it with another type."""


def require_valid_schema(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged if it has every application column with its type, else raise.

    Every job that reads raw applications passes through here, so a changed upstream schema
    stops it instead of producing silently wrong reports.  Extra columns are allowed.
    """
    found = {f.name: f.dataType for f in df.schema.fields}
    wrong = [
        f"{f.name}: expected {f.dataType.simpleString()}, found {found[f.name].simpleString() if f.name in found else 'none'}"
        for f in APPLICATION_SCHEMA.fields
        if found.get(f.name) != f.dataType
    ]
    if wrong:
        raise SchemaMismatch(", ".join(wrong))
    return df


def read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw loan applications with their 41 documented columns, in documented order."""
    return require_valid_schema(read_table(spark, data_dir, APPLICATIONS)).select(*APPLICATION_COLUMNS)


def read_intake_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV intake lines: ``file_name``, ``line_no``, ``line``."""
    return read_table(spark, data_dir, INTAKE_FILES).select("file_name", "line_no", "line")


def read_default_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan outcome feed: ``update_id``, ``ID``, ``IsDefault``, ``observed_at``, ``source``."""
    return read_table(spark, data_dir, DEFAULT_UPDATES).select(
        "update_id", "ID", "IsDefault", "observed_at", "source"
    )
