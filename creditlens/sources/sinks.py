"""Writers: stored Parquet tables and CSV report exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.sources.storage import file_system


def _versions(spark: SparkSession, target: str) -> dict[int, bool]:
    """Version numbers under a stored table, and whether each was written to its end."""
    files, path = file_system(spark, target)
    if not files.exists(path):
        return {}
    names = [entry.getPath().getName() for entry in files.listStatus(path)]
    done = spark._jvm.org.apache.hadoop.fs.Path
    return {
        int(name.removeprefix("version=")): files.exists(done(f"{target}/{name}/_SUCCESS"))
        for name in names
        if name.startswith("version=")
    }


def store_table(df: DataFrame, target: str) -> DataFrame:
    """Write ``df`` as the next version of the table at ``target`` and return a scan of it.

    Earlier versions stay as they are.  So a job may read the table it replaces, frames read
    before keep their rows, and a write that stops half-way leaves the last version in force.
    Old version folders can be deleted once nothing reads them.
    """
    spark = df.sparkSession
    path = f"{target}/version={max(_versions(spark, target), default=0) + 1}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def newest_version(spark: SparkSession, target: str) -> str:
    """The folder of the newest version of a stored table that was written to its end."""
    finished = [number for number, done in _versions(spark, target).items() if done]
    if not finished:
        raise FileNotFoundError(f"no stored table at {target}")
    return f"{target}/version={max(finished)}"


def has_stored(spark: SparkSession, target: str) -> bool:
    """Whether a version of the table at ``target`` was written to its end."""
    return any(_versions(spark, target).values())


def read_stored(spark: SparkSession, target: str) -> DataFrame:
    """The newest finished version of a stored table."""
    return spark.read.parquet(newest_version(spark, target))


def export_csv(report: DataFrame, target: str, header: bool = True) -> int:
    """Write a report as one CSV folder with a header row and the literal ``NULL`` for nulls.

    Reports are small aggregates, so they are written as a single part file in their sort
    order.  Returns the number of data rows written.
    """
    report = report.cache()
    try:
        rows = report.count()
        (
            report.coalesce(1)
            .write.mode("overwrite")
            .option("header", header)
            .option("nullValue", "NULL")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(target)
        )
    finally:
        report.unpersist()
    return rows


def read_exported_csv(spark: SparkSession, target: str, schema) -> DataFrame:
    """Read an exported report back with its schema; ``NULL`` becomes null."""
    return spark.read.schema(schema).option("header", True).option("nullValue", "NULL").csv(target)
