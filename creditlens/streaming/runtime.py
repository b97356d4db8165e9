"""Structured Streaming plumbing shared by the streaming jobs: file-stream sources over the
stored tables, idempotent table writes from ``foreachBatch`` and running a query to the end
of the available input.

Exactly-once results rest on two rules.  Stateful operators keep their state in the query's
checkpoint, so a restarted query resumes where the last committed micro-batch ended.  Every
micro-batch writes only its own ``batch_id=N`` folder, so a batch replayed after a failure
rewrites its own rows and touches no others.  Readers take the newest row of each key.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.utils import AnalysisException

from creditlens.sources.storage import file_system, store_location
from creditlens.sources.tables import table_path


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A table of a data directory read as a file stream with a fixed schema.

    A table stored as a folder of Parquet files streams that folder; a table stored as a
    single file streams its directory filtered to that file name.
    """
    files, path = file_system(spark, table_path(data_dir, table))
    if not files.exists(path):
        raise FileNotFoundError(f"no table at {path.toString()}")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if files.getFileStatus(path).isDirectory():
        return reader.parquet(path.toString())
    return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())


def stream_location(spark: SparkSession, data_dir: str, job: str, part: str) -> str:
    """Stable folder of one streaming job's output or checkpoint for a data directory."""
    return store_location(spark, data_dir, f"streams/{job}/{part}")


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start a streaming query that processes all input available now, and wait for it."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def read_or_none(spark: SparkSession, target: str) -> DataFrame | None:
    """The stored table at ``target``, or ``None`` before its first write."""
    try:
        return spark.read.parquet(target)
    except AnalysisException:
        return None


def overwrite_batch_folder(df: DataFrame, target: str, batch_id: int) -> None:
    """Write a micro-batch's rows to its own ``batch_id=N`` folder, replacing a replay's rows."""
    df.write.mode("overwrite").parquet(os.path.join(target, f"batch_id={batch_id}"))


def read_batch_folders(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """All rows written by :func:`overwrite_batch_folder` (empty with ``schema`` before any)."""
    stored = read_or_none(spark, target)
    if stored is None:
        return spark.createDataFrame([], schema)
    return stored.drop("batch_id")


def newest_by_key(spark: SparkSession, target: str, keys: Sequence[str]) -> DataFrame:
    """The row of the latest micro-batch for each key; without keys, the latest row of all.

    The rows hold absolute values, such as the totals that a stateful query has reached.
    """
    rows = spark.read.parquet(target)
    values = F.struct(*[c for c in rows.columns if c not in (*keys, "batch_id")])
    return rows.groupBy(*keys).agg(F.max_by(values, "batch_id").alias("v")).select(*keys, "v.*")
