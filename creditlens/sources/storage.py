"""Where jobs keep the tables, models and streaming progress they store.

Stored outputs live under the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session), in a subfolder per input data directory.  A job run on a local
master without that setting gets a fresh private folder instead; on a cluster the setting
is required, because a machine-local folder would not be visible to other executors.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def _configured_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    value = sc.getConf().get(_CHECKPOINT_CONF, None)
    if not value:
        value = spark.conf.get(_CHECKPOINT_CONF, None)
    if not value:
        value = sc.getCheckpointDir()
    return value or None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored outputs; also makes it the RDD checkpoint directory."""
    sc = spark.sparkContext
    root = _configured_dir(spark)
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder all executors share before running jobs that store tables."
            )
        root = tempfile.mkdtemp(prefix="creditlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def file_system(spark: SparkSession, path: str):
    """Spark's file system for a path or URI, and the path as that file system writes it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return files, files.makeQualified(hadoop_path)


def store_location(spark: SparkSession, data_dir: str, name: str) -> str:
    """Stable location of a stored output ``name`` derived from the tables in ``data_dir``."""
    full_path = file_system(spark, data_dir)[1].toString()
    key = hashlib.sha1(full_path.encode("utf-8")).hexdigest()[:16]
    return os.path.join(shared_root(spark), "creditlens", key, name)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a frame in the shared checkpoint folder and drop its lineage.

    Used for results that several later steps read, and to bound the plan of iterative algorithms.  Reliable checkpoints survive the loss of executors.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
