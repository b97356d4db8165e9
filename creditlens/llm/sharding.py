"""Stable assignment of records to shards by rendezvous hashing.

Every (record key, shard) pair gets a pseudo-random score and a record goes to the shard with
the best one.  Adding a shard moves only the records that the new shard wins; removing one
moves only its own.  A shard with twice the weight wins twice as many records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rendezvous_shard(key: Column, weights: dict[int, float]) -> Column:
    """The shard that wins the record with this key; ``weights`` maps shard numbers to weights.

    Records with a null key all go to one shard.  Equal keys always share a shard.
    """
    if not weights or any(w <= 0 for w in weights.values()):
        raise ValueError("every shard needs a positive weight")
    scored = []
    for shard, weight in sorted(weights.items()):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(int(shard))), 11) + 0.5) / float(1 << 53)
        scored.append(F.struct((-F.log(uniform) / float(weight)).alias("score"), F.lit(int(shard)).alias("shard")))
    return (F.least(*scored) if len(scored) > 1 else scored[0])["shard"]


def number_within_shards(rows: DataFrame, shard: str, order: list[str], rows_per_task: int = 100_000) -> DataFrame:
    """Add ``slot``: a gapless number from 0 for the rows of each shard.

    A shard is numbered in hash chunks of about ``rows_per_task`` rows, each in a task of its
    own, and a table of chunk sizes supplies where every chunk starts.  Rows that agree in all
    ``order`` columns may swap numbers.
    """
    shards = max(1, rows.select(shard).distinct().count())
    chunks = max(1, -(-rows.count() // (shards * rows_per_task)))
    chunked = rows.withColumn("_chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)))
    before = Window.partitionBy(shard).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        chunked.groupBy(shard, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    )
    inside = F.row_number().over(Window.partitionBy(shard, "_chunk").orderBy(*order))
    return (
        chunked.withColumn("slot", inside.cast("long")).join(starts, [shard, "_chunk"])
        .withColumn("slot", F.col("slot") - 1 + F.col("_start")).drop("_chunk", "_start")
    )
