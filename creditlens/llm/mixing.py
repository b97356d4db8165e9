"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is made of equal blocks of words.  Every source gets a whole number of blocks in
proportion to its target, and passes them on to its shards, both by the Sainte-Laguë rule: the
next block goes to the highest quotient of target over (2 x blocks so far + 1).  A shard then
takes its blocks from the start of a seeded order of its documents, beginning again when it has
used them all.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.sources.storage import cut_lineage

#: A block has so many words, or fewer where a source's target would hold under ``LEAST_BLOCKS``.
BLOCK_WORDS = 32
LEAST_BLOCKS = 16


def capped_targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Split ``total`` by weight; no share exceeds ``most`` times its size, the excess is split anew."""
    targets, free, left = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s > 0], float(total)
    while free:
        weight = sum(weights[i] for i in free)
        over = [i for i in free if left * weights[i] / weight > most * sizes[i]]
        if not over:
            for i in free:
                targets[i] = left * weights[i] / weight
            break
        for i in over:
            targets[i] = most * sizes[i]
            left -= targets[i]
        free = [i for i in free if targets[i] == 0.0]
    return targets


def sainte_lague(votes: list[float], seats: int, most: list[int]) -> list[int]:
    """Whole seats in proportion to votes by highest quotients, at most ``most[i]`` for entry i.

    Rounding votes over a common divisor gives the allocation for a nearby number of seats.
    Single seats are then added by the highest next quotient or taken back by the lowest last
    one, so the work does not grow with the number of seats.  Ties go to the earlier entry.
    """
    seats, total = min(seats, sum(most)), sum(votes)
    if seats <= 0 or total <= 0:
        return [0] * len(votes)
    divisor = total / seats
    given = [min(m, math.floor(v / divisor + 0.5)) for v, m in zip(votes, most)]
    missing = seats - sum(given)
    if missing > 0:
        queue = [(-v / (2 * g + 1), i) for i, (v, g, m) in enumerate(zip(votes, given, most)) if g < m]
        heapq.heapify(queue)
        while missing > 0:
            _, i = heapq.heappop(queue)
            given[i] += 1
            missing -= 1
            if given[i] < most[i]:
                heapq.heappush(queue, (-votes[i] / (2 * given[i] + 1), i))
    elif missing < 0:
        queue = [(v / (2 * g - 1), -i) for i, (v, g) in enumerate(zip(votes, given)) if g > 0]
        heapq.heapify(queue)
        while missing < 0:
            _, i = heapq.heappop(queue)
            given[-i] -= 1
            missing += 1
            if given[-i] > 0:
                heapq.heappush(queue, (votes[-i] / (2 * given[-i] - 1), i))
    return given


def mix_sources(
    sizes: DataFrame,
    weight_of,
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
    shard_words: int = 1_000_000,
    most_shards: int = 100_000,
) -> DataFrame:
    """Decide how many words of each document the mix takes.

    ``sizes`` has ``doc_id``, ``source`` and ``size`` (words), one row per document; null sizes
    count as 0 and null sources form a source of their own.  ``weight_of(i)`` is the weight of
    the i-th source in code-point order, null last.  The mix holds ``share`` times all words, and
    no source or document more than ``most`` times its own.

    Adds ``source_size``, ``target`` and ``taken``.  ``taken`` counts repeats: a document is taken
    whole ``taken // size`` times, and then its first ``taken % size`` words once more; only the
    last document of a shard's selection is cut.  The same rows give the same result.

    The plan needs one row per source and shard on the driver.  A shard holds about
    ``shard_words`` words, or more in a corpus that would need over ``most_shards`` shards.
    """
    spark = sizes.sparkSession
    rows = cut_lineage(sizes.withColumn("size", F.coalesce("size", F.lit(0)).cast("long")))
    found = rows.groupBy("source").agg(F.sum("size").alias("size")).collect()
    found.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode("utf-8", "surrogatepass")))
    source_sizes = [r["size"] for r in found]
    total = sum(source_sizes)
    targets = capped_targets(source_sizes, [weight_of(i) for i in range(len(found))], share * total, most)
    block = max(1, min(BLOCK_WORDS, math.floor(min([t for t in targets if t > 0], default=0) / LEAST_BLOCKS)))
    shard_words = max(shard_words, total // most_shards + 1)
    plan_type = T.StructType([
        T.StructField("source", rows.schema["source"].dataType), T.StructField("source_size", T.LongType()),
        T.StructField("target", T.DoubleType()), T.StructField("n_shards", T.IntegerType()),
    ])
    plan = spark.createDataFrame(
        [(r["source"], r["size"], t, max(1, -(-r["size"] // shard_words))) for r, t in zip(found, targets)], plan_type
    )
    dealt = rows.join(F.broadcast(plan), rows["source"].eqNullSafe(plan["source"])).drop(plan["source"]).withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("n_shards")).cast("int")
    )

    shards = [
        (r["source"], r["shard"], r["words"])
        for r in dealt.groupBy("source", "shard").agg(F.sum("size").alias("words")).collect()
    ]
    shards.sort(key=lambda s: (s[0] is None, s[0] or "", s[1]))
    room = [math.floor(most * words / block) for *_, words in shards]
    members: dict[str | None, list[int]] = {}
    for i, (source, *_) in enumerate(shards):
        members.setdefault(source, []).append(i)
    of_source = sainte_lague(
        targets, round(sum(targets) / block), [sum(room[i] for i in members[r["source"]]) for r in found]
    )
    quotas = []
    for r, blocks in zip(found, of_source):
        own = members[r["source"]]
        given = sainte_lague([shards[i][2] for i in own], blocks, [room[i] for i in own])
        quotas += [(*shards[i], q * block) for i, q in zip(own, given)]
    quota_type = T.StructType([
        T.StructField("source", rows.schema["source"].dataType), T.StructField("shard", T.IntegerType()),
        T.StructField("shard_size", T.LongType()), T.StructField("quota", T.LongType()),
    ])
    quota = spark.createDataFrame(quotas, quota_type)

    seeded = Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    ordered = dealt.withColumn(
        "before", F.coalesce(F.sum("size").over(seeded.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    passes = F.when(F.col("shard_size") > 0, F.expr("quota div shard_size")).otherwise(F.lit(0))
    rest = F.col("quota") - passes * F.col("shard_size")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    return (
        ordered.join(quota, ordered["source"].eqNullSafe(quota["source"]) & (ordered["shard"] == quota["shard"]))
        .drop(quota["source"]).drop(quota["shard"])
        .select(*rows.columns, "source_size", "target", taken.cast("long").alias("taken"))
    )
