"""Nearest neighbours by counting collisions in sorted projections.

Vectors are projected on random lines, and each block of vectors keeps every projection as a
sorted array.  A window around a query's own projection grows step by step on all lines at once.
A vector that has come into at least half of the windows is likely to be close and its true
distance is computed.  The search of a block ends when the k-th best distance is within the reach
of the windows: a closer vector would by then have collided often enough.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINES = 64
#: Windows reach this much further in each step.
GROWTH = 1.25


def is_searchable(vector: Column) -> Column:
    """Not null, not all zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class CollisionIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.lines = np.random.default_rng(7).standard_normal((LINES, vectors.shape[1]))
        projected = self.lines @ self.vectors.T
        self.order = np.argsort(projected, axis=1, kind="stable")
        self.sorted = np.take_along_axis(projected, self.order, axis=1)
        self.first_reach = max(1e-9, 0.05 * float(np.sqrt((self.vectors**2).sum(axis=1).mean())))

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest, nearest first, ties by id; the query's own row is left out."""
        centre = self.lines @ query
        low = np.array([np.searchsorted(s, c) for s, c in zip(self.sorted, centre)])
        high, size = low.copy(), len(self.ids)
        hits, verified = np.zeros(size, np.int64), self.ids == query_id
        near, away = np.zeros(0, np.int64), np.zeros(0)
        reach = self.first_reach
        while True:
            fresh = []
            for i, (s, c) in enumerate(zip(self.sorted, centre)):
                a, b = np.searchsorted(s, c - reach), np.searchsorted(s, c + reach, side="right")
                fresh += [self.order[i, a : low[i]], self.order[i, high[i] : b]]
                low[i], high[i] = min(a, low[i]), max(b, high[i])
            hits += np.bincount(np.concatenate(fresh), minlength=size)
            found = np.flatnonzero((2 * hits >= LINES) & ~verified)
            if len(found):
                verified[found] = True
                near = np.concatenate((near, found))
                away = np.concatenate((away, np.sqrt(((self.vectors[found] - query) ** 2).sum(axis=1))))
                best = np.lexsort((near, away))[:k]
                near, away = near[best], away[best]
            if (len(near) == k and away[-1] <= reach) or verified.all():
                return self.ids[near], away
            reach *= GROWTH


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding",
    block_rows: int = 8192, query_rows: int = 1024,
) -> DataFrame:
    """The k nearest rows of ``vectors`` for each row of ``queries``, by Euclidean distance.

    Columns: ``query_id``, ``rank`` from 1, the key and ``score`` (the distance on the original
    vectors in double precision).  Unsearchable vectors take no part on either side, and vectors
    are compared with those of their own length only.  Equal distances are ranked by key.  Blocks
    of queries meet blocks of vectors; only the k best of each block are passed on.
    """

    def prepared(rows: DataFrame) -> DataFrame:
        found = rows.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        return found.where(F.col("id").isNotNull() & is_searchable(F.col("vector"))).withColumn("dims", F.size("vector"))

    def blocks(rows: DataFrame, most: int) -> tuple[Column, int]:
        count = max(1, -(-rows.count() // most))
        return F.pmod(F.xxhash64("id", "vector"), F.lit(count)).cast("int"), count

    base, asked = prepared(vectors), prepared(queries)
    block, n_blocks = blocks(base, block_rows)
    query_block, n_query_blocks = blocks(asked, query_rows)
    base = base.withColumn("block", block).withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(n_query_blocks - 1))))
    asked = asked.withColumn("query_block", query_block).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))

    def search(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(wanted):
            index = CollisionIndex(rows["id"].to_numpy(), np.stack(rows["vector"].to_numpy()))
            for query_id, query in zip(wanted["id"], wanted["vector"]):
                found += [(query_id, i, d) for i, d in zip(*index.search(query_id, np.asarray(query), k))]
        return pd.DataFrame(found, columns=["query_id", "id", "score"])

    keys = ["dims", "block", "query_block"]
    local = base.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "id")
    return (
        local.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(key), "score")
    )
