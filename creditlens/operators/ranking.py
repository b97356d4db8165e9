"""Exact ranks and percentiles without sorting a whole group in one task.

A global ``ORDER BY`` window over a group puts every row of that group into a single task.
Here the sorted order is cut into value ranges instead:

1. rows are reduced to distinct ``(group, value)`` pairs with their counts (a partial
   aggregate, so a value repeated a billion times is one pair);
2. approximate quantiles of each group's distinct values give range boundaries, so every
   range holds about ``1 / ranges`` of the distinct values;
3. the number of rows before each range comes from a running sum over the small
   ``groups x ranges`` table of range totals;
4. within a range, a window over that range alone finishes the count.

The result is exact: the approximation only decides where ranges are cut, never a rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RANGES = 256
# Ranges per shuffle partition when the number of ranges is derived from the session, so a
# cluster configured for more shuffle partitions also cuts the sorted order finer.
RANGES_PER_PARTITION = 4


def range_count(df: DataFrame) -> int:
    """Default number of value ranges: at least 256, and four per configured shuffle partition."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(DEFAULT_RANGES, RANGES_PER_PARTITION * partitions)


def splits_below(splits: Column, value: Column, most: int) -> Column:
    """How many of the sorted ``splits`` (at most ``most``) lie below ``value``, by binary search."""
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(most.bit_length()))])
    return F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(splits, at + step - 1) < value, at + step).otherwise(at)
    )


def value_ranks(
    df: DataFrame,
    value: str,
    groups: Sequence[str] = (),
    extra_aggs: Sequence[Column] = (),
    ranges: int | None = None,
) -> DataFrame:
    """Distinct non-null values per group with ``__count`` rows each and ``__before``, the number
    of rows in the group holding a strictly smaller value (NaN counts as the largest value).

    ``extra_aggs`` are further aggregates per (group, value).  Output columns: groups, value,
    ``__count``, ``__before``, extras.  Meant for a bounded number of groups: the per-group
    range boundaries are broadcast.
    """
    groups = list(groups)
    ranges = ranges or range_count(df)
    src = df.withColumn("__g", _group_key(groups))
    pairs = (
        src.where(F.col(value).isNotNull())
        .groupBy("__g", *groups, value)
        .agg(F.count(F.lit(1)).alias("__count"), *extra_aggs)
    )
    probs = [i / ranges for i in range(1, ranges)]
    numeric = F.col(value).cast("double")
    splits = pairs.where(~F.isnan(numeric)).groupBy("__g").agg(
        F.percentile_approx(numeric, probs, 10 * ranges).alias("__splits")
    )
    # One row per group holding its range boundaries: small whenever groups are few.
    bucketed = pairs.join(F.broadcast(splits), "__g", "left").withColumn(
        "__range",
        splits_below(F.col("__splits"), numeric, ranges),
    ).drop("__splits")
    totals = bucketed.groupBy("__g", "__range").agg(F.sum("__count").alias("__range_rows"))
    earlier = Window.partitionBy("__g").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "__g", "__range", F.coalesce(F.sum("__range_rows").over(earlier), F.lit(0)).alias("__offset")
    )
    within = Window.partitionBy("__g", "__range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.join(F.broadcast(offsets), ["__g", "__range"], "inner").withColumn(
        "__before", F.col("__offset") + F.coalesce(F.sum("__count").over(within), F.lit(0))
    )
    return ranked.drop("__range", "__offset", "__g")


def _group_key(groups: Sequence[str]) -> Column:
    # A non-null text key per group, so null group values join and partition like any other.
    return F.to_json(F.struct(*[F.col(g) for g in groups])) if groups else F.lit("")


def exact_percentiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    groups: Sequence[str] = (),
    ranges: int | None = None,
) -> DataFrame:
    """Linear-interpolation percentiles per group: at ``p`` with ``(n - 1) * p = k + f`` the
    value ``v[k] + f * (v[k+1] - v[k])`` of the ascending non-null values ``v``.

    One row per group and probability: groups, ``p``, ``n`` (non-null values), ``value``.
    Only the two order statistics each percentile needs are looked up, by a join of the
    (small) table of wanted positions against the ranked distinct values.
    """
    groups = list(groups)
    ranked = value_ranks(df, value, groups, ranges=ranges).withColumn("__g", _group_key(groups))
    sizes = df.groupBy(*groups).agg(F.count(value).alias("n")).withColumn("__g", _group_key(groups))
    wanted = sizes.select("__g", *groups, "n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
    position = (F.col("n") - 1) * F.col("p")
    wanted = wanted.withColumn("__k", F.floor(position).cast("bigint")).withColumn(
        "__f", position - F.floor(position)
    )
    lookups = (
        wanted.select(
            "__g", "p", F.explode(F.array(F.col("__k"), F.least(F.col("__k") + 1, F.col("n") - 1))).alias("__pos")
        )
        .where(F.col("__pos") >= 0)
        .dropDuplicates(["__g", "p", "__pos"])
    )
    candidates = ranked.select(
        F.col("__g").alias("__rg"), F.col(value).cast("double").alias("__v"), "__before", "__count"
    )
    cond = (
        (F.col("__g") == F.col("__rg"))
        & (F.col("__pos") >= F.col("__before"))
        & (F.col("__pos") < F.col("__before") + F.col("__count"))
    )
    # The wanted positions are (groups x probabilities x 2) rows: broadcast them so that the
    # ranked values stream past instead of gathering each group in one task.
    hits = F.broadcast(lookups).join(candidates, cond, "inner").select("__g", "p", "__pos", "__v")
    low = hits.select("__g", "p", F.col("__pos").alias("__k"), F.col("__v").alias("__low"))
    high = hits.select("__g", "p", F.col("__pos").alias("__k1"), F.col("__v").alias("__high"))
    joined = (
        wanted.withColumn("__k1", F.least(F.col("__k") + 1, F.col("n") - 1))
        .join(low, ["__g", "p", "__k"], "left")
        .join(high, ["__g", "p", "__k1"], "left")
    )
    return joined.select(
        *groups,
        "p",
        "n",
        F.when(F.col("n") > 0, F.col("__low") + F.col("__f") * (F.col("__high") - F.col("__low"))).alias("value"),
    )
