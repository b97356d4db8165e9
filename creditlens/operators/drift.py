"""Population drift: how far the values of each feature have moved from those of a baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.operators.ranking import splits_below, value_ranks

#: Numbers are binned by this many parts of the baseline.
PARTS = 10
#: Shares below this count as this, so that a bin found on one side only weighs a finite amount.
LEAST_SHARE = 0.0001


def _long(rows: DataFrame, features: Sequence[str], *keep: str) -> DataFrame:
    """One row per row and feature, its value in ``number`` or, for text, in ``text``."""
    types = {f.name: f.dataType for f in rows.schema.fields}
    no_number, no_text = F.lit(None).cast("double"), F.lit(None).cast("string")
    cells = [
        F.struct(
            F.lit(f).alias("feature"),
            (no_number if isinstance(types[f], T.StringType) else F.col(f).cast("double")).alias("number"),
            (F.col(f) if isinstance(types[f], T.StringType) else no_text).alias("text"),
        )
        for f in features
    ]
    return rows.select(*keep, F.inline(F.array(*cells)))


def cut_points(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per numeric feature, the 9 values that end its tenths: ``feature`` and the array ``cuts``.

    Cut k is the smallest value with at least k tenths of the non-null values at or below it.  All
    features are ranked together: their distinct values are dealt out by range, so no task sorts
    a whole feature.
    """
    ranked = value_ranks(_long(rows, features).where("number IS NOT NULL"), "number", ["feature"])
    up_to = F.col("__before") + F.col("__count")
    sizes = ranked.groupBy("feature").agg(F.sum("__count").alias("n"))
    cuts = [F.min(F.when(PARTS * up_to >= k * F.col("n"), F.col("number"))) for k in range(1, PARTS)]
    return ranked.join(sizes, "feature").groupBy("feature").agg(F.array(*cuts).alias("cuts"))


def stability_by_period(rows: DataFrame, features: Sequence[str], period: Column) -> DataFrame:
    """Stability index of each feature in each period against the rows whose ``period`` is null.

    A text is a bin of its own, and so is null; numbers fall into the tenths of the baseline.  With
    a bin's share ``a`` in the period and ``b`` in the baseline, the index sums ``(a - b) * ln(a / b)``.
    Returns ``feature``, ``period``, ``rows`` and ``stability_index``.
    """
    dated = rows.withColumn("period", period)
    cuts = cut_points(dated.where("period IS NULL"), features)
    # One row per feature: the cut points are as many as the schema has numeric columns.
    values = _long(dated, features, "period").join(F.broadcast(cuts), "feature", "left")
    place = F.coalesce(splits_below(F.col("cuts"), F.col("number"), PARTS - 1), F.lit(0))
    binned = values.groupBy("feature", "period", F.when(F.col("number").isNotNull(), place.cast("string")).otherwise(F.col("text")).alias("bin"))
    counts = binned.agg(F.count(F.lit(1)).alias("n")).select(
        "*", F.sum("n").over(Window.partitionBy("feature", "period")).alias("rows")
    )
    share = F.greatest(F.col("n") / F.col("rows"), F.lit(LEAST_SHARE))

    def moved(a: Column, b: Column) -> Column:
        return (a - b) * F.ln(a / b)

    # Baseline bins that a period lacks count too.  They are all baseline bins less those it has.
    absent = moved(F.lit(LEAST_SHARE), F.col("b"))
    baseline = counts.where("period IS NULL").select(F.col("feature").alias("f"), F.col("bin").alias("other"), share.alias("b"))
    later = counts.where("period IS NOT NULL").select("feature", "period", "bin", "rows", share.alias("a"))
    met = later.join(baseline, (F.col("feature") == F.col("f")) & F.col("bin").eqNullSafe(F.col("other")), "left")
    own = moved(F.col("a"), F.coalesce("b", F.lit(LEAST_SHARE))) - F.coalesce(absent, F.lit(0.0))
    return (
        met.groupBy("feature", "period").agg(F.max("rows").alias("rows"), F.sum(own).alias("own"))
        .join(baseline.groupBy(F.col("f").alias("feature")).agg(F.sum(absent).alias("absent")), "feature", "left")
        .select("feature", "period", "rows", (F.col("own") + F.coalesce("absent", F.lit(0.0))).alias("stability_index"))
    )
