"""Withholding of single values until no row stands out by a rare combination of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.sources.storage import cut_lineage


def _partly_withheld(columns: Sequence[str]) -> Column:
    """All ways to withhold some values of the struct ``own``, as (``kept``, ``shown``); nulls need no withholding."""
    own = F.col("own")
    bits = {c: 1 << i for i, c in enumerate(columns)}
    empty = sum((F.when(own[c].isNull(), F.lit(bit)).otherwise(F.lit(0)) for c, bit in bits.items()), F.lit(0))
    choices = F.filter(F.sequence(F.lit(0), F.lit((1 << len(columns)) - 1)), lambda kept: kept.bitwiseAND(empty) == 0)
    return F.transform(
        choices,
        lambda kept: F.struct(
            F.bit_count(kept).alias("kept"),
            F.struct(*[F.when(kept.bitwiseAND(F.lit(bit)) != 0, own[c]).alias(c) for c, bit in bits.items()]).alias("shown"),
        ),
    )


def withhold_rare_values(rows: DataFrame, columns: Sequence[str], least: int = 10) -> DataFrame:
    """The rows with some values of ``columns`` made null, so that each combination left has ``least`` rows or more.

    Nulls count as values.  Fewer than ``least`` rows in all give an empty table.

    Rows are counted per combination first, and only combinations, of which there are no more than the
    columns' values allow, are worked on.  In each round every rare one takes the form that keeps most
    values among those that enough rows could take, and of these the most common; forms that enough rows
    took are settled.  All candidates of the foremost form take it, so that each round settles some.

    Forms are dealt out once a round, to be counted and taken where they lie.  None are broadcast, and of the
    settled ones a round only reads how many rows show each form, so later rounds ask no more of the driver.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = cut_lineage(rows.groupBy(F.struct(*columns).alias("own")).agg(F.count(F.lit(1)).alias("rows")))
    settled = counted.where(F.col("rows") >= least).select("own", "rows", F.col("own").alias("shown"))
    rare = counted.where(F.col("rows") < least)
    support = counted.where(F.col("rows") >= least).select(F.col("own").alias("shown"), "rows")
    while True:
        # A combination has up to 2 ** len(columns) forms, so few bytes here are much work: they are dealt out evenly.
        forms = rare.repartition(partitions, "own").select("own", "rows", F.inline(_partly_withheld(columns)))
        possible = forms.unionByName(support, allowMissingColumns=True).withColumn("support", F.sum("rows").over(Window.partitionBy("shown")))
        taken = cut_lineage(
            possible.where((F.col("support") >= least) & F.col("own").isNotNull()).groupBy("own", "rows")
            .agg(F.max(F.struct("kept", "support", "shown")).alias("best")).select("own", "rows", "best.shown")
        )
        if taken.isEmpty():
            break
        common = (
            taken.select("shown", "rows").unionByName(support).groupBy("shown")
            .agg(F.sum("rows").alias("support")).where(F.col("support") >= least).select("shown")
        )
        fresh = cut_lineage(taken.join(common.hint("merge"), "shown", "left_semi"))
        settled = settled.unionByName(fresh)
        support = cut_lineage(support.unionByName(fresh.select("shown", "rows")).groupBy("shown").agg(F.sum("rows").alias("rows")))
        rare = cut_lineage(rare.join(fresh.select("own").hint("merge"), "own", "left_anti"))
    # Fewer rows than ``least`` may be left.  They show nothing, and the smallest settled group joins them.
    nothing = F.struct(*[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in columns])
    if not rare.isEmpty():
        smallest = settled.groupBy("shown").agg(F.sum("rows").alias("size")).orderBy("size", "shown").limit(1)
        if smallest.isEmpty():
            return rows.limit(0)
        joining = settled.join(smallest, "shown", "left_semi").select("own", nothing.alias("shown"))
        settled = settled.join(smallest, "shown", "left_anti").select("own", "shown").unionByName(joining)
        settled = settled.unionByName(rare.select("own", nothing.alias("shown")))
    changed = settled.where(F.col("own") != F.col("shown")).select("own", "shown")
    kept = F.when(F.col("shown").isNotNull(), F.col("shown")).otherwise(F.col("own"))
    return (
        rows.withColumn("own", F.struct(*columns)).join(changed, "own", "left")
        .select(*[kept[c].alias(c) if c in columns else F.col(c) for c in rows.columns])
    )
