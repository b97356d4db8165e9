"""Daily summaries of the applications that answer for any period without rereading them.

A day's summary holds its number of rows and a sketch of its distinct IDs.  Sketches merge without
counting an ID twice, so a period is the union of its days, and late rows only touch their own days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.bands import utc_date

#: log2 of the registers of a sketch: a standard error of 0.8 % in up to 16 KiB.
SKETCH_SIZE = 14


def daily_summaries(applications: DataFrame) -> DataFrame:
    """One row per UTC day of ``applied_at``: ``day``, ``rows`` and the sketch ``ids``."""
    return applications.groupBy(utc_date("applied_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg("ID", SKETCH_SIZE).alias("ids")
    )


def add_applications(summaries: DataFrame, arrived: DataFrame) -> DataFrame:
    """The summaries with newly arrived applications, of which alone the rows are read."""
    return summaries.unionByName(daily_summaries(arrived)).groupBy("day").agg(
        F.sum("rows").alias("rows"), F.hll_union_agg("ids").alias("ids")
    )


def distinct_ids_between(summaries: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """One row: the approximate number of distinct IDs and the exact number of ``rows`` in a period."""
    return summaries.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("ids")), F.lit(0)).cast("double").alias("approx_distinct_ids"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
    )


def distinct_ids_by_period(summaries: DataFrame) -> DataFrame:
    """The same for every period from one month with applications to the same or a later one.

    Days are merged into months first.  For each first month a running union then adds one month
    after the other, so each sketch is merged once per period it ends.
    """
    months = summaries.groupBy(F.trunc("day", "month").alias("last_month")).agg(F.sum("rows").alias("rows"), F.hll_union_agg("ids").alias("ids"))
    # The months of a calendar: few enough for one task, however many applications they hold.
    so_far = Window.orderBy("last_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = months.withColumn("starts", F.collect_list("last_month").over(so_far)).withColumn("first_month", F.explode("starts"))
    onward = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ends.select(
        "first_month", "last_month",
        F.hll_sketch_estimate(F.hll_union_agg("ids").over(onward)).cast("double").alias("approx_distinct_ids"),
        F.sum("rows").over(onward).alias("rows"),
    )
