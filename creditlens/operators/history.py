"""Versions of applications with their periods of validity.

A resubmitted application opens a new version and ends the one before.  Versions follow
``applied_at``, never arrival, so a late delivery takes its place in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.operators.cleaning import all_present
from creditlens.schema import APPLICATION_COLUMNS, REQUIRED_COLUMNS


def _periods(times: DataFrame) -> DataFrame:
    """``version`` and ``valid_to`` of every distinct ``ID`` and ``applied_at``."""
    in_time = Window.partitionBy("ID").orderBy("applied_at")
    return times.select("ID", "applied_at").distinct().select(
        "ID", "applied_at", F.row_number().over(in_time).alias("version"), F.lead("applied_at").over(in_time).alias("valid_to")
    )


def version_history(applications: DataFrame) -> DataFrame:
    """Every distinct application row with ``version``, ``valid_to`` and ``is_current``.

    Versions number the distinct submission times of an ID from 1.  Only IDs and times go through
    the window; the wide rows join the finished periods.  Differing rows of one ID and time
    share a version.
    """
    # Dealt out by the keys of the join, the wide rows are shuffled once for it and for finding equal rows.
    return (
        applications.select(*APPLICATION_COLUMNS).repartition("ID", "applied_at").distinct()
        .join(_periods(applications), ["ID", "applied_at"])
        .select(*APPLICATION_COLUMNS, "version", "valid_to", F.col("valid_to").isNull().alias("is_current"))
    )


#: Slots of the filter that finds rows of some IDs without a shuffle, and how many of them one row of it covers.
_SLOTS, _SLOTS_A_ROW = 1 << 26, 1 << 15


def _mark_likely(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` with ``__likely``: true for all rows of the ``ids``, and of few others while these are some millions.

    Every ID has a slot among 64 million, kept as bits: at most 8 MB, however many IDs there are.
    """
    slot = F.pmod(F.xxhash64("ID"), F.lit(_SLOTS))
    place, bit = F.floor(slot / _SLOTS_A_ROW), slot % _SLOTS_A_ROW
    taken = ids.groupBy(place.alias("__place")).agg(F.bitmap_construct_agg(bit).alias("__bits"))
    byte = F.conv(F.hex(F.substring("__bits", F.floor(F.col("__bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = byte.bitwiseAND(F.pow(F.lit(2), F.col("__bit") % 8).cast("int")) != 0
    return (
        rows.withColumns({"__place": place, "__bit": bit}).join(F.broadcast(taken), "__place", "left")
        .select(*rows.columns, F.coalesce(is_set, F.lit(False)).alias("__likely"))
    )


def merge_into_history(history: DataFrame, arrived: DataFrame) -> DataFrame:
    """The history with newly arrived applications; the IDs among them get new periods.

    Rows of other IDs stay where they are.  The few that the filter takes for touched get the periods they had.
    """
    marked = _mark_likely(history, arrived.select("ID"))
    renewed = version_history(marked.where("__likely").select(*APPLICATION_COLUMNS).unionByName(arrived.select(*APPLICATION_COLUMNS)))
    return marked.where("NOT __likely").select(*renewed.columns).unionByName(renewed)


#: Width of the time slices that an ID's versions and events are cut into.
_SLICE = "month"


def version_in_force(events: DataFrame, applications: DataFrame, at: str) -> DataFrame:
    """Each event with the application as it stood then; nulls where none had been made.

    The version is the ID's latest with ``applied_at`` at or before the time ``at``.  Of differing
    rows with that time, the first by its columns in table order counts.  ``events`` may have no
    column of an application but ``ID``; all others are added.

    Only IDs and times are merged in order, in slices of a month: within a slice by a running
    maximum, and from earlier slices by the latest version each of them ends with.  So an ID with
    very many events is spread over many tasks.
    """
    details = [c for c in APPLICATION_COLUMNS if c not in ("ID", "applied_at")]
    marks = applications.select("ID", F.col("applied_at").alias("__at"), F.col("applied_at").alias("__version")).distinct()
    no_version = F.lit(None).cast("timestamp").alias("__version")
    times = marks.unionByName(events.select("ID", F.col(at).alias("__at"), no_version).distinct()).withColumn("__slice", F.date_trunc(_SLICE, "__at"))
    within = Window.partitionBy("ID", "__slice").orderBy("__at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("ID").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = times.groupBy("ID", "__slice").agg(F.max("__version").alias("__last")).select(
        "ID", "__slice", F.max("__last").over(before).alias("__carried")
    )
    merged = (
        times.withColumn("__own", F.max("__version").over(within)).where("__version IS NULL")
        .join(carried, ["ID", "__slice"])
        .select("ID", F.col("__at").alias(at), F.coalesce("__own", "__carried").alias("applied_at"))
    )
    versions = applications.groupBy("ID", "applied_at").agg(F.min(F.struct(*details)).alias("__details"))
    return (
        events.join(merged, ["ID", at], "left").join(versions, ["ID", "applied_at"], "left")
        .select(*[events[c] for c in events.columns], "applied_at", "__details.*")
    )


def consolidate_versions(applications: DataFrame, intake_rows: DataFrame) -> DataFrame:
    """One row per ID with the latest known value of every column, taken column by column.

    Submitted rows count in order of ``applied_at`` and intake rows, by file name and line, after all of
    them.  Of values submitted at the same time the greatest counts.  ``is_complete`` tells whether all
    required fields are known, ``is_recovered`` whether no single version had them all.  Values are
    reduced on the side of the scan, so an ID delivered very often is no hot key.
    """
    columns = [c for c in APPLICATION_COLUMNS if c != "ID"]
    submitted = applications.select("ID", *columns, F.struct(
        F.lit(False).alias("from_intake"), "applied_at", F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("bigint").alias("line_no")
    ).alias("place"))
    no_time = F.lit(None).cast("timestamp").alias("applied_at")
    delivered = intake_rows.select("ID", *columns[:-1], no_time, F.struct(
        F.lit(True).alias("from_intake"), no_time, "file_name", F.col("line_no").cast("bigint").alias("line_no")
    ).alias("place"))
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct("place", c)))[c].alias(c) for c in columns]
    merged = submitted.unionByName(delivered).groupBy("ID").agg(*latest, F.max(all_present(REQUIRED_COLUMNS)).alias("__whole"))
    complete = all_present(REQUIRED_COLUMNS)
    return merged.select("ID", *columns, complete.alias("is_complete"), (complete & ~F.col("__whole")).alias("is_recovered"))
