"""Operators over the loan outcome feed: one row per message, latest outcome per loan,
outcome histories and the first default time of each loan.

The feed redelivers messages (identical rows with the same ``update_id``) and delivers some
late.  Everything here is keyed by the message and the observation time, never by arrival
order, so a replayed or reordered feed gives the same answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.bands import month_start
from creditlens.operators.cleaning import latest_per_key


def distinct_messages(updates: DataFrame) -> DataFrame:
    """One row per ``update_id``: redelivered copies are identical, so any copy will do."""
    return updates.dropDuplicates(["update_id"])


def latest_outcomes(updates: DataFrame) -> DataFrame:
    """Per loan, the update with non-null outcome observed last; ties go to the greater ``update_id``.

    Copies need no separate deduplication: identical rows tie completely and either one is
    the answer.  Planned as a grouped top-1 with a partial limit before the shuffle.
    """
    known = updates.where(F.col("IsDefault").isNotNull()).select(
        "ID", "IsDefault", "observed_at", "update_id", "source"
    )
    return latest_per_key(
        known,
        ("ID",),
        order_by=[F.col("observed_at").desc(), F.col("update_id").desc()],
        flag=None,
        tie_breakers=[],
    )


# Width of the time slices a loan's updates are cut into for counting flips.
FLIP_SLICE = "hour"


def outcome_history(updates: DataFrame) -> DataFrame:
    """Per loan: number of distinct updates with a known outcome, first and last observation,
    number of outcome flips in observation order, whether it ever defaulted and its last outcome.

    Updates are ordered by ``observed_at`` then ``update_id``.  A loan's updates are cut into
    hourly slices so that no task holds all updates of one loan: flips inside a slice come
    from a window over that slice, and each slice keeps its first and last outcome.  Flips
    between consecutive slices come from a second window over the slice table, which has
    at most one row per loan and hour.
    """
    known = distinct_messages(updates.where(F.col("IsDefault").isNotNull())).select(
        "ID", "update_id", "IsDefault", "observed_at", F.date_trunc(FLIP_SLICE, "observed_at").alias("__slice")
    )
    position = F.struct("observed_at", "update_id")
    within = Window.partitionBy("ID", "__slice").orderBy("observed_at", "update_id")
    marked = known.withColumn("__flip", (F.lag("IsDefault").over(within) != F.col("IsDefault")).cast("int"))
    slices = marked.groupBy("ID", "__slice").agg(
        F.count(F.lit(1)).alias("__updates"),
        F.min("observed_at").alias("__first_at"),
        F.max("observed_at").alias("__last_at"),
        F.coalesce(F.sum("__flip"), F.lit(0)).alias("__inner_flips"),
        F.max(F.col("IsDefault") == 1).alias("__ever"),
        F.min_by("IsDefault", position).alias("__first"),
        F.max_by("IsDefault", position).alias("__last"),
    )
    between = Window.partitionBy("ID").orderBy("__slice")
    edges = slices.withColumn("__edge", (F.lag("__last").over(between) != F.col("__first")).cast("int"))
    return edges.groupBy("ID").agg(
        F.sum("__updates").cast("bigint").alias("updates"),
        F.min("__first_at").alias("first_observed_at"),
        F.max("__last_at").alias("last_observed_at"),
        (F.sum("__inner_flips") + F.coalesce(F.sum("__edge"), F.lit(0))).cast("bigint").alias("flips"),
        F.max("__ever").alias("ever_defaulted"),
        F.max_by("__last", "__slice").alias("last_is_default"),
    )


def outcome_transitions(updates: DataFrame) -> DataFrame:
    """Per feed source, how often a loan's outcome went from 0 or 1 to 0 or 1 between updates.

    A transition belongs to the source of the later update.  Four rows per source, zeros included.
    As in :func:`outcome_history`, hourly slices keep a loan's updates from meeting in one task;
    the first update of a slice follows the last one of the slice before.
    """
    known = distinct_messages(updates.where(F.col("IsDefault").isin(0, 1))).select(
        "ID", "update_id", "observed_at", "source", F.col("IsDefault").alias("to"), F.date_trunc(FLIP_SLICE, "observed_at").alias("__slice")
    )
    position = F.struct("observed_at", "update_id")
    within = Window.partitionBy("ID", "__slice").orderBy("observed_at", "update_id")
    inner = known.select("source", F.lag("to").over(within).alias("from"), "to")
    slices = known.groupBy("ID", "__slice").agg(
        F.min_by(F.struct("source", "to"), position).alias("__first"), F.max_by("to", position).alias("__last")
    )
    between = Window.partitionBy("ID").orderBy("__slice")
    edges = slices.select("__first.source", F.lag("__last").over(between).alias("from"), "__first.to")
    pairs = [(a, b) for a in (0, 1) for b in (0, 1)]
    counted = inner.unionByName(edges).groupBy("source").agg(
        *[F.count_if((F.col("from") == a) & (F.col("to") == b)).alias(f"{a}{b}") for a, b in pairs]
    )
    cells = [
        F.struct(F.lit(a).alias("from_default"), F.lit(b).alias("to_default"), F.col(f"{a}{b}").alias("transitions")) for a, b in pairs
    ]
    return counted.select("source", F.inline(F.array(*cells)))


def outcome_outlook(updates: DataFrame, steps: int = 12) -> DataFrame:
    """Per feed source, the default share now and after each of the next ``steps`` updates.

    Loans are taken to go on defaulting and recovering as often as between their updates so far.
    A loan belongs to the source of its last update.  Shares are null where no loan does, and ahead
    of now also where a source has seen no update from one of the two outcomes.
    """
    known = updates.where(F.col("IsDefault").isin(0, 1))
    cell = {(a, b): F.sum(F.when((F.col("from_default") == a) & (F.col("to_default") == b), F.col("transitions"))) for a in (0, 1) for b in (0, 1)}
    moves = outcome_transitions(known).groupBy("source").agg(
        F.try_divide(cell[0, 1], cell[0, 0] + cell[0, 1]).alias("up"), F.try_divide(cell[1, 0], cell[1, 0] + cell[1, 1]).alias("down")
    )
    now = latest_outcomes(known).groupBy("source").agg(F.avg("IsDefault").alias("now"))
    share = F.aggregate(
        F.sequence(F.lit(1), F.lit(steps)),
        F.array("now"),
        lambda path, _: F.concat(path, F.array(F.element_at(path, -1) * (1 - F.col("down")) + (1 - F.element_at(path, -1)) * F.col("up"))),
    )
    return moves.join(now, "source", "left").select("source", F.posexplode(share).alias("updates_ahead", "expected_default_share"))


def first_default_time(updates: DataFrame) -> DataFrame:
    """Per loan, the earliest observation of a default (outcome 1); loans never reported absent."""
    return (
        updates.where(F.col("IsDefault") == 1)
        .groupBy("ID")
        .agg(F.min("observed_at").alias("default_at"))
    )


def non_performing_movements(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """Per month, how many ``loans`` (and how much money) were non-performing, became so and recovered.

    A loan is non-performing while its latest known outcome is a default, and performs before its first.
    Changes that cancel within a month do not show.  Months run from the first to the last outcome of
    any of the loans.  Updates are reduced to one outcome per loan and month before loans are joined.
    """
    month_ends = updates.where(F.col("IsDefault").isNotNull()).groupBy("ID", month_start("observed_at").alias("month")).agg(
        (F.max_by("IsDefault", F.struct("observed_at", "update_id")) == 1).cast("int").alias("bad")
    )
    before = F.coalesce(F.lag("bad").over(Window.partitionBy("ID").orderBy("month")), F.lit(0))
    moves = month_ends.withColumn("move", F.col("bad") - before).join(loans.select("ID", "Credit_Amount"), "ID")
    zero = F.lit(0).cast("decimal(28,2)")
    per_month = moves.groupBy("month").agg(*[
        column
        for name, way in (("newly_defaulted", 1), ("cured", -1))
        for column in (
            F.count_if(F.col("move") == way).alias(f"{name}_loans"),
            F.coalesce(F.sum(F.when(F.col("move") == way, F.col("Credit_Amount"))), zero).alias(f"{name}_amount"),
        )
    ])
    calendar = per_month.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first IS NOT NULL").select(
        F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month")
    )
    complete = calendar.join(per_month, "month", "left").na.fill(0)
    # One row per month of the feed's history.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for unit in ("loans", "amount"):
        new, cured = F.col(f"newly_defaulted_{unit}"), F.col(f"cured_{unit}")
        complete = complete.withColumn(f"closing_{unit}", F.sum(new - cured).over(so_far)).withColumn(
            f"opening_{unit}", F.col(f"closing_{unit}") - new + cured
        )
    return complete.select(
        "month", "opening_loans", F.col("newly_defaulted_loans").alias("newly_defaulted"), F.col("cured_loans").alias("cured"), "closing_loans",
        *[F.col(f"{c}_amount").cast("double").alias(f"{c}_amount") for c in ("opening", "newly_defaulted", "cured", "closing")],
    )
