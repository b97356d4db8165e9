"""Jobs that bring the servicing outcome feed together with the loan book: upserting the
latest outcomes, auditing the feed, reconciling it with stored outcomes, observation lags
and vintage default curves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.functions.bands import month_start
from creditlens.functions.rates import half_up_percent
from creditlens.operators.outcomes import (
    distinct_messages,
    first_default_time,
    latest_outcomes,
    non_performing_movements,
    outcome_history,
    outcome_transitions,
)
from creditlens.plans.cleaning_jobs import (
    LATEST_COMPLETE_ROW_PER_ID_SQL,
    build_clean_table,
    clean_frame,
    clean_table_location,
)
from creditlens.sources.sinks import store_table
from creditlens.sources.tables import read_applications, read_default_updates

_MICROS_PER_DAY = 86_400_000_000


def outcome_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loan, the history of its outcome updates: count, span, flips and last outcome."""
    return outcome_history(read_default_updates(spark, data_dir))


def outcome_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed source, counts of outcome changes between consecutive updates of a loan.

    It shows which servicing systems take defaults back.
    """
    return outcome_transitions(read_default_updates(spark, data_dir))


def npl_movement_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statement of the non-performing book: opening balance, new defaults, cures, closing balance."""
    return non_performing_movements(clean_frame(spark, data_dir), read_default_updates(spark, data_dir)).orderBy("month")


def merge_latest_outcomes(clean: DataFrame, updates: DataFrame) -> DataFrame:
    """The clean rows with ``IsDefault`` replaced by the latest known outcome, where there is one.

    Adds ``outcome_source`` (the feed source, or ``application`` when the row keeps its own
    outcome), ``observed_at`` and ``update_id``.  Updates for loans outside the book change
    nothing.  Joined on ``ID`` with a shuffle on both sides, since both grow with the book.
    """
    latest = latest_outcomes(updates).select(
        "ID",
        F.col("IsDefault").alias("__latest"),
        "observed_at",
        "update_id",
        F.col("source").alias("outcome_source"),
    )
    joined = clean.drop("outcome_source", "observed_at", "update_id").join(latest, "ID", "left")
    has_update = F.col("update_id").isNotNull()
    cols = [
        F.when(has_update, F.col("__latest")).otherwise(F.col("IsDefault")).alias("IsDefault")
        if c == "IsDefault"
        else F.col(c)
        for c in clean.drop("outcome_source", "observed_at", "update_id").columns
    ]
    return joined.select(
        *cols,
        F.when(has_update, F.col("outcome_source")).otherwise(F.lit("application")).alias("outcome_source"),
        "observed_at",
        "update_id",
    )


def apply_default_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest observed outcome of each loan into the stored clean table.

    The clean table is built and stored, the latest outcomes are merged into it by ID and the
    result replaces it.  Replaying the same feed yields the same rows, because the latest
    outcome of a loan does not depend on how often it was delivered.
    """
    target = clean_table_location(spark, data_dir)
    clean = build_clean_table(spark, data_dir, target)
    merged = merge_latest_outcomes(clean, read_default_updates(spark, data_dir))
    stored = store_table(merged, target)
    return stored.select("ID", "IsDefault", "outcome_source", "observed_at", "update_id")


def default_update_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven data-quality counts of the outcome feed, one row per metric."""
    updates = read_default_updates(spark, data_dir)
    messages = distinct_messages(updates)
    known_ids = read_applications(spark, data_dir).select("ID").distinct()
    volume = updates.agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("update_id").alias("distinct_updates"),
    ).withColumn("redelivered_copies", F.col("messages") - F.col("distinct_updates"))
    per_message = messages.agg(
        F.count(F.when(F.col("IsDefault").isNull(), F.lit(1))).alias("null_outcome_updates"),
        F.countDistinct("ID").alias("ids_updated"),
    )
    orphans = messages.join(known_ids, "ID", "left_anti").agg(F.count(F.lit(1)).alias("orphan_updates"))
    conflicts = (
        messages.groupBy("ID", "observed_at")
        .agg(F.max(F.col("IsDefault") == 0).alias("__zero"), F.max(F.col("IsDefault") == 1).alias("__one"))
        .agg(F.count(F.when(F.col("__zero") & F.col("__one"), F.lit(1))).alias("conflicting_instants"))
    )
    parts = [
        (volume, "messages"),
        (volume, "distinct_updates"),
        (volume, "redelivered_copies"),
        (orphans, "orphan_updates"),
        (per_message, "null_outcome_updates"),
        (conflicts, "conflicting_instants"),
        (per_message, "ids_updated"),
    ]
    rows = [df.select(F.lit(name).alias("metric"), F.col(name).cast("bigint").alias("value")) for df, name in parts]
    result = rows[0]
    for r in rows[1:]:
        result = result.unionByName(r)
    return result


def outcome_update_lag_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed source, how many days after application outcomes are observed."""
    messages = distinct_messages(read_default_updates(spark, data_dir))
    first_applied = read_applications(spark, data_dir).groupBy("ID").agg(F.min("applied_at").alias("applied_at"))
    paired = messages.join(first_applied, "ID", "inner")
    lag = (F.unix_micros("observed_at") - F.unix_micros("applied_at")).cast("double") / F.lit(float(_MICROS_PER_DAY))
    return (
        paired.withColumn("lag_days", lag)
        .groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("updates"),
            F.min("lag_days").alias("min_lag_days"),
            F.avg("lag_days").alias("avg_lag_days"),
            F.max("lag_days").alias("max_lag_days"),
            F.count(F.when(F.col("IsDefault") == 1, F.lit(1))).alias("defaults_reported"),
        )
        .orderBy("source")
    )


def outcome_update_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean loans cross-tabulated by stored outcome against the feed's latest outcome."""
    clean = clean_frame(spark, data_dir).select("ID", F.col("IsDefault").alias("application_is_default"))
    latest = latest_outcomes(read_default_updates(spark, data_dir)).select(
        "ID", F.col("IsDefault").alias("latest_is_default")
    )
    return (
        clean.join(latest, "ID", "left")
        .groupBy("application_is_default", "latest_is_default")
        .agg(F.count(F.lit(1)).alias("loans"))
        .orderBy(F.asc_nulls_first("application_is_default"), F.asc_nulls_first("latest_is_default"))
    )


VINTAGE_MONTHS = 18
_DAYS_PER_BOOK_MONTH = 30


def _vintage_grid(spark: SparkSession, data_dir: str, horizon: int, amount: Column) -> DataFrame:
    """``whole`` and ``defaulted``: sums of ``amount`` per monthly cohort and month on book.

    Each loan is reduced to the first book month by whose end it has defaulted
    (``30 * m`` days after application); sums per (cohort, month) are then accumulated over
    a cohort-by-month grid whose size is cohorts x ``horizon``, independent of the loan count.
    """
    clean = clean_frame(spark, data_dir).select(
        "ID", "applied_at", month_start("applied_at").alias("cohort_month"), amount.alias("amount")
    )
    defaults = first_default_time(read_default_updates(spark, data_dir))
    loans = clean.join(defaults, "ID", "left")
    delta = F.unix_micros("default_at") - F.unix_micros("applied_at")
    book_month = F.greatest(
        F.lit(1).cast("bigint"),
        F.floor(delta / F.lit(_DAYS_PER_BOOK_MONTH * _MICROS_PER_DAY)).cast("bigint") + F.lit(1),
    )
    first_month = F.when(F.col("default_at").isNotNull() & (book_month <= horizon), book_month).cast("int")
    # One row per cohort and first month (null: never within the horizon) serves both sums.
    by_month = loans.groupBy("cohort_month", first_month.alias("first_month")).agg(F.sum("amount").alias("amount"))
    month = F.col("months_on_book")
    return (
        by_month.withColumn("months_on_book", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .groupBy("cohort_month", "months_on_book")
        .agg(
            F.sum("amount").alias("whole"),
            F.coalesce(F.sum(F.when(F.col("first_month") <= month, F.col("amount"))), F.lit(0)).alias("defaulted"),
        )
    )


def vintage_default_curves(spark: SparkSession, data_dir: str, horizon: int = VINTAGE_MONTHS) -> DataFrame:
    """Cumulative default share of each monthly cohort by months on book, from the feed."""
    return _vintage_grid(spark, data_dir, horizon, F.lit(1)).select(
        "cohort_month", "months_on_book", F.col("whole").alias("loans"), F.col("defaulted").cast("bigint"),
        half_up_percent("defaulted", "whole").alias("cum_default_rate"),
    ).orderBy("cohort_month", "months_on_book")


def money_weighted_vintage_curves(spark: SparkSession, data_dir: str, horizon: int = VINTAGE_MONTHS) -> DataFrame:
    """Cumulative share of each monthly cohort's lent money that has defaulted, by months on book."""
    return _vintage_grid(spark, data_dir, horizon, F.col("Credit_Amount")).select(
        "cohort_month", "months_on_book", F.col("whole").cast("double").alias("credit_amount"),
        F.col("defaulted").cast("double").alias("defaulted_amount"),
        half_up_percent("defaulted", "whole").alias("cum_default_rate"),
    ).orderBy("cohort_month", "months_on_book")


# Reference SQL (DuckDB dialect) over the tables registered under their names.
_CLEAN = f"({LATEST_COMPLETE_ROW_PER_ID_SQL})"
_MESSAGES = "(SELECT DISTINCT * FROM default_updates)"
_LATEST = f"""(SELECT ID, IsDefault, observed_at, update_id, source FROM (
  SELECT *, row_number() OVER (PARTITION BY ID ORDER BY observed_at DESC, update_id DESC) AS rn
  FROM {_MESSAGES} WHERE IsDefault IS NOT NULL) WHERE rn = 1)"""

OUTCOME_CHANGE_HISTORY_SQL = f"""
WITH m AS (SELECT * FROM {_MESSAGES} WHERE IsDefault IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(IsDefault) OVER (PARTITION BY ID ORDER BY observed_at, update_id) <> IsDefault
                THEN 1 ELSE 0 END AS flip FROM m)
SELECT ID, count(*) AS updates, min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at,
       CAST(sum(flip) AS BIGINT) AS flips, bool_or(IsDefault = 1) AS ever_defaulted,
       arg_max(IsDefault, (observed_at, update_id)) AS last_is_default
FROM f GROUP BY ID
"""

OUTCOME_TRANSITION_MATRIX_SQL = f"""
WITH m AS (SELECT source, IsDefault AS b, lag(IsDefault) OVER (PARTITION BY ID ORDER BY observed_at, update_id) AS a
           FROM {_MESSAGES} WHERE IsDefault IN (0, 1)),
pairs AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(from_default, to_default))
SELECT source, from_default, to_default, count(*) FILTER (WHERE a = from_default AND b = to_default) AS transitions
FROM m CROSS JOIN pairs GROUP BY ALL
"""

APPLY_DEFAULT_UPDATES_SQL = f"""
SELECT c.ID, CASE WHEN l.update_id IS NOT NULL THEN l.IsDefault ELSE c.IsDefault END AS IsDefault,
       coalesce(l.source, 'application') AS outcome_source, l.observed_at, l.update_id
FROM {_CLEAN} c LEFT JOIN {_LATEST} l ON c.ID = l.ID
"""

DEFAULT_UPDATE_AUDIT_SQL = f"""
SELECT 'messages' AS metric, count(*) AS value FROM default_updates
UNION ALL SELECT 'distinct_updates', count(DISTINCT update_id) FROM default_updates
UNION ALL SELECT 'redelivered_copies', count(*) - count(DISTINCT update_id) FROM default_updates
UNION ALL SELECT 'orphan_updates', count(DISTINCT update_id) FROM default_updates
  WHERE ID NOT IN (SELECT ID FROM loan_applications)
UNION ALL SELECT 'null_outcome_updates', count(DISTINCT update_id) FROM default_updates WHERE IsDefault IS NULL
UNION ALL SELECT 'conflicting_instants', count(*) FROM (
  SELECT ID, observed_at FROM default_updates GROUP BY 1, 2
  HAVING bool_or(IsDefault = 0) AND bool_or(IsDefault = 1))
UNION ALL SELECT 'ids_updated', count(DISTINCT ID) FROM default_updates
"""

OUTCOME_UPDATE_LAG_BY_SOURCE_SQL = f"""
WITH a AS (SELECT ID, min(applied_at) AS applied_at FROM loan_applications GROUP BY ID),
p AS (SELECT m.source, m.IsDefault,
             (epoch_us(m.observed_at) - epoch_us(a.applied_at)) / 86400000000.0 AS lag_days
      FROM {_MESSAGES} m JOIN a ON m.ID = a.ID)
SELECT source, count(*) AS updates, min(lag_days) AS min_lag_days, avg(lag_days) AS avg_lag_days,
       max(lag_days) AS max_lag_days, count(*) FILTER (WHERE IsDefault = 1) AS defaults_reported
FROM p GROUP BY source ORDER BY source
"""

OUTCOME_UPDATE_RECONCILIATION_SQL = f"""
SELECT c.IsDefault AS application_is_default, l.IsDefault AS latest_is_default, count(*) AS loans
FROM {_CLEAN} c LEFT JOIN {_LATEST} l ON c.ID = l.ID
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

VINTAGE_DEFAULT_CURVES_SQL = f"""
WITH c AS (SELECT ID, applied_at, CAST(date_trunc('month', applied_at AT TIME ZONE 'UTC') AS DATE) AS cohort_month
           FROM {_CLEAN}),
d AS (SELECT ID, min(observed_at) AS default_at FROM default_updates WHERE IsDefault = 1 GROUP BY ID),
l AS (SELECT c.*, d.default_at FROM c LEFT JOIN d ON c.ID = d.ID),
g AS (SELECT cohort_month, CAST(unnest(range(1, 19)) AS INTEGER) AS months_on_book FROM l GROUP BY cohort_month)
SELECT g.cohort_month, g.months_on_book, count(*) AS loans,
       count(*) FILTER (WHERE l.default_at < l.applied_at + to_days(30 * g.months_on_book)) AS defaulted,
       {"CASE WHEN count(*) = 0 THEN NULL ELSE CAST((20000 * count(*) FILTER (WHERE l.default_at < l.applied_at + to_days(30 * g.months_on_book)) + count(*)) // (2 * count(*)) AS DOUBLE) / 100.0 END"} AS cum_default_rate
FROM g JOIN l ON g.cohort_month = l.cohort_month
GROUP BY 1, 2 ORDER BY 1, 2
"""

MONEY_WEIGHTED_VINTAGE_CURVES_SQL = f"""
WITH l AS (SELECT c.Credit_Amount AS amount, c.applied_at, d.default_at,
                  CAST(date_trunc('month', c.applied_at AT TIME ZONE 'UTC') AS DATE) AS cohort_month
           FROM {_CLEAN} c LEFT JOIN
                (SELECT ID, min(observed_at) AS default_at FROM default_updates WHERE IsDefault = 1 GROUP BY ID) d ON c.ID = d.ID),
m AS (SELECT CAST(unnest(range(1, 19)) AS INTEGER) AS months_on_book),
s AS (SELECT cohort_month, months_on_book, sum(amount) AS whole,
             coalesce(sum(amount) FILTER (WHERE default_at < applied_at + to_days(30 * months_on_book)), 0) AS defaulted
      FROM l CROSS JOIN m GROUP BY 1, 2)
SELECT cohort_month, months_on_book, CAST(whole AS DOUBLE) AS credit_amount, CAST(defaulted AS DOUBLE) AS defaulted_amount,
       CASE WHEN whole <> 0 THEN
         CAST((CAST(defaulted * 100 AS HUGEINT) * 20000 + CAST(whole * 100 AS HUGEINT)) // (2 * CAST(whole * 100 AS HUGEINT)) AS DOUBLE) / 100.0
       END AS cum_default_rate
FROM s ORDER BY 1, 2
"""

# The outcome each loan had at the end of every month is looked up anew among all earlier updates.
NPL_MOVEMENT_STATEMENT_SQL = f"""
WITH u AS (SELECT d.*, CAST(c.Credit_Amount AS DECIMAL(28,2)) AS amount FROM default_updates d JOIN {_CLEAN} c ON c.ID = d.ID WHERE d.IsDefault IS NOT NULL),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(observed_at AT TIME ZONE 'UTC')),
                                         date_trunc('month', max(observed_at AT TIME ZONE 'UTC')), INTERVAL 1 MONTH)) AS DATE) AS month FROM u),
s AS (SELECT month, ID, any_value(amount) AS amount,
             coalesce(arg_max(IsDefault, (observed_at, update_id)) FILTER (observed_at AT TIME ZONE 'UTC' < month) = 1, false) AS o,
             coalesce(arg_max(IsDefault, (observed_at, update_id)) FILTER (observed_at AT TIME ZONE 'UTC' < month + INTERVAL 1 MONTH) = 1, false) AS c
      FROM m CROSS JOIN u GROUP BY month, ID)
SELECT month, count(*) FILTER (o), count(*) FILTER (c AND NOT o), count(*) FILTER (o AND NOT c), count(*) FILTER (c),
       CAST(coalesce(sum(amount) FILTER (o), 0) AS DOUBLE), CAST(coalesce(sum(amount) FILTER (c AND NOT o), 0) AS DOUBLE),
       CAST(coalesce(sum(amount) FILTER (o AND NOT c), 0) AS DOUBLE), CAST(coalesce(sum(amount) FILTER (c), 0) AS DOUBLE)
FROM s GROUP BY month ORDER BY month
"""
