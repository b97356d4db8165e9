"""Cleaning: completeness filters and one-row-per-key deduplication.

The clean loan table keeps complete applications only (five required fields present), then
one row per application ID: the latest submission by ``applied_at``.  Completeness is
checked first, so an ID whose latest row is incomplete is represented by its latest
complete row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.schema import APPLICATION_COLUMNS, REQUIRED_COLUMNS


def all_present(cols: Sequence[str]) -> Column:
    """True when every named column is non-null (empty strings and zeros count as present)."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def require_complete(df: DataFrame, cols: Sequence[str] = tuple(REQUIRED_COLUMNS)) -> DataFrame:
    """Keep rows whose ``cols`` are all non-null.

    A conjunction of ``IS NOT NULL`` predicates, which Parquet scans accept as pushed
    filters (``na.drop`` would also drop NaN and pushes nothing).
    """
    return df.where(all_present(cols))


def missing_columns(cols: Sequence[str] = tuple(REQUIRED_COLUMNS)) -> Column:
    """Array of the names of the null columns among ``cols``, in the given order."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    return F.filter(names, lambda x: x.isNotNull())


def row_fingerprint(cols: Sequence[str]) -> Column:
    """A 64-bit hash of a whole row, used only to break ties deterministically."""
    return F.xxhash64(*[F.col(c) for c in cols])


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] = ("ID",),
    order_by: Sequence[Column] | None = None,
    flag: str | None = "dup_flag",
    tie_breakers: Sequence[Column] | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one whole row per key: the first under ``order_by`` (latest ``applied_at`` by default).

    Rows that tie on ``order_by`` are separated by ``tie_breakers``, by default a hash of the
    whole row, so a re-run (for instance after an executor loss) keeps the same row.  Planned
    as ``row_number() = 1``, which Spark executes as a partial ``WindowGroupLimit`` before
    the shuffle: every map task sends at most one row per key, so a key repeated millions
    of times costs one row per input partition in the exchange.  Output columns are ``keep``
    (all input columns by default) and ``flag`` = 1 when ``flag`` is set.
    """
    cols = list(keep) if keep is not None else df.columns
    if order_by is None:
        order_by = [F.col("applied_at").desc_nulls_last()]
    if tie_breakers is None:
        tie_breakers = [row_fingerprint(cols).desc()]
    w = Window.partitionBy(*keys).orderBy(*order_by, *tie_breakers)
    ranked = df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1)
    if flag is None:
        return ranked.select(*cols)
    return ranked.select(*cols, F.col("__rank").cast("bigint").alias(flag))


POSITION_COLUMNS = ("__file_key", "__row_index")


def with_file_position(df: DataFrame) -> DataFrame:
    """Add the physical position of each row of a file scan: a file key and the row index.

    A position is a cheap, stable identity for a delivered row; ranking ties by it avoids
    reading every column just to hash rows.  Only valid on a direct file scan.
    """
    return df.withColumn(POSITION_COLUMNS[0], F.xxhash64(F.col("_metadata.file_path"))).withColumn(
        POSITION_COLUMNS[1], F.col("_metadata.row_index")
    )


def clean_loans(raw: DataFrame, order_by: Sequence[Column] | None = None) -> DataFrame:
    """Complete applications, then the latest complete row per ``ID``, plus ``dup_flag`` = 1.

    When ``raw`` carries the columns of :func:`with_file_position`, ties on ``applied_at``
    go to the row delivered last; otherwise to a hash of the whole row.
    """
    return _latest_application(require_complete(raw), order_by)


def dedup_applications(raw: DataFrame) -> DataFrame:
    """The latest row per ``ID`` regardless of completeness, plus ``dup_flag`` = 1."""
    return _latest_application(raw, None)


def _latest_application(df: DataFrame, order_by: Sequence[Column] | None) -> DataFrame:
    ties = None
    if all(c in df.columns for c in POSITION_COLUMNS):
        ties = [F.col(c).desc() for c in POSITION_COLUMNS]
    return latest_per_key(df, ("ID",), order_by, tie_breakers=ties, keep=APPLICATION_COLUMNS)


def quarantine_incomplete(raw: DataFrame, cols: Sequence[str] = tuple(REQUIRED_COLUMNS)) -> DataFrame:
    """Rows cleaning rejects, with the names and number of their missing required fields."""
    missing = missing_columns(cols)
    return raw.where(~all_present(cols)).select(
        "ID",
        "applied_at",
        missing.alias("missing_columns"),
        F.size(missing).cast("int").alias("missing_count"),
    )
