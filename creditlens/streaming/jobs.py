"""Streaming versions of the incremental jobs.

Each job reads its table as a file stream, processes everything available, and returns the
final stored result.  Rerunning a job resumes from its checkpoint: input already committed
is not processed again, and the result tables stay as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.functions.bands import utc_date
from creditlens.functions.rates import half_up_percent
from creditlens.operators.cleaning import all_present, clean_loans, latest_per_key
from creditlens.schema import (
    APPLICATION_COLUMNS,
    APPLICATION_SCHEMA,
    DEFAULT_UPDATE_SCHEMA,
    INTAKE_LINE_SCHEMA,
    REQUIRED_COLUMNS,
)
from creditlens.sources import intake
from creditlens.sources.storage import file_system
from creditlens.sources.tables import APPLICATIONS, DEFAULT_UPDATES, INTAKE_FILES
from creditlens.streaming.runtime import (
    newest_by_key,
    overwrite_batch_folder,
    read_batch_folders,
    read_or_none,
    run_until_caught_up,
    stream_location,
    stream_table,
)

CLEAN_SCHEMA = T.StructType(APPLICATION_SCHEMA.fields + [T.StructField("dup_flag", T.LongType(), True)])


def _applications(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    return stream_table(spark, data_dir, APPLICATIONS, APPLICATION_SCHEMA, max_files).select(*APPLICATION_COLUMNS)


def stream_clean_applications(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Keep the clean loan table current from applications arriving as a stream.

    Every micro-batch stores the latest complete row of each of its IDs.  Reading takes the
    latest row per ID over all batches, so the table equals a batch clean of all rows, and no
    batch rewrites what earlier ones stored.
    """
    target = stream_location(spark, data_dir, "clean_applications", "table")

    writer = _applications(spark, data_dir, max_files).writeStream.foreachBatch(
        lambda batch, batch_id: overwrite_batch_folder(clean_loans(batch), target, batch_id)
    )
    run_until_caught_up(writer, stream_location(spark, data_dir, "clean_applications", "checkpoint"))
    stored = read_batch_folders(spark, target, CLEAN_SCHEMA).drop("dup_flag")
    return latest_per_key(stored, ("ID",), keep=APPLICATION_COLUMNS)


def stream_daily_application_volume(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Rows, distinct IDs and defaults per UTC submission date, late rows counted on their own date.

    Two stateful queries keep the per-date totals and the per-date set of seen IDs in their
    checkpoints; each micro-batch stores the changed dates' absolute totals.
    """
    job = "daily_application_volume"
    dated = _applications(spark, data_dir, max_files).select(
        utc_date("applied_at").alias("application_date"), "ID", "IsDefault"
    )
    totals_target = stream_location(spark, data_dir, job, "totals")
    ids_target = stream_location(spark, data_dir, job, "distinct_ids")
    totals = dated.groupBy("application_date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("IsDefault").alias("defaults")
    )
    run_until_caught_up(
        totals.writeStream.outputMode("update").foreachBatch(
            lambda df, batch_id: overwrite_batch_folder(df, totals_target, batch_id)
        ),
        stream_location(spark, data_dir, job, "totals_checkpoint"),
    )
    ids = dated.dropDuplicates(["application_date", "ID"]).groupBy("application_date").agg(
        F.count(F.lit(1)).alias("distinct_ids")
    )
    run_until_caught_up(
        ids.writeStream.outputMode("update").foreachBatch(
            lambda df, batch_id: overwrite_batch_folder(df, ids_target, batch_id)
        ),
        stream_location(spark, data_dir, job, "ids_checkpoint"),
    )
    return (
        newest_by_key(spark, totals_target, ["application_date"])
        .join(newest_by_key(spark, ids_target, ["application_date"]), "application_date")
        .select(
            "application_date",
            F.col("rows").cast("bigint"),
            F.col("distinct_ids").cast("bigint"),
            F.col("defaults").cast("bigint"),
        )
        .orderBy("application_date")
    )


def stream_default_updates_upsert(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Latest known outcome per loan from the update feed read as a stream.

    Redelivered messages are dropped by a stateful deduplication on ``update_id``; a per-loan
    aggregate keeps the count of distinct updates and the update with the greatest
    (observed_at, update_id), so a late message with an earlier observation never wins.
    """
    job = "default_updates_upsert"
    target = stream_location(spark, data_dir, job, "table")
    feed = stream_table(spark, data_dir, DEFAULT_UPDATES, DEFAULT_UPDATE_SCHEMA, max_files)
    latest = (
        feed.where(F.col("IsDefault").isNotNull())
        .dropDuplicates(["update_id"])
        .groupBy("ID")
        .agg(
            F.count(F.lit(1)).alias("updates"),
            F.max(F.struct("observed_at", "update_id", "IsDefault", "source")).alias("__latest"),
        )
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        flat = batch.select(
            "ID",
            F.col("__latest.IsDefault").alias("IsDefault"),
            F.col("__latest.observed_at").alias("observed_at"),
            F.col("__latest.update_id").alias("update_id"),
            F.col("__latest.source").alias("source"),
            F.col("updates").cast("bigint").alias("updates"),
        )
        overwrite_batch_folder(flat, target, batch_id)

    run_until_caught_up(
        latest.writeStream.outputMode("update").foreachBatch(upsert), stream_location(spark, data_dir, job, "checkpoint")
    )
    return newest_by_key(spark, target, ["ID"])


def stream_running_portfolio_totals(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Running rows, distinct IDs, defaults and default rate over the application stream."""
    job = "running_portfolio_totals"
    apps = _applications(spark, data_dir, max_files).select("ID", "IsDefault")
    totals_target = stream_location(spark, data_dir, job, "totals")
    ids_target = stream_location(spark, data_dir, job, "distinct_ids")
    totals = apps.agg(F.count(F.lit(1)).alias("total_rows"), F.sum("IsDefault").alias("total_defaults"))
    run_until_caught_up(
        totals.writeStream.outputMode("complete").foreachBatch(
            lambda df, batch_id: overwrite_batch_folder(df, totals_target, batch_id)
        ),
        stream_location(spark, data_dir, job, "totals_checkpoint"),
    )
    ids = apps.dropDuplicates(["ID"]).agg(F.count(F.lit(1)).alias("distinct_ids"))
    run_until_caught_up(
        ids.writeStream.outputMode("complete").foreachBatch(
            lambda df, batch_id: overwrite_batch_folder(df, ids_target, batch_id)
        ),
        stream_location(spark, data_dir, job, "ids_checkpoint"),
    )
    one = F.lit(1).alias("__one")
    joined = newest_by_key(spark, totals_target, []).select("*", one).join(
        newest_by_key(spark, ids_target, []).select("*", one), "__one"
    )
    return joined.select(
        F.col("total_rows").cast("bigint"),
        F.col("distinct_ids").cast("bigint"),
        F.col("total_defaults").cast("bigint"),
        half_up_percent("total_defaults", "total_rows").alias("npl_rate"),
    )


_PARSED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [f for f in APPLICATION_SCHEMA.fields if f.name != "applied_at"]
)
_QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def stream_ingest_application_files(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Parse intake lines arriving as a stream, each by its own file's header.

    Headers seen so far are kept in a table; data lines whose file header has not arrived
    yet wait in a pending table and are parsed in the micro-batch that brings the header.
    Parsed rows and quarantined lines go to the micro-batch's own folder, so a replayed
    batch rewrites rather than repeats its lines.
    """
    job = "ingest_application_files"
    headers_target = stream_location(spark, data_dir, job, "headers")
    rows_target = stream_location(spark, data_dir, job, "rows")
    quarantine_target = stream_location(spark, data_dir, job, "quarantine")
    pending_root = stream_location(spark, data_dir, job, "pending")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        previous_pending = read_or_none(spark, f"{pending_root}/batch_id={batch_id - 1}")
        lines = batch if previous_pending is None else batch.unionByName(previous_pending)
        lines = lines.persist()
        try:
            classified = intake.classify_lines(lines)
            new_headers = classified.where(F.col("kind") == intake.KIND_HEADER).select("file_name", "line_no", "text")
            known = read_or_none(spark, headers_target)
            known = None if known is None else known.where(F.col("batch_id") < batch_id).drop("batch_id")
            all_headers = new_headers if known is None else known.unionByName(new_headers)
            first = all_headers.groupBy("file_name").agg(F.min_by("text", "line_no").alias("text"), F.min("line_no").alias("line_no"))
            first = first.select("file_name", "line_no", "text")
            overwrite_batch_folder(new_headers, headers_target, batch_id)
            header_positions = intake.file_headers(first.withColumn("kind", F.lit(intake.KIND_HEADER)))
            parsed = intake.parse_intake(lines, header_positions).persist()
            waiting = parsed.where(F.col("reason") == intake.REASON_NO_HEADER).select("file_name", "line_no")
            pending = lines.join(waiting, ["file_name", "line_no"], "left_semi")
            pending.write.mode("overwrite").parquet(f"{pending_root}/batch_id={batch_id}")
            overwrite_batch_folder(intake.parsed_rows(parsed), rows_target, batch_id)
            overwrite_batch_folder(
                intake.quarantined_lines(parsed).where(F.col("reason") != intake.REASON_NO_HEADER),
                quarantine_target,
                batch_id,
            )
            parsed.unpersist()
        finally:
            lines.unpersist()

    feed = stream_table(spark, data_dir, INTAKE_FILES, INTAKE_LINE_SCHEMA, max_files)
    run_until_caught_up(feed.writeStream.foreachBatch(ingest), stream_location(spark, data_dir, job, "checkpoint"))
    return read_batch_folders(spark, rows_target, _PARSED_SCHEMA)


# How far behind the latest submission time seen so far an application may arrive.
LATE_ARRIVAL_ALLOWANCE_DAYS = 3


def stream_late_arrivals(
    spark: SparkSession, data_dir: str, max_files: int | None = None, allowance_days: int = LATE_ARRIVAL_ALLOWANCE_DAYS
) -> DataFrame:
    """Flag applications that arrive more than the allowance behind the event-time watermark,
    and count rows and late rows per UTC submission date.

    The watermark of a row is the latest ``applied_at`` among all rows that arrived before it
    (earlier micro-batches, then earlier rows of its own batch in file order) minus the
    allowance.  The running maximum over the arrival order is computed in chunks: tables
    of maxima per file and per chunk give each chunk its prefix, and a window within the chunk
    finishes it, so no task holds more than one chunk.  Flags go to the batch's own folder.
    """
    job = "late_arrivals"
    flags_target = stream_location(spark, data_dir, job, "flags")
    mark_target = stream_location(spark, data_dir, job, "high_water")
    chunk = 65_536
    allowance = F.expr(f"INTERVAL {int(allowance_days)} DAYS")

    def flag(batch: DataFrame, batch_id: int) -> None:
        previous = read_or_none(spark, f"{mark_target}/batch_id={batch_id - 1}")
        carried = None if previous is None else previous.collect()[0]["high_water"]
        keyed = batch.select("ID", "applied_at", "__file", "__row").withColumn("__chunk", F.floor(F.col("__row") / chunk))
        chunk_max = keyed.groupBy("__file", "__chunk").agg(F.max("applied_at").alias("__chunk_max"))
        file_w = Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
        chunk_w = Window.partitionBy("__file").orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
        files = chunk_max.groupBy("__file").agg(F.max("__chunk_max").alias("__file_max")).select(
            "__file", F.max("__file_max").over(file_w).alias("__before_file")
        )
        prefixes = chunk_max.withColumn("__before", F.max("__chunk_max").over(chunk_w)).join(files, "__file").select(
            "__file", "__chunk", F.greatest("__before", "__before_file").alias("__before_chunk")
        )
        within_w = Window.partitionBy("__file", "__chunk").orderBy("__row").rowsBetween(Window.unboundedPreceding, -1)
        marked = keyed.join(prefixes, ["__file", "__chunk"]).withColumn(
            "__seen_max",
            F.greatest(
                F.col("__before_chunk"),
                F.max("applied_at").over(within_w),
                F.lit(carried).cast("timestamp") if carried is not None else F.lit(None).cast("timestamp"),
            ),
        )
        late = F.coalesce(F.col("applied_at") < F.col("__seen_max") - allowance, F.lit(False))
        result = marked.select("ID", "applied_at", late.alias("is_late"))
        overwrite_batch_folder(result, flags_target, batch_id)
        high = batch.agg(F.max("applied_at").alias("high_water"))
        if carried is not None:
            high = high.select(F.greatest(F.col("high_water"), F.lit(carried).cast("timestamp")).alias("high_water"))
        high.write.mode("overwrite").parquet(f"{mark_target}/batch_id={batch_id}")

    apps = _applications(spark, data_dir, max_files).select(
        "ID", "applied_at", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row")
    )
    run_until_caught_up(apps.writeStream.foreachBatch(flag), stream_location(spark, data_dir, job, "checkpoint"))
    flags = read_batch_folders(
        spark,
        flags_target,
        T.StructType(
            [
                T.StructField("ID", T.LongType()),
                T.StructField("applied_at", T.TimestampType()),
                T.StructField("is_late", T.BooleanType()),
            ]
        ),
    )
    return (
        flags.groupBy(utc_date("applied_at").alias("application_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("is_late"), F.lit(1))).alias("late_rows"),
        )
        .orderBy("application_date")
    )


WINDOW_LENGTH = "7 days"
WINDOW_SLIDE = "1 day"
# A window counts as closed once applications submitted this much after its end have arrived.
WINDOW_GRACE = "2 days"


def stream_windowed_npl_by_organization(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Default rate per employer type over sliding seven-day windows of submission time.

    Complete applications are counted per (window, employer type), however late they arrive;
    the totals do not depend on how the input was split into micro-batches.  ``closed`` marks
    windows that can be acted on; a very late row still corrects them.
    """
    job = "windowed_npl_by_organization"
    target = stream_location(spark, data_dir, job, "windows")
    apps = _applications(spark, data_dir, max_files).where(all_present(REQUIRED_COLUMNS))
    windowed = (
        apps.groupBy(F.window("applied_at", WINDOW_LENGTH, WINDOW_SLIDE), "Type_Organization")
        .agg(F.count(F.lit(1)).alias("total_loans"), F.sum("IsDefault").alias("total_defaults"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "Type_Organization",
            F.col("total_loans").cast("bigint"),
            F.col("total_defaults").cast("bigint"),
            half_up_percent("total_defaults", "total_loans").alias("npl_rate"),
        )
    )
    run_until_caught_up(
        windowed.writeStream.outputMode("update").foreachBatch(
            lambda df, batch_id: overwrite_batch_folder(df, target, batch_id)
        ),
        stream_location(spark, data_dir, job, "checkpoint"),
    )
    windows = newest_by_key(spark, target, ["window_start", "window_end", "Type_Organization"])
    latest = windows.agg(F.max("window_start").alias("__latest"))  # the day of the latest submission
    closed = F.col("window_end") + F.expr(f"INTERVAL {WINDOW_GRACE}") <= F.col("__latest")
    return windows.crossJoin(latest).withColumn("closed", closed).drop("__latest").orderBy("window_start", "Type_Organization")


EARLY_DEFAULT_DAYS = 90


def stream_early_defaults(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Loans that default within 90 days of application, from the application and outcome streams.

    Both streams feed one state per loan: its earliest application and its first default.  Either
    may come first and however late; every change stores whether the loan is an alert now, so a
    late row can also withdraw one.
    """
    job = "early_defaults"
    target = stream_location(spark, data_dir, job, "loans")
    # Of defaults seen at the same instant, the one with the greatest update_id is the smallest here.
    default = F.struct("observed_at", (-F.col("update_id")).alias("newest_first"), "source").alias("first_default")
    applied = _applications(spark, data_dir, max_files).select("ID", "applied_at")
    defaults = stream_table(spark, data_dir, DEFAULT_UPDATES, DEFAULT_UPDATE_SCHEMA, max_files).where("IsDefault = 1")
    within = F.unix_micros("first_default_at") - F.unix_micros("applied_at") < EARLY_DEFAULT_DAYS * 86_400_000_000
    loans = (
        applied.unionByName(defaults.select("ID", default), allowMissingColumns=True)
        .groupBy("ID").agg(F.min("applied_at").alias("applied_at"), F.min("first_default").alias("d"))
        .select("ID", "applied_at", F.col("d.observed_at").alias("first_default_at"), "d.source")
        .withColumn("alert", F.coalesce(within, F.lit(False)))
    )
    run_until_caught_up(
        loans.writeStream.outputMode("update").foreachBatch(lambda df, batch_id: overwrite_batch_folder(df, target, batch_id)),
        stream_location(spark, data_dir, job, "checkpoint"),
    )
    return newest_by_key(spark, target, ["ID"]).where("alert").select("ID", "applied_at", "first_default_at", "source")


def import_csv_folder(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Import the CSV application files of a folder into one typed table; returns all its rows.

    Subfolders are read too; ``file_name`` is the path below ``folder``.  Columns are matched by each
    file's own header.  Rows go to ``rows`` below ``target``, malformed
    lines with file name, text and reason to ``quarantine``.  ``target`` also remembers which files
    are done, so a later run imports only new ones.
    """
    # Only line feeds end a line; a carriage return before one is removed while parsing.
    inside = file_system(spark, folder)[1].toUri().getPath() + "/"
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", True).text(folder).select(
        F.substring_index(path, inside, -1).alias("file_name"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line")
    )

    def take_in(batch: DataFrame, batch_id: int) -> None:
        place = F.struct("block", F.monotonically_increasing_id().alias("row"))  # rises from line to line of a file
        numbered = batch.select("file_name", place.alias("line_no"), "line").persist()
        parsed = intake.parse_intake(numbered).persist()
        try:
            overwrite_batch_folder(intake.quarantined_lines(parsed).drop("line_no"), f"{target}/quarantine", batch_id)
            overwrite_batch_folder(intake.parsed_rows(parsed).drop("line_no"), f"{target}/rows", batch_id)
        finally:
            parsed.unpersist()
            numbered.unpersist()

    run_until_caught_up(lines.writeStream.foreachBatch(take_in), f"{target}/checkpoint")
    rows = T.StructType([T.StructField("file_name", T.StringType()), *APPLICATION_SCHEMA.fields[:-1]])
    return read_batch_folders(spark, f"{target}/rows", rows)


#: A loan without an outcome update for longer than this is silent.
SILENCE_DAYS = 60
_SILENCE_MICROS = SILENCE_DAYS * 86_400_000_000


def stream_silent_loans(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Loans without an outcome update for more than 60 days, while the silence lasts and after it.

    A loan's time is cut into stretches of 60 days.  No silence fits into one, so two stateful queries
    keep only the first and last update of each stretch and the first submission of each loan, however
    late or often rows arrive.  The result follows from these at any time: silences between stretches,
    and open ones up to the newest update of the whole feed.
    """
    job = "silent_loans"

    def keep(totals: DataFrame, part: str) -> str:
        target = stream_location(spark, data_dir, job, part)
        run_until_caught_up(
            totals.writeStream.outputMode("update").foreachBatch(lambda df, batch_id: overwrite_batch_folder(df, target, batch_id)),
            stream_location(spark, data_dir, job, f"{part}_checkpoint"),
        )
        return target

    feed = stream_table(spark, data_dir, DEFAULT_UPDATES, DEFAULT_UPDATE_SCHEMA, max_files)
    stretch = F.floor(F.unix_micros("observed_at") / F.lit(_SILENCE_MICROS)).alias("stretch")
    known = F.when(F.col("IsDefault").isNotNull(), F.col("observed_at"))
    updates = keep(
        feed.groupBy("ID", stretch).agg(F.min(known).alias("first_at"), F.max(known).alias("last_at"), F.max("observed_at").alias("newest")), "updates"
    )
    submitted = keep(_applications(spark, data_dir, max_files).groupBy("ID").agg(F.min("applied_at").alias("applied_at")), "applications")
    return silences(newest_by_key(spark, submitted, ["ID"]), newest_by_key(spark, updates, ["ID", "stretch"]))


def silences(submitted: DataFrame, stretches: DataFrame) -> DataFrame:
    """Silences of more than 60 days: ``ID``, ``silent_since`` and ``heard_again_at``, null while one lasts.

    ``submitted`` has the first ``applied_at`` of each loan; ``stretches`` the ``first_at`` and ``last_at`` known
    outcome of each loan and stretch, and the ``newest`` update of any kind.
    """
    now = stretches.agg(F.max("newest").alias("now"))
    later = stretches.join(submitted, "ID").where("last_at > applied_at").select("ID", F.greatest("first_at", "applied_at").alias("first_at"), "last_at")
    signs = submitted.select("ID", F.col("applied_at").alias("first_at"), F.col("applied_at").alias("last_at")).unionByName(later)
    in_time = Window.partitionBy("ID").orderBy("first_at", "last_at")
    gaps = signs.select("ID", F.col("last_at").alias("silent_since"), F.lead("first_at").over(in_time).alias("heard_again_at"))
    until = F.coalesce("heard_again_at", "now")
    return (
        gaps.crossJoin(F.broadcast(now))  # one row
        .where(F.unix_micros(until) - F.unix_micros("silent_since") > _SILENCE_MICROS)
        .select("ID", "silent_since", "heard_again_at")
    )
