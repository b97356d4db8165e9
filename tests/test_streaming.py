"""Streaming jobs over several micro-batches equal their batch counterparts, also when a
stopped stream is resumed with more input."""

from __future__ import annotations

import os
import tempfile

import pytest

from creditlens.plans import cleaning_jobs as C
from creditlens.plans import intake_jobs as I
from creditlens.plans import report_jobs as R
from creditlens.streaming import jobs as J
from helpers import assert_same_rows, duck, duck_rows, spark_rows


def _split_tables(spark, source_dir: str, parts: int, only: int | None = None) -> str:
    """A data folder whose tables are folders of ``parts`` Parquet files, rows shuffled across them."""
    target = tempfile.mkdtemp(prefix="stream-data-")
    for table in ("loan_applications", "application_files", "default_updates"):
        df = spark.read.parquet(os.path.join(source_dir, f"{table}.parquet"))
        folder = os.path.join(target, f"{table}.parquet")
        chunks = df.randomSplit([1.0] * parts, seed=11)
        for i, chunk in enumerate(chunks):
            if only is not None and i >= only:
                break
            chunk.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return target


def _flatten(spark, folder: str, out: str) -> None:
    # Move nested part folders to one level so the file stream sees plain files.
    import glob
    import shutil

    for table in ("loan_applications", "application_files", "default_updates"):
        base = os.path.join(folder, f"{table}.parquet")
        for i, path in enumerate(sorted(glob.glob(os.path.join(base, "part*", "*.parquet")))):
            shutil.copy(path, os.path.join(out, f"{table}.parquet", f"f{i:03d}.parquet"))


@pytest.fixture(scope="module")
def multi_file_dir(spark, small_dir):
    nested = _split_tables(spark, small_dir, 4)
    flat = tempfile.mkdtemp(prefix="stream-flat-")
    for table in ("loan_applications", "application_files", "default_updates"):
        os.makedirs(os.path.join(flat, f"{table}.parquet"))
    _flatten(spark, nested, flat)
    return flat


def test_clean_table_over_micro_batches(spark, multi_file_dir, small_dir):
    streamed = spark_rows(J.stream_clean_applications(spark, multi_file_dir, max_files=1))
    assert_same_rows(streamed, duck_rows(duck(small_dir), C.LATEST_COMPLETE_ROW_PER_ID_SQL))


def test_daily_volume_over_micro_batches(spark, multi_file_dir, small_dir):
    streamed = spark_rows(J.stream_daily_application_volume(spark, multi_file_dir, max_files=1))
    batch = duck_rows(
        duck(small_dir),
        "SELECT CAST(applied_at AT TIME ZONE 'UTC' AS DATE), count(*), count(DISTINCT ID), CAST(sum(IsDefault) AS BIGINT) "
        "FROM loan_applications GROUP BY 1 ORDER BY 1",
    )
    assert_same_rows(streamed, batch, ordered=True)


def test_running_totals_match_raw_summary(spark, multi_file_dir, small_dir):
    got = J.stream_running_portfolio_totals(spark, multi_file_dir, max_files=1).collect()[0]
    raw = R.raw_portfolio_summary(spark, small_dir).collect()[0]
    assert (got["total_rows"], got["total_defaults"], got["npl_rate"]) == (
        raw["total_loans"], raw["total_defaults"], raw["npl_rate"]
    )
    assert got["distinct_ids"] == spark.read.parquet(f"{small_dir}/loan_applications.parquet").select("ID").distinct().count()


def test_latest_outcomes_over_micro_batches(spark, multi_file_dir, small_dir):
    streamed = spark_rows(J.stream_default_updates_upsert(spark, multi_file_dir, max_files=1))
    batch = duck_rows(
        duck(small_dir),
        "SELECT ID, arg_max(IsDefault, (observed_at, update_id)), max(observed_at), arg_max(update_id, (observed_at, update_id)), "
        "arg_max(source, (observed_at, update_id)), count(DISTINCT update_id) FROM default_updates WHERE IsDefault IS NOT NULL GROUP BY ID",
    )
    assert_same_rows(streamed, batch)


def test_intake_over_micro_batches(spark, multi_file_dir, small_dir):
    streamed = spark_rows(J.stream_ingest_application_files(spark, multi_file_dir, max_files=1))
    batch = spark_rows(I.ingest_application_files(spark, small_dir))
    assert_same_rows(streamed, batch)


def test_resume_after_stop(spark, small_dir):
    nested = _split_tables(spark, small_dir, 3)
    flat = tempfile.mkdtemp(prefix="stream-resume-")
    for table in ("loan_applications", "application_files", "default_updates"):
        os.makedirs(os.path.join(flat, f"{table}.parquet"))
    import glob
    import shutil

    files = sorted(glob.glob(os.path.join(nested, "loan_applications.parquet", "part*", "*.parquet")))
    shutil.copy(files[0], os.path.join(flat, "loan_applications.parquet", "f0.parquet"))
    first = J.stream_running_portfolio_totals(spark, flat).collect()[0]
    for i, path in enumerate(files[1:], start=1):
        shutil.copy(path, os.path.join(flat, "loan_applications.parquet", f"f{i}.parquet"))
    resumed = J.stream_running_portfolio_totals(spark, flat).collect()[0]
    raw = R.raw_portfolio_summary(spark, small_dir).collect()[0]
    assert first["total_rows"] < raw["total_loans"]
    assert resumed["total_rows"] == raw["total_loans"]
    assert resumed["total_defaults"] == raw["total_defaults"]
    again = J.stream_running_portfolio_totals(spark, flat).collect()[0]
    assert again == resumed


def test_windowed_rates_do_not_depend_on_micro_batches(spark, multi_file_dir, small_dir):
    split = J.stream_windowed_npl_by_organization(spark, multi_file_dir, max_files=1)
    assert_same_rows(spark_rows(split), spark_rows(J.stream_windowed_npl_by_organization(spark, small_dir)))
    raw = spark.read.parquet(f"{small_dir}/loan_applications.parquet")
    complete = raw.dropna(subset=list(J.REQUIRED_COLUMNS)).count()
    assert split.agg({"total_loans": "sum"}).first()[0] == 7 * complete
    assert {r["closed"] for r in split.select("closed").distinct().collect()} == {True, False}


def test_streams_read_uris_and_refuse_missing_tables(spark, small_dir):
    plain, uri = (spark_rows(J.stream_clean_applications(spark, d)) for d in (small_dir, f"file://{small_dir}"))
    assert plain
    assert_same_rows(plain, uri)
    with pytest.raises(FileNotFoundError):
        J.stream_clean_applications(spark, f"{small_dir}/nowhere")


def test_a_stop_inside_a_write_loses_nothing(spark, multi_file_dir, small_dir, tmp_path, monkeypatch):
    import shutil

    data = str(tmp_path / "data")
    shutil.copytree(multi_file_dir, data)
    write, calls = J.overwrite_batch_folder, []

    def stop_in_third(df, target, batch_id):
        calls.append(batch_id)
        if len(calls) == 3:
            df.limit(5).write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
            raise RuntimeError("stopped")
        write(df, target, batch_id)

    monkeypatch.setattr(J, "overwrite_batch_folder", stop_in_third)
    with pytest.raises(Exception, match="stopped"):
        J.stream_clean_applications(spark, data, max_files=1)
    monkeypatch.setattr(J, "overwrite_batch_folder", write)
    resumed = spark_rows(J.stream_clean_applications(spark, data, max_files=1))
    whole = spark_rows(J.stream_clean_applications(spark, small_dir))
    assert sorted(r[0] for r in resumed) == sorted(r[0] for r in whole)


def test_late_arrivals_counts(spark, small_dir):
    rows = J.stream_late_arrivals(spark, small_dir).collect()
    assert sum(r["rows"] for r in rows) == spark.read.parquet(f"{small_dir}/loan_applications.parquet").count()
    assert all(0 <= r["late_rows"] <= r["rows"] for r in rows)
