"""Streaming jobs produce the batch result regardless of row arrival order, restarts or failures."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from stopledger.sinks.partitioned import PartitionedTable
from stopledger.sources.tables import read_table, get_table_path
from stopledger.streaming import final_results_sql
from stopledger.streaming.listings import stream_api_downloads, stream_snapshot_changes
from stopledger.streaming.lookups import stream_corrected_stops, stream_lookups
from stopledger.streaming.monitoring import stream_log_activity, stream_run_health
from tests import awkward_tables
from tests.support import (
    assert_matches_sql,
    download,
    listing,
    collect_sorted_rows,
    read_table_rows,
    write_tables,
)

TABLES = awkward_tables.build(seed=2)
STREAMED_TABLES = {
    stream_snapshot_changes: "stop_snapshots",
    stream_api_downloads: "api_pages",
    stream_corrected_stops: "lookup_results",
    stream_run_health: "lookup_results",
    stream_log_activity: "run_logs",
}


def split_into_batches(table, num_batches):
    rows = random.Random(0).sample(TABLES[table], len(TABLES[table]))
    return [rows[start::num_batches] for start in range(num_batches)]


def write_static_tables(tmp_path, streamed_table):
    return write_tables(
        tmp_path / "data",
        **{name: rows for name, rows in TABLES.items() if name != streamed_table},
    )


def get_final_result_sql(job):
    return getattr(final_results_sql, job.__name__.upper())


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_out_of_order_input_matches_batch_result_across_restart(
    spark, tmp_path, out, job
):
    table = STREAMED_TABLES[job]
    data_dir, (first_batch, *later_batches) = write_static_tables(
        tmp_path, table
    ), split_into_batches(table, 3)
    for batches in ([first_batch], [*later_batches, []]):
        for rows in batches:
            write_tables(data_dir, **{table: rows})
        assert_matches_sql(
            job(spark, data_dir, output_dir=out, files_per_batch=1),
            data_dir,
            get_final_result_sql(job),
        )


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_batch_retry_after_failure_before_commit_is_idempotent(
    spark, tmp_path, out, monkeypatch, job
):
    table = STREAMED_TABLES[job]
    data_dir, (first_batch, second_batch) = write_static_tables(
        tmp_path, table
    ), split_into_batches(table, 2)
    job(spark, write_tables(data_dir, **{table: first_batch}), output_dir=out)
    write_tables(data_dir, **{table: second_batch})
    original_replace = PartitionedTable.replace

    def replace_then_fail(*args):
        original_replace(*args)
        raise RuntimeError("lost before the batch was committed")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(PartitionedTable, "replace", replace_then_fail)
        job(spark, data_dir, output_dir=out)
    assert_matches_sql(
        job(spark, data_dir, output_dir=out), data_dir, get_final_result_sql(job)
    )


def test_sample_snapshots_in_load_order_match_batch_result(
    spark, small_dir, tmp_path, out
):
    rows = sorted(
        read_table_rows(small_dir, "stop_snapshots"), key=lambda row: row["loaded_at"]
    )
    for start in range(0, len(rows), 300):
        write_tables(tmp_path, stop_snapshots=rows[start : start + 300])
    changes_df = stream_snapshot_changes(
        spark, str(tmp_path), output_dir=out, files_per_batch=1
    )
    assert_matches_sql(changes_df, small_dir, final_results_sql.STREAM_SNAPSHOT_CHANGES)


def test_partitioned_table_reads_same_as_unpartitioned(spark, small_dir, tmp_path):
    unpartitioned_df = read_table(spark, small_dir, "stop_snapshots")
    unpartitioned_df.write.partitionBy("snapshot_date").parquet(
        get_table_path(tmp_path, "stop_snapshots")
    )
    assert (
        read_table(spark, tmp_path, "stop_snapshots").columns
        == unpartitioned_df.columns
    )
    assert_matches_sql(
        stream_snapshot_changes(spark, tmp_path),
        small_dir,
        final_results_sql.STREAM_SNAPSHOT_CHANGES,
    )


def test_late_snapshot_rewrites_only_its_own_and_next_partition(spark, tmp_path, out):
    days = [date(2024, 1, day) for day in (1, 2, 3, 4)]
    snapshots = [listing(day, ("1", name)) for day, name in zip(days, "ABBC")]
    on_time_rows = snapshots[0] + snapshots[2] + snapshots[3]
    stream_snapshot_changes(
        spark, write_tables(tmp_path, stop_snapshots=on_time_rows), output_dir=out
    )
    files_before = set(Path(out, "snapshot_stream", "changes").rglob("part-*"))

    changes_df = stream_snapshot_changes(
        spark, write_tables(tmp_path, stop_snapshots=snapshots[1]), output_dir=out
    )
    assert collect_sorted_rows(changes_df, "snapshot_date", "name") == [
        (days[0], "A"),
        (days[1], "B"),
        (days[3], "C"),
    ]
    changed_files = files_before ^ set(
        Path(out, "snapshot_stream", "changes").rglob("part-*")
    )
    assert {path.parent.name for path in changed_files} == {
        f"snapshot_date={day}" for day in days[1:3]
    }


def test_download_is_emitted_when_complete_then_updated_and_retracted(
    spark, tmp_path, out
):
    def ingest_response(response):
        records_df = stream_api_downloads(
            spark, write_tables(tmp_path, api_pages=[response]), output_dir=out
        )
        return [name for (name,) in collect_sorted_rows(records_df, "name")]

    data_page, end_page = download(date(2024, 5, 6), [("1", "A"), ("2", "B")])
    refetch_fields = {
        "fetched_at": datetime(2024, 6, 1),
        "body": download(date(2024, 5, 6), [("1", "C")])[0]["body"],
    }
    assert ingest_response(data_page) == []
    assert ingest_response(end_page) == ["A", "B"]
    assert ingest_response(data_page | refetch_fields | {"response_id": 1}) == ["C"]
    assert ingest_response(end_page | refetch_fields | {"response_id": 2}) == []


def test_polling_stream_processes_new_files_until_stopped(spark, tmp_path, out):
    first_batch, second_batch = split_into_batches("run_logs", 2)
    data_dir = write_tables(tmp_path / "data", run_logs=first_batch)
    write_tables(tmp_path / "next", run_logs=second_batch)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_log_activity, spark, data_dir, output_dir=out, poll_seconds=1
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            Path(data_dir, "run_logs.parquet", "later.parquet").hardlink_to(
                next(tmp_path.glob("next/*/part-*"))
            )
            while (
                query.isActive
                and not Path(
                    out, "activity_stream", "checkpoint", "commits", "1"
                ).exists()
            ):
                time.sleep(0.1)
        finally:
            query.stop()
    assert_matches_sql(future.result(), data_dir, final_results_sql.STREAM_LOG_ACTIVITY)
