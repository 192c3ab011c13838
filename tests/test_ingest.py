"""Tests for ingesting and validating raw input. The malformed files and API responses are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pytest

from stopledger.plans import (
    ingest,
    migration,
    monitoring,
    progress,
    quality,
    results,
    run_folders,
)
from stopledger.sources.tables import read_table
from tests.support import (
    DEFAULT_TIMESTAMP,
    download,
    collect_sorted_rows,
    stop_pages,
    read_table_rows,
    write_tables,
)

DAYS = [date(2024, 5, day) for day in (6, 13, 20, 27, 30)]
STOPS = [("00742", "Mill"), ("743", " Elm"), ("743", None)]


def test_only_complete_downloads_become_snapshots(spark, tmp_path, out):
    error_pages = [page | {"http_status": 404} for page in download(DAYS[2], [])]
    complete_pages = download(DAYS[0], STOPS) + download(DAYS[1], STOPS)
    data_dir = write_tables(
        tmp_path,
        api_pages=complete_pages
        + error_pages
        + download(DAYS[3], [])
        + download(DAYS[4], STOPS)[::2],
    )
    assert ingest.ingest_api_snapshots(spark, data_dir, output_dir=out).count() == 6
    files_before = set(Path(out, "feed_snapshots").rglob("part-*"))
    assert {path.parent.name for path in files_before} == {
        f"snapshot_date={day}" for day in DAYS[:2]
    }

    rerun_df = ingest.ingest_api_snapshots(
        spark, data_dir, output_dir=out, only_date=DAYS[1]
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(
            rerun_df, "page_offset", "position", "code", "name"
        )
    ] == STOPS
    rewritten_files = files_before ^ set(Path(out, "feed_snapshots").rglob("part-*"))
    assert {path.parent.name for path in rewritten_files} == {
        f"snapshot_date={DAYS[1]}"
    }
    report = collect_sorted_rows(
        spark.read.parquet(f"{out}/reports/download_days"), "snapshot_date", "status"
    )
    assert report == list(
        zip(DAYS, ["complete", "complete", "refused", "empty", "truncated"])
    )


def test_preserves_malformed_record_positions_and_raw_numeric_codes(spark, tmp_path):
    first_page, last_page = download(DAYS[0], STOPS[:1])
    items = '{"BusStopCode" : 74.20e1, "Latitude": "x"}, 5, null, {"BusStopCode": 12345678.0, "Latitude": 1}'
    body = f'{{"value": [{items}]}}'
    records_df = ingest.ingest_api_snapshots(
        spark,
        write_tables(tmp_path, api_pages=[first_page | {"body": body}, last_page]),
    )
    assert collect_sorted_rows(records_df, "position", "code", "lat") == [
        (0, "74.20e1", None),
        (1, None, None),
        (2, None, None),
        (3, "12345678.0", 1.0),
    ]


def test_import_quarantines_with_reasons_and_is_idempotent(spark, tmp_path, out):
    contents = {
        "a/stops_01012024.csv": "lon,lat,street,name,code\n1,nan,,NA,00742\n\n1,2\n",
        "a/stops_02012024.csv": "code,name,street\n1,Mill,Mill Rd\n",
        "b/stops_01012024.csv": None,
        "b/readme.txt": "stray",
    }
    files = [
        {"file_path": path, "modified_at": DEFAULT_TIMESTAMP, "content": content}
        for path, content in contents.items()
    ]
    data_dir = write_tables(tmp_path, csv_files=files)
    for _ in range(2):
        ingest.import_snapshot_files(spark, data_dir, output_dir=out)
    imported_df = spark.read.parquet(f"{out}/imported_snapshots")
    assert collect_sorted_rows(imported_df, "code", "name", "street", "lat", "lon") == [
        ("00742", "NA", None, None, 1.0)
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{out}/quarantine/csv_files")) == [
        ("a/stops_01012024.csv", 2, "2 fields instead of 5", "1,2"),
        ("a/stops_02012024.csv", None, "missing columns: lat, lon", None),
        ("b/stops_01012024.csv", None, "empty file", None),
    ]


def test_clean_duplicate_and_rejected_counts_reconcile_with_input(
    spark, awkward_dir, out
):
    clean_df = quality.clean_snapshots(spark, awkward_dir, output_dir=out)
    rejected_df = spark.read.parquet(f"{out}/quarantine/stop_snapshots")
    duplicate_count = sum(
        copies - 1
        for (copies,) in collect_sorted_rows(
            quality.duplicate_codes(spark, awkward_dir), "copies"
        )
    )
    assert clean_df.count() + duplicate_count + rejected_df.count() == len(
        read_table_rows(awkward_dir, "stop_snapshots")
    )
    assert rejected_df.exceptAll(
        read_table(spark, awkward_dir, "stop_snapshots")
    ).isEmpty()


def test_every_log_line_is_parsed_or_quarantined(spark, awkward_dir, out):
    parsed_df = monitoring.parse_run_logs(spark, awkward_dir, output_dir=out).select(
        "run_id", "line_no"
    )
    quarantined_df = spark.read.parquet(f"{out}/quarantine/run_logs").select(
        "run_id", "line_no"
    )
    expected_keys = {
        (line["run_id"], line["line_no"])
        for line in read_table_rows(awkward_dir, "run_logs")
    }
    assert collect_sorted_rows(parsed_df.union(quarantined_df)) == sorted(expected_keys)


@pytest.fixture
def files_dir(tmp_path):
    """Write the raw files of a single run and return their root directory."""
    checkpoint_csv = "code,road_name,bus_description,success,timestamp\n00742,Mill Rd,Mill,True,2024-01-15T01:30:05.250000\n"
    files = {
        "data/stops_15012024.csv": b"code,name,street,lat,lon\n00742,Mill,Mill Rd,1.5,2.5\n",
        "output/results_20240115_013000.csv": f"{checkpoint_csv}00743,,,False,\n".encode(),
        "output/progress_20240115_013000_1.csv": checkpoint_csv.encode(),
        "output/progress_20240115_013000.json": b'{"completed": ["00742"], "remaining": ["00743"]}',
        "logs/run_20240115_013000.log": b"2024-01-15 01:30:00,000 - job - INFO - Saved Caf\xe9\r\nTrace\n",
    }
    for name, content in files.items():
        (tmp_path / "files" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "files" / name).write_bytes(content)
    return str(tmp_path / "files")


@pytest.mark.parametrize("large_files", [False, True])
def test_load_listings_preserves_leading_zeros_and_skips_files_without_valid_date(
    spark, files_dir, out, large_files
):
    for invalid_name in ("stops_latest.csv", "stops_31022024.csv"):
        Path(files_dir, invalid_name).write_text(
            "code,name,street,lat,lon\n1,Stray,,,\n"
        )
    assert collect_sorted_rows(
        migration.load_listings(
            spark, out, input_path=files_dir, large_files=large_files
        )
    ) == [(date(2024, 1, 15), 1)]
    loaded_df = read_table(spark, out, "stop_snapshots").drop("row_id", "loaded_at")
    assert collect_sorted_rows(loaded_df) == [
        (date(2024, 1, 15), "00742", "Mill", "Mill Rd", 1.5, 2.5)
    ]


def test_loads_flat_files_into_queryable_tables(spark, files_dir, tmp_path):
    data_dir = str(tmp_path / "tables")
    run_id = 20240115013000
    migration.load_listings(spark, data_dir, input_path=files_dir)
    loaded_df = run_folders.load_files(
        spark, data_dir, output_dir=data_dir, input_path=files_dir, log_prefix="run"
    )
    assert dict(collect_sorted_rows(loaded_df.groupBy("kind").count())) == {
        "results": 2,
        "checkpoint": 1,
        "state": 1,
        "log": 2,
    }
    assert read_table(spark, data_dir, "csv_files").count() == 3
    assert collect_sorted_rows(
        quality.clean_snapshots(spark, data_dir), "snapshot_date", "code"
    ) == [(date(2024, 1, 15), "00742")]
    assert collect_sorted_rows(results.run_health(spark, data_dir)) == [
        (run_id, 2, 1, 50.0, "danger")
    ]
    assert collect_sorted_rows(
        progress.checkpoint_audit(spark, data_dir), "run_id", "consistent"
    ) == [(run_id, True)]
    checkpoint = collect_sorted_rows(
        progress.latest_checkpoint(spark, data_dir), "looked_up_at", "error"
    )
    assert checkpoint == [(datetime(2024, 1, 15, 1, 30, 5, 250_000), None)]
    assert collect_sorted_rows(
        monitoring.recent_activity(spark, data_dir), "run_id", "message"
    ) == [(run_id, "Saved Caf\ufffd")]
