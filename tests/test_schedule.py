"""Tests for scheduled runs and the register's CSV exports."""

import re
import threading
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from stopledger.plans import monitoring, reconcile, reports, schedule
from stopledger.sinks import commits
from stopledger.sinks.publication import PUBLISHED_COLUMNS
from tests.support import (
    download,
    failing_storage,
    listing,
    list_part_files,
    read_csv_folder,
    read_text_folder,
    record_written_plans,
    collect_sorted_rows,
    setting,
    stop_pages,
    read_visible_files,
    write_tables,
)

DAYS = [date(2024, 1, day) for day in (1, 8, 15, 22, 29)]
NAMES = [
    " padded\t",
    'The "Kiln", west\\',
    "a\rb",
    "a\r\nb",
    "a\n",
    " ",
    "nan",
    "#Café 🚏",
    '""',
    "\\",
]

RUN_OUTPUTS = (
    "stop_snapshots.parquet",
    "changes",
    "lookup_results.parquet",
    "published/versions",
    "published/latest",
    "published/csv/register_",
    "published/csv/latest",
    "export",
    *(f"csv/{name}" for name in ("snapshots", "changes", "lookup_results")),
    *(
        f"reports/{name}"
        for name in (
            "all_changes",
            "new_stops",
            "renamed_stops",
            "digest",
            "statistics",
            "runs",
        )
    ),
)


@contextmanager
def before_writing(out, action):
    """Call ``action`` before each write, passing the final target path relative to ``out``."""

    def wrap_write(write):
        def write_with_hook(writer, path, **options):
            action(re.sub("_draft_[^/]*/", "", path).partition(f"{out}/")[2])
            return write(writer, path, **options)

        return write_with_hook

    patched_methods = {
        name: wrap_write(getattr(DataFrameWriter, name)) for name in ("save", "text")
    }
    with mock.patch.multiple(DataFrameWriter, **patched_methods):
        yield


def inject_write_failure(out, path_prefix):
    """Return a context manager that fails the first write whose target path starts with ``path_prefix``."""
    errors = [OSError("the disk is full")]

    def fail_once(target_path):
        if target_path.startswith(path_prefix) and errors:
            raise errors.pop()

    return before_writing(out, fail_once)


def read_register_files(out):
    """Read the register's files, excluding those that are written even when a run fails."""
    excluded_prefixes = ("lookups/", "run_logs", "reports/runs")
    return {
        name: data
        for name, data in read_visible_files(out).items()
        if not name.startswith(excluded_prefixes)
    }


@pytest.fixture
def run_on(spark, tmp_path, out):
    """Return a function that runs the scheduled job for a date. Day two adds a stop that day three retains."""
    stops_per_day = [[("1", "Mill")], *[[("1", "Mill"), ("2", "Elm")]] * 2]
    responses = [
        response
        for day, stops in zip(DAYS, stops_per_day)
        for response in download(day, stops)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        api_pages=responses,
        stop_pages=stop_pages({"2": "Elm Centre"}),
    )
    options = {"output_dir": out, "export_path": f"{out}/export/register.csv"}
    return lambda day: collect_sorted_rows(
        schedule.scheduled_runs(spark, data_dir, run_date=day, **options)
    )


def read_run_outcomes(spark, out):
    return collect_sorted_rows(
        spark.read.parquet(f"{out}/reports/runs"),
        "snapshot_date",
        "published",
        "latest_date",
    )


def test_any_write_failure_rolls_back_run_and_next_run_detects_new_stop(
    spark, out, run_on
):
    run_on(DAYS[0])
    files_before = read_register_files(out)
    assert all(name.startswith(RUN_OUTPUTS) for name in files_before)
    for output in RUN_OUTPUTS:
        with inject_write_failure(out, output), pytest.raises(
            OSError, match="disk is full"
        ):
            run_on(DAYS[1])
        assert read_register_files(out) == files_before and not list(
            Path(out).rglob("_draft_*")
        ), output
        assert read_run_outcomes(spark, out) == [
            (DAYS[0], True, DAYS[0]),
            (DAYS[1], False, DAYS[0]),
        ], output
    assert run_on(DAYS[2]) == [
        (DAYS[2], True, DAYS[2], DAYS[0], 1, 0, 0, 1, 2, 1, 50.0)
    ]
    assert [
        row["corrected_name"] for row in read_csv_folder(f"{out}/published/csv/latest")
    ] == ["Mill", "Elm Centre"]


def test_run_with_interrupted_commit_counts_as_published_after_recovery(
    spark, out, run_on, monkeypatch
):
    def failing_switch(*args, original_switch=commits._switch):
        with failing_storage(range(9, 99)):
            original_switch(*args)

    run_on(DAYS[0])
    monkeypatch.setattr(commits, "_switch", failing_switch)
    with pytest.raises(OSError):
        run_on(DAYS[1])
    assert read_run_outcomes(spark, out) == [(day, True, day) for day in DAYS[:2]]
    assert spark.read.parquet(f"{out}/published/latest").count() == 2
    assert len(read_csv_folder(f"{out}/published/csv/latest")) == 2
    assert "Elm Centre" in Path(out, "export/register.csv").read_text()


def test_copies_and_reports_are_written_concurrently(out, run_on):
    concurrent_prefixes = (
        "csv/",
        "reports/",
        "published/latest",
        "published/csv/register_",
        "export",
    )
    barrier = threading.Barrier(
        sum(output.startswith(concurrent_prefixes) for output in RUN_OUTPUTS),
        timeout=60,
    )
    with before_writing(
        out,
        lambda target_path: target_path.startswith(concurrent_prefixes)
        and barrier.wait(),
    ):
        assert run_on(DAYS[0])[0][1]


def test_runs_are_incremental_tolerate_failures_and_write_per_date_reports(
    spark, tmp_path, out, monkeypatch
):
    stops_per_day = [
        [("1", "Mill"), ("3", "Pier"), ("3", "N Pier")],
        [],
        [("1", "New Mill"), ("3", "N Pier")],
        [("9", "Lost")],
    ]
    data_dir = write_tables(
        tmp_path / "data",
        stop_snapshots=listing(DAYS[0], ("1", "Mill"), ("2", "Elm")),
        api_pages=[
            response
            for day, stops in zip(DAYS[1:], stops_per_day)
            for response in download(day, stops)
        ],
        stop_pages=stop_pages({"1": "Mill Gate", "3": "North Pier"}),
    )
    write_digest = schedule.write_digest
    monkeypatch.setattr(
        schedule,
        "write_digest",
        lambda *args: 1 / 0 if DAYS[4] in args[2] else write_digest(*args),
    )

    assert collect_sorted_rows(
        schedule.scheduled_runs(spark, data_dir, output_dir=out)
    ) == [
        (DAYS[1], True, DAYS[1], DAYS[0], 1, 0, 1, 1, 3, 2, pytest.approx(200 / 3)),
        (DAYS[2], False, DAYS[1], *[None] * 8),
        (DAYS[3], True, DAYS[3], DAYS[1], 0, 1, 0, 1, 2, 1, 50.0),
        (DAYS[4], False, DAYS[3], *[None] * 8),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/reports/runs"), "snapshot_date", "failure"
    )[-1][1].startswith("ZeroDivisionError")
    assert [
        row["corrected_name"] for row in read_csv_folder(f"{out}/published/csv/latest")
    ] == ["Mill Gate", "N Pier"]
    assert len(list(Path(out, "published/csv").glob("register_*"))) == 2

    def read_column(table, name):
        return [
            row[name]
            for row in read_csv_folder(f"{out}/{table}/snapshot_date={DAYS[1]}")
        ]

    assert read_column("csv/snapshots", "name") == [
        "Mill",
        "Pier",
        "N Pier",
    ] and read_column("csv/changes", "code") == ["00003", "00002"]
    assert read_column("csv/lookup_results", "bus_description") == ["North Pier"]
    assert read_column("reports/all_changes", "Change Type") == ["NEW", "REMOVED"]
    assert (
        read_column("reports/new_stops", "Bus Stop Code") == ["00003"]
        and read_column("reports/renamed_stops", "New Name") == []
    )
    assert "Total Changes Detected: 2" in read_text_folder(
        f"{out}/reports/digest/snapshot_date={DAYS[1]}"
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/reports/statistics"), "efficiency_pct"
    ) == [(100.0,), (100.0,)]


@pytest.mark.parametrize(
    "job",
    [reports.report_all_changes, reports.change_digest, monitoring.run_statistics],
)
def test_single_date_report_reads_two_dates_and_preserves_other_partitions(
    spark, tmp_path, out, monkeypatch, job
):
    rows = [
        row
        for day_index, day in enumerate(DAYS)
        for row in listing(day, ("1", f"Mill {day_index}"))
    ]
    data_dir = write_tables(tmp_path / "data", stop_snapshots=rows, lookup_results=[])
    all_rows = collect_sorted_rows(job(spark, data_dir, output_dir=out))
    files_before = set(Path(out).rglob("part-*"))
    written_plans = record_written_plans(monkeypatch)
    single_date_rows = collect_sorted_rows(
        job(spark, data_dir, output_dir=out, only_date=DAYS[2])
    )
    assert len(single_date_rows) * len(DAYS) == len(all_rows) and set(
        single_date_rows
    ) <= set(all_rows)
    assert {
        path.parent.name for path in files_before ^ set(Path(out).rglob("part-*"))
    } == {f"snapshot_date={DAYS[2]}"}
    assert any(
        f"snapshot_date, [{a},{b}]" in "".join(written_plans)
        for a, b in (DAYS[1:3], DAYS[2:0:-1])
    )


@pytest.fixture
def register_dir(tmp_path):
    stops = [("742", name, "", 1.3000000000000003, float("nan")) for name in NAMES * 4]
    return write_tables(
        tmp_path / "data", stop_snapshots=listing(DAYS[0], *stops), lookup_results=[]
    )


def test_multi_file_csv_exports_preserve_order_leading_zeros_and_text(
    spark, register_dir, out
):
    with setting(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        editions_df = reconcile.publish_register_csv(
            spark, register_dir, output_dir=out, stamp="one"
        )
    records = [
        ("00742", name, None, 1.3000000000000003, None, name, "primary")
        for name in NAMES * 4
    ]
    assert collect_sorted_rows(editions_df) == [
        (edition, record_no, *record)
        for edition in ("latest", "stamped")
        for record_no, record in enumerate(records, 1)
    ]
    for folder in (
        f"{out}/published/csv/{name}" for name in ("register_one", "latest")
    ):
        expected_csv_rows = [
            dict(zip(PUBLISHED_COLUMNS, (str(value or "") for value in record)))
            for record in records
        ]
        assert (
            len(list_part_files(folder)) > 1
            and read_csv_folder(folder) == expected_csv_rows
        )


def test_failed_republish_leaves_stamped_and_latest_exports_unchanged(
    spark, register_dir, out
):
    def publish():
        return reconcile.publish_register_csv(
            spark, register_dir, output_dir=out, stamp="one"
        )

    publish()
    files_before = read_visible_files(out)
    write_tables(register_dir, stop_snapshots=listing(DAYS[1], ("9", "Other")))
    failing_writes = [
        inject_write_failure(out, f"published/csv/{name}")
        for name in ("register_one", "latest")
    ]
    for failure in (*failing_writes, *(failing_storage([step]) for step in range(7))):
        with failure, pytest.raises(OSError):
            publish()
        assert read_visible_files(out) == files_before
    assert collect_sorted_rows(publish(), "edition", "name") == [
        ("latest", "Other"),
        ("stamped", "Other"),
    ]


def test_rejects_path_traversal_in_stamp(spark, register_dir, out):
    with pytest.raises(ValueError, match="stamp"):
        reconcile.publish_register_csv(
            spark, register_dir, output_dir=out, stamp="x/../latest"
        )
