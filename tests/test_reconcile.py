from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from stopledger.plans import monitoring, reconcile, run
from stopledger.plans.changes import change_history
from stopledger.plans.results import run_health
from stopledger.sinks.publication import PUBLISHED_COLUMNS, Publication
from tests.support import (
    FailingSite,
    download,
    listing,
    collect_sorted_rows,
    stop_pages,
    write_tables,
)

DAYS = [date(2024, 1, day) for day in (1, 8, 15, 22)]
STORED_LISTING = listing(DAYS[0], ("1", "Mill"), ("2", "Elm Ctr"), ("3", "Depot"))
PAGES = stop_pages(
    {"1": "Mill Gate", "2": "Elm Centre", "4": "North Pier", "5": TimeoutError("late")}
)
MIXED_STOPS = [
    ("00001", "Mill"),
    ("00002", "Elm Cntr"),
    ("4", "Pier"),
    ("4.0", "N Pier"),
    ("5", "Weir"),
    ("x", "Bad"),
]


@pytest.fixture
def data_with(tmp_path):
    """Return a factory that writes one stored snapshot, the stop pages and API responses for subsequent dates."""

    def build_data_dir(*stops_per_day):
        responses = [
            response
            for day, stops in zip(DAYS[1:], stops_per_day)
            for response in download(day, stops)
        ]
        return write_tables(
            tmp_path / "data",
            stop_snapshots=STORED_LISTING,
            stop_pages=PAGES,
            api_pages=responses,
        )

    return build_data_dir


def names(df):
    return collect_sorted_rows(df, "code", "corrected_name", "name_source")


def read_latest(spark, output_dir):
    return spark.read.parquet(f"{output_dir}/published/latest")


def versions(spark, output_dir):
    return Publication(spark, f"{output_dir}/published").versions.finished()


def test_monitoring_jobs_read_reconcile_output(spark, data_with, out):
    reconcile.reconcile_stops(spark, data_with(MIXED_STOPS), output_dir=out)
    (dashboard,) = monitoring.monitoring_summary(spark, out).collect()
    assert (
        dashboard.total_bus_stops,
        dashboard.corrections_count,
        dashboard.health,
    ) == (6, 3, "danger")
    assert (
        dashboard.recent_activities[1].message
        == "Found 2 new, 1 modified and 1 removed stops"
    )
    assert collect_sorted_rows(monitoring.run_outcomes(spark, out), "outcome") == [
        ("completed",)
    ]
    stages = [
        stage
        for (stage,) in collect_sorted_rows(
            monitoring.stage_timings(spark, out), "stage"
        )
    ]
    assert stages == ["Comparison", "Lookup", "Publication", "Snapshot"]


def test_failed_comparison_aborts_run_and_is_logged(spark, data_with, out, monkeypatch):
    monkeypatch.setattr(
        run, "change_set", lambda pairs_df: pairs_df.select("no_such_column")
    )
    with pytest.raises(AnalysisException):
        reconcile.reconcile_first_run(spark, data_with(), output_dir=out)
    assert versions(spark, out) == [] and collect_sorted_rows(
        monitoring.run_outcomes(spark, out), "outcome"
    ) == [("failed",)]
    ((message, detail),) = collect_sorted_rows(
        monitoring.log_error_records(spark, out), "message", "detail"
    )
    assert message == "Run failed" and "no_such_column" in detail


def test_corrections_carry_forward_while_name_is_unchanged(spark, data_with, out):
    data_dir = data_with(
        [("2", "Elm Cntr"), ("4", "Pier")], [("2", "Elm"), ("4", "Pier")]
    )
    reconcile.reconcile_stops(spark, data_dir, output_dir=out, run_date=DAYS[1])
    published_df = reconcile.reconcile_stops(
        spark, data_dir, output_dir=out, site=FailingSite(), carry_forward=True
    )
    assert names(published_df) == [
        ("00002", "Elm", "primary"),
        ("00004", "North Pier", "secondary"),
    ]


@pytest.mark.parametrize(
    "stops", [[("1", "Mill "), ("2", "Elm Ctr"), ("3", "Depot")], [("1", "Mill")]]
)
def test_no_lookups_without_new_or_renamed_stops(spark, data_with, out, stops):
    published_df = reconcile.reconcile_stops(spark, data_with(stops), output_dir=out)
    assert [row[1:] for row in names(published_df)] == [
        (name, "primary") for _, name in stops
    ]
    assert not Path(out, "lookups").exists()


@pytest.mark.parametrize("job", [reconcile.reconcile_stops, reconcile.reconcile_delta])
def test_feed_names_are_published_when_lookup_stage_fails(spark, data_with, out, job):
    published_df = job(
        spark, data_with(MIXED_STOPS), output_dir=out, site=FailingSite()
    )
    assert [source for _, _, source in names(published_df)] == ["primary"] * len(
        MIXED_STOPS
    )
    assert read_latest(spark, out).count() == len(MIXED_STOPS)


@pytest.mark.parametrize("job", [reconcile.reconcile_stops, reconcile.reconcile_delta])
def test_empty_and_truncated_downloads_publish_nothing(spark, tmp_path, out, job):
    responses = download(DAYS[1], []) + download(DAYS[2], MIXED_STOPS)[:-1]
    published_df = job(
        spark, write_tables(tmp_path, api_pages=responses), output_dir=out
    )
    assert (
        published_df.isEmpty()
        and published_df.columns == list(PUBLISHED_COLUMNS)
        and not Path(out).exists()
    )


def test_delta_run_writes_both_deltas_and_updates_all_rows_per_code(
    spark, data_with, out
):
    data_dir = data_with([("1", "Mill "), ("7", "Kiln"), ("7", None)])
    published_df = reconcile.reconcile_delta(spark, data_dir, output_dir=out)
    assert names(published_df) == [
        ("00001", "Mill Gate", "secondary"),
        *[("00007", None, "primary")] * 2,
    ]
    delta_rows = collect_sorted_rows(
        spark.read.parquet(f"{out}/delta"),
        "code",
        "change_type",
        "previous_date",
        "snapshot_date",
    )
    assert delta_rows == [("00001", "changed", *DAYS[:2]), ("00007", "new", *DAYS[:2])]
    assert (
        names(spark.read.parquet(f"{out}/corrected_delta")) == names(published_df)[:2]
    )


def test_initial_load_without_stored_snapshots(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path, api_pages=download(DAYS[1], MIXED_STOPS), stop_pages=PAGES
    )
    assert ("00001", "Mill Gate", "secondary") in names(
        reconcile.reconcile_stops(spark, data_dir, output_dir=out)
    )
    assert (
        collect_sorted_rows(spark.read.parquet(f"{out}/changes"), "change_reason")
        == [("First run - all new",)] * 4
    )


def test_run_rejects_input_dir_as_output_dir(spark, data_with):
    data_dir = data_with(MIXED_STOPS)
    with pytest.raises(ValueError, match="data folder"):
        reconcile.reconcile_first_run(spark, data_dir, output_dir=f"file:{data_dir}/")


@pytest.fixture
def four_paths_dir(tmp_path):
    mill_stop = ("1", "Mill")
    later_snapshots = [
        [mill_stop, ("2", "Elm Ctr"), ("3", "Depot")],
        [mill_stop],
        [mill_stop, ("2", "Elm"), ("4", "Pier")],
    ]
    rows = STORED_LISTING + [
        row
        for day, stops in zip(DAYS[1:], later_snapshots)
        for row in listing(day, *stops)
    ]
    return write_tables(
        tmp_path / "data", stop_snapshots=rows, stop_pages=PAGES, lookup_results=[]
    )


def test_backfill_reprocesses_date_following_late_arriving_snapshot(
    spark, tmp_path, out
):
    on_time_rows = STORED_LISTING + listing(DAYS[2], ("1", "Mill"))
    data_dir = write_tables(
        tmp_path / "data", stop_snapshots=on_time_rows, stop_pages=PAGES
    )
    reconcile.reconcile_backfill(spark, data_dir, output_dir=out)
    write_tables(data_dir, stop_snapshots=listing(DAYS[1], ("1", "Mill")))
    report_rows = collect_sorted_rows(
        reconcile.reconcile_backfill(spark, data_dir, output_dir=out),
        "snapshot_date",
        "run_path",
    )
    assert report_rows == list(zip(DAYS, ["first_run", "removals_only", "no_changes"]))


def test_subsequent_backfill_does_not_reuse_stale_lookups(spark, tmp_path, out):
    first_pages = stop_pages({"1": "Old Site", "2": TimeoutError("late")})
    data_dir = write_tables(
        tmp_path / "data", stop_snapshots=STORED_LISTING, stop_pages=first_pages
    )
    reconcile.reconcile_backfill(spark, data_dir, output_dir=out)
    newer_pages = [
        page | {"page_id": 10 + page["page_id"]}
        for page in stop_pages({"1": "New Site", "2": "Elm Centre"})
    ]
    write_tables(
        data_dir,
        stop_snapshots=listing(DAYS[1], ("1", "New Mill"), ("2", "Elm")),
        stop_pages=newer_pages,
    )
    report_df = reconcile.reconcile_backfill(spark, data_dir, output_dir=out)
    assert collect_sorted_rows(report_df, "snapshot_date", "corrected_rows") == [
        (DAYS[0], 1),
        (DAYS[1], 2),
    ]
    assert [name for _, name, _ in names(read_latest(spark, out))] == [
        "New Site",
        "Elm Centre",
    ]


def test_failed_comparison_aborts_backfill(spark, four_paths_dir, out, monkeypatch):
    monkeypatch.setattr(
        reconcile, "change_set", lambda pairs_df: pairs_df.select("no_such_column")
    )
    with pytest.raises(AnalysisException):
        reconcile.reconcile_backfill(spark, four_paths_dir, output_dir=out)
    assert versions(spark, out) == []


def test_republishing_date_preserves_other_versions_and_ignores_incomplete_ones(
    spark, four_paths_dir, out
):
    reconcile.publish_versions(spark, four_paths_dir, output_dir=out)
    versions_dir = Path(out, "published", "versions")
    files_before = set(versions_dir.rglob("part-*"))
    (versions_dir / "version=2024-02-01").mkdir()

    republished_df = reconcile.publish_versions(
        spark, four_paths_dir, output_dir=out, only_date=DAYS[2]
    )
    assert collect_sorted_rows(
        republished_df, "snapshot_date", "code", "is_latest"
    ) == [(DAYS[2], "00001", False)]
    assert {
        path.parent.name for path in files_before ^ set(versions_dir.rglob("part-*"))
    } == {f"version={DAYS[2]}"}
    assert [code for code, _, _ in names(read_latest(spark, out))] == [
        "00001",
        "00002",
        "00004",
    ]
