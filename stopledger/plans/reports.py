"""Jobs that produce human-readable change reports for each snapshot date.

With ``only_date``, a job reads only that snapshot and the previous one, and leaves other dates' reports unchanged.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stopledger.operators import reports
from stopledger.operators.calendar import SnapshotCalendar
from stopledger.operators.changes import (
    change_priority,
    change_set,
    detect_stop_changes,
)
from stopledger.plans.inputs import read_series
from stopledger.sinks.commits import Commit
from stopledger.sinks.partitioned import export_by_date
from stopledger.workspace import resolve_output_folder, stage


def report_all_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    only_date: date | None = None,
) -> DataFrame:
    """Write one CSV report per date listing new, renamed and removed stops, in that order."""
    return _publish_report(
        spark, data_dir, output_dir, only_date, reports.ALL_CHANGES_REPORT
    )


def report_new_stops(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    only_date: date | None = None,
) -> DataFrame:
    """Write one CSV report per date listing new stops with their coordinates."""
    return _publish_report(
        spark, data_dir, output_dir, only_date, reports.NEW_STOPS_REPORT
    )


def report_renamed_stops(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    only_date: date | None = None,
) -> DataFrame:
    """Write one CSV report per date listing renamed stops with their new and previous names."""
    return _publish_report(
        spark, data_dir, output_dir, only_date, reports.RENAMED_STOPS_REPORT
    )


def change_digest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    only_date: date | None = None,
) -> DataFrame:
    """Write a text digest per date with the total change count and the counts by type, in descending order."""
    series = read_series(spark, data_dir)
    days = series.calendar.only(only_date)
    digest = stage(
        reports.build_digest(
            detect_stop_changes(series.pairs_on(days, ["name"])), SnapshotCalendar(days)
        )
    )
    write_digest(digest, resolve_output_folder(spark, output_dir), days)
    return digest


def change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each date's changes by type, and how many require a lookup."""
    series = read_series(spark, data_dir)
    return reports.count_changes_by_type(
        detect_stop_changes(series.pairs(["name"])), series.calendar
    )


def diff_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each snapshot with the previous one, returning both stop counts and the change counts by type."""
    return reports.build_comparison_summary(read_series(spark, data_dir))


def change_samples(spark: SparkSession, data_dir: str, *, size: int = 3) -> DataFrame:
    """Return up to ``size`` examples per date and change type, with the number of remaining changes."""
    return reports.sample_changes(read_series(spark, data_dir), size)


def street_change_hotspots(
    spark: SparkSession, data_dir: str, *, size: int = 10
) -> DataFrame:
    """Rank the streets with the most changes on each date."""
    return reports.rank_streets_by_changes(
        detect_stop_changes(read_series(spark, data_dir).pairs(["name", "street"])),
        size,
    )


def write_report(
    report: reports.ChangeReport,
    selected: DataFrame,
    folder: str,
    days: Sequence[date],
    commit: Commit | None = None,
) -> None:
    """Write a report for each given date. Large reports span multiple files, whose names preserve the sort order."""
    sorted_df = report.present(
        selected.orderBy("snapshot_date", change_priority(), "code"),
        keep=["snapshot_date"],
    )
    renamed_df = sorted_df.withColumnsRenamed(dict(report.headers))
    export_by_date(renamed_df, f"{folder}/reports/{report.name}", days, "csv", commit)


def write_digest(
    digest: DataFrame, folder: str, days: Sequence[date], commit: Commit | None = None
) -> None:
    """Write the digest for each given date as text."""
    export_by_date(
        reports.format_digest(digest), f"{folder}/reports/digest", days, "text", commit
    )


def _publish_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    only_date: date | None,
    report: reports.ChangeReport,
) -> DataFrame:
    series = read_series(spark, data_dir)
    days = series.calendar.only(only_date)
    changes = stage(report.select(change_set(series.pairs_on(days))))
    write_report(report, changes, resolve_output_folder(spark, output_dir), days)
    return report.present(changes)
