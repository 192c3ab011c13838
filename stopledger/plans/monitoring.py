"""Monitoring jobs: run statistics, log analysis and the dashboard."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stopledger.operators import logs, monitoring
from stopledger.operators.quality import RECENT_DATES
from stopledger.plans.inputs import read_series
from stopledger.sinks.files import save
from stopledger.sinks.partitioned import save_by_date
from stopledger.sources.tables import read_table
from stopledger.workspace import resolve_output_folder

RECENT_ACTIVITIES = 5


def monitoring_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    recent_dates: int = RECENT_DATES,
    recent_activities: int = RECENT_ACTIVITIES,
) -> DataFrame:
    """Write the dashboard data as one nested JSON document: totals, health, row count history and recent activity."""
    series = read_series(spark, data_dir)
    lookup_results = read_table(spark, data_dir, "lookup_results")
    dashboard = monitoring.build_dashboard(
        series,
        lookup_results,
        _read_log_lines(spark, data_dir),
        recent_dates,
        recent_activities,
    )
    return save(
        dashboard,
        f"{resolve_output_folder(spark, output_dir)}/reports/dashboard",
        "json",
    )


def run_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    only_date: date | None = None,
) -> DataFrame:
    """Write run statistics for every date, or for ``only_date``: change counts, name sources and lookup efficiency."""
    series = read_series(spark, data_dir)
    days = series.calendar.only(only_date)
    statistics = monitoring.statistics(
        series, read_table(spark, data_dir, "lookup_results"), days
    )
    return save_by_date(
        statistics, f"{resolve_output_folder(spark, output_dir)}/run_statistics", days
    )


def parse_run_logs(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse all run logs into a table of log entries, and quarantine unparseable lines."""
    lines = _read_log_lines(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    save(logs.get_unparsed_lines(lines), f"{folder}/quarantine/run_logs")
    entries = (
        logs.get_log_entries(lines)
        .select(*logs.LINE_KEY, "logged_at", "logger", "level", "message")
        .distinct()
    )
    return save(entries, f"{folder}/log_entries")


def recent_activity(
    spark: SparkSession, data_dir: str, *, size: int = RECENT_ACTIVITIES
) -> DataFrame:
    """Return the activity feed: the latest notable log entries of each run, with their category and type."""
    latest_activities = logs.get_latest_activities(
        _read_log_lines(spark, data_dir), size
    )
    return latest_activities.select(
        "run_id", "position", "line_no", "logged_at", "message", "category", "type"
    )


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each run's outcome (completed, failed or interrupted) and duration from the logs."""
    return logs.summarize_run_outcomes(_read_log_lines(spark, data_dir))


def stage_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the logged durations by day and stage."""
    return logs.aggregate_daily_timings(_read_log_lines(spark, data_dir))


def approx_stage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each stage's duration across all runs."""
    return logs.compute_timing_quantiles(_read_log_lines(spark, data_dir))


def log_error_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every logged error with its stack trace."""
    return logs.extract_error_records(_read_log_lines(spark, data_dir))


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_logs")
