"""Compute end-of-run statistics and dashboard metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopledger.functions import alias_columns
from stopledger.functions.metrics import health_status, percent, total
from stopledger.functions.times import format_display_date
from stopledger.operators import logs
from stopledger.operators.calendar import (
    SnapshotCalendar,
    date_literal,
    filter_by_dates,
)
from stopledger.operators.changes import change_count_aggregates, detect_stop_changes
from stopledger.operators.corrections import (
    assign_lookup_snapshot_dates,
    has_valid_name,
)
from stopledger.operators.diff import REMOVED
from stopledger.operators.snapshots import SnapshotSeries, with_normalized_code


def statistics(
    series: SnapshotSeries, results: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Compute change counts by type, row counts by name source, and lookup efficiency for each date.

    Row counts are pre-aggregated per stop, so the raw rows are counted but never joined.
    """
    join_keys = ["code", "snapshot_date"]
    confirmed = filter_by_dates(
        assign_lookup_snapshot_dates(results, series.calendar), dates
    ).select(*join_keys, F.lit(True).alias("confirmed"))
    changes = detect_stop_changes(series.pairs_on(dates, ["name"], copies=F.count("*")))
    changes = changes.join(confirmed.distinct(), join_keys, "left")
    row_counts = (
        filter_by_dates(series.rows, dates)
        .groupBy("snapshot_date")
        .agg(F.count("*").alias("listed_rows"))
    )
    is_corrected = F.col("confirmed") & (F.col("change_type") != REMOVED)
    counts = SnapshotCalendar(dates).totals(
        changes.unionByName(row_counts, allowMissingColumns=True),
        **change_count_aggregates(),
        total_changes=F.count("change_type"),
        corrected_stops=F.count_if(is_corrected),
        total_rows=total("listed_rows"),
        secondary_rows=total(F.when(is_corrected, F.col("copies"))),
    )
    return with_rates(counts)


def with_rates(counts: DataFrame) -> DataFrame:
    """Add the derived columns of ``statistics`` to a run's counts: ``primary_rows`` and the percentages."""
    return counts.withColumns(
        {
            "primary_rows": F.col("total_rows") - F.col("secondary_rows"),
            "correction_pct": percent("secondary_rows", "total_rows"),
            "efficiency_pct": percent(
                "corrected_stops", F.col("new_stops") + F.col("renamed_stops")
            ),
            "processed_pct": percent("total_changes", "total_rows"),
        }
    )


def build_dashboard(
    series: SnapshotSeries,
    results: DataFrame,
    log_lines: DataFrame,
    max_dates: int,
    max_activities: int,
) -> DataFrame:
    """Summarize the latest snapshot in one row: totals, lookup health, count history and the latest log's activities."""
    metrics = {
        "last_update": format_display_date(date_literal(series.calendar.last)),
        "total_bus_stops": F.col("rows"),
        "corrections_count": F.col("corrected_rows"),
        "correction_pct": percent("corrected_rows", "rows"),
        "success_rate": percent("successes", "attempts"),
        "health": health_status("successes", "attempts"),
        "changes_over_time": _build_count_history(series, max_dates),
        "recent_activities": _collect_recent_activities(log_lines, max_activities),
    }
    return (
        _compute_current_totals(series, results)
        .filter(F.col("rows") > 0)
        .select(*alias_columns(metrics))
    )


def _compute_current_totals(series: SnapshotSeries, results: DataFrame) -> DataFrame:
    """Count the latest snapshot's rows and the lookups since that date per code in one shuffle, then sum the counts."""
    latest_date = series.calendar.last
    listings = series.rows_on(latest_date).select("code", F.lit(True).alias("listed"))
    recent_results = results.filter(
        F.col("looked_up_at") >= date_literal(latest_date).cast("timestamp_ntz")
    )
    lookups = recent_results.select(
        "result_id", "code", "success", has_valid_name().alias("gives_name")
    ).distinct()
    combined = with_normalized_code(
        listings.unionByName(lookups, allowMissingColumns=True)
    )
    is_corrected = F.bool_or("gives_name") & F.col("code").isNotNull()
    counts = {
        "rows": F.count("listed"),
        "corrected_rows": F.when(is_corrected, F.count("listed")),
        "attempts": F.count("result_id"),
        "successes": F.count_if("success"),
    }
    return (
        combined.groupBy("code")
        .agg(*alias_columns(counts))
        .agg(*(total(name).alias(name) for name in counts))
    )


def _build_count_history(series: SnapshotSeries, limit: int) -> Column:
    counts = (
        filter_by_dates(series.rows, series.calendar.dates[::-1][:limit])
        .groupBy("snapshot_date")
        .count()
    )
    return _collect_as_array(
        counts,
        "snapshot_date",
        format_display_date("snapshot_date").alias("date"),
        F.col("count"),
    )


def _collect_recent_activities(log_lines: DataFrame, limit: int) -> Column:
    latest_run_id = log_lines.agg(
        F.max_by("run_id", F.struct("modified_at", "run_id"))
    ).first()[0]
    activities = logs.get_latest_activities(
        log_lines.filter(F.col("run_id") == latest_run_id), limit
    )
    return _collect_as_array(
        activities,
        "line_no",
        F.col("time_text").alias("timestamp"),
        F.col("message"),
        F.col("type"),
    )


def _collect_as_array(df: DataFrame, order_by: str, *fields: Column) -> Column:
    """Collect a DataFrame into a sorted array of structs, as a scalar subquery. The input must be known to be small."""
    items = F.sort_array(
        F.collect_list(F.struct(order_by, F.struct(*fields).alias("item")))
    )
    return df.agg(items["item"]).scalar()
