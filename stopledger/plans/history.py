"""Jobs that track each stop's history across all snapshot dates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stopledger.operators import history
from stopledger.operators.calendar import SnapshotCalendar, filter_by_dates
from stopledger.plans.changes import recoded_stops
from stopledger.plans.inputs import read_series
from stopledger.sinks.files import save
from stopledger.sinks.partitioned import PartitionedTable
from stopledger.workspace import resolve_output_folder


def merge_current_stops(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    only_date: date | None = None,
) -> DataFrame:
    """Upsert snapshots into a persisted master table, soft-deleting removed stops.

    Only dates that have not been merged yet are read; ``only_date`` merges just that date, even if already merged.
    Each merge writes a new version as a ``state`` partition, followed by the dates it covers. Writing the dates
    commits the version, so an interrupted merge leaves the previous version current.
    """
    master_dir = f"{resolve_output_folder(spark, output_dir)}/master"
    series = read_series(spark, data_dir)
    stops_table = _state_partitioned_table(
        spark, f"{master_dir}/stops", history.MASTER_SCHEMA
    )
    dates_table = _state_partitioned_table(
        spark, f"{master_dir}/dates", "snapshot_date date"
    )
    current_partitions = dates_table.finished()[-1:]
    merged_dates = SnapshotCalendar.of(dates_table.read(current_partitions)).dates
    pending_dates = [
        day
        for day in series.calendar.dates
        if (day == only_date if only_date else day not in merged_dates)
    ]
    if pending_dates:
        calendar = SnapshotCalendar([*merged_dates, *pending_dates])
        master_df = history.merge_into_master(
            stops_table.read(current_partitions),
            filter_by_dates(series.rows, pending_dates),
            calendar,
        )
        current_partitions = [max(current_partitions, default=0) + 1]
        stops_table.replace(master_df, current_partitions)
        dates_table.replace(calendar.to_frame(spark), current_partitions)
    return stops_table.read(current_partitions).drop("state")


def stop_versions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each stop's name and street history as SCD Type 2 validity intervals with exclusive end dates."""
    return save(
        history.versions(read_series(spark, data_dir)),
        f"{resolve_output_folder(spark, output_dir)}/stop_versions",
    )


def unstable_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stops that disappear and reappear or revert to an earlier name, which triggers redundant lookups."""
    return history.find_unstable_stops(read_series(spark, data_dir))


def code_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve chains of code changes to assign each physical stop one lineage ID across all its codes."""
    return history.build_code_lineages(recoded_stops(spark, data_dir))


def _state_partitioned_table(
    spark: SparkSession, path: str, fields: str
) -> PartitionedTable:
    return PartitionedTable(spark, path, f"{fields}, state int", "state")
