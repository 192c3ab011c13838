"""Input readers shared across jobs."""

from collections.abc import Iterator
from datetime import date
from itertools import islice

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from stopledger.folders import Folder
from stopledger.operators.calendar import (
    SnapshotCalendar,
    date_literal,
    filter_by_dates,
)
from stopledger.operators.lookups import LookupSource
from stopledger.operators.snapshots import SnapshotSeries
from stopledger.sinks.arrivals import DATE_PARTITION_PREFIX
from stopledger.sources.footers import iter_snapshot_dates_desc
from stopledger.sources.site import StoredSite
from stopledger.sources.tables import read_table, get_table_path


def read_calendar(spark: SparkSession, data_dir: str, table: str) -> SnapshotCalendar:
    """Return a raw table's snapshot dates. Date-partitioned tables use the partition names, avoiding a scan."""
    return _read_calendar_from_partitions(
        spark, data_dir, table
    ) or SnapshotCalendar.of(read_table(spark, data_dir, table))


def iter_latest_dates(
    spark: SparkSession, data_dir: str, table: str, until: date | None = None
) -> Iterator[date]:
    """Iterate over a raw table's snapshot dates up to ``until``, latest first. Taking a few avoids a full scan."""
    if calendar := _read_calendar_from_partitions(
        spark, data_dir, table, until or date.max
    ):
        return reversed(calendar.dates)
    return iter_snapshot_dates_desc(
        spark, get_table_path(data_dir, table), until or date.max
    )


def read_recent_snapshots(
    spark: SparkSession, data_dir: str, until: date | None = None, count: int = 2
) -> SnapshotSeries:
    """Read the latest ``count`` snapshots, optionally limited to dates on or before ``until``."""
    dates = list(
        islice(iter_latest_dates(spark, data_dir, "stop_snapshots", until), count)
    )
    return SnapshotSeries(
        filter_by_dates(read_table(spark, data_dir, "stop_snapshots"), dates),
        SnapshotCalendar(dates),
    )


def read_series(
    spark: SparkSession, data_dir: str, until: date | None = None
) -> SnapshotSeries:
    """Read all snapshots, optionally limited to dates on or before ``until``."""
    snapshots_df = read_table(spark, data_dir, "stop_snapshots")
    calendar = _read_calendar_from_partitions(
        spark, data_dir, "stop_snapshots", until or date.max
    )
    return SnapshotSeries(
        (
            snapshots_df.filter(F.col("snapshot_date") <= date_literal(until))
            if until
            else snapshots_df
        ),
        calendar,
    )


def site_or_stored(
    spark: SparkSession, data_dir: str, site: LookupSource | None
) -> LookupSource:
    """Return ``site`` if given, otherwise a lookup source backed by the stored website pages."""
    return site or StoredSite(read_table(spark, data_dir, "stop_pages"))


def _read_calendar_from_partitions(
    spark: SparkSession, data_dir: str, table: str, until: date = date.max
) -> SnapshotCalendar | None:
    """Return the dates of partitions that contain data files, or ``None`` if the table isn't partitioned by date."""
    path = get_table_path(data_dir, table)
    partition_names = list(Folder(spark, path).names(f"{DATE_PARTITION_PREFIX}*"))
    non_empty_partitions = (
        name
        for name in partition_names
        if any(
            file_name[0] not in "._"
            for file_name in Folder(spark, f"{path}/{name}").names()
        )
    )
    dates = (
        date.fromisoformat(name.removeprefix(DATE_PARTITION_PREFIX))
        for name in non_empty_partitions
    )
    return (
        SnapshotCalendar(day for day in dates if day <= until)
        if partition_names
        else None
    )
