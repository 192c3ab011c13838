"""Jobs that ingest raw API responses and directories of CSV files into dated snapshots."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopledger.functions.file_names import KEY_LIST_PREFIX, SNAPSHOT_PREFIX
from stopledger.operators import csv_files
from stopledger.operators.calendar import SnapshotCalendar, filter_by_dates
from stopledger.operators.downloads import COMPLETE, Downloads, with_record_count
from stopledger.sinks.files import save
from stopledger.sinks.partitioned import save_by_date
from stopledger.sources.split_files import read_split_csv
from stopledger.sources.tables import read_table
from stopledger.workspace import resolve_output_folder, stage

log = logging.getLogger(__name__)


def ingest_api_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    only_date: date | None = None,
) -> DataFrame:
    """Write a snapshot for each fully downloaded date, optionally restricted to ``only_date``.

    Dates with refused, empty or truncated downloads are skipped; the ``download_days`` report lists their status.
    """
    output_root = resolve_output_folder(spark, output_dir)
    responses_df = read_table(spark, data_dir, "api_pages")
    downloads = Downloads(
        with_record_count(
            filter_by_dates(responses_df, [only_date]) if only_date else responses_df
        )
    )
    daily_status_df = stage(downloads.days())
    status_by_date = dict(daily_status_df.select("snapshot_date", "status").collect())
    save_by_date(
        daily_status_df, f"{output_root}/reports/download_days", list(status_by_date)
    )
    for day, status in sorted(status_by_date.items()):
        if status != COMPLETE:
            log.warning("No snapshot for %s: its download is %s", day, status)
    complete_dates = [
        day for day, status in status_by_date.items() if status == COMPLETE
    ]
    return save_by_date(
        downloads.records(complete_dates),
        f"{output_root}/feed_snapshots",
        complete_dates,
    )


def download_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each download as complete, refused, empty or truncated, and report the offset to resume from."""
    return _read_downloads(spark, data_dir).audit()


def download_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which dates are ready for ingestion and how many incomplete downloads block the others."""
    return _read_downloads(spark, data_dir).days()


def download_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the attempt count and running record total for each page of each download."""
    return _read_downloads(spark, data_dir).progress()


def import_snapshot_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    prefix: str = SNAPSHOT_PREFIX,
    input_path: str | None = None,
) -> DataFrame:
    """Load ``<prefix>_DDMMYYYY.csv`` snapshots into a date-partitioned table, preserving string values verbatim.

    Files come from the ``csv_files`` table, or from ``input_path``, where files of any size are split across tasks.
    Files with missing columns and records with the wrong field count are quarantined with a reason.
    """
    output_root = resolve_output_folder(spark, output_dir)
    if input_path:
        files_df, split_records = read_split_csv(spark, input_path, f"{prefix}_*.csv")
    else:
        files_df = read_table(spark, data_dir, "csv_files")
        split_records = None
    snapshot_files_df = csv_files.snapshot_files(files_df, prefix)
    columns = ["file_path", "record_no", "snapshot_date", *csv_files.SNAPSHOT_COLUMNS]
    rejected_record_col = F.when(F.col("reason").isNotNull(), F.col("record")).alias(
        "record"
    )
    records_df = stage(
        csv_files.listing_records(snapshot_files_df, split_records).select(
            *columns, "reason", rejected_record_col
        )
    )
    save(
        csv_files.quarantined(snapshot_files_df, records_df),
        f"{output_root}/quarantine/csv_files",
    )

    valid_df = records_df.filter(F.col("reason").isNull()).select(*columns)
    return save_by_date(
        valid_df,
        f"{output_root}/imported_snapshots",
        SnapshotCalendar.of(snapshot_files_df).dates,
    )


def file_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot_prefix: str = SNAPSHOT_PREFIX,
    key_list_prefix: str = KEY_LIST_PREFIX,
) -> DataFrame:
    """Classify each stored file as a snapshot, key list or other, and parse the timestamp from its name."""
    return csv_files.catalog(
        read_table(spark, data_dir, "csv_files"), snapshot_prefix, key_list_prefix
    )


def latest_snapshot_files(
    spark: SparkSession, data_dir: str, *, prefix: str = SNAPSHOT_PREFIX
) -> DataFrame:
    """Return each folder's latest two snapshot files by date. As strings, ``31122023`` sorts after ``08012024``."""
    return csv_files.newest_by_folder(
        csv_files.snapshot_files(read_table(spark, data_dir, "csv_files"), prefix)
    )


def _read_downloads(spark: SparkSession, data_dir: str) -> Downloads:
    return Downloads(with_record_count(read_table(spark, data_dir, "api_pages")))
