"""Job that migrates CSV snapshot files into the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from stopledger.functions.file_names import SNAPSHOT_PREFIX
from stopledger.operators import csv_files
from stopledger.sinks.files import save
from stopledger.sources.files import read_files
from stopledger.sources.split_files import read_split_csv
from stopledger.sources.tables import read_table, get_table_path
from stopledger.workspace import stage


def load_listings(
    spark: SparkSession,
    data_dir: str,
    *,
    input_path: str,
    snapshot_prefix: str = SNAPSHOT_PREFIX,
    large_files: bool = False,
) -> DataFrame:
    """Ingest a folder of CSV files into ``csv_files`` and ``stop_snapshots``, and return row counts by date.

    By default, files are limited to 2 GB. With ``large_files``, each snapshot file is split across tasks, so there is
    no size limit, and ``csv_files`` is not written. In both modes, invalid files and records are written to
    ``quarantine/csv_files`` with a reason. Raw data is never overwritten: the target tables must not already exist.
    """
    if large_files:
        files, split_records = read_split_csv(
            spark, input_path, f"{snapshot_prefix}_*.csv"
        )
    else:
        files = read_files(spark, input_path, "*.csv")
        split_records = None
        files.write.parquet(get_table_path(data_dir, "csv_files"))
    snapshot_files = csv_files.snapshot_files(files, snapshot_prefix)
    records = stage(csv_files.listing_records(snapshot_files, split_records))
    valid_rows = csv_files.snapshot_rows(records.filter("reason IS NULL"))
    valid_rows.write.parquet(
        get_table_path(data_dir, "stop_snapshots"), partitionBy="snapshot_date"
    )
    save(
        csv_files.quarantined(snapshot_files, records),
        f"{data_dir}/quarantine/csv_files",
    )
    return (
        read_table(spark, data_dir, "stop_snapshots").groupBy("snapshot_date").count()
    )
