"""Streaming jobs for the primary source: feed API responses and listing snapshots."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopledger.operators.downloads import DOWNLOAD_KEY, Downloads, with_record_count
from stopledger.operators.skew import salted_join
from stopledger.sinks.arrivals import MicroBatchTable
from stopledger.sinks.keyed import KeyedTable
from stopledger.sources.tables import stream_table
from stopledger.streaming.change_sets import ChangeSetStore
from stopledger.streaming.runner import run_stream
from stopledger.workspace import resolve_output_folder, stage

RECORD_FIELDS = (
    "snapshot_date date, download_id bigint, page_offset bigint, position int, code string, name string, "
    "street string, lat double, lon double"
)


def stream_snapshot_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update each date's change set as snapshot rows arrive, including late data.

    Per-key state cannot detect removals, which are missing rows, so rows are stored by date. A date's first batch
    rebuilds its change set and the next date's; later batches recompute only their own codes. While the stream runs,
    use ``ChangeSetStore.read`` for current rows. Once it ends, the plain table ``snapshot_stream/changes`` is current.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/snapshot_stream"
    snapshots = stream_table(spark, data_dir, "stop_snapshots", files_per_batch)
    store = ChangeSetStore(spark, folder)
    run_stream(snapshots, store.add, folder, poll_seconds)
    store.fold()
    return store.read()


def stream_api_downloads(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Assemble incoming API responses into downloads, and emit each download's records once it is complete.

    A newer valid response replaces its page. If the download then has no final page, its records are retracted.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/download_stream"
    responses = stream_table(spark, data_dir, "api_pages", files_per_batch)
    run_stream(responses, partial(_rebuild_downloads, folder), folder, poll_seconds)
    return (
        _get_records_table(spark, folder).read().filter(F.col("position").isNotNull())
    )


def _rebuild_downloads(folder: str, batch: DataFrame, batch_id: int) -> None:
    """Rebuild the downloads affected by the batch. Rows with a null position are tombstones that clear old records."""
    spark = batch.sparkSession
    counted_responses = with_record_count(batch)
    responses_table = MicroBatchTable(
        spark, f"{folder}/answers", counted_responses.schema
    )
    batch_dates = responses_table.add(counted_responses, batch_id)
    valid_responses = responses_table.read(batch_dates).filter(
        F.col("record_count").isNotNull()
    )
    affected_keys = stage(
        valid_responses.filter(F.col("batch_id") == batch_id)
        .select(*DOWNLOAD_KEY)
        .distinct()
    )
    records = Downloads(
        salted_join(valid_responses, affected_keys, DOWNLOAD_KEY, "left_semi")
    ).records()
    _get_records_table(spark, folder).upsert(
        records.unionByName(affected_keys, allowMissingColumns=True)
    )


def _get_records_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/records", RECORD_FIELDS, DOWNLOAD_KEY)
