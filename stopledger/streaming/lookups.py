"""Streaming jobs for the secondary source: lookup requests and lookup results."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopledger.operators.corrections import (
    LOOKUP_ORDER,
    get_latest_lookups,
    with_provenance,
)
from stopledger.operators.lookups import (
    DEFAULT_BATCH_SIZE,
    DEFAULT_WORKERS,
    LookupSettings,
    LookupSource,
    enrich_with_lookups,
)
from stopledger.operators.snapshots import DETAIL_COLUMNS, filter_valid_codes
from stopledger.plans.inputs import read_series, site_or_stored
from stopledger.plans.lookups import RUN_RESULT_FIELDS
from stopledger.sinks.keyed import KeyedTable
from stopledger.sinks.partitioned import PartitionedTable
from stopledger.sinks.publication import PUBLISHED_SCHEMA
from stopledger.sources.tables import SCHEMAS, create_empty_df, stream_table
from stopledger.streaming.runner import run_stream
from stopledger.streaming.state import deduplicate_stream
from stopledger.workspace import resolve_output_folder, stage

CORRECTED_FIELDS = f"{PUBLISHED_SCHEMA}, result_id bigint, looked_up_at timestamp_ntz"


def stream_lookups(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    site: LookupSource | None = None,
    workers: int = DEFAULT_WORKERS,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Process lookup requests as they arrive, deduplicated so that each code is looked up once per run.

    An interrupted batch resumes from its last saved results.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/lookup_stream"
    site, settings = site_or_stored(spark, data_dir, site), LookupSettings(
        workers, batch_size
    )
    results = PartitionedTable(
        spark, f"{folder}/results", f"{RUN_RESULT_FIELDS}, batch_id bigint", "batch_id"
    )

    def look_up_batch(keys: DataFrame, batch_id: int) -> None:
        results.replace(
            enrich_with_lookups(
                keys, site, f"{folder}/lookups/batch-{batch_id}", settings
            ),
            [batch_id],
        )

    requests = filter_valid_codes(
        stream_table(spark, data_dir, "lookup_requests", files_per_batch)
    )
    run_stream(
        deduplicate_stream(requests.select("run_id", "code")),
        look_up_batch,
        folder,
        poll_seconds,
    )
    return results.read().drop("batch_id")


def stream_corrected_stops(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update the current stops as lookup results arrive. A late-arriving result never overwrites a newer one.

    Each snapshot has its own table and checkpoint, so a new snapshot reprocesses all results.
    """
    series = read_series(spark, data_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/correction_stream/{series.calendar.last}"
    table = KeyedTable(spark, f"{folder}/stops", CORRECTED_FIELDS, ["code"])
    if not table.exists():
        empty_lookups = _get_latest_results(
            create_empty_df(spark, SCHEMAS["lookup_results"])
        )
        table.upsert(
            with_provenance(series.current_stops().join(empty_lookups, "code", "left"))
        )
    results = stream_table(spark, data_dir, "lookup_results", files_per_batch)
    run_stream(results, partial(_upsert_results, table), folder, poll_seconds)
    return table.read().drop("looked_up_at")


def _upsert_results(table: KeyedTable, results: DataFrame, _batch_id: int) -> None:
    """Upsert only the stops that have a newer lookup result, which makes replaying a batch idempotent."""
    stops = table.read().select(
        "code", *DETAIL_COLUMNS, F.struct(*LOOKUP_ORDER).alias("applied")
    )
    updates = stops.join(stage(_get_latest_results(results)), "code").filter(
        F.struct(*LOOKUP_ORDER) > F.col("applied")
    )
    table.upsert(with_provenance(updates))


def _get_latest_results(results: DataFrame) -> DataFrame:
    return get_latest_lookups(results, ["bus_description", *LOOKUP_ORDER])
