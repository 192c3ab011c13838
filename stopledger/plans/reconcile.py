"""End-to-end jobs that reconcile snapshots into the published register.

Each job publishes its outputs in a single atomic commit, so a failure leaves the published state unchanged. With
``export_path``, the latest register is also exported to that path as a single CSV file.
"""

import logging
import re
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopledger.operators.calendar import (
    SnapshotCalendar,
    date_literal,
    filter_by_dates,
)
from stopledger.operators.changes import (
    change_count_aggregates,
    change_set,
    sort_changes,
    select_lookup_candidates,
)
from stopledger.operators.corrections import (
    SECONDARY,
    get_corrections_by_run,
    get_latest_lookups_for_codes,
    correct_listing,
)
from stopledger.operators.downloads import Downloads, with_record_count
from stopledger.operators.lookups import (
    DEFAULT_BATCH_SIZE,
    LookupSettings,
    LookupSource,
    resumable_run,
    enrich_with_lookups,
)
from stopledger.plans.inputs import (
    iter_latest_dates,
    read_recent_snapshots,
    read_series,
    site_or_stored,
)
from stopledger.plans.run import WORKERS, RegisterContext, Run
from stopledger.sinks.commits import committing, recover_interrupted_commit
from stopledger.sinks.partitioned import PartitionedTable, save_by_date
from stopledger.sinks.publication import (
    PUBLISHED_COLUMNS,
    PUBLISHED_SCHEMA,
    VERSION_SCHEMA,
    Publication,
    export_register,
)
from stopledger.sources.tables import create_empty_df, read_table
from stopledger.workspace import resolve_output_folder, stage

log = logging.getLogger(__name__)

BACKFILL_DATES_PER_STEP = 16
BACKFILL_FIELDS = (
    "snapshot_date date, previous_date date, run_path string, new_stops bigint, renamed_stops bigint, "
    "removed_stops bigint, total_rows bigint, corrected_rows bigint"
)


def reconcile_stops(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
    site: LookupSource | None = None,
    workers: int = WORKERS,
    batch_size: int = DEFAULT_BATCH_SIZE,
    limit: int | None = None,
    keep_pages: bool = False,
    last_fallbacks: bool = False,
    as_csv: bool = False,
    export_path: str | None = None,
    carry_forward: bool = False,
) -> DataFrame:
    """Run the scheduled job: store the day's download, look up new and renamed stops and publish the corrected table.

    ``run_date`` defaults to the latest date with a complete download. Nothing is published if the download is empty
    or incomplete. Every source record is published; if the lookup for its code succeeded, ``corrected_name`` comes
    from the website, as recorded in ``name_source``. ``limit`` caps the number of lookups, and ``as_csv`` also
    publishes CSV editions.
    """
    download = _find_complete_download(spark, data_dir, run_date)
    if download is None:
        return create_empty_df(spark, VERSION_SCHEMA).select(*PUBLISHED_COLUMNS)
    day, snapshot = download
    settings = LookupSettings(workers, batch_size, keep_pages, last_fallbacks)
    run = Run(
        RegisterContext.at(spark, data_dir, output_dir, site, as_csv, export_path),
        day,
        settings,
        limit,
    )
    return run.reconcile_names(snapshot, carry_forward).select(*PUBLISHED_COLUMNS)


def reconcile_delta(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
    site: LookupSource | None = None,
    workers: int = WORKERS,
    batch_size: int = DEFAULT_BATCH_SIZE,
    limit: int | None = None,
    keep_pages: bool = False,
    last_fallbacks: bool = False,
    as_csv: bool = False,
    export_path: str | None = None,
) -> DataFrame:
    """Like ``reconcile_stops``, but a change in any column triggers a lookup, and the corrected delta is also saved."""
    download = _find_complete_download(spark, data_dir, run_date)
    if download is None:
        return create_empty_df(spark, VERSION_SCHEMA).select(*PUBLISHED_COLUMNS)
    day, snapshot = download
    settings = LookupSettings(workers, batch_size, keep_pages, last_fallbacks)
    run = Run(
        RegisterContext.at(spark, data_dir, output_dir, site, as_csv, export_path),
        day,
        settings,
        limit,
    )
    return run.reconcile_delta(snapshot).select(*PUBLISHED_COLUMNS)


def reconcile_first_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    site: LookupSource | None = None,
    workers: int = WORKERS,
    batch_size: int = DEFAULT_BATCH_SIZE,
    limit: int | None = None,
    keep_pages: bool = False,
    last_fallbacks: bool = False,
    as_csv: bool = False,
    export_path: str | None = None,
) -> DataFrame:
    """Run the initial load on the earliest stored snapshot. It has no predecessor, so every stop is looked up."""
    context = RegisterContext.at(spark, data_dir, output_dir, site, as_csv, export_path)
    series = read_series(spark, data_dir)
    day = series.calendar.first
    if day is None:
        log.warning("There is no stored listing: nothing is published")
        return create_empty_df(spark, VERSION_SCHEMA).drop("version")
    run = Run(
        context,
        day,
        LookupSettings(workers, batch_size, keep_pages, last_fallbacks),
        limit,
    )
    return run.reconcile_names(series.rows_on(day))


def reconcile_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    site: LookupSource | None = None,
    workers: int = WORKERS,
    batch_size: int = DEFAULT_BATCH_SIZE,
    dates_per_step: int = BACKFILL_DATES_PER_STEP,
    export_path: str | None = None,
) -> DataFrame:
    """Reconcile and publish every stored date, and report each date's changes, corrections and ``run_path``.

    Dates are processed in batches to share scans and shuffles, and each code is looked up once for all of them. A
    batch's changes, versions and reports are committed atomically, and a restart skips dates that already have a
    report. Lookup results are cached only until the backfill completes, so the next backfill fetches them again.
    """
    series = read_series(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    site, settings = site_or_stored(spark, data_dir, site), LookupSettings(
        workers, batch_size
    )
    publication = Publication(spark, f"{folder}/published", export_path=export_path)
    reports = PartitionedTable(
        spark, f"{folder}/backfill", BACKFILL_FIELDS, "snapshot_date"
    )

    def reconcile_batch(days: Sequence[date], lookup_folder: str) -> None:
        with committing(spark, folder) as commit:
            changes = sort_changes(change_set(series.pairs_on(days)))
            changes = save_by_date(changes, f"{folder}/changes", days, commit)
            lookup_keys = select_lookup_candidates(changes).select(
                "code", "snapshot_date"
            )
            corrections = stage(
                enrich_with_lookups(lookup_keys, site, lookup_folder, settings).select(
                    *lookup_keys.columns, "bus_description"
                )
            )
            corrected = correct_listing(
                filter_by_dates(series.rows, days), corrections, lookup_keys.columns
            )
            published = publication.draft_dates(corrected, days, commit)
            reports.draft(
                _build_backfill_report(changes, published, series.calendar, days),
                days,
                commit,
            )

    recover_interrupted_commit(spark, folder)
    with resumable_run(spark, f"{folder}/lookups/backfill") as lookup_folder:
        for date_batch in SnapshotCalendar(
            _find_pending_dates(series.calendar, reports)
        ).in_steps(dates_per_step):
            reconcile_batch(date_batch, lookup_folder)
    return reports.read(series.calendar.dates)


def publish_versions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    only_date: date | None = None,
    export_path: str | None = None,
) -> DataFrame:
    """Publish every stored date, or ``only_date``, with point-in-time corrections from the saved lookups.

    A new or renamed stop takes the name from its latest valid lookup between its snapshot date and the next one.
    """
    series = read_series(spark, data_dir)
    days = series.calendar.only(only_date)
    corrections = stage(
        get_corrections_by_run(
            series, read_table(spark, data_dir, "lookup_results"), days
        )
    )
    corrected = correct_listing(
        filter_by_dates(series.rows, days), corrections, ["code", "snapshot_date"]
    )
    folder = resolve_output_folder(spark, output_dir)
    publication = Publication(spark, f"{folder}/published", export_path=export_path)
    with committing(spark, folder) as commit:
        publication.draft_dates(corrected, days, commit)
    is_latest = F.col("snapshot_date") == date_literal(series.calendar.last)
    return publication.read_dates(days).withColumn("is_latest", is_latest)


def publish_register_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    stamp: str | None = None,
    export_path: str | None = None,
) -> DataFrame:
    """Publish the current snapshot, corrected by all saved lookups, as a stamped CSV edition and then as ``latest``.

    ``stamp`` defaults to the snapshot date plus the current UTC timestamp. Editions with other stamps are retained,
    and a failed publish leaves all editions unchanged. Returns the records of both editions, read back from storage.
    Nothing is published if there is no snapshot.
    """
    series = read_recent_snapshots(spark, data_dir, count=1)
    folder = resolve_output_folder(spark, output_dir)
    if series.calendar.last is None:
        log.warning("There is no stored listing: nothing is published")
        return create_empty_df(
            spark, f"edition string, record_no bigint, {PUBLISHED_SCHEMA}"
        )
    stamp = stamp or f"{series.calendar.last}_{datetime.now(UTC):%Y%m%d%H%M%S}"
    if not re.fullmatch(r"[\w.-]+", stamp):
        raise ValueError(f"The stamp {stamp!r} can't be part of a folder's name.")
    snapshot = series.current_rows()
    register = stage(
        correct_listing(
            snapshot,
            get_latest_lookups_for_codes(
                snapshot, read_table(spark, data_dir, "lookup_results")
            ),
        )
    )
    editions = Publication(spark, f"{folder}/published").editions
    with committing(spark, folder) as commit:
        editions.write(register, stamp, commit)
        if export_path:
            export_register(register, export_path, commit)
    return editions.read(stamp)


def _find_complete_download(
    spark: SparkSession, data_dir: str, run_date: date | None
) -> tuple[date, DataFrame] | None:
    """Return the date and snapshot of the download for ``run_date``, or None if it is incomplete.

    Without ``run_date``, use the latest complete download. Dates are checked one at a time, newest first, so older
    API responses are never parsed.
    """
    responses = read_table(spark, data_dir, "api_pages")
    for day in (
        [run_date] if run_date else iter_latest_dates(spark, data_dir, "api_pages")
    ):
        downloads = Downloads(with_record_count(filter_by_dates(responses, [day])))
        if downloads.is_complete:
            return day, downloads.listing(day)
    log.warning(
        "No complete download for %s: nothing is published", run_date or "any day"
    )
    return None


def _find_pending_dates(
    calendar: SnapshotCalendar, reports: PartitionedTable
) -> list[date]:
    """Return the dates that have no report, or whose previous date has changed due to a late-arriving snapshot."""
    processed_pairs = set(
        map(tuple, reports.read().select("previous_date", "snapshot_date").collect())
    )
    return [
        day
        for day in calendar.dates
        if (calendar.before(day), day) not in processed_pairs
    ]


def _build_backfill_report(
    changes: DataFrame,
    published: DataFrame,
    calendar: SnapshotCalendar,
    days: Sequence[date],
) -> DataFrame:
    aggregates = change_count_aggregates() | {
        "total_rows": F.count("row_id"),
        "corrected_rows": F.count_if(F.col("name_source") == SECONDARY),
    }
    run_path = (
        F.when(calendar.previous_date().isNull(), "first_run")
        .when(F.col("new_stops") + F.col("renamed_stops") > 0, "normal")
        .when(F.col("removed_stops") > 0, "removals_only")
        .otherwise("no_changes")
    )
    totals = SnapshotCalendar(days).totals(
        changes.unionByName(published, allowMissingColumns=True), **aggregates
    )
    return totals.select(
        "snapshot_date",
        calendar.previous_date().alias("previous_date"),
        run_path.alias("run_path"),
        *aggregates,
    )
