"""Scheduler entry point: the end-to-end job that downloads the feed and publishes the register and its reports."""

import logging
from collections.abc import Callable, Iterator
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stopledger.operators import monitoring, reports
from stopledger.operators.calendar import (
    SnapshotCalendar,
    date_literal,
    filter_by_dates,
)
from stopledger.operators.changes import change_priority
from stopledger.operators.downloads import FEED_FIELDS, Downloads, with_record_count
from stopledger.operators.extraction import RECORD_COLUMNS
from stopledger.operators.lookups import (
    DEFAULT_BATCH_SIZE,
    LookupSettings,
    LookupSource,
    resumable_run,
)
from stopledger.plans.inputs import read_calendar
from stopledger.plans.live import create_live_feed, build_download_requests
from stopledger.plans.reports import write_digest, write_report
from stopledger.plans.run import WORKERS, ReconciliationResult, RegisterContext, Run
from stopledger.sinks.commits import Commit
from stopledger.sinks.partitioned import PartitionedTable, export_by_date, save_by_date
from stopledger.sources.tables import read_table
from stopledger.workspace import releasing_scratch

log = logging.getLogger(__name__)

OUTCOME_FIELDS = (
    "snapshot_date date, published boolean, latest_date date, previous_date date, new_stops bigint, "
    "renamed_stops bigint, removed_stops bigint, lookup_successes bigint, total_rows bigint, corrected_rows bigint, "
    "correction_pct double, failure string"
)
COUNT_FIELDS = (
    "snapshot_date date, new_stops bigint, renamed_stops bigint, removed_stops bigint, total_changes bigint, "
    "lookup_successes bigint, corrected_stops bigint, total_rows bigint, secondary_rows bigint"
)


def scheduled_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
    feed_url: str | None = None,
    access_key_file: str | None = None,
    credentials_file: str | None = None,
    listings: int = 1,
    site: LookupSource | None = None,
    workers: int = WORKERS,
    batch_size: int = DEFAULT_BATCH_SIZE,
    limit: int | None = None,
    keep_pages: bool = False,
    last_fallbacks: bool = False,
    export_path: str | None = None,
) -> DataFrame:
    """Download, reconcile, publish and report for ``run_date``, or otherwise for each date in ``api_pages`` in order.

    If ``feed_url`` is set, the day's listing (today's by default) is downloaded as in ``fetch_feed``. Each run compares
    against the latest earlier snapshot, also exports its snapshot, changes, lookup results and the register as CSV,
    and writes its own reports. ``export_path`` additionally exports the register to that single CSV file. An
    interrupted run resumes from its checkpointed pages and lookups; any other run fetches them again.

    Returns one row per run. The rows are also stored in ``reports/runs``, with a ``failure`` message for runs that
    published nothing. Such a run modifies no other table except its log, and processing continues with the next date.
    If only one date is processed, any exception is re-raised.
    """
    register = RegisterContext.at(
        spark, data_dir, output_dir, site, as_csv=True, export_path=export_path
    )
    settings = LookupSettings(workers, batch_size, keep_pages, last_fallbacks)
    feed = (
        create_live_feed(feed_url, access_key_file, credentials_file, workers)
        if feed_url
        else None
    )
    days = (
        [run_date or date.today()]
        if run_date or feed
        else read_calendar(spark, data_dir, "api_pages").dates
    )
    outcomes_table = _outcomes_table(register)

    def record_failure(day: date, message: str) -> None:
        outcome = {
            "published": False,
            "latest_date": register.publication.latest_date(day),
            "failure": message,
        }
        outcomes_table.replace(
            _create_single_row_df(spark, OUTCOME_FIELDS, outcome), [day]
        )

    def download_and_reconcile(run: Run, day: date) -> None:
        with resumable_run(
            spark, f"{register.folder}/downloads/{day}"
        ) as download_folder, releasing_scratch(spark):
            if feed:
                responses_df = feed.download(
                    build_download_requests(spark, day, listings), download_folder
                )
            else:
                responses_df = filter_by_dates(
                    read_table(spark, data_dir, "api_pages"), [day]
                )
            downloads = Downloads(with_record_count(responses_df))
            if downloads.is_complete:
                run.reconcile_names(
                    downloads.listing(day),
                    deliveries=partial(_build_output_tasks, register, day),
                )
            else:
                log.warning("No complete download for %s: nothing is published", day)
                record_failure(day, "The download is empty or incomplete.")

    for day in days:
        run = Run(register, day, settings, limit)
        try:
            download_and_reconcile(run, day)
        except Exception as exc:
            if not run.is_published():
                record_failure(day, f"{type(exc).__name__}: {exc}")
            if len(days) == 1:
                raise
            log.exception("The run for %s ended with an error", day)
    return outcomes_table.read(days).drop("failure")


def _build_output_tasks(
    register: RegisterContext, day: date, run: ReconciliationResult, commit: Commit
) -> Iterator[Callable[[], Any]]:
    """Yield independent tasks that write a run's CSV exports, reports and outcome to its date partition."""
    folder = register.folder
    csv_exports = {
        "snapshots": run.snapshot.orderBy("row_id").select(*FEED_FIELDS),
        "changes": run.changes.orderBy(change_priority(), "code"),
        "lookup_results": run.results.select("code", *RECORD_COLUMNS, "looked_up_at"),
    }
    for name, df in csv_exports.items():
        dated_df = df.withColumn("snapshot_date", date_literal(day))
        yield partial(
            export_by_date, dated_df, f"{folder}/csv/{name}", [day], "csv", commit
        )
    for report in (
        reports.ALL_CHANGES_REPORT,
        reports.NEW_STOPS_REPORT,
        reports.RENAMED_STOPS_REPORT,
    ):
        yield partial(
            write_report, report, report.select(run.changes), folder, [day], commit
        )
    yield partial(
        write_digest,
        reports.build_digest(run.changes, SnapshotCalendar([day])),
        folder,
        [day],
        commit,
    )

    statistics_df = monitoring.with_rates(
        _create_single_row_df(
            register.spark, COUNT_FIELDS, run.figures | {"snapshot_date": day}
        )
    )
    yield partial(
        save_by_date, statistics_df, f"{folder}/reports/statistics", [day], commit
    )
    outcome_columns = {
        "published": F.lit(True),
        "latest_date": date_literal(day),
        "previous_date": date_literal(run.figures["previous_date"]),
        "corrected_rows": F.col("secondary_rows"),
        "failure": F.lit(None).cast("string"),
    }
    yield partial(
        _outcomes_table(register).draft,
        statistics_df.withColumns(outcome_columns),
        [day],
        commit,
    )


def _outcomes_table(register: RegisterContext) -> PartitionedTable:
    return PartitionedTable(
        register.spark,
        f"{register.folder}/reports/runs",
        OUTCOME_FIELDS,
        "snapshot_date",
    )


def _create_single_row_df(spark: SparkSession, fields: str, values: dict) -> DataFrame:
    schema = StructType.fromDDL(fields)
    columns = (
        F.lit(values.get(field.name)).cast(field.dataType).alias(field.name)
        for field in schema
    )
    return spark.range(1, numPartitions=1).select(*columns)
