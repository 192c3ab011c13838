"""The steps of a single reconciliation run, from a day's listing to its published version."""

import logging
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from functools import cached_property, partial
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stopledger.concurrency import SubmitFn, side_by_side
from stopledger.folders import Folder
from stopledger.functions import alias_columns
from stopledger.functions.times import timestamp_literal
from stopledger.operators.calendar import SnapshotCalendar, date_literal
from stopledger.operators.changes import (
    change_count_aggregates,
    change_priority,
    change_set,
    delta,
    select_lookup_candidates,
)
from stopledger.operators.corrections import (
    SECONDARY,
    correct_stops,
    correct_listing,
    patch_listing,
)
from stopledger.operators.lookups import (
    LookupSettings,
    LookupSource,
    run_lookups,
    resumable_run,
    saved_results,
)
from stopledger.operators.ranking import has_limit
from stopledger.operators.snapshots import SnapshotSeries, pair_listings
from stopledger.plans.inputs import read_recent_snapshots, site_or_stored
from stopledger.sinks.commits import Commit, committing, recover_interrupted_commit
from stopledger.sinks.partitioned import PartitionedTable, save_by_date
from stopledger.sinks.publication import Publication
from stopledger.sinks.run_log import RunLog
from stopledger.sources.tables import SCHEMAS, create_empty_df, get_table_path
from stopledger.workspace import resolve_output_folder, stage, stage_with_count

log = logging.getLogger(__name__)

WORKERS = 4


class RegisterContext(NamedTuple):
    """Context shared by all runs of a register: output folder, raw tables, lookup source and publication targets."""

    spark: SparkSession
    folder: str
    data_dir: str
    open_site: Callable[[], LookupSource]
    publication: Publication

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        site: LookupSource | None,
        as_csv: bool,
        export_path: str | None = None,
    ) -> Self:
        """Create the context for the register in ``output_dir``, first completing any interrupted commit."""
        folder = resolve_output_folder(spark, output_dir)
        if Folder(spark, folder).uri() == Folder(spark, data_dir).uri():
            raise ValueError(
                "output_dir must not be the data folder: the run would write into its raw tables."
            )
        recover_interrupted_commit(spark, folder)
        publication = Publication(spark, f"{folder}/published", as_csv, export_path)
        return cls(
            spark,
            folder,
            data_dir,
            partial(site_or_stored, spark, data_dir, site),
            publication,
        )

    def stored_before(self, day: date) -> SnapshotSeries:
        """Return the latest raw snapshot before ``day``, or an empty series if there are no raw snapshots."""
        if Folder(self.spark, get_table_path(self.data_dir, "stop_snapshots")).exists():
            return read_recent_snapshots(
                self.spark, self.data_dir, day - timedelta(1), count=1
            )
        return SnapshotSeries(
            create_empty_df(self.spark, SCHEMAS["stop_snapshots"]), SnapshotCalendar([])
        )


class ReconciliationResult(NamedTuple):
    """A run's materialized, uncommitted outputs, with the metrics (``figures``) observed while writing them."""

    snapshot: DataFrame
    changes: DataFrame
    results: DataFrame
    corrected: DataFrame
    figures: dict[str, Any]


OutputTaskFactory = Callable[
    [ReconciliationResult, Commit], Iterable[Callable[[], Any]]
]


class Run:
    """A reconciliation run for ``day``. All of its tables are committed atomically.

    Only a published run's snapshot can therefore become a comparison baseline, and changes detected by a failed run
    are detected again by the next one. Writes with no downstream dependencies run concurrently with the other steps.

    The raw snapshot, lookup results and log are written to the output folder's own raw tables, so other jobs can use
    it as their data folder. The baseline is the latest earlier snapshot in either the output or the input raw tables.
    A run reuses the lookups checkpointed by an interrupted run for the same day, but never those of a finished run.
    """

    # Set by _running() and only valid while the run is in progress.
    _commit: Commit
    _start: SubmitFn
    _lookup_folder: str

    def __init__(
        self,
        register: RegisterContext,
        day: date,
        settings: LookupSettings,
        limit: int | None = None,
        started_at: datetime | None = None,
    ):
        self._register = register
        self._spark = register.spark
        self._folder = register.folder
        self._day = day
        self._settings = settings
        self._limit = limit
        self._started_at = started_at or datetime.now(UTC)
        self.run_id = int(f"{self._started_at:%Y%m%d%H%M%S%f}") // 1000
        self.stamp = f"{day}_{self.run_id}"

        self._snapshots = self._own_table("stop_snapshots", "snapshot_date")
        self._log = RunLog(log)
        self._counted: list[Observation] = []
        self._key_count = 0

    def reconcile_names(
        self,
        listing_df: DataFrame,
        carry_forward: bool = False,
        deliveries: OutputTaskFactory | None = None,
    ) -> DataFrame:
        """Look up new and renamed stops, then publish and return the listing with names corrected from the website.

        With ``carry_forward``, unchanged stops keep the corrections published for the previous snapshot.
        ``deliveries`` builds additional write tasks, which become part of the same commit.
        """
        with self._running():
            snapshot_df, changes = self._compare(listing_df, change_set)
            self._start(
                self._save, changes.orderBy(change_priority(), "code"), "changes"
            )
            results = self._look_up(changes)
            results_future = self._start(self._record, results)
            corrections_df = results.select("code", "bus_description")
            if carry_forward and self.previous_date:
                corrections_df = corrections_df.union(
                    self._earlier_corrections().join(changes, "code", "left_anti")
                )
            corrected = self._publish(correct_listing(snapshot_df, corrections_df))
            if deliveries:
                run_result = ReconciliationResult(
                    snapshot_df,
                    changes,
                    results_future.result(),
                    corrected,
                    self._figures(),
                )
                for write_task in deliveries(run_result, self._commit):
                    self._start(write_task)
        return self._register.publication.read(self.stamp)

    def reconcile_delta(self, listing_df: DataFrame) -> DataFrame:
        """Look up the stops that differ in any column, correct that delta, and publish the patched listing."""
        with self._running():
            snapshot_df, changes = self._compare(listing_df, delta)
            self._start(self._save, changes, "delta")
            results = self._look_up(changes)
            self._start(self._record, results)
            self._publish(
                patch_listing(
                    snapshot_df,
                    self._save(correct_stops(changes, results), "corrected_delta"),
                )
            )
        return self._register.publication.read(self.stamp)

    def is_published(self) -> bool:
        """Return whether the run passed its commit point, regardless of any later failure."""
        recover_interrupted_commit(self._spark, self._folder)
        return self.stamp in self._register.publication.versions.finished()

    @property
    def previous_date(self) -> date | None:
        """The date of the baseline snapshot, or ``None`` on the first run."""
        return self._previous.calendar.last

    @cached_property
    def _previous(self) -> SnapshotSeries:
        input_series = self._register.stored_before(self._day)
        last_output_date = SnapshotCalendar(self._snapshots.finished()).before(
            self._day
        )
        if last_output_date and last_output_date >= (
            input_series.calendar.last or last_output_date
        ):
            return SnapshotSeries(
                self._snapshots.read([last_output_date]),
                SnapshotCalendar([last_output_date]),
            )
        return input_series

    @contextmanager
    def _running(self) -> Iterator[None]:
        """Set up the commit, thread pool and lookup checkpoint folder, and save the run log even on failure."""
        self._log.info(f"Run {self.stamp} started")
        try:
            with (
                resumable_run(
                    self._spark, f"{self._folder}/lookups/{self._day}"
                ) as self._lookup_folder,
                committing(self._spark, self._folder) as self._commit,
                side_by_side(self._spark) as self._start,
            ):
                yield
            self._log.info(f"Saved the corrected table as version {self.stamp}")
            self._log.info("Run completed successfully")
        except Exception:
            self._log.failure("Run failed")
            raise
        finally:
            self._own_table("run_logs", "run_id").replace(
                self._log.to_frame(self._spark), [self.run_id]
            )

    def _compare(
        self, listing_df: DataFrame, find_changes: Callable[[DataFrame], DataFrame]
    ) -> tuple[DataFrame, DataFrame]:
        """Write the day's snapshot while resolving the baseline concurrently; return the snapshot and its changes."""
        previous_future = self._start(lambda: self._previous.current_rows())
        load_metadata = {
            "snapshot_date": date_literal(self._day),
            "loaded_at": timestamp_literal(self._started_at),
        }
        with self._log.timed("Snapshot"):
            snapshot_df = self._snapshots.draft(
                listing_df.withColumns(load_metadata), [self._day], self._commit
            )
        self._log.info(f"Saved the snapshot of {self._day}")

        pairs_df = pair_listings(
            previous_future.result(), snapshot_df, self.previous_date, self._day
        )
        self._log.info(
            f"Comparing with {self.previous_date or 'nothing: this is the first run'}"
        )
        with self._log.timed("Comparison"):
            changes = stage(
                self._counting(
                    find_changes(pairs_df),
                    total_changes=F.count("code"),
                    **change_count_aggregates(),
                )
            )
        new_count, removed_count, total_count = map(
            self._figures().get, ("new_stops", "removed_stops", "total_changes")
        )
        self._log.info(
            f"Found {new_count} new, {total_count - new_count - removed_count} modified and {removed_count} removed stops"
        )
        self._key_count = total_count - removed_count
        return snapshot_df, changes

    def _look_up(self, changes: DataFrame) -> DataFrame:
        """Look up the changed stops. Lookups only enrich names, so on failure continue with the results saved so far."""
        keys_df = select_lookup_candidates(changes, self._limit).select("code")
        key_count = self._key_count
        if has_limit(self._limit):
            keys_df, key_count = stage_with_count(keys_df)
        if not key_count:
            return create_empty_df(self._spark, SCHEMAS["lookup_results"])
        try:
            with self._log.timed("Lookup"):
                return run_lookups(
                    keys_df,
                    self._register.open_site(),
                    self._lookup_folder,
                    self._settings,
                    key_count,
                )
        except Exception:
            self._log.failure(
                "The lookups failed; stops without an answer keep the feed's names"
            )
            return (
                saved_results(self._spark, self._lookup_folder)
                .read()
                .join(keys_df, "code", "left_semi")
            )

    def _record(self, results: DataFrame) -> DataFrame:
        """Append the results with IDs above the current maximum, which is found in the latest run that has results."""
        if not self._key_count:
            return results
        table = self._own_table("lookup_results", "run_id")
        max_ids = (
            table.read([run_id]).agg(F.max("result_id")).first()[0]
            for run_id in reversed(table.finished())
        )
        metadata_columns = {
            "result_id": F.monotonically_increasing_id()
            + (next(filter(None, max_ids), 0) + 1),
            "run_id": F.lit(self.run_id),
            "looked_up_at": F.greatest(
                "looked_up_at", timestamp_literal(self._started_at)
            ),
        }
        counts = {
            "lookup_successes": F.count_if("success"),
            "corrected_stops": F.count("bus_description"),
        }
        return table.draft(
            self._counting(results.withColumns(metadata_columns), **counts),
            [self.run_id],
            self._commit,
        )

    def _earlier_corrections(self) -> DataFrame:
        corrected = self._register.publication.newest_of(self.previous_date).filter(
            F.col("name_source") == SECONDARY
        )
        return corrected.select("code", "corrected_name").distinct()

    def _publish(self, corrected: DataFrame) -> DataFrame:
        """Write the new version, submit the writes of its copies, and return the version read back from storage."""
        publication = self._register.publication
        counts = {
            "total_rows": F.count("name_source"),
            "secondary_rows": F.count_if(F.col("name_source") == SECONDARY),
        }
        with self._log.timed("Publication"):
            version_df = publication.versions.draft(
                self._counting(corrected, **counts), [self.stamp], self._commit
            )
        for write_task in publication.copies(version_df, self.stamp, self._commit):
            self._start(write_task)
        return version_df

    def _counting(self, rows: DataFrame, **counts: Column) -> DataFrame:
        """Attach an observation that adds ``counts`` to the run's metrics when the DataFrame is written."""
        self._counted.append(observation := Observation())
        return rows.observe(observation, *alias_columns(counts))

    def _figures(self) -> dict[str, Any]:
        observed_metrics = {
            name: value
            for observation in self._counted
            for name, value in observation.get.items()
        }
        return {
            "previous_date": self.previous_date,
            "lookup_successes": 0,
            "corrected_stops": 0,
        } | observed_metrics

    def _save(self, rows: DataFrame, table_name: str) -> DataFrame:
        return save_by_date(
            rows, f"{self._folder}/{table_name}", [self._day], self._commit
        )

    def _own_table(self, name: str, partition_column: str) -> PartitionedTable:
        return PartitionedTable(
            self._spark,
            get_table_path(self._folder, name),
            SCHEMAS[name],
            partition_column,
        )
