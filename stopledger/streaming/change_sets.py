"""Incremental maintenance of per-date change sets, with cost proportional to the new rows, not the snapshot size.

The first batch for a date affects every stop: missing stops count as removed, and the next date has a new predecessor.
Both change sets are therefore fully recomputed. Later batches affect only their own codes, on their date and the next.
Those codes are reclassified and written as a *patch*, and patches are periodically compacted into the change sets.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stopledger.functions.codes import normalize_code
from stopledger.operators.calendar import SnapshotCalendar, filter_by_dates
from stopledger.operators.changes import detect_stop_changes, classify_stop_changes
from stopledger.operators.diff import pair_latest
from stopledger.operators.key_filter import KeyFilter
from stopledger.operators.ranking import get_latest_per_key
from stopledger.operators.snapshots import DETAIL_COLUMNS, SnapshotSeries
from stopledger.sinks.arrivals import MicroBatchTable
from stopledger.sinks.commits import committing, recover_interrupted_commit
from stopledger.sinks.drafts import StagingArea
from stopledger.sinks.partitioned import PartitionedTable
from stopledger.sources.tables import SCHEMAS
from stopledger.workspace import stage_with_metrics

CHANGE_FIELDS = (
    "snapshot_date date, previous_date date, code string, name string, street string, lat double, lon double, "
    "change_type string, old_name string"
)
STOP = ["snapshot_date", "code"]
PATCHES = "patches"
MAX_PATCHES = 32


class ChangeSetStore:
    """Merge-on-read store with raw rows in ``snapshots``, per-date change sets in ``changes``, and their ``patches``.

    Adding a batch is idempotent, regardless of where a previous attempt failed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        snapshot_schema = StructType.fromDDL(
            f"{SCHEMAS['stop_snapshots']}, normal_code string"
        )
        self._snapshots = MicroBatchTable(spark, f"{folder}/snapshots", snapshot_schema)
        self._changes = PartitionedTable(
            spark, f"{folder}/changes", CHANGE_FIELDS, "snapshot_date"
        )
        self._patches = PartitionedTable(
            spark,
            f"{folder}/{PATCHES}",
            f"{CHANGE_FIELDS}, batch_id bigint",
            "batch_id",
        )

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Store a micro-batch of ``stop_snapshots`` rows and update the affected change sets."""
        recover_interrupted_commit(self._spark, self._folder)
        batch_dates = self._snapshots.add(
            batch.withColumn("normal_code", normalize_code("code")), batch_id
        )
        calendar = SnapshotCalendar(self._snapshots.dates())
        existing_dates = [
            day
            for day in batch_dates
            if self._snapshots.has_other_batches(day, batch_id)
        ]
        rebuild_dates = _include_next_dates(
            set(batch_dates) - set(existing_dates), calendar
        )
        if rebuild_dates:
            series = SnapshotSeries(
                self._rows_behind(rebuild_dates, calendar), calendar
            )
            self._changes.replace(
                detect_stop_changes(series.pairs_on(rebuild_dates)).hint(
                    "rebalance", "snapshot_date"
                ),
                rebuild_dates,
            )
        if patch_dates := [
            day
            for day in _include_next_dates(set(existing_dates), calendar)
            if day not in rebuild_dates
        ]:
            self._patches.replace(
                self._verdicts(batch_id, patch_dates, calendar), [batch_id]
            )
            if len(self._patches.finished()) >= MAX_PATCHES:
                self.fold()

    def read(self) -> DataFrame:
        """Return all change sets with pending patches applied."""
        return (
            self._patched(self._changes.read())
            if self._patches.finished()
            else self._changes.read()
        )

    def fold(self) -> None:
        """Compact patches into their date partitions, so that ``changes`` is up to date when read as a plain table.

        Patches hold the full row state rather than a delta, so reapplying one after an interruption is safe.
        """
        with committing(self._spark, self._folder) as commit:
            if self._patches.finished():
                days = SnapshotCalendar.of(self._patches.read()).dates
                compacted = self._patched(self._changes.read(days))
                self._changes.draft(
                    compacted.hint("rebalance", "snapshot_date"), days, commit
                )
        StagingArea(self._spark, self._folder).retire(PATCHES)

    def _verdicts(
        self, batch_id: int, days: Sequence[date], calendar: SnapshotCalendar
    ) -> DataFrame:
        """Classify the stops on ``days`` whose latest before or after row is from this batch, even if unchanged.

        Stored rows for other codes are filtered out before the shuffle. If listings arrive sorted by code, most of
        those rows are never read, because their files fall outside the batch's code range.
        """
        snapshots = (
            self._rows_behind(days, calendar)
            .withColumn("code", F.col("normal_code"))
            .dropna(subset="code")
        )
        batch_codes = (
            snapshots.filter(F.col("batch_id") == batch_id).select("code").distinct()
        )
        staged_codes, metrics = stage_with_metrics(
            batch_codes,
            count=F.count("code"),
            lowest=F.min("code"),
            highest=F.max("code"),
        )
        in_range = snapshots.filter(
            F.col("code").between(metrics["lowest"], metrics["highest"])
        )
        snapshots = KeyFilter(staged_codes, metrics["count"]).candidates(in_range)

        previous_snapshots = filter_by_dates(
            snapshots.withColumn("snapshot_date", calendar.next_date()), days
        )
        pairs = pair_latest(
            previous_snapshots,
            filter_by_dates(snapshots, days),
            STOP,
            ["row_id"],
            [*DETAIL_COLUMNS, "batch_id"],
        )
        affected_pairs = pairs.filter(
            F.lit(batch_id).isin(F.col("before.batch_id"), F.col("after.batch_id"))
        )
        return classify_stop_changes(affected_pairs).withColumn(
            "previous_date", calendar.previous_date()
        )

    def _rows_behind(
        self, days: Sequence[date], calendar: SnapshotCalendar
    ) -> DataFrame:
        return self._snapshots.read(
            sorted({*days, *map(calendar.before, days)} - {None})
        )

    def _patched(self, changes: DataFrame) -> DataFrame:
        """Apply the latest patches, skipping any with a stale ``previous_date``, whose change set has been rebuilt."""
        previous_date = SnapshotCalendar(self._snapshots.dates()).previous_date()
        valid_patches = self._patches.read().filter(
            F.col("previous_date").eqNullSafe(previous_date)
        )
        latest_patches = get_latest_per_key(
            valid_patches, STOP, ["batch_id"], changes.drop(*STOP).columns
        ).dropna(subset="change_type")
        return (
            changes.join(valid_patches.select(*STOP), STOP, "left_anti")
            .unionByName(latest_patches)
            .select(*changes.columns)
        )


def _include_next_dates(days: set[date], calendar: SnapshotCalendar) -> list[date]:
    return sorted({*days, *map(calendar.after, days)} - {None})
