"""Change detection jobs over the stored snapshots.

In jobs that compare the current snapshot with the previous one, ``run_date`` selects an earlier snapshot as current.

With ``store_dir``, a job reads from that ``StopStore`` instead of the raw snapshots, after refreshing any required
dates that are missing or stale. The output is identical, but each snapshot is shuffled only once, no matter how often
it is compared.
"""

from collections.abc import Iterable
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopledger.operators import changes
from stopledger.operators.calendar import date_literal, filter_by_dates
from stopledger.operators.lookups import DEFAULT_BATCH_SIZE
from stopledger.operators.ranking import sort_globally, has_limit
from stopledger.operators.snapshots import pair_listings
from stopledger.plans.inputs import (
    iter_latest_dates,
    read_recent_snapshots,
    read_series,
)
from stopledger.sinks.files import export
from stopledger.sinks.partitioned import PartitionedTable, save_by_date
from stopledger.sinks.stop_store import StopStore
from stopledger.sources.tables import read_table
from stopledger.workspace import resolve_output_folder, stage_with_count

BOTH_DATES = ("snapshot_date", "previous_date")
WORKLIST_LIMIT = 100
STORE = "stop_store"
# Limit the batch size, since each date adds a join to the query plan.
STORED_DATES_PER_STEP = 32


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
    baseline_date: date | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Detect stops added, renamed or removed since the previous snapshot and write the change set.

    Codes are normalized and names are trimmed before comparison. Set ``baseline_date`` to compare against a
    different snapshot.
    """
    pairs_df, dates = _load_current_pairs(
        spark, data_dir, run_date, store_dir, baseline_date
    )
    changes_df = changes.sort_changes(changes.change_set(pairs_df))
    return save_by_date(
        changes_df, f"{resolve_output_folder(spark, output_dir)}/changes", dates
    ).drop(*BOTH_DATES)


def change_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Write the change sets for all dates in one job. A stop that reappears is reported as removed, then as new."""
    series = read_series(spark, data_dir)
    path = f"{resolve_output_folder(spark, output_dir)}/changes"
    dates = series.calendar.dates
    if not (store_dir and dates):
        return save_by_date(
            changes.sort_changes(changes.change_set(series.pairs())), path, dates
        )
    store = StopStore(spark, store_dir)
    store.refresh(series.rows, dates)
    for date_batch in series.calendar.in_steps(STORED_DATES_PER_STEP):
        changes_df = changes.change_set(store.pairs_on(date_batch, series.calendar))
        save_by_date(changes.sort_changes(changes_df), path, date_batch)
    return PartitionedTable(spark, path, changes_df.schema, "snapshot_date").read(dates)


def multi_column_diff(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Detect stops that are new or changed in any column since the previous snapshot and write the delta."""
    pairs_df, dates = _load_current_pairs(spark, data_dir, run_date, store_dir)
    return save_by_date(
        changes.delta(pairs_df),
        f"{resolve_output_folder(spark, output_dir)}/delta",
        dates,
    ).drop(*BOTH_DATES)


def store_stops(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    only_date: date | None = None,
) -> DataFrame:
    """Write the stops for all dates, or ``only_date``, to ``stop_store``, bucketed and sorted by code, and return them.

    Only dates that are new or have gained rows are written. Pass the directory to the diff jobs as ``store_dir``.
    """
    series = read_series(spark, data_dir)
    store = StopStore(spark, f"{resolve_output_folder(spark, output_dir)}/{STORE}")
    dates = series.calendar.only(only_date)
    store.refresh(series.rows, dates)
    return store.read(dates)


def bucketed_snapshot_diff(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run the daily ``snapshot_diff`` with a store under ``output_dir``, so only the new snapshot is shuffled."""
    output_root = resolve_output_folder(spark, output_dir)
    return snapshot_diff(
        spark, data_dir, output_dir=output_root, store_dir=f"{output_root}/{STORE}"
    )


def bucketed_multi_column_diff(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run the daily ``multi_column_diff`` with a store under ``output_dir``, which other diff jobs can share."""
    output_root = resolve_output_folder(spark, output_dir)
    return multi_column_diff(
        spark, data_dir, output_dir=output_root, store_dir=f"{output_root}/{STORE}"
    )


def bucketed_change_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run ``change_history`` with a store under ``output_dir``, so reruns avoid reshuffling the history."""
    output_root = resolve_output_folder(spark, output_dir)
    return change_history(
        spark, data_dir, output_dir=output_root, store_dir=f"{output_root}/{STORE}"
    )


def changed_attribute(
    spark: SparkSession,
    data_dir: str,
    *,
    attribute: str = "name",
    run_date: date | None = None,
) -> DataFrame:
    """Return the old and new ``name`` or ``street`` for stops where it changed since the previous snapshot."""
    return changes.detect_text_changes(
        read_recent_snapshots(spark, data_dir, run_date).current_pairs([attribute]),
        attribute,
    )


def diff_against_baseline(
    spark: SparkSession, data_dir: str, *, baseline_date: date | None = None
) -> DataFrame:
    """Diff each later snapshot against a baseline, by default the earliest. Reverted changes no longer appear."""
    series = read_series(spark, data_dir)
    _require_stored_snapshot(baseline_date, series.calendar.dates)
    baseline = baseline_date or series.calendar.first
    return changes.detect_stop_changes(series.pairs_with(baseline, ["name"])).select(
        "snapshot_date",
        date_literal(baseline).alias("baseline_date"),
        "code",
        "change_type",
        "name",
        "old_name",
    )


def field_changes_with_tolerance(
    spark: SparkSession, data_dir: str, *, tolerance: float = changes.POSITION_TOLERANCE
) -> DataFrame:
    """Flag the columns that changed between consecutive snapshots, ignoring coordinate drift within ``tolerance``."""
    return changes.detect_field_changes(read_series(spark, data_dir).pairs(), tolerance)


def rename_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify renames as cosmetic (e.g. case or whitespace only) or substantive."""
    return changes.classify_renames(read_series(spark, data_dir).pairs(["name"]))


def moved_stops(
    spark: SparkSession,
    data_dir: str,
    *,
    min_distance_m: float = changes.MIN_MOVE_DISTANCE_M,
) -> DataFrame:
    """Detect stops that moved between consecutive snapshots, treating moves below ``min_distance_m`` as noise."""
    return changes.detect_relocations(
        read_series(spark, data_dir).pairs(["lat", "lon"]), min_distance_m
    )


def recoded_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect code changes by matching removed stops to added stops on a unique name and street."""
    return changes.detect_code_changes(
        read_series(spark, data_dir).pairs(["name", "street"])
    )


def lookup_worklist(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Build a numbered, batched lookup worklist of new stops followed by renamed stops, and export its keys as CSV."""
    changes_df = changes.detect_stop_changes(
        read_recent_snapshots(spark, data_dir, run_date).current_pairs(["name"])
    )
    worklist_df = changes.build_worklist(changes_df)
    export(
        sort_globally(worklist_df, "position").select("code"),
        f"{resolve_output_folder(spark, output_dir)}/worklist",
        "csv",
    )
    return worklist_df.withColumn("batch_no", F.ceil(F.col("position") / batch_size))


def limited_worklist(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date | None = None,
    limit: int | None = WORKLIST_LIMIT,
) -> DataFrame:
    """Return the first ``limit`` worklist keys and the number of omitted keys. Zero or less disables the limit."""
    changes_df = changes.detect_stop_changes(
        read_recent_snapshots(spark, data_dir, run_date).current_pairs(["name"])
    )
    candidates_df, candidate_count = stage_with_count(
        changes.select_lookup_candidates(changes_df).select("code", "change_type")
    )
    omitted_count = max(0, candidate_count - limit) if has_limit(limit) else 0
    return changes.build_worklist(candidates_df, limit).withColumns(
        {
            "position": F.col("position").cast("int"),
            "left_out": F.lit(omitted_count).cast("bigint"),
        }
    )


def _load_current_pairs(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None,
    store_dir: str | None,
    baseline: date | None = None,
) -> tuple[DataFrame, list[date]]:
    """Return the current stops joined to the previous or ``baseline`` snapshot, and the current date, if any."""
    snapshots_df = read_table(spark, data_dir, "stop_snapshots")
    dates_desc = iter_latest_dates(spark, data_dir, "stop_snapshots", run_date)
    current_date = next(dates_desc, None)
    _require_stored_snapshot(baseline, chain([current_date], dates_desc))
    previous_date = baseline or next(dates_desc, None)
    dates = [current_date] if current_date else []
    if not store_dir:
        return (
            pair_listings(
                filter_by_dates(snapshots_df, [previous_date]),
                filter_by_dates(snapshots_df, dates),
                previous_date,
                current_date,
            ),
            dates,
        )
    store = StopStore(spark, store_dir)
    store.refresh(snapshots_df, [previous_date, current_date])
    return store.pairs(previous_date, current_date), dates


def _require_stored_snapshot(
    snapshot_date: date | None, available_dates: Iterable[date]
) -> None:
    """Raise if a date is given but has no snapshot, since a missing baseline would make every stop look new."""
    if snapshot_date and snapshot_date not in available_dates:
        raise ValueError(f"There is no snapshot of {snapshot_date}.")
