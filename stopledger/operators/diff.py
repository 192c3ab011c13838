"""Diff versions of any keyed table.

All comparisons operate on *pairs*: one row per key with ``before`` and ``after`` structs. A struct is null when the
key is absent from that version, which distinguishes a missing row from a null value.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopledger.functions.text import strip
from stopledger.operators.calendar import SnapshotCalendar

NEW = "new"
CHANGED = "changed"
REMOVED = "removed"


def diff_tables(
    previous: DataFrame,
    current: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
    *,
    order_by: Sequence[str] = (),
    stripped: Sequence[str] = (),
    tolerance: Mapping[str, float] | None = None,
    include_removed: bool = True,
) -> DataFrame:
    """Return rows that are ``new``, ``removed`` or ``changed`` in ``compare_columns``, with their ``change_type``.

    Duplicate keys are resolved by keeping the row with the greatest ``order_by``. Columns in ``stripped`` are compared
    without surrounding whitespace, and columns in ``tolerance`` may differ by up to the given amount.
    """
    value_columns = [column for column in current.columns if column not in keys]
    pairs = (
        pair_latest(previous, current, keys, order_by, value_columns)
        if order_by
        else join_table_versions(previous, current, keys)
    )
    differences = (
        differs(column, column in stripped, (tolerance or {}).get(column))
        for column in compare_columns
    )
    changes = filter_changed_pairs(pairs, reduce(or_, differences, F.lit(False)))
    return flatten_pairs(
        changes if include_removed else changes.filter(F.col("after").isNotNull())
    )


def join_table_versions(
    previous: DataFrame, current: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two tables with unique keys into pairs. Inputs just grouped by key are not shuffled again."""
    values = F.struct(*(column for column in current.columns if column not in keys))
    before = previous.select(*keys, values.alias("before"))
    after = current.select(*keys, values.alias("after"))
    return before.join(after, list(keys), "full_outer")


def pair_latest(
    previous: DataFrame,
    current: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Build pairs from two tables, keeping each side's row with the greatest ``order_by`` per key.

    One aggregation both deduplicates and pairs the rows, so it needs a single shuffle with map-side partial aggregation.
    """
    values = F.struct(*columns).alias("_values")
    sort_key = F.struct(*order_by)
    before = previous.select(*keys, values, sort_key.alias("before"))
    after = current.select(*keys, values, sort_key.alias("after"))
    latest_per_side = (
        F.max_by("_values", side).alias(side) for side in ("before", "after")
    )
    return (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*latest_per_side)
    )


def pair_consecutive_snapshots(
    df: DataFrame, keys: Sequence[str], calendar: SnapshotCalendar
) -> DataFrame:
    """Build pairs between each ``snapshot_date`` and its ``previous_date``. Expects one row per date and key.

    A single window handles all dates, and each window partition holds at most one row per date. A row also emits a
    removal pair if its key is missing from the next snapshot.
    """
    snapshot_date = F.col("snapshot_date")
    previous_date = calendar.previous_date()
    next_date = calendar.next_date()
    key_window = Window.partitionBy(*keys).orderBy(snapshot_date)
    values = F.struct(
        *(column for column in df.columns if column not in (*keys, "snapshot_date"))
    )
    windowed = df.select(snapshot_date, *keys, values.alias("listed")).withColumns(
        {
            "listed_before": F.when(
                F.lag(snapshot_date).over(key_window) == previous_date,
                F.lag("listed").over(key_window),
            ),
            "gone_on": F.when(
                ~F.lead(snapshot_date).over(key_window).eqNullSafe(next_date), next_date
            ),
        }
    )
    removal_flags = F.when(F.col("gone_on").isNull(), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    is_removal = F.col("is_removal")
    pairs = windowed.withColumn("is_removal", F.explode(removal_flags)).select(
        F.when(is_removal, F.col("gone_on"))
        .otherwise(snapshot_date)
        .alias("snapshot_date"),
        *keys,
        F.when(is_removal, F.col("listed"))
        .otherwise(F.col("listed_before"))
        .alias("before"),
        F.when(~is_removal, F.col("listed")).alias("after"),
    )
    return pairs.select(
        snapshot_date, previous_date.alias("previous_date"), *keys, "before", "after"
    )


def exists_on_both_sides() -> Column:
    """Return whether a pair's key is present in both versions."""
    return F.col("before").isNotNull() & F.col("after").isNotNull()


def differs(
    column: str, stripped: bool = False, tolerance: float | None = None
) -> Column:
    """Return whether ``column`` differs within a pair. Null equals null, NaN equals NaN and the result is never null."""
    before = F.col("before")[column]
    after = F.col("after")[column]
    is_different = ~before.eqNullSafe(after)
    if stripped:
        is_different &= ~strip(before).eqNullSafe(strip(after))
    if tolerance is not None:
        is_different &= ~F.coalesce(F.abs(before - after) <= tolerance, F.lit(False))
    return is_different


def with_change_type(
    pairs: DataFrame, is_changed: Column, label: str = CHANGED
) -> DataFrame:
    """Add ``change_type``: new, removed, ``label`` where ``is_changed`` is true, and null otherwise."""
    change_type = (
        F.when(F.col("before").isNull(), NEW)
        .when(F.col("after").isNull(), REMOVED)
        .when(is_changed, label)
    )
    return pairs.withColumn("change_type", change_type)


def filter_changed_pairs(
    pairs: DataFrame, is_changed: Column, label: str = CHANGED
) -> DataFrame:
    """Keep new, removed and changed pairs and add their ``change_type``, using ``label`` for changed pairs."""
    return with_change_type(pairs, is_changed, label).filter(
        F.col("change_type").isNotNull()
    )


def flatten_pairs(pairs: DataFrame) -> DataFrame:
    """Flatten pairs into top-level columns, using the ``after`` values, or the ``before`` values for removed keys."""
    coalesced = pairs.withColumn("after", F.coalesce("after", "before")).drop("before")
    return coalesced.select(
        *("after.*" if column == "after" else column for column in coalesced.columns)
    )
