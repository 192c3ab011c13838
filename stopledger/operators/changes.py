"""Derive change sets, deltas, worklists and change classifications from the before/after pairs of two listings."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopledger.functions import alias_columns
from stopledger.functions.geo import distance_m, is_valid_coordinate
from stopledger.functions.text import (
    ascii_lower,
    is_not_blank,
    strip,
    remove_whitespace,
)
from stopledger.operators.diff import (
    NEW,
    REMOVED,
    filter_changed_pairs,
    differs,
    exists_on_both_sides,
    flatten_pairs,
    with_change_type,
)
from stopledger.operators.ranking import take_first_rows, sort_globally, numbered
from stopledger.operators.snapshots import DETAIL_COLUMNS

NAME_CHANGED = "name_changed"

# Human-readable values for a change set's change_reason column.
CHANGE_REASONS = {
    NEW: "New bus stop code",
    NAME_CHANGED: "Bus stop name changed",
    REMOVED: "Removed bus stop code",
}
FIRST_RUN_REASON = "First run - all new"

POSITION_TOLERANCE = 1e-9
MIN_MOVE_DISTANCE_M = 25.0


def is_renamed() -> Column:
    """Return whether a stop exists on both dates with different names, ignoring surrounding whitespace."""
    return exists_on_both_sides() & differs("name", stripped=True)


def detect_stop_changes(pairs: DataFrame) -> DataFrame:
    """Return stops that are ``new``, ``removed`` or ``name_changed``, ignoring street and coordinate changes.

    Removed stops keep their last known values. Names are stripped, and renamed stops also get an ``old_name``.
    """
    return classify_stop_changes(pairs).filter(F.col("change_type").isNotNull())


def classify_stop_changes(pairs: DataFrame) -> DataFrame:
    """Classify stops as in ``detect_stop_changes``, but keep unchanged stops with a null ``change_type``."""
    old_name = F.when(F.col("change_type") == NAME_CHANGED, strip("before.name"))
    classified = with_change_type(
        pairs, differs("name", stripped=True), NAME_CHANGED
    ).withColumn("old_name", old_name)
    return flatten_pairs(classified).withColumn("name", strip("name"))


def change_set(pairs: DataFrame) -> DataFrame:
    """Return stop changes with both dates and a readable reason. The schema is the same when nothing changed."""
    reason = F.when(F.col("previous_date").isNull(), FIRST_RUN_REASON)
    for change_type, reason_text in CHANGE_REASONS.items():
        reason = reason.when(F.col("change_type") == change_type, reason_text)
    return detect_stop_changes(pairs).select(
        "snapshot_date",
        "previous_date",
        "code",
        *DETAIL_COLUMNS,
        "change_type",
        reason.alias("change_reason"),
        "old_name"
    )


def delta(pairs: DataFrame) -> DataFrame:
    """Return current stops that are ``new`` or ``changed`` in any detail column, using exact comparison."""
    current = pairs.filter(F.col("after").isNotNull())
    return flatten_pairs(
        filter_changed_pairs(current, reduce(or_, map(differs, DETAIL_COLUMNS)))
    )


def change_priority() -> Column:
    """Return the processing priority of a change: new stops first, then changed, then removed."""
    return (
        F.when(F.col("change_type") == NEW, 1)
        .when(F.col("change_type") == REMOVED, 3)
        .otherwise(2)
    )


def sort_changes(changes: DataFrame) -> DataFrame:
    """Sort changes by date, priority and code."""
    return sort_globally(changes, "snapshot_date", change_priority(), "code")


def select_lookup_candidates(changes: DataFrame, limit: int | None = None) -> DataFrame:
    """Return changes other than removals, optionally limited to the first ``limit`` by priority and code."""
    return take_first_rows(
        changes.filter(F.col("change_type") != REMOVED),
        [change_priority(), "code"],
        limit,
    )


def build_worklist(changes: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the ``code``, ``change_type`` and ``position`` of each lookup candidate."""
    return numbered(
        select_lookup_candidates(changes.select("code", "change_type")),
        [change_priority(), "code"],
        limit,
    )


def change_count_aggregates() -> dict[str, Column]:
    """Return aggregate expressions that count a change set's rows by change type."""
    change_type = F.col("change_type")
    return {
        "new_stops": F.count_if(change_type == NEW),
        "renamed_stops": F.count_if(change_type == NAME_CHANGED),
        "removed_stops": F.count_if(change_type == REMOVED),
    }


def detect_text_changes(pairs: DataFrame, column: str) -> DataFrame:
    """Return the stripped ``old_value`` and ``new_value`` for stops on both dates whose text ``column`` changed."""
    values = strip(F.col("before")[column]).alias("old_value"), strip(
        F.col("after")[column]
    ).alias("new_value")
    return pairs.filter(exists_on_both_sides() & differs(column, stripped=True)).select(
        "code", *values
    )


def detect_field_changes(
    pairs: DataFrame, tolerance: float = POSITION_TOLERANCE
) -> DataFrame:
    """Return per-field change flags for modified stops on both dates. Coordinates may differ within ``tolerance``."""
    flags = {
        "name_changed": differs("name"),
        "street_changed": differs("street"),
        "lat_changed": differs("lat", tolerance=tolerance),
        "lon_changed": differs("lon", tolerance=tolerance),
    }
    return pairs.filter(exists_on_both_sides() & reduce(or_, flags.values())).select(
        "snapshot_date", "code", *alias_columns(flags)
    )


def classify_renames(pairs: DataFrame) -> DataFrame:
    """Label each rename with its ``kind``, from cosmetic to substantive, and the edit distance between the names."""
    old, new = F.col("old_name"), F.col("new_name")
    kind = (
        F.when(~is_not_blank(new), "emptied")
        .when(~is_not_blank(old), "filled")
        .when(ascii_lower(old) == ascii_lower(new), "case")
        .when(remove_whitespace(old) == remove_whitespace(new), "spacing")
        .when(new.contains(old), "extended")
        .when(old.contains(new), "shortened")
        .otherwise("other")
    )
    edit_distance = F.levenshtein(
        F.coalesce(old, F.lit("")), F.coalesce(new, F.lit(""))
    )
    name_columns = {"old_name": strip("before.name"), "new_name": strip("after.name")}
    renames = pairs.filter(is_renamed()).select(
        "snapshot_date", "code", *alias_columns(name_columns)
    )
    return renames.withColumns({"kind": kind, "edit_distance": edit_distance})


def detect_relocations(
    pairs: DataFrame, min_distance_m: float = MIN_MOVE_DISTANCE_M
) -> DataFrame:
    """Return stops with valid coordinates on both dates that moved at least ``min_distance_m`` meters."""
    old_coords = (F.col("before.lat"), F.col("before.lon"))
    new_coords = (F.col("after.lat"), F.col("after.lon"))
    valid_pairs = pairs.filter(
        is_valid_coordinate(*old_coords) & is_valid_coordinate(*new_coords)
    )
    moves = valid_pairs.select(
        "snapshot_date",
        "code",
        *old_coords,
        *new_coords,
        distance_m(*old_coords, *new_coords)
    )
    column_names = (
        "snapshot_date",
        "code",
        "old_lat",
        "old_lon",
        "lat",
        "lon",
        "distance_m",
    )
    return moves.toDF(*column_names).filter(F.col("distance_m") >= min_distance_m)


def detect_code_changes(pairs: DataFrame) -> DataFrame:
    """Detect stops whose code changed: exactly one removed and one new code sharing a date, name and street.

    Counting codes per name and street avoids a many-to-many join within ambiguous groups.
    """
    added_or_removed = detect_stop_changes(
        pairs.filter(F.col("previous_date").isNotNull() & ~exists_on_both_sides())
    )
    is_new = F.col("change_type") == NEW
    return (
        added_or_removed.filter(is_not_blank("name") & is_not_blank("street"))
        .groupBy("snapshot_date", "name", strip("street").alias("street"))
        .agg(
            F.count("*").alias("codes"),
            F.max(F.when(~is_new, F.col("code"))).alias("old_code"),
            F.max(F.when(is_new, F.col("code"))).alias("new_code"),
        )
        .filter(
            (F.col("codes") == 2)
            & F.col("old_code").isNotNull()
            & F.col("new_code").isNotNull()
        )
        .select("snapshot_date", "old_code", "new_code", "name", "street")
    )
