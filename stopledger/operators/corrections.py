"""Correct names from the feed (primary source) with names from the website (secondary source), tracking provenance."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopledger.functions.metrics import percent, format_name_change
from stopledger.functions.text import is_not_blank, strip
from stopledger.operators.calendar import SnapshotCalendar
from stopledger.operators.changes import detect_stop_changes, select_lookup_candidates
from stopledger.operators.filters import with_non_null_column
from stopledger.operators.history import stop_history_window, is_in_previous_snapshot
from stopledger.operators.key_filter import KeyFilter
from stopledger.operators.ranking import get_latest_per_key
from stopledger.operators.skew import fits_broadcast_threshold, salted_join
from stopledger.operators.snapshots import (
    SnapshotSeries,
    with_normalized_code,
    filter_valid_codes,
)

PRIMARY = "primary"
SECONDARY = "secondary"
SOURCES = (PRIMARY, SECONDARY)
LOOKUP_ORDER = ("looked_up_at", "result_id")


def has_valid_name() -> Column:
    """Return whether a lookup succeeded and has a non-blank description."""
    return F.col("success").eqNullSafe(True) & is_not_blank("bus_description")


def filter_valid_lookups(results: DataFrame) -> DataFrame:
    """Keep successful lookup results that have a non-blank name and a valid code."""
    return filter_valid_codes(results.filter(has_valid_name()))


def assign_lookup_snapshot_dates(
    results: DataFrame, calendar: SnapshotCalendar
) -> DataFrame:
    """Add the as-of ``snapshot_date`` to valid lookups, dropping those made before the first snapshot."""
    return with_non_null_column(
        filter_valid_lookups(results),
        "snapshot_date",
        calendar.date_in_force("looked_up_at"),
    )


def get_latest_lookups(
    results: DataFrame, columns: Sequence[str] = ("bus_description",)
) -> DataFrame:
    """Return the latest valid lookup for each code. A later failed lookup does not override it."""
    return get_latest_per_key(
        filter_valid_lookups(results), ["code"], LOOKUP_ORDER, columns
    )


def get_latest_lookups_for_codes(listing: DataFrame, results: DataFrame) -> DataFrame:
    """Return the latest valid lookup for each code in a listing or delta. Other codes may also be included.

    ``listing`` should be a materialized table. Results accumulate over years and cover every historical code, so
    unless they fit the broadcast threshold, most rows for other codes are filtered out map-side, before the shuffle
    that selects the latest.
    """
    lookups = filter_valid_lookups(results)
    if not fits_broadcast_threshold(results):
        lookups = KeyFilter(
            filter_valid_codes(listing.select("code")), listing.count()
        ).candidates(lookups)
    return get_latest_per_key(lookups, ["code"], LOOKUP_ORDER, ["bus_description"])


def get_latest_lookups_by_date(
    results: DataFrame, calendar: SnapshotCalendar
) -> DataFrame:
    """Return the latest valid lookup for each code and as-of snapshot date."""
    dated_lookups = assign_lookup_snapshot_dates(results, calendar)
    return get_latest_per_key(
        dated_lookups, ["code", "snapshot_date"], LOOKUP_ORDER, ["bus_description"]
    )


def build_correction_ledger(results: DataFrame) -> DataFrame:
    """Return each code's corrected name, the lookup result it came from and the number of valid lookups."""
    columns = ["bus_description", "result_id", "run_id", "looked_up_at"]
    lookups = filter_valid_lookups(results).select("code", *columns).distinct()
    latest = get_latest_per_key(
        lookups, ["code"], LOOKUP_ORDER, columns, valid_lookups=F.count("*")
    )
    return latest.withColumnRenamed("bus_description", "corrected_name")


def get_corrections_by_run(
    series: SnapshotSeries, results: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return the names that the runs on the given dates looked up for their new and renamed stops."""
    changed_stops = select_lookup_candidates(
        detect_stop_changes(series.pairs_on(days, ["name"]))
    )
    return get_latest_lookups_by_date(results, series.calendar).join(
        changed_stops, ["code", "snapshot_date"], "left_semi"
    )


def with_provenance(
    df: DataFrame,
    column: str = "name",
    correction_column: str = "bus_description",
    sources: Sequence[str] = SOURCES,
) -> DataFrame:
    """Replace a joined ``correction_column`` with ``corrected_<column>`` and ``<column>_source`` (one of ``sources``).

    Any non-null correction is attributed to the secondary source, even if it only confirms the original value.
    """
    primary, secondary = sources
    provenance = {
        f"corrected_{column}": F.coalesce(correction_column, column),
        f"{column}_source": F.when(
            F.col(correction_column).isNull(), primary
        ).otherwise(secondary),
    }
    return df.withColumns(provenance).drop(correction_column)


def correct_column(
    df: DataFrame,
    corrections: DataFrame,
    join_keys: Sequence[str],
    column: str,
    sources: Sequence[str] = SOURCES,
) -> DataFrame:
    """Correct one column of any keyed table using ``with_provenance``. No rows are added or dropped.

    ``corrections`` must have at most one row per key, with the replacement value in ``column``, or null for none.
    """
    valid_corrections = corrections.select(
        *join_keys, F.col(column).alias("_correction")
    ).filter(F.col("_correction").isNotNull())
    return with_provenance(
        salted_join(df, valid_corrections, join_keys), column, "_correction", sources
    )


def correct_listing(
    listing: DataFrame, lookups: DataFrame, join_keys: Sequence[str] = ("code",)
) -> DataFrame:
    """Normalize a listing's codes and correct its names, keeping all rows. Expects at most one lookup per key."""
    name_corrections = lookups.withColumnRenamed("bus_description", "name")
    return correct_column(
        with_normalized_code(listing), name_corrections, join_keys, "name"
    )


def correct_stops(stops: DataFrame, corrections: DataFrame) -> DataFrame:
    """Like ``correct_listing``, but unsalted: inputs with one row per normalized code, such as deltas, have no skew."""
    return with_provenance(
        stops.join(corrections.select("code", "bus_description"), "code", "left")
    )


def patch_listing(listing: DataFrame, corrected_delta: DataFrame) -> DataFrame:
    """Update a listing with the delta's corrected name and source for each code, even if that name is null.

    Unmatched rows keep their own name. This is update-only: codes missing from the listing are not inserted.
    """
    patches = corrected_delta.select("code", "corrected_name", "name_source")
    is_patched = F.col("name_source").isNotNull()
    return salted_join(with_normalized_code(listing), patches, ["code"]).withColumns(
        {
            "corrected_name": F.when(is_patched, F.col("corrected_name")).otherwise(
                F.col("name")
            ),
            "name_source": F.coalesce("name_source", F.lit(PRIMARY)),
        }
    )


def forward_fill_corrections(series: SnapshotSeries, results: DataFrame) -> DataFrame:
    """Forward-fill each stop's latest correction across snapshots until the feed renames or drops the stop."""
    lookups = get_latest_lookups_by_date(results, series.calendar)
    stops = series.stops(["name"]).join(lookups, ["code", "snapshot_date"], "left")
    name = strip("name")
    is_unchanged = is_in_previous_snapshot(series.calendar) & F.lag(name).over(
        stop_history_window()
    ).eqNullSafe(name)
    # A lookup sets the active correction, and a change in the feed resets it.
    event = F.when(
        F.col("bus_description").isNotNull() | ~is_unchanged,
        F.struct("bus_description"),
    )
    active_correction = F.last("event", ignorenulls=True).over(stop_history_window())[
        "bus_description"
    ]
    filled = stops.withColumn("event", event).withColumns(
        {
            "bus_description": active_correction,
            "carried": active_correction.isNotNull() & F.col("event").isNull(),
        }
    )
    return with_provenance(filled).select(
        "snapshot_date", "code", "name", "corrected_name", "name_source", "carried"
    )


def compute_source_distribution(corrected: DataFrame) -> DataFrame:
    """Return the row count, changed name count and percentage of rows for each ``name_source``.

    The unpartitioned window is safe because it only sees one row per source.
    """
    counts = corrected.groupBy("name_source").agg(
        F.count("*").alias("row_count"),
        F.count_if(~F.col("corrected_name").eqNullSafe(F.col("name"))).alias(
            "changed_names"
        ),
    )
    return counts.withColumn(
        "share_pct", percent("row_count", F.sum("row_count").over(Window.partitionBy()))
    )


def sample_corrected_rows(corrected: DataFrame, sample_size: int) -> DataFrame:
    """Format the first ``sample_size`` rows whose name came from the website as readable examples."""
    sample = (
        corrected.filter(F.col("name_source") == SECONDARY)
        .orderBy("row_id")
        .limit(sample_size)
    )
    return sample.select(
        "row_id",
        "code",
        format_name_change("code", "name", "corrected_name").alias("example"),
    )
