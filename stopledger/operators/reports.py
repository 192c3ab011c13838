"""Human-readable views of change sets: report tables, summaries, digests and samples."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopledger.functions import alias_columns
from stopledger.functions.metrics import format_name_change, format_signed_count
from stopledger.functions.text import is_not_blank, strip
from stopledger.functions.times import format_display_date
from stopledger.operators.calendar import SnapshotCalendar
from stopledger.operators.changes import (
    NAME_CHANGED,
    change_count_aggregates,
    is_renamed,
    detect_stop_changes,
)
from stopledger.operators.corrections import PRIMARY
from stopledger.operators.diff import NEW, REMOVED, exists_on_both_sides
from stopledger.operators.ranking import get_top_n_per_group
from stopledger.operators.snapshots import SnapshotSeries
from stopledger.workspace import stage

# Display labels for each change type.
CHANGE_TYPE_LABELS = {NEW: "NEW", NAME_CHANGED: "NAME CHANGED", REMOVED: "REMOVED"}


@dataclass(frozen=True)
class ChangeReport:
    """A report definition: the change types to include with their labels, and the output columns with their headers."""

    name: str
    captions: Mapping[str, str]
    headers: Mapping[str, str]

    def select(self, changes: DataFrame) -> DataFrame:
        """Filter a change set to the change types in this report."""
        return changes.filter(F.col("change_type").isin(*self.captions))

    def present(self, changes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Project filtered changes to the report's columns, preceded by any columns in ``keep``."""
        display_date = format_display_date("snapshot_date")
        labels = (
            F.when(F.col("change_type") == change_type, label)
            for change_type, label in self.captions.items()
        )
        display_columns = {
            "change_type": F.coalesce(*labels),
            "date_processed": display_date,
            "date_added": display_date,
            "date_changed": display_date,
            "source": F.lit(PRIMARY),
            "new_name": F.col("name"),
            "previous_name": F.col("old_name"),
        }
        return changes.withColumns(display_columns).select(*keep, *self.headers)


# Report definitions, with the column headers that downstream consumers expect.
ALL_CHANGES_REPORT = ChangeReport(
    "all_changes",
    CHANGE_TYPE_LABELS,
    {
        "change_type": "Change Type",
        "code": "Bus Stop Code",
        "name": "Bus Stop Name",
        "street": "Street/Road",
        "lat": "Latitude",
        "lon": "Longitude",
        "date_processed": "Date Processed",
        "source": "Source",
        "change_reason": "Reason",
        "old_name": "Previous Name",
    },
)
NEW_STOPS_REPORT = ChangeReport(
    "new_stops",
    {NEW: "NEW"},
    {
        "change_type": "Change Type",
        "date_added": "Date Added",
        "code": "Bus Stop Code",
        "name": "Bus Stop Name",
        "street": "Street/Road",
        "lat": "Latitude",
        "lon": "Longitude",
    },
)
RENAMED_STOPS_REPORT = ChangeReport(
    "renamed_stops",
    {NAME_CHANGED: "NAME_CHANGED"},
    {
        "change_type": "Change Type",
        "date_changed": "Date Changed",
        "code": "Bus Stop Code",
        "new_name": "New Name",
        "previous_name": "Previous Name",
        "street": "Street/Road",
    },
)


def build_comparison_summary(series: SnapshotSeries) -> DataFrame:
    """Summarize previous and current stop counts and changes by type for each snapshot after the first."""
    counts = series.calendar.totals(
        series.pairs(["name"]),
        previous_stops=F.count("before"),
        current_stops=F.count("after"),
        common=F.count_if(exists_on_both_sides()),
        renamed=F.count_if(is_renamed()),
    )
    previous, current, common, renamed = map(
        F.col, ("previous_stops", "current_stops", "common", "renamed")
    )
    columns = {
        "previous_date": series.calendar.previous_date(),
        "previous_stops": previous,
        "current_stops": current,
        "net_change": current - previous,
        "net_change_text": format_signed_count(current - previous),
        "added": current - common,
        "removed": previous - common,
        "common": common,
        "renamed": renamed,
        "same_name": common - renamed,
        "total_changes": (current - common) + (previous - common) + renamed,
    }
    return counts.select("snapshot_date", *alias_columns(columns)).filter(
        F.col("previous_date").isNotNull()
    )


def count_changes_by_type(changes: DataFrame, calendar: SnapshotCalendar) -> DataFrame:
    """Count changes by type, total changes and stops that need a lookup for every snapshot date."""
    lookup_count = F.count_if(F.col("change_type") != REMOVED)
    return calendar.totals(
        changes,
        **change_count_aggregates(),
        total_changes=F.count("change_type"),
        to_look_up=lookup_count
    )


def build_digest(changes: DataFrame, calendar: SnapshotCalendar) -> DataFrame:
    """Build each date's digest: a ``TOTAL`` row at position 0, then nonzero counts by change type, largest first."""
    counts = {
        label: F.count_if(F.col("change_type") == change_type)
        for change_type, label in CHANGE_TYPE_LABELS.items()
    }
    wide_counts = calendar.totals(changes, TOTAL=F.count("change_type"), **counts)
    long_counts = wide_counts.unpivot("snapshot_date", None, "change_type", "changes")
    is_total = F.col("change_type") == "TOTAL"
    window = Window.partitionBy("snapshot_date").orderBy(
        ~is_total, F.desc("changes"), "change_type"
    )
    return long_counts.filter(is_total | (F.col("changes") > 0)).withColumn(
        "position", F.row_number().over(window) - 1
    )


def format_digest(digest: DataFrame) -> DataFrame:
    """Format the output of ``build_digest`` as one ``text`` value per date."""
    heading = F.format_string(
        "Bus Stop Changes Summary - %s\n\nTotal Changes Detected: %d\n\nBreakdown by Change Type:",
        format_display_date("snapshot_date"),
        "changes",
    )
    line = F.when(F.col("position") == 0, heading).otherwise(
        F.format_string("  • %s: %d", "change_type", "changes")
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("position", line.alias("line")))
    )
    return digest.groupBy("snapshot_date").agg(
        F.array_join(sorted_lines["line"], "\n").alias("text")
    )


def sample_changes(series: SnapshotSeries, sample_size: int) -> DataFrame:
    """Format the lowest codes per date and change type as examples, with the number of omitted changes in ``more``."""
    with_raw_codes = SnapshotSeries(
        series.rows.withColumn("spelling", F.col("code")), series.calendar
    )
    example = F.when(
        F.col("change_type") == NAME_CHANGED,
        format_name_change("code", "old_name", "name"),
    ).otherwise(F.format_string("%s(%s)", "code", "spelling"))
    group_keys = ["snapshot_date", "change_type"]
    changes = stage(
        detect_stop_changes(with_raw_codes.pairs(["name", "spelling"])).drop(
            "previous_date"
        )
    )
    omitted_counts = changes.groupBy(*group_keys).agg(
        F.greatest(F.count("*") - sample_size, F.lit(0)).alias("more")
    )
    samples = get_top_n_per_group(changes, group_keys, ["code"], sample_size).join(
        omitted_counts, group_keys
    )
    return samples.select(
        *group_keys, "position", "code", example.alias("example"), "more"
    )


def rank_streets_by_changes(changes: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` streets by change count for each snapshot after the first."""
    counts = change_count_aggregates() | {"changes": F.count("*")}
    street_changes = changes.filter(
        F.col("previous_date").isNotNull() & is_not_blank("street")
    )
    street_counts = street_changes.groupBy(
        "snapshot_date", strip("street").alias("street")
    ).agg(*alias_columns(counts))
    ranked = get_top_n_per_group(
        street_counts, ["snapshot_date"], [F.desc("changes"), "street"], top_n
    )
    return ranked.select("snapshot_date", "position", "street", *counts)
