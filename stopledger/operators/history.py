"""Track each stop's history across all snapshots. Windows partitioned by code hold at most one row per date."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stopledger.functions.text import strip
from stopledger.operators.calendar import SnapshotCalendar, date_literal
from stopledger.operators.components import connected_components
from stopledger.operators.diff import filter_changed_pairs, differs
from stopledger.operators.ranking import get_latest_per_key
from stopledger.operators.skew import salted_join
from stopledger.operators.snapshots import (
    DETAIL_COLUMNS,
    SnapshotSeries,
    filter_valid_codes,
)
from stopledger.workspace import stage

MASTER_SCHEMA = (
    "code string, name string, street string, lat double, lon double, first_seen date, last_seen date, "
    "active boolean, removed_on date"
)


def stop_history_window() -> WindowSpec:
    """Return a window partitioned by stop code and ordered by snapshot date."""
    return Window.partitionBy("code").orderBy("snapshot_date")


def is_in_previous_snapshot(calendar: SnapshotCalendar) -> Column:
    """Check whether a stop's code also appears in the previous snapshot."""
    return F.coalesce(
        F.lag("snapshot_date").over(stop_history_window()) == calendar.previous_date(),
        F.lit(False),
    )


def versions(series: SnapshotSeries) -> DataFrame:
    """Build the SCD Type 2 history of each stop's name and street. A removal closes a version without opening one."""
    changed = differs("name", stripped=True) | differs("street", stripped=True)
    is_listed = F.col("after").isNotNull()
    intervals = filter_changed_pairs(
        series.pairs(["name", "street"]), changed
    ).withColumns(
        {
            "version_no": F.count_if(is_listed).over(stop_history_window()),
            "valid_to": F.lead("snapshot_date").over(stop_history_window()),
        }
    )
    return intervals.filter(is_listed).select(
        "code",
        F.col("version_no").cast("int"),
        strip("after.name").alias("name"),
        strip("after.street").alias("street"),
        F.col("snapshot_date").alias("valid_from"),
        "valid_to",
    )


def find_unstable_stops(series: SnapshotSeries) -> DataFrame:
    """Find stops that reappeared after an absence or reverted to an earlier name, with counts of both."""
    snapshot_date = F.col("snapshot_date")
    name = F.col("name")
    in_previous_snapshot = is_in_previous_snapshot(series.calendar)
    stops = series.stops(["name"]).withColumn("name", strip("name"))
    events = stops.withColumns(
        {
            "came_back": F.lag(snapshot_date).over(stop_history_window()).isNotNull()
            & ~in_previous_snapshot,
            "renamed": in_previous_snapshot
            & ~F.lag(name).over(stop_history_window()).eqNullSafe(name),
        }
    )
    # Every rename to a given name is a reversion, unless it is that name's first occurrence.
    counts_by_name = events.groupBy("code", "name").agg(
        F.count("*").alias("dates_present"),
        F.count_if("came_back").alias("comebacks"),
        F.count_if("renamed").alias("renames"),
        (F.count_if("renamed") - F.min_by("renamed", snapshot_date).cast("int")).alias(
            "reversions"
        ),
    )
    count_columns = ("dates_present", "comebacks", "renames", "reversions")
    totals = counts_by_name.groupBy("code").agg(
        *(F.sum(column).alias(column) for column in count_columns)
    )
    return totals.filter((F.col("comebacks") > 0) | (F.col("reversions") > 0))


def merge_into_master(
    master: DataFrame, listings: DataFrame, calendar: SnapshotCalendar
) -> DataFrame:
    """Upsert listings into the master table, keeping one row per code ever listed. Removed stops are soft-deleted.

    ``calendar`` must contain all dates merged so far, including those of ``listings``. The latest listing of each
    stop takes precedence, so the merge is idempotent and order-independent.
    """
    snapshot_date = F.col("snapshot_date")
    updates = filter_valid_codes(listings).withColumns(
        {"first_seen": snapshot_date, "last_seen": snapshot_date}
    )
    candidates = updates.unionByName(master, allowMissingColumns=True)
    date_bounds = {"first_seen": F.min("first_seen"), "last_seen": F.max("last_seen")}
    return get_latest_per_key(
        candidates, ["code"], ["last_seen", "row_id"], DETAIL_COLUMNS, **date_bounds
    ).withColumns(
        {
            "name": strip("name"),
            "active": F.col("last_seen") == date_literal(calendar.last),
            "removed_on": calendar.next_date("last_seen"),
        }
    )


def build_code_lineages(recodings: DataFrame) -> DataFrame:
    """Assign each recoded code to a lineage: its connected component of recodings, identified by the smallest code."""
    recodings = stage(recodings.select("snapshot_date", "old_code", "new_code"))
    components = connected_components(
        recodings.select(F.col("old_code").alias("a"), F.col("new_code").alias("b"))
    )
    introduction_dates = recodings.groupBy(F.col("new_code").alias("code")).agg(
        F.max("snapshot_date").alias("introduced_on")
    )
    members = components.withColumnRenamed("node", "code")
    newest_first = F.when(
        F.col("introduced_on").isNotNull(),
        F.struct(-F.unix_date("introduced_on"), "code"),
    )
    summaries = (
        members.join(introduction_dates, "code", "left")
        .groupBy("component")
        .agg(
            F.min("code").alias("lineage_id"),
            F.count("*").alias("lineage_size"),
            F.min_by("code", newest_first).alias("last_code"),
        )
    )
    return salted_join(members, summaries, ["component"], "inner").drop("component")
