"""Stop snapshots, bucketed and sorted by normalized code so that diffing two dates needs no shuffle.

Each listing is shuffled once, on write. Every later diff, against the next date or any other, is a sort-merge join
of presorted bucket files.
"""

import json
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopledger.folders import Folder
from stopledger.operators.calendar import (
    SnapshotCalendar,
    date_literal,
    filter_by_dates,
)
from stopledger.operators.diff import join_table_versions
from stopledger.operators.ranking import get_latest_per_key
from stopledger.operators.skew import with_hot_values_reduced
from stopledger.operators.snapshots import DETAIL_COLUMNS, filter_valid_codes
from stopledger.sinks.arrivals import DATE_PARTITION_PREFIX
from stopledger.sinks.bucketed import bucket_count, read_bucketed, write_bucketed
from stopledger.sinks.drafts import drafting
from stopledger.sinks.partitioned import PartitionedTable
from stopledger.sources.tables import create_empty_df

STOP_FIELDS = (
    "code string, row_id bigint, name string, street string, lat double, lon double"
)
ROWS_PER_BUCKET = 4_000_000
MANIFEST = "_stops.json"


class StopStore:
    """A folder ``snapshot_date=D`` for each date, with a manifest of its buckets and of the rows that it came from.

    It also reads as a plain partitioned table. A store takes one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def refresh(
        self, listings_df: DataFrame, days: Sequence[date | None]
    ) -> list[date]:
        """Write the requested dates that are missing or stale in a single job, and return those dates.

        Change detection uses only ``row_id`` and ``loaded_at``, so an unchanged date costs a two-column scan.
        A partition is replaced only once fully written, and never gets fewer buckets than the latest stored date.
        """
        checksum = F.bit_xor(F.xxhash64("row_id", "loaded_at"))
        stats = (
            filter_by_dates(listings_df, days)
            .groupBy("snapshot_date")
            .agg(F.count("*"), checksum)
            .collect()
        )
        fingerprints = {
            day: {"rows": row_count, "checksum": checksum}
            for day, row_count, checksum in stats
        }
        stale_dates = sorted(
            day
            for day in fingerprints
            if self._manifest(day).get("origin") != fingerprints[day]
        )
        if not stale_dates:
            return []
        min_buckets = bucket_count(
            self._spark,
            max(fingerprints[day]["rows"] for day in stale_dates),
            ROWS_PER_BUCKET,
        )
        num_buckets = max(
            min_buckets, self._manifest(self.calendar().last).get("buckets", 1)
        )
        with drafting(self._spark, self._folder.path) as staging:
            stops_df = _deduplicate_and_bucket(
                filter_by_dates(listings_df, stale_dates), num_buckets
            )
            write_bucketed(
                stops_df,
                staging.folder.path,
                "code",
                num_buckets,
                partition_by="snapshot_date",
            )
            for day in stale_dates:
                manifest = {"buckets": num_buckets, "origin": fingerprints[day]}
                staging.folder.put(
                    f"{DATE_PARTITION_PREFIX}{day}/{MANIFEST}", json.dumps(manifest)
                )
                staging.adopt(f"{DATE_PARTITION_PREFIX}{day}")
        return stale_dates

    def calendar(self) -> SnapshotCalendar:
        """Return a calendar of the stored snapshot dates."""
        dir_names = self._folder.names(f"{DATE_PARTITION_PREFIX}*")
        return SnapshotCalendar(
            date.fromisoformat(name.removeprefix(DATE_PARTITION_PREFIX))
            for name in dir_names
        )

    def read(self, days: Sequence[date]) -> DataFrame:
        """Read the stops for the given dates, including each stop's source ``row_id``."""
        table = PartitionedTable(
            self._spark,
            self._folder.path,
            f"snapshot_date date, {STOP_FIELDS}",
            "snapshot_date",
        )
        return table.read(days)

    def pairs(self, previous_date: date | None, day: date | None) -> DataFrame:
        """Join two dates' stops on ``code``, in the ``pair_listings`` format. None stands for an empty snapshot."""
        date_cols = date_literal(day).alias("snapshot_date"), date_literal(
            previous_date
        ).alias("previous_date")
        return join_table_versions(
            self._stops_on(previous_date), self._stops_on(day), ["code"]
        ).select(*date_cols, "*")

    def pairs_on(self, days: Sequence[date], calendar: SnapshotCalendar) -> DataFrame:
        """Join each date's stops with those of the previous snapshot. Runs one task per bucket per date."""
        return reduce(
            DataFrame.union, (self.pairs(calendar.before(day), day) for day in days)
        )

    def _stops_on(self, day: date | None) -> DataFrame:
        if day is None:
            return create_empty_df(self._spark, STOP_FIELDS).drop("row_id")
        if not (manifest := self._manifest(day)):
            raise ValueError(f"The store has no stops of {day}.")
        path = f"{self._folder.path}/{DATE_PARTITION_PREFIX}{day}"
        return read_bucketed(
            self._spark, path, STOP_FIELDS, "code", manifest["buckets"]
        ).drop("row_id")

    def _manifest(self, day: date | None) -> dict:
        manifest_path = f"{DATE_PARTITION_PREFIX}{day}/{MANIFEST}"
        return (
            json.loads(self._folder.text(manifest_path))
            if self._folder.has(manifest_path)
            else {}
        )


def _deduplicate_and_bucket(listings_df: DataFrame, buckets: int) -> DataFrame:
    """Keep the last row per date and code, and repartition by code.

    The bucketing shuffle also colocates each code's rows for deduplication. Hot keys are pre-aggregated in each task
    before the shuffle to limit skew.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return get_latest_per_key(
            df, ["snapshot_date", "code"], ["row_id"], ["row_id", *DETAIL_COLUMNS]
        )

    valid_df = filter_valid_codes(listings_df).select(
        "snapshot_date", "code", "row_id", *DETAIL_COLUMNS
    )
    return deduplicate(
        with_hot_values_reduced(valid_df, "code", deduplicate).repartition(
            buckets, "code"
        )
    )
