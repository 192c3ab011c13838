"""Calendar of the dates in a snapshot series.

The number of dates grows with time rather than data volume, so they are collected to the driver once. Using them
as literals enables partition pruning and maps rows to snapshot dates without a join.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopledger.functions import ColumnOrName, alias_columns
from stopledger.functions.times import to_calendar_date


def date_literal(day: date | None) -> Column:
    """Return a date literal, or a null of type date if ``day`` is None."""
    return F.lit(day and day.isoformat()).cast("date")


def date_array(days: Sequence[date]) -> Column:
    """Return the dates as a constant array column."""
    return F.array_remove(
        F.split(F.lit(",".join(day.isoformat() for day in days)), ","), ""
    ).cast("array<date>")


def filter_by_dates(rows: DataFrame, days: Iterable[date | None]) -> DataFrame:
    """Filter rows to the given snapshot dates."""
    return rows.filter(
        F.col("snapshot_date").isin([date_literal(day) for day in days if day])
    )


class SnapshotCalendar:
    """Distinct snapshot dates in ascending order."""

    def __init__(self, dates: Iterable[date]):
        self.dates = sorted(set(dates))

    @classmethod
    def of(cls, rows: DataFrame) -> Self:
        """Build a calendar from a DataFrame's distinct ``snapshot_date`` values."""
        return cls(
            row.snapshot_date
            for row in rows.select("snapshot_date").distinct().collect()
        )

    @property
    def first(self) -> date | None:
        """The earliest date, or None if the calendar is empty."""
        return self.dates[0] if self.dates else None

    @property
    def last(self) -> date | None:
        """The latest date, or None if the calendar is empty."""
        return self.dates[-1] if self.dates else None

    def only(self, day: date | None) -> list[date]:
        """Return the snapshot dates matching ``day``, or all dates if ``day`` is None."""
        return [
            snapshot_date
            for snapshot_date in self.dates
            if day in (None, snapshot_date)
        ]

    def in_steps(self, batch_size: int) -> list[list[date]]:
        """Split the dates into batches of at most ``batch_size``."""
        return [
            self.dates[start : start + batch_size]
            for start in range(0, len(self.dates), batch_size)
        ]

    def before(self, day: date | None) -> date | None:
        """Return the latest date before ``day``, if any."""
        index = bisect_left(self.dates, day) if day else 0
        return self.dates[index - 1] if index else None

    def after(self, day: date) -> date | None:
        """Return the earliest date after ``day``, if any."""
        index = bisect_right(self.dates, day)
        return self.dates[index] if index < len(self.dates) else None

    def previous_date(self, day: ColumnOrName = "snapshot_date") -> Column:
        """Map a snapshot date to the previous one, or to null for the first date."""
        return F.try_element_at(
            F.map_from_arrays(date_array(self.dates[1:]), date_array(self.dates[:-1])),
            day,
        )

    def next_date(self, day: ColumnOrName = "snapshot_date") -> Column:
        """Map a snapshot date to the next one, or to null for the last date."""
        return F.try_element_at(
            F.map_from_arrays(date_array(self.dates[:-1]), date_array(self.dates[1:])),
            day,
        )

    def date_in_force(self, timestamp: ColumnOrName) -> Column:
        """Binary search for the latest date on or before the day of ``timestamp``, for use as an as-of join key."""
        dates = date_array(self.dates)
        steps = [2**power for power in reversed(range(len(self.dates).bit_length()))]

        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(dates, index + step) <= to_calendar_date(timestamp), index + step
            ).otherwise(index)

        return F.get(
            dates, F.aggregate(F.lit(steps).cast("array<int>"), F.lit(-1), advance)
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per ``snapshot_date``."""
        return spark.range(1, numPartitions=1).select(
            F.explode(date_array(self.dates)).alias("snapshot_date")
        )

    def totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Aggregate by ``snapshot_date``, including dates with no rows. The aggregates must ignore null input."""
        padded = rows.unionByName(
            self.to_frame(rows.sparkSession), allowMissingColumns=True
        )
        return padded.groupBy("snapshot_date").agg(*alias_columns(aggregates))
