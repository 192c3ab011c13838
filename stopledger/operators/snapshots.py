"""Normalize, deduplicate and compare dated snapshots of bus stops.

A raw snapshot can contain the same code several times and in different formats. Its *stops* are the deduplicated
records: the last row for each normalized code. Rows with invalid codes are excluded.
"""

from collections.abc import Sequence
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopledger.functions.codes import CODE_WIDTH, normalize_code
from stopledger.functions.text import strip
from stopledger.operators.calendar import (
    SnapshotCalendar,
    date_array,
    date_literal,
    filter_by_dates,
)
from stopledger.operators.diff import (
    pair_latest,
    pair_consecutive_snapshots,
    join_table_versions,
)
from stopledger.operators.filters import with_non_null_column
from stopledger.operators.ranking import get_latest_per_key
from stopledger.operators.skew import split_for_skewed_aggregation

DETAIL_COLUMNS = ("name", "street", "lat", "lon")


def with_normalized_code(rows: DataFrame) -> DataFrame:
    """Normalize ``code``, setting it to null if it is invalid. No rows are dropped."""
    return rows.withColumn("code", normalize_code("code"))


def filter_valid_codes(rows: DataFrame, width: int = CODE_WIDTH) -> DataFrame:
    """Normalize ``code`` and drop rows where it is invalid."""
    return with_non_null_column(rows, "code", normalize_code("code", width))


def deduplicate_stops(
    snapshot: DataFrame, columns: Sequence[str] = DETAIL_COLUMNS
) -> DataFrame:
    """Deduplicate a single snapshot, keeping the last row for each valid normalized code."""
    return get_latest_per_key(
        filter_valid_codes(snapshot), ["code"], ["row_id"], columns
    )


def pair_listings(
    previous: DataFrame,
    current: DataFrame,
    previous_date: date | None,
    snapshot_date: date | None,
    columns: Sequence[str] = DETAIL_COLUMNS,
) -> DataFrame:
    """Match the stops of two snapshots by code into ``before``/``after`` pairs, labeled with both dates."""
    date_columns = date_literal(snapshot_date).alias("snapshot_date"), date_literal(
        previous_date
    ).alias("previous_date")
    pairs = pair_latest(
        filter_valid_codes(previous),
        filter_valid_codes(current),
        ["code"],
        ["row_id"],
        columns,
    )
    return pairs.select(*date_columns, "code", "before", "after")


class SnapshotSeries:
    """Snapshots across multiple dates, as rows with ``snapshot_date``, ``row_id``, ``code`` and stop attributes.

    Methods accept ``columns`` so that only the columns the caller needs are sorted and shuffled.
    """

    def __init__(self, rows: DataFrame, calendar: SnapshotCalendar | None = None):
        self.rows = rows
        self._known_calendar = calendar

    @cached_property
    def calendar(self) -> SnapshotCalendar:
        """The snapshot dates in the series."""
        return self._known_calendar or SnapshotCalendar.of(self.rows)

    def rows_on(self, snapshot_date: date | None) -> DataFrame:
        """Return the raw rows of one snapshot."""
        return filter_by_dates(self.rows, [snapshot_date])

    def stops(
        self, columns: Sequence[str] = DETAIL_COLUMNS, **aggregates: Column
    ) -> DataFrame:
        """Return the deduplicated stops of every snapshot, plus any ``aggregates`` over each stop's source rows."""
        return get_latest_per_key(
            filter_valid_codes(self.rows),
            ["code", "snapshot_date"],
            ["row_id"],
            columns,
            **aggregates
        )

    def clean_stops(self) -> DataFrame:
        """Return the deduplicated stops of every snapshot with trimmed names and their source ``row_id``."""
        stops = self.stops(["row_id", *DETAIL_COLUMNS]).withColumn(
            "name", strip("name")
        )
        return stops.select("snapshot_date", "code", "row_id", *DETAIL_COLUMNS)

    def rejected_rows(self) -> DataFrame:
        """Return the raw rows with invalid codes."""
        return self.rows.filter(normalize_code("code").isNull())

    def current_rows(self) -> DataFrame:
        """Return the raw rows of the latest snapshot."""
        return self.rows_on(self.calendar.last)

    def current_stops(self, columns: Sequence[str] = DETAIL_COLUMNS) -> DataFrame:
        """Return the deduplicated stops of the latest snapshot."""
        return deduplicate_stops(self.current_rows(), columns)

    def current_pairs(self, columns: Sequence[str] = DETAIL_COLUMNS) -> DataFrame:
        """Pair the latest snapshot's stops with the previous snapshot's, reading only those two dates."""
        latest_date = self.calendar.last
        previous_date = self.calendar.before(self.calendar.last)
        return pair_listings(
            self.rows_on(previous_date),
            self.current_rows(),
            previous_date,
            latest_date,
            columns,
        )

    def pairs(
        self, columns: Sequence[str] = DETAIL_COLUMNS, **aggregates: Column
    ) -> DataFrame:
        """Pair each snapshot's stops with the previous snapshot's. Only hot keys are shuffled twice."""
        splits = split_for_skewed_aggregation(filter_valid_codes(self.rows), "code")
        stops = (
            get_latest_per_key(
                df, ["code", "snapshot_date"], ["row_id"], columns, **aggregates
            )
            for df in splits
        )
        return reduce(
            DataFrame.union,
            (pair_consecutive_snapshots(df, ["code"], self.calendar) for df in stops),
        )

    def pairs_on(
        self,
        dates: Sequence[date],
        columns: Sequence[str] = DETAIL_COLUMNS,
        **aggregates: Column
    ) -> DataFrame:
        """Return the pairs for ``dates``, reading only those snapshots and their immediate predecessors."""
        if list(dates) == self.calendar.dates:
            return self.pairs(columns, **aggregates)
        required_rows = filter_by_dates(
            self.rows, {*dates, *map(self.calendar.before, dates)}
        )
        return filter_by_dates(
            SnapshotSeries(required_rows, self.calendar).pairs(columns, **aggregates),
            dates,
        )

    def pairs_with(
        self, baseline_date: date | None, columns: Sequence[str] = DETAIL_COLUMNS
    ) -> DataFrame:
        """Pair the stops of every snapshot after ``baseline_date`` with those of the baseline snapshot."""
        later_dates = [day for day in self.calendar.dates if day > baseline_date]
        baseline_stops = deduplicate_stops(self.rows_on(baseline_date), columns)
        expected = baseline_stops.withColumn(
            "snapshot_date", F.explode(date_array(later_dates))
        )
        actual = SnapshotSeries(filter_by_dates(self.rows, later_dates)).stops(columns)
        return join_table_versions(expected, actual, ["code", "snapshot_date"])
