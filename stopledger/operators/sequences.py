"""Running aggregates over ordered groups of any size.

A standard window sorts each group in a single task. These operators instead split a group into contiguous slices
and apply a window to each. Values from earlier slices are carried forward through a summary with one row per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stopledger.functions import ColumnOrName, alias_columns
from stopledger.workspace import stage

SLICE_COLUMN = "_slice"
ROWS_PER_STEP = 65_536


@dataclass(frozen=True)
class OrderedGroups:
    """Rows split into ordered slices. ``group`` columns must be non-null and ``order_by`` unique within a group."""

    rows: DataFrame
    group: Sequence[str]
    order_by: Sequence[str]

    @classmethod
    def by_range(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ) -> Self:
        """Range-partition rows into evenly sized slices for any sort order.

        The result is materialized because resampling could produce different partition boundaries.
        """
        partitioned = df.repartitionByRange(*group_by, *order_by).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
        return cls(stage(partitioned), group_by, order_by)

    @classmethod
    def by_step(
        cls,
        df: DataFrame,
        group_by: Sequence[str],
        sequence_column: str,
        step: int = ROWS_PER_STEP,
    ) -> Self:
        """Slice rows into fixed-width ranges of a sequence column, such as a line number. No sampling is needed."""
        return cls(
            df.withColumn(SLICE_COLUMN, F.floor(F.col(sequence_column) / step)),
            group_by,
            [sequence_column],
        )

    def with_running_sums(self, **values: Column) -> DataFrame:
        """Add each named value's running sum within the group, including the current row. Values must be non-null."""
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._with_carried(
            {name: F.sum(value) for name, value in values.items()},
            F.sum,
            {
                name: F.sum(value).over(running_window)
                + F.coalesce(_carry_column_name(name), F.lit(0))
                for name, value in values.items()
            },
        )

    def with_preceding(self, **values: Column) -> DataFrame:
        """Add a column for each named expression, holding its last non-null value in the group's preceding rows."""
        sort_key = F.struct(*self.order_by)
        preceding_rows = self._within_slice().rowsBetween(Window.unboundedPreceding, -1)
        return self._with_carried(
            {
                name: F.max_by(value, F.when(value.isNotNull(), sort_key))
                for name, value in values.items()
            },
            _last_non_null,
            {
                name: F.coalesce(
                    _last_non_null(value).over(preceding_rows), _carry_column_name(name)
                )
                for name, value in values.items()
            },
        )

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.group, SLICE_COLUMN).orderBy(*self.order_by)

    def _with_carried(
        self,
        slice_aggregates: dict[str, Column],
        combine: Callable[[str], Column],
        output_columns: dict[str, Column],
    ) -> DataFrame:
        """Add ``output_columns``, which can reference each slice aggregate combined over the group's preceding slices."""
        slice_key = [*self.group, SLICE_COLUMN]
        carry_columns = [_carry_column_name(name) for name in slice_aggregates]
        preceding_slices = (
            Window.partitionBy(*self.group)
            .orderBy(SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_df = (
            self.rows.groupBy(*slice_key)
            .agg(*alias_columns(slice_aggregates))
            .select(
                *slice_key,
                *(
                    combine(name).over(preceding_slices).alias(_carry_column_name(name))
                    for name in slice_aggregates
                ),
            )
            .dropna("all", subset=carry_columns)
        )
        return (
            self.rows.join(carry_df, slice_key, "left")
            .withColumns(output_columns)
            .drop(SLICE_COLUMN, *carry_columns)
        )


def with_position(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a global, consecutive, 1-based row number as ``position``."""
    return OrderedGroups.by_range(df, [], order_by).with_running_sums(position=F.lit(1))


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _last_non_null(value: ColumnOrName) -> Column:
    return F.last(value, ignorenulls=True)
