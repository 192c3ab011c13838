"""Ranking and top-N operators. Each task reduces its partition before the shuffle to avoid skew from hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopledger.functions import ColumnOrName, as_column, alias_columns
from stopledger.operators.sequences import with_position


def get_latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return ``columns`` from the row with the greatest ``order_by`` per key (nulls lowest), plus any ``aggregates``."""
    sort_key = F.struct(*order_by)
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*columns), sort_key).alias("latest"),
        *alias_columns(aggregates),
    )
    return latest.select(*keys, "latest.*", *aggregates)


def get_top_n_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position``.

    Spark applies the limit before the shuffle for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn("position", position).filter(F.col("position") <= n)


def has_limit(limit: int | None) -> bool:
    """Return whether a limit applies. ``None``, zero and negative values all mean unlimited."""
    return limit is not None and limit > 0


def numbered(
    rows: DataFrame, order_by: Sequence[ColumnOrName], limit: int | None = None
) -> DataFrame:
    """Add a global 1-based ``position`` and apply any ``limit``, without moving all rows to a single partition."""
    sort_keys = {
        f"_order_{index}": as_column(key) for index, key in enumerate(order_by)
    }
    rows = with_position(rows.withColumns(sort_keys), list(sort_keys)).drop(*sort_keys)
    return rows.filter(F.col("position") <= limit) if has_limit(limit) else rows


def take_first_rows(
    rows: DataFrame, order_by: Sequence[ColumnOrName], limit: int | None
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, or all rows if no limit applies."""
    return (
        numbered(rows, order_by, limit).drop("position") if has_limit(limit) else rows
    )


def sort_globally(rows: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Sort rows across all partitions for human-readable output.

    A global sort reads its input twice, first to sample the range boundaries. Rebalancing beforehand lets the
    second pass reuse the shuffle output instead of recomputing the upstream plan.
    """
    return rows.hint("rebalance").orderBy(*order_by)
