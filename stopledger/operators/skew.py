"""Skew handling for many-to-one joins and aggregations dominated by a few hot keys, such as a placeholder code."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopledger.workspace import stage

HOT_ROWS_SETTING = "spark.stopledger.hotKeyRows"
HOT_ROWS = 100_000
SAMPLED_ROWS_OF_HOT_VALUE = 100
MAX_HOT_VALUES = 1_000
SALT = "_salt"
# This many narrow rows (a few numbers or short keys) take tens of megabytes in a hash table.
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_ROWS_SETTING = "spark.stopledger.maxBroadcastRows"


def can_broadcast_rows(spark: SparkSession, row_count: int) -> bool:
    """Return whether ``row_count`` narrow rows can be broadcast. Always false if broadcast joins are disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    return row_count <= int(
        spark.conf.get(MAX_BROADCAST_ROWS_SETTING, str(MAX_BROADCAST_ROWS))
    )


def broadcast_if_small(narrow_df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the limit. Larger inputs fall back to a shuffle join."""
    return (
        F.broadcast(narrow_df)
        if can_broadcast_rows(narrow_df.sparkSession, row_count)
        else narrow_df
    )


def find_hot_keys(rows: DataFrame, column: str) -> list:
    """Sample ``column`` for keys, including null, that reach the hot key threshold (100,000 rows by default).

    At most the 1,000 most frequent keys are returned.
    """
    threshold = int(rows.sparkSession.conf.get(HOT_ROWS_SETTING, str(HOT_ROWS)))
    fraction = min(1.0, SAMPLED_ROWS_OF_HOT_VALUE / threshold)
    counts = rows.select(column).sample(fraction, seed=0).groupBy(column).count()
    hot_key_counts = (
        counts.filter(F.col("count") >= threshold * fraction)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_VALUES)
    )
    return [row[column] for row in hot_key_counts.collect()]


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    sample_of: DataFrame | None = None,
) -> DataFrame:
    """Compute ``rows.join(lookup, on, how)``, salting hot keys in the first join column to spread them across tasks.

    Only hot rows are salted and only their few matches in ``lookup`` are replicated, so the result equals the plain
    join regardless of the sample. Adaptive query execution (AQE) alone is not enough: it does not split a skewed join
    when one side is aggregated on the join key, as most lookups are. Sampling and salting are skipped if the lookup
    is small enough for Spark to broadcast. If there are too many hot keys to inline in the plan, the lookup is
    materialized first so that AQE can handle the remaining skew.

    ``how`` must be ``inner``, ``left``, ``left_semi`` or ``left_anti``. If ``rows`` is expensive to compute, pass a
    cheaper DataFrame with the same keys as ``sample_of``.
    """
    hot_keys = (
        []
        if fits_broadcast_threshold(lookup)
        else find_hot_keys(rows if sample_of is None else sample_of, on[0])
    )
    if not hot_keys:
        return rows.join(lookup, list(on), how)
    if len(hot_keys) == MAX_HOT_VALUES:
        lookup = stage(lookup)
    is_hot = _is_hot_key(on[0], hot_keys)
    num_salts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Hashing the partition ID also spreads exact duplicates. Unlike a random salt, this is stable across task retries.
    salt = F.pmod(F.hash(F.spark_partition_id(), *rows.columns), F.lit(num_salts))
    salted = rows.withColumn(SALT, F.when(is_hot, salt).otherwise(0))
    replicated = lookup.withColumn(
        SALT,
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted.join(replicated, [*on, SALT], how).drop(SALT)


def split_for_skewed_aggregation(rows: DataFrame, column: str) -> list[DataFrame]:
    """Split rows into DataFrames with disjoint keys, for an aggregation followed by a window partitioned by ``column``.

    These steps normally take two shuffles, the first of which partially aggregates hot keys in every task. Only hot
    keys need that. The remaining rows are repartitioned by ``column`` up front, so one shuffle serves both steps.
    """
    hot_keys = [] if fits_broadcast_threshold(rows) else find_hot_keys(rows, column)
    if len(hot_keys) == MAX_HOT_VALUES:
        return [rows]
    if not hot_keys:
        return [rows.repartition(column)]
    return [
        rows.filter(~_is_hot_key(column, hot_keys)).repartition(column),
        rows.filter(_is_hot_key(column, hot_keys)),
    ]


def with_hot_values_reduced(
    rows: DataFrame, column: str, reduce: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pre-aggregate rows with hot keys using ``reduce``, which must preserve the columns.

    The result can then be shuffled by ``column`` without skew, and the remaining rows are shuffled only once.
    """
    hot_keys = [] if fits_broadcast_threshold(rows) else find_hot_keys(rows, column)
    if len(hot_keys) == MAX_HOT_VALUES:
        return reduce(rows)
    return (
        rows.filter(~_is_hot_key(column, hot_keys)).unionByName(
            reduce(rows.filter(_is_hot_key(column, hot_keys)))
        )
        if hot_keys
        else rows
    )


def fits_broadcast_threshold(df: DataFrame) -> bool:
    """Whether the optimizer's estimate of the frame's size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _is_hot_key(column: str, hot: list) -> Column:
    return F.col(column).isNull() | F.col(column).isin(
        [key for key in hot if key is not None]
    )
