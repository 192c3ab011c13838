"""Single-pass approximate aggregations. Only fixed-size sketches are shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopledger.functions import alias_columns
from stopledger.functions.codes import normalize_code
from stopledger.functions.text import strip, strip_to_null
from stopledger.operators.calendar import date_array
from stopledger.operators.snapshots import SnapshotSeries, filter_valid_codes
from stopledger.workspace import stage

# Log2 sketch sizes, giving a standard error of 0.8% for distinct counts and below 0.006 for similarities.
CARDINALITY_LG_SIZE = 14
OVERLAP_LG_SIZE = 13

# Tracking this many codes bounds the error of each count to 0.1% of the table's row count.
TRACKED_CODES = 4_000
FREQUENT_SHARE = 0.0075

# Partial sketches are first merged in this many groups, so that no single task has to merge them all.
NUM_MERGE_GROUPS = 64


def estimate_distinct_counts(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's exact row count and HyperLogLog estimates of its distinct codes, names and streets."""
    columns = {
        "approx_codes": normalize_code("code"),
        "approx_names": strip_to_null("name"),
        "approx_streets": strip_to_null("street"),
    }
    normalized = snapshots.select(
        "snapshot_date", _merge_group_id(), *alias_columns(columns)
    )
    partials = normalized.groupBy("snapshot_date", "merge_group").agg(
        F.count("*").alias("row_count"),
        *(F.hll_sketch_agg(name, CARDINALITY_LG_SIZE).alias(name) for name in columns),
    )
    estimates = {name: F.hll_sketch_estimate(F.hll_union_agg(name)) for name in columns}
    return partials.groupBy("snapshot_date").agg(
        F.sum("row_count").alias("row_count"), *alias_columns(estimates)
    )


def estimate_jaccard_similarities(series: SnapshotSeries) -> DataFrame:
    """Estimate the Jaccard similarity of the (code, name) sets for every pair of snapshots."""
    # Codes never contain a colon, so a null name (which yields just the code) cannot collide with a non-null name.
    item = F.concat_ws(":", "code", strip("name")).alias("item")
    items = filter_valid_codes(series.rows).select(
        "snapshot_date", _merge_group_id(), item
    )
    partials = items.groupBy("snapshot_date", "merge_group").agg(
        F.theta_sketch_agg("item", OVERLAP_LG_SIZE).alias("part")
    )
    sketches = stage(
        series.calendar.totals(
            partials, sketch=F.theta_union_agg("part", OVERLAP_LG_SIZE)
        )
    )

    later_dates = F.filter(
        date_array(series.calendar.dates), lambda day: day > F.col("earlier_date")
    )
    date_pairs = sketches.toDF("earlier_date", "earlier").withColumn(
        "later_date", F.explode(later_dates)
    )
    union = F.theta_union("earlier", "later", OVERLAP_LG_SIZE)
    # Restrict the intersection to the union's sample so the estimate is a true proportion: 1 for identical sets.
    intersection = F.theta_intersection(F.theta_intersection("earlier", "later"), union)
    similarity = F.coalesce(
        F.try_divide(
            F.theta_sketch_estimate(intersection), F.theta_sketch_estimate(union)
        ),
        F.lit(1.0),
    )
    sketch_pairs = date_pairs.join(sketches.toDF("later_date", "later"), "later_date")
    return sketch_pairs.select(
        "earlier_date", "later_date", similarity.alias("similarity")
    )


def find_heavy_hitters(df: DataFrame, group_column: str) -> DataFrame:
    """Return ``code`` and ``approx_rows`` for the most frequent codes in each group.

    The result includes every code with at least 1% of the group's valid rows, and none with less than 0.5%.
    """
    codes = filter_valid_codes(df).select(group_column, "code", _merge_group_id())
    partials = codes.groupBy(group_column, "merge_group").agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("code"), F.lit(TRACKED_CODES)
        ).alias("part"),
        F.count("*").alias("rows"),
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("part"), F.lit(TRACKED_CODES)
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * int(1 / FREQUENT_SHARE))
    )
    sketches = partials.groupBy(group_column).agg(
        merged_sketch.alias("sketch"), F.sum("rows").alias("rows")
    )
    frequent = sketches.select(group_column, "rows", F.inline(top_k)).filter(
        F.col("count") >= F.col("rows") * FREQUENT_SHARE
    )
    return frequent.select(
        group_column, F.col("item").alias("code"), F.col("count").alias("approx_rows")
    )


def _merge_group_id() -> Column:
    return (F.spark_partition_id() % NUM_MERGE_GROUPS).alias("merge_group")
