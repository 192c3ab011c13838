"""Candidate generation for regions that pivots cannot split, such as documents generated from one template.

A set's *residual* is its symmetric difference with the shingles found in most sets of its region. Two residuals have
the same symmetric difference as their original sets, but are much shorter. For a threshold ``n / d``, define

    excess = (d + n) * residual length - (d - n) * set size.

Two sets match if and only if their excesses sum to at most ``2 * (d + n)`` times the number of entries their residuals
share. That overlap is bounded by the number of entries either has left from their rarest shared entry onward (the
positional filter of Xiao, Wang, Lin and Yu, 2008). The sets that contain an entry and pass this filter form its
*prefix group* (the ``circle`` column), and every matching pair falls within a prefix group.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopledger.functions import alias_columns
from stopledger.llm import arrays
from stopledger.llm.shingles import ShingleSets
from stopledger.operators.skew import salted_join
from stopledger.workspace import stage

ENTRY_KEY = ("entry", "region")
# Sentinel entry appended to every set, so that sets with disjoint residuals also have a prefix group.
NO_ENTRY = 0
REGION_COLUMNS = ["region", "members", "slices"]
SHINGLE_COUNT_SCHEMA = (
    "region bigint, members bigint, slices bigint, shingle bigint, count_all bigint"
)
PASSTHROUGH_COLUMNS = ["region", "load", "set_id", "size", "attached"]
RESIDUAL_SCHEMA = (
    "region bigint, load bigint, set_id bigint, size bigint, attached boolean, "
    "shingles binary, entries array<bigint>, entry_count bigint"
)


def with_residuals(members: DataFrame, load_per_slice: int) -> DataFrame:
    """Replace each member's ``shingles`` with its residual, and also add the residual as an ``entries`` array.

    Each input row must have its region's ``load`` and member count (``members``). A region has fewer common shingles
    than twice its mean set size, so they fit in a single row that is replicated to each slice.
    """
    members = members.withColumn("slices", F.ceil(F.col("load") / load_per_slice))
    partial_counts = members.select(*REGION_COLUMNS, "shingles").mapInArrow(
        _count_shingle_frequencies, SHINGLE_COUNT_SCHEMA
    )
    frequencies = partial_counts.groupBy(*REGION_COLUMNS, "shingle").agg(
        F.sum("count_all").alias("holders")
    )
    common = (
        frequencies.filter("2 * holders > members")
        .groupBy(*REGION_COLUMNS)
        .agg(F.collect_list("shingle").alias("all"))
    )
    common_per_slice = common.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    sliced = members.select(
        *PASSTHROUGH_COLUMNS, "shingles", F.pmod("set_id", "slices").alias("slice")
    )
    cogrouped = sliced.groupBy("region", "slice").cogroup(
        common_per_slice.groupBy("region", "slice")
    )
    return cogrouped.applyInArrow(_remove_common_shingles, RESIDUAL_SCHEMA)


def assign_prefix_groups(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per member and prefix group (``circle``), without the residual.

    ``members`` must be the materialized output of ``with_residuals``. A member is ``aloof`` in a group if it can only
    match members with a smaller excess there, so two aloof members need not be compared.
    Groups with identical members are deduplicated. Singleton groups and groups of only attached members are dropped.
    """
    prefix_entries = stage(_build_prefix_entries(members, threshold))
    is_aloof = F.col("excess") > F.col("reach")
    bound_exprs = {"least_excess": F.min("excess"), "widest_reach": F.max("reach")}
    bounds = stage(
        prefix_entries.filter(~is_aloof)
        .groupBy(*ENTRY_KEY)
        .agg(*alias_columns(bound_exprs))
    )
    candidates = salted_join(prefix_entries, bounds, ENTRY_KEY, "inner").filter(
        "least_excess <= reach AND excess <= widest_reach"
    )

    group_exprs = {
        "is_needed": (F.count("*") > 1) & ~F.bool_and("attached"),
        "circle": F.xxhash64("region", F.bit_xor(F.xxhash64("set_id"))),
    }
    required_groups = stage(
        candidates.groupBy(*ENTRY_KEY)
        .agg(*alias_columns(group_exprs))
        .filter("is_needed")
        .drop("is_needed")
    )
    assignments = salted_join(
        candidates, required_groups, ENTRY_KEY, "inner", sample_of=prefix_entries
    )
    grouped = assignments.groupBy("circle", *PASSTHROUGH_COLUMNS, "entry_count")
    return grouped.agg((F.bool_and(is_aloof) & ~F.col("attached")).alias("aloof"))


def _build_prefix_entries(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per member and entry shared with another member, with its ``excess`` and ``reach``.

    ``reach`` is the maximum excess a matching set can have when this is the rarest entry the two share.
    """
    entry_weight = threshold.denominator + threshold.numerator
    shingle_weight = threshold.denominator - threshold.numerator
    member_cols = [*PASSTHROUGH_COLUMNS, "entry_count"]
    exploded = members.select(*member_cols, F.explode("entries").alias("entry"))
    shared_entries = stage(
        exploded.groupBy(*ENTRY_KEY)
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("region", "set_id").orderBy(
        F.desc("holders"), "entry"
    )
    ranked = salted_join(exploded, shared_entries, ENTRY_KEY, "inner").withColumn(
        "to_come", F.row_number().over(frequency_window)
    )
    sentinels = members.select(
        *member_cols,
        F.lit(NO_ENTRY).alias("entry"),
        F.lit(0).cast("bigint").alias("to_come")
    )

    excess = entry_weight * F.col("entry_count") - shingle_weight * F.col("size")
    filter_terms = {
        "excess": excess,
        "reach": 2 * entry_weight * F.col("to_come") - excess,
    }
    return (
        ranked.drop("holders")
        .unionByName(sentinels)
        .select(*member_cols, "entry", *alias_columns(filter_terms))
    )


def _count_shingle_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch partial counts of the sets that contain each shingle, grouped by region."""
    for batch in batches:
        sets = ShingleSets.unpack(batch["shingles"])
        exploded = pa.table(
            batch.select(REGION_COLUMNS).take(arrays.segment_ids(sets.offsets))
        )
        exploded = exploded.append_column("shingle", [sets.hashes.view(np.int64)])
        yield from exploded.group_by(
            exploded.column_names, use_threads=False
        ).aggregate([([], "count_all")]).to_batches()


def _remove_common_shingles(own: pa.Table, common: pa.Table) -> pa.Table:
    common_shingles = (
        common["all"].combine_chunks().flatten().to_numpy().view(np.uint64)
    )
    residuals = ShingleSets.unpack(own["shingles"]).differences_from(common_shingles)
    residual_columns = {
        "shingles": residuals.pack(),
        "entries": arrays.list_array(
            residuals.hashes.view(np.int64), residuals.offsets
        ),
        "entry_count": residuals.sizes,
    }
    return pa.table(
        {name: own[name] for name in PASSTHROUGH_COLUMNS} | residual_columns
    )
