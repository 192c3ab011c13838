"""Jaccard similarity self-join within regions of any size, using recursive Voronoi partitioning (Silva and Reed, 2012).

A region that fits in one task is joined there (``pivots.join_region``). For a larger region, pivots are selected,
distances to them are computed slice by slice, and the region is split into their Voronoi cells, with members near a
boundary replicated across it.

Two kinds of region cannot be split, because all their members fall in every boundary window: very large clusters of
near-duplicates, and documents generated from one template. After two ineffective splits, members are reduced to their
residuals and regrouped into prefix groups that contain all remaining candidate pairs (see ``remainders``). A group too
large for one task is divided into slices, which are joined pairwise. Two members already connected through the pivots
(``attached``) need not be compared, nor do two members that the prefix filter shows cannot match each other (``aloof``).
"""

import math
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopledger.functions import alias_columns
from stopledger.llm import arrays
from stopledger.llm.pivots import (
    MAX_SPLIT_COST_RATIO,
    JaccardSpace,
    join_region,
    assign_voronoi_regions,
)
from stopledger.llm.remainders import (
    PASSTHROUGH_COLUMNS,
    assign_prefix_groups,
    with_residuals,
)
from stopledger.llm.shingles import ShingleSets
from stopledger.operators.components import compute_component_labels
from stopledger.operators.ranking import get_top_n_per_group
from stopledger.operators.skew import broadcast_if_small, salted_join
from stopledger.workspace import stage, stage_with_metrics

# A region's load is its shingle count plus a fixed cost per member, since the pair count grows with the member count.
# The upper bound limits task memory; below the lower bound, splitting costs more than the added parallelism saves.
LOAD_PER_TASK = 1_000_000
MIN_LOAD_PER_TASK = 100_000
LOAD_PER_MEMBER = 200
PIVOTS_OF_EACH_KIND = 8
FRUITLESS_SPLITS_ALLOWED = 2
MEMBER_COLUMNS = ("region", "set_id", "size", "shingles", "attached")
SPLIT_FIELDS = (
    "region bigint, set_id bigint, size bigint, shingles binary, attached boolean, remoteness double, "
    "parent bigint, parent_load bigint, fruitless int, partners array<bigint>"
)


def join_regions(
    sets: DataFrame,
    threshold: Fraction,
    spanning: bool,
    load_per_task: int = LOAD_PER_TASK,
) -> DataFrame:
    """Return similarity edges (``a``, ``b``) between the sets within each region.

    ``sets`` must be materialized and have the columns ``region``, ``set_id``, ``size`` and ``shingles``.
    The result may contain duplicate edges. With ``spanning``, edges between already connected sets may be omitted.
    A region is split if its load exceeds ``load_per_task`` or the average load per shuffle partition.
    """
    num_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_load = min(
        load_per_task,
        max(
            MIN_LOAD_PER_TASK,
            (sets.agg(F.sum(_load())).first()[0] or 0) // num_partitions,
        ),
    )
    defaults = {
        "attached": False,
        "remoteness": 0.0,
        "parent": F.col("region"),
        "parent_load": None,
        "fruitless": 0,
    }
    members = sets.withColumns({name: F.lit(value) for name, value in defaults.items()})
    ready_dfs, edge_dfs = [], []
    while True:
        metrics = {
            "all": F.count("load"),
            "stuck": F.count_if("stuck"),
            "sliced": F.count_if(_needs_slicing()),
        }
        oversized, metrics = stage_with_metrics(
            _find_oversized_regions(members, target_load), **metrics
        )
        if not metrics["all"]:
            ready_dfs.append(members)
            break
        oversized = broadcast_if_small(oversized, metrics["all"])
        ready_dfs.append(members.join(oversized, "region", "left_anti"))
        members = members.drop("fruitless").join(oversized, "region")
        if metrics["sliced"]:
            # Replication grows with the slice count, so create only enough slices to give every task one pair.
            pair_load = F.least(
                F.greatest(
                    F.col("load") / math.sqrt(num_partitions), F.lit(target_load)
                ),
                F.lit(load_per_task),
            )
            residuals = stage(
                with_residuals(members.filter(_needs_slicing()), target_load // 2)
            )
            ready_dfs.append(
                _slice_pairs(
                    _regroup_by_prefix(residuals, threshold, pair_load / 2),
                    pair_load / 2,
                )
            )
        if metrics["stuck"] == metrics["all"]:
            break
        members = stage(
            _split(
                members.filter(~F.col("stuck")), threshold, spanning, target_load // 2
            )
        )
        edge_dfs.append(
            members.select(
                F.col("set_id").alias("a"), F.explode("partners").alias("b")
            ).filter("a != b")
        )

    def find_edges(region: pa.Table) -> pa.Table:
        set_ids = region["set_id"].to_numpy()
        attached = region["attached"].to_numpy()
        components = (
            np.where(attached, attached.argmax(), np.arange(len(set_ids)))
            if spanning
            else None
        )
        space = JaccardSpace(
            ShingleSets.unpack(region["shingles"]), threshold, region["size"].to_numpy()
        )
        a, b = set_ids[join_region(space, components)].T
        return pa.table({"a": a, "b": b})

    regions = reduce(DataFrame.union, (df.select(*MEMBER_COLUMNS) for df in ready_dfs))
    return reduce(
        DataFrame.union,
        edge_dfs,
        regions.groupBy("region").applyInArrow(find_edges, "a bigint, b bigint"),
    )


def _load(hash_count_col: str = "size") -> Column:
    return F.col(hash_count_col) + LOAD_PER_MEMBER


def _needs_slicing() -> Column:
    return F.col("stuck") & ~F.col("connected")


def _find_oversized_regions(members: DataFrame, max_load: int) -> DataFrame:
    """Return regions above ``max_load``, with their member count and consecutive ineffective splits (``fruitless``).

    A region is ``connected`` if all its members are attached, and ``stuck`` if splitting it again is not worthwhile.
    """
    agg_exprs = {
        "load": F.sum(_load()),
        "members": F.count("*"),
        "connected": F.bool_and("attached"),
    }
    regions = members.groupBy("region", "parent", "parent_load", "fruitless").agg(
        *alias_columns(agg_exprs)
    )
    oversized = regions.filter((F.col("load") > max_load) & (F.col("members") > 2))
    cost_ratio = F.sum((F.col("load") / F.col("parent_load")) ** 2).over(
        Window.partitionBy("parent")
    )
    ineffective_splits = F.when(
        cost_ratio > MAX_SPLIT_COST_RATIO, F.col("fruitless") + 1
    ).otherwise(0)
    oversized = oversized.select(
        "region", "load", "members", "connected", ineffective_splits.alias("fruitless")
    )
    return oversized.withColumn(
        "stuck", (F.col("fruitless") >= FRUITLESS_SPLITS_ALLOWED) | F.col("connected")
    )


def _split(
    members: DataFrame, threshold: Fraction, spanning: bool, load_per_slice: int
) -> DataFrame:
    """Split each region into Voronoi cells. Half the pivots are random; half are nearest to the previous pivots."""
    orderings = [F.xxhash64("set_id", "region"), "set_id"], ["remoteness", "set_id"]
    pivot_dfs = [
        get_top_n_per_group(members, ["region"], ordering, PIVOTS_OF_EACH_KIND)
        for ordering in orderings
    ]
    num_slices = F.ceil(F.col("load") / load_per_slice)
    pivots = stage(pivot_dfs[0].union(pivot_dfs[1])).withColumn(
        "slice", F.explode(F.sequence(F.lit(0), num_slices - 1))
    )
    sliced = members.withColumn("slice", F.pmod("set_id", num_slices)).groupBy(
        "region", "slice"
    )
    cogrouped = sliced.cogroup(pivots.groupBy("region", "slice"))
    return cogrouped.applyInArrow(
        partial(_split_slice, threshold, spanning), SPLIT_FIELDS
    )


def _split_slice(
    threshold: Fraction, spanning: bool, own: pa.Table, pivots: pa.Table
) -> pa.Table:
    """Return one row per member and assigned child region. Each member's first row lists the pivots it matches."""
    pivots = pivots.sort_by([("remoteness", "ascending"), ("set_id", "ascending")])
    shingles = pa.chunked_array([*pivots["shingles"].chunks, *own["shingles"].chunks])
    space = JaccardSpace(ShingleSets.unpack(shingles), threshold)
    num_pivots = len(pivots)
    distances, matches = map(
        np.array,
        zip(
            *(
                space.measure(pivot, np.arange(len(shingles)))
                for pivot in range(num_pivots)
            )
        ),
    )
    pivot_distances, member_distances = np.hsplit(distances, [num_pivots])
    member_idx, child_idx = np.nonzero(
        assign_voronoi_regions(member_distances, pivot_distances, space.radius).T
    )

    assigned = own.take(member_idx)
    row_idx, pivot_idx = np.nonzero(
        matches[:, num_pivots + member_idx].T
        & arrays.group_start_mask(member_idx)[:, None]
    )
    partner_offsets = np.searchsorted(row_idx, range(len(member_idx) + 1))
    updated_columns = {
        "region": arrays.combine_hashes(assigned["region"].to_numpy(), child_idx).view(
            np.int64
        ),
        "attached": _pivot_connectivity(*np.hsplit(matches, [num_pivots]))[
            child_idx, member_idx
        ]
        & spanning,
        "remoteness": member_distances[:, member_idx].mean(0),
        "parent": assigned["region"],
        "parent_load": assigned["load"],
        "partners": arrays.list_array(
            pivots["set_id"].to_numpy()[pivot_idx], partner_offsets
        ),
    }
    return pa.table(
        {name: assigned[name] for name in ("set_id", "size", "shingles", "fruitless")}
        | updated_columns
    )


def _pivot_connectivity(
    pivot_matches: np.ndarray, member_matches: np.ndarray
) -> np.ndarray:
    """Return a mask of the members (columns) connected to each pivot (rows), directly or through other pivots.

    An extra, all-false last row represents the region with no pivot.
    """
    components = compute_component_labels(
        *np.nonzero(pivot_matches), len(pivot_matches)
    )
    return (np.append(components, -1)[:, None] == components) @ member_matches


def _regroup_by_prefix(
    members: DataFrame, threshold: Fraction, load_per_slice: Column
) -> DataFrame:
    """Filter the output of ``with_residuals`` to match candidates and make each prefix group a ``region``.

    If the groups overlap so much that slicing their union replicates less data, the union is kept as one region.
    """
    assignments = stage(assign_prefix_groups(members, threshold))
    merged = assignments.groupBy(*PASSTHROUGH_COLUMNS, "entry_count").agg(
        F.bool_and("aloof").alias("aloof")
    )
    layouts = assignments.unionByName(merged.withColumn("circle", F.col("region")))
    layouts = layouts.withColumn("is_united", F.col("circle") == F.col("region"))

    slice_counts = {
        name: F.sum(F.when(cond, _load("entry_count") / load_per_slice).otherwise(0))
        for name, cond in _member_categories()
    }
    n_regular, n_attached, n_aloof = map(F.col, slice_counts)
    replication_cost = (
        (n_regular + n_attached + n_aloof) * F.ceil(n_regular)
        + (n_regular + n_aloof) * F.ceil(n_attached)
        + (n_regular + n_attached) * F.ceil(n_aloof)
    )
    by_group = layouts.groupBy("region", "is_united", "circle").agg(
        *alias_columns(slice_counts)
    )
    by_layout = by_group.groupBy("region", "is_united").agg(
        F.sum(replication_cost).alias("copied")
    )
    cheapest_layout = stage(
        by_layout.groupBy("region").agg(
            F.min_by("is_united", "copied").alias("is_united")
        )
    )

    selected = salted_join(
        layouts,
        cheapest_layout,
        ["region", "is_united"],
        "left_semi",
        sample_of=assignments,
    )
    with_shingles = selected.join(
        members.select("region", "set_id", "shingles"), ["region", "set_id"]
    )
    return stage(
        with_shingles.withColumn("region", F.col("circle")).drop("circle", "is_united")
    )


def _member_categories() -> list[tuple[str, Column]]:
    return [
        ("loose", ~F.col("attached") & ~F.col("aloof")),
        ("tied", F.col("attached")),
        ("apart", F.col("aloof")),
    ]


def _slice_pairs(members: DataFrame, load_per_slice: Column) -> DataFrame:
    """Create one region for each pair of slices that may contain a required edge.

    Regular (``loose``), attached (``tied``) and aloof (``apart``) members get separate slices, numbered in that order.
    Only regular slices are paired within their own category.
    """
    categories = dict(_member_categories())
    slice_fraction = _load("entry_count") / load_per_slice
    count_exprs = {
        name: F.ceil(F.sum(F.when(cond, slice_fraction).otherwise(0)))
        for name, cond in categories.items()
    }
    slice_counts = stage(members.groupBy("region").agg(*alias_columns(count_exprs)))
    n_regular, n_attached, n_aloof = map(F.col, categories)

    first_slice = (
        F.when(categories["loose"], 0)
        .when(categories["tied"], n_regular)
        .otherwise(n_regular + n_attached)
    )
    num_slices = (
        F.when(categories["loose"], n_regular)
        .when(categories["tied"], n_attached)
        .otherwise(n_aloof)
    )
    own_slice = first_slice + F.pmod("set_id", num_slices)
    other_slice = F.col("other")
    num_skipped = F.when(categories["loose"], 0).otherwise(num_slices)
    other_slices = F.concat(
        _index_range(F.lit(0), first_slice),
        _index_range(first_slice + num_skipped, n_regular + n_attached + n_aloof),
    )
    paired = salted_join(members, slice_counts, ["region"], "inner").withColumn(
        "other", F.explode(other_slices)
    )
    return paired.withColumn(
        "region",
        F.xxhash64(
            "region",
            F.least(own_slice, other_slice),
            F.greatest(own_slice, other_slice),
        ),
    )


def _index_range(start: Column, end: Column) -> Column:
    """Return an array of the integers from ``start`` (inclusive) to ``end`` (exclusive)."""
    return F.array_remove(F.sequence(start, end), end)
