"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration assigns random ranks and merges every node into the lowest-ranked node it is known to be connected to.
This removes a constant fraction of the nodes and never adds edges, so long chains converge in a logarithmic number
of progressively smaller iterations. Each task holds a bounded partition of the edges and resolves entire paths
within it, which greatly reduces the number of iterations in practice.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopledger.operators.skew import salted_join
from stopledger.workspace import stage, stage_with_count

EDGES_PER_TASK = 1_000_000
EDGE_COLUMNS = ("a", "b")


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for every node with an edge (columns ``a`` and ``b``) to another node.

    Node IDs are strings or integers. Each component is identified by one of its nodes.
    """
    root_mappings = []
    while True:
        edges, edge_count = _deduplicate_edges(edges)
        num_partitions = max(1, math.ceil(edge_count / edges_per_task))
        roots = stage(_find_local_roots(edges, num_partitions, seed=len(root_mappings)))
        if num_partitions == 1:
            break
        root_mappings.append(roots)
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", roots), "b", roots, sample_of=edges
        )
    components = roots
    for roots in reversed(root_mappings):
        components = stage(_relabel_nodes(roots, "leader", components))
    return components.select("node", F.col("leader").alias("component"))


def compute_component_labels(
    src: np.ndarray, dst: np.ndarray, node_count: int
) -> np.ndarray:
    """Label each zero-indexed node with the lowest index in its component, given edges between ``src`` and ``dst``."""
    labels = np.arange(node_count)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct undirected edges, excluding self-loops, and their count."""
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return stage_with_count(
        non_loop_edges.select(
            F.least(*EDGE_COLUMNS).alias("a"), F.greatest(*EDGE_COLUMNS).alias("b")
        ).distinct()
    )


def _find_local_roots(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked node it is connected to within any single partition.

    Range partitioning splits up high-degree nodes and co-locates nodes with similar IDs, which tend to be neighbours.
    """
    partitioned = (
        edges.repartitionByRange(num_partitions, *EDGE_COLUMNS)
        if num_partitions > 1
        else edges.coalesce(1)
    )
    ranked = partitioned.select(
        *EDGE_COLUMNS,
        *(
            F.xxhash64(F.lit(seed), column).alias(f"{column}_rank")
            for column in EDGE_COLUMNS
        ),
    )
    node_type = dict(edges.dtypes)["a"]
    candidates = ranked.mapInArrow(
        _find_roots_in_partition, f"node {node_type}, leader {node_type}, rank bigint"
    )
    if num_partitions == 1:
        return candidates.drop("rank")
    return candidates.groupBy("node").agg(
        F.min(F.struct("rank", "leader"))["leader"].alias("leader")
    )


def _relabel_nodes(
    df: DataFrame, column: str, roots: DataFrame, sample_of: DataFrame | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its root, if it has one."""
    label_mapping = roots.select(
        F.col("node").alias(column), F.col("leader").alias("new_name")
    )
    joined = salted_join(df, label_mapping, [column], sample_of=sample_of)
    return joined.withColumn(column, F.coalesce("new_name", column)).drop("new_name")


def _find_roots_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        endpoints = pa.concat_arrays(
            [batch[column] for column in EDGE_COLUMNS for batch in edge_batches]
        ).dictionary_encode()
        node_indices = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[node_indices] = np.concatenate(
            [
                batch[f"{column}_rank"]
                for column in EDGE_COLUMNS
                for batch in edge_batches
            ]
        )
        rank_order = np.argsort(ranks)
        nodes = endpoints.dictionary.take(rank_order)
        ranks = ranks[rank_order]
        labels = compute_component_labels(
            *np.split(np.argsort(rank_order)[node_indices], 2), len(nodes)
        )
        yield pa.record_batch(
            {"node": nodes, "leader": nodes.take(labels), "rank": ranks[labels]}
        )
