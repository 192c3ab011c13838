"""Pivot partitioning in Jaccard space and the recursive similarity join within a task (Jacox and Samet, 2008)."""

from fractions import Fraction

import numpy as np

from stopledger.llm import arrays
from stopledger.llm.shingles import ShingleSets

PIVOTS_PER_SPLIT = 4
# A virtual pivot at this distance from every set satisfies the triangle inequality, since no distance exceeds 1.
OUTER_PIVOT_DISTANCE = 0.5
ROUNDING_MARGIN = 1e-9
# A region is split only if at most this fraction of its candidate pairs remains.
MAX_SPLIT_COST_RATIO = 0.75


class JaccardSpace:
    """Computes exact Jaccard distances from a pivot to many sets."""

    def __init__(
        self, sets: ShingleSets, threshold: Fraction, sizes: np.ndarray | None = None
    ):
        """If the original ``sizes`` are given, ``sets`` may be symmetric differences from any one reference set."""
        self.sizes = sets.sizes if sizes is None else sizes
        self.threshold = threshold
        self.radius = float(1 - threshold)
        # Store each set as its symmetric difference from the shingles found in a majority of sets. This preserves
        # all pairwise differences and shrinks near-duplicates to a few entries.
        _, shingle_ids, counts = np.unique(
            sets.hashes, return_inverse=True, return_counts=True
        )
        majority_ids = np.flatnonzero(2 * counts > len(self.sizes))
        set_entries = arrays.segment_ids(sets.offsets) * len(counts) + shingle_ids
        majority_entries = (
            np.arange(len(self.sizes))[:, None] * len(counts) + majority_ids
        )
        entries = np.setxor1d(set_entries, majority_entries.ravel(), assume_unique=True)
        set_ids, self._entries = np.divmod(entries, len(counts))
        self.oddness = np.bincount(set_ids, minlength=len(self.sizes))
        self._offsets = arrays.lengths_to_offsets(self.oddness)
        self._in_pivot = np.zeros(len(counts), bool)

    def measure(self, pivot: int, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each member's distance to the pivot and whether it meets the threshold, using an exact integer test."""
        pivot_entries = self._entries[self._offsets[pivot] : self._offsets[pivot + 1]]
        lengths = self.oddness[members]
        self._in_pivot[pivot_entries] = True
        matches = self._in_pivot[
            self._entries[arrays.concat_ranges(self._offsets[members], lengths)]
        ]
        self._in_pivot[pivot_entries] = False
        diff_sizes = (
            len(pivot_entries)
            + lengths
            - 2
            * arrays.segment_sums(matches, arrays.lengths_to_offsets(lengths), np.int64)
        )
        union_sizes = (self.sizes[pivot] + self.sizes[members] + diff_sizes) // 2
        is_similar = (
            union_sizes - diff_sizes
        ) * self.threshold.denominator >= union_sizes * self.threshold.numerator
        return diff_sizes / union_sizes, is_similar


def assign_voronoi_regions(
    distances: np.ndarray, pivot_distances: np.ndarray, radius: float
) -> np.ndarray:
    """Return a mask assigning members (columns) to pivot regions (rows). An extra last row holds the outliers.

    Each member belongs to the region of its nearest pivot. If it is similar to a set in another region, the triangle
    inequality puts its distance to that pivot within ``2 * radius`` of its nearest distance. Members in this window are
    replicated, but only to earlier regions, as a pair needs to be colocated just once. A pivot too close to an earlier
    one gets no region.
    """
    centers = []
    for pivot, to_pivots in enumerate(pivot_distances):
        if (to_pivots[centers] > 3 * radius).all():
            centers.append(pivot)
    region_distances = np.full((len(distances) + 1, distances.shape[1]), np.inf)
    region_distances[centers], region_distances[-1] = (
        distances[centers],
        OUTER_PIVOT_DISTANCE,
    )
    window = (
        np.minimum(region_distances.min(0) + 2 * radius, OUTER_PIVOT_DISTANCE + radius)
        + ROUNDING_MARGIN
    )
    return (region_distances <= window) & (
        np.arange(len(region_distances))[:, None] <= region_distances.argmin(0)
    )


def join_region(space: JaccardSpace, groups: np.ndarray | None = None) -> np.ndarray:
    """Return the edges between similar sets in the space, as rows of two set indices. Edges may be duplicated.

    Each pivot is compared with its whole region, which finds all its edges, and is then removed. The remaining sets
    are partitioned into the pivots' regions, which are joined recursively.

    ``groups`` optionally labels each set with its known connected component. Only edges between different components
    are then searched for, and a region that lies within one component is skipped.
    """
    edges = [np.zeros((0, 2), np.int64)]
    regions = [np.arange(len(space.sizes))]
    while regions:
        members, pivots, distances = regions.pop(), [], []
        remaining = np.ones(len(members), bool)
        min_distances = -space.oddness[members].astype(float)
        while (
            len(pivots) < PIVOTS_PER_SPLIT
            and (eligible := _pivot_candidates(members, remaining, groups)).any()
        ):
            pivot_index = np.flatnonzero(eligible)[min_distances[eligible].argmax()]
            remaining[pivot_index] = False
            to_pivot, is_similar = space.measure(members[pivot_index], members)
            neighbors = members[is_similar & remaining]
            if groups is not None:
                neighbors = _union_groups(groups, members[pivot_index], neighbors)
            edges.append(
                np.column_stack(
                    [np.full(len(neighbors), members[pivot_index]), neighbors]
                )
            )
            # Farthest-first traversal, starting from the set closest to the majority shingles.
            min_distances = np.minimum(min_distances, to_pivot) if pivots else to_pivot
            pivots.append(pivot_index)
            distances.append(to_pivot)
        if len(pivots) == PIVOTS_PER_SPLIT:
            distances, non_pivots = np.array(distances), members[remaining]
            children = assign_voronoi_regions(
                distances[:, remaining], distances[:, pivots], space.radius
            )
            should_split = (children.sum(1) ** 2).sum() <= MAX_SPLIT_COST_RATIO * len(
                non_pivots
            ) ** 2
            regions += (
                [non_pivots[child] for child in children]
                if should_split
                else [non_pivots]
            )
    return np.concatenate(edges)


def _pivot_candidates(
    members: np.ndarray, remaining: np.ndarray, groups: np.ndarray | None
) -> np.ndarray:
    """Return a mask of eligible pivots. The largest group is excluded, as its new edges all involve another group."""
    if remaining.sum() < 2:
        return np.zeros_like(remaining)
    if groups is None:
        return remaining
    return remaining & (
        groups[members] != np.bincount(groups[members[remaining]]).argmax()
    )


def _union_groups(groups: np.ndarray, pivot: int, neighbors: np.ndarray) -> np.ndarray:
    """Merge the neighbors' groups into the pivot's group in place, and return one neighbor per merged group."""
    neighbors = neighbors[groups[neighbors] != groups[pivot]]
    neighbor_groups, first_indices = np.unique(groups[neighbors], return_index=True)
    groups[np.isin(groups, neighbor_groups)] = groups[pivot]
    return neighbors[first_indices]
