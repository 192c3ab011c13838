"""Vectorized byte-pair encoding (BPE) merges over a batch of words, using an inverted index of pair positions.

The symbols of all words are stored in one doubly linked list. The index maps the rank of each mergeable pair to its
positions. Ranks are applied in ascending order, each to all its positions in one step, and only the pairs adjacent
to a merge are reindexed. The cost scales with the number of merges applied, not with the vocabulary size.
"""

import heapq
from dataclasses import dataclass
from typing import Self

import numpy as np

from stopledger.llm.arrays import group_offsets

TOMBSTONE = -1


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: the ``(left, right, merged)`` ids by rank, and the ranks sorted by pair key for lookup."""

    by_rank: np.ndarray
    sorted_keys: np.ndarray
    sorted_ranks: np.ndarray

    @classmethod
    def of(cls, merges: list[tuple[int, int, int]]) -> Self:
        """Build the table. A merged symbol must be created before it is used, as in any trained vocabulary."""
        by_rank = np.array(merges, np.int32).reshape(-1, 3)
        rank_by_symbol = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
        if any(
            rank_by_symbol.get(symbol, -1) >= rank
            for rank, merge in enumerate(merges)
            for symbol in merge[:2]
        ):
            raise ValueError("A merge uses a symbol that only a later merge makes.")
        keys = _pair_keys(by_rank[:, 0], by_rank[:, 1])
        order = np.argsort(keys)
        return cls(
            by_rank,
            np.append(keys[order], np.iinfo(np.int64).max),
            np.append(order, TOMBSTONE).astype(np.int32),
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or -1 if it has no merge rule."""
        keys = _pair_keys(left, right)
        indices = np.searchsorted(self.sorted_keys, keys)
        return np.where(
            self.sorted_keys[indices] == keys, self.sorted_ranks[indices], TOMBSTONE
        )


def apply_merges(
    symbols: np.ndarray, offsets: np.ndarray, merges: MergeTable
) -> np.ndarray:
    """Apply all merges within each segment. A merged symbol takes its span's first slot; the rest are ``TOMBSTONE``."""
    index = _PairIndex(symbols, offsets, merges)
    while index.active_ranks:
        index.apply_lowest_rank()
    return index.symbols[:-1]


class _PairIndex:
    """Pair positions by rank, with lazy deletion: entries invalidated by an adjacent merge are skipped when popped."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, merges: MergeTable):
        # One extra sentinel position represents every word boundary.
        sentinel = len(symbols)
        self.merges = merges
        self.symbols = np.append(symbols, np.int32(TOMBSTONE))
        self.following = np.arange(1, sentinel + 2, dtype=np.int32)
        self.preceding = np.arange(-1, sentinel, dtype=np.int32)
        self.following[offsets - 1] = self.preceding[offsets] = sentinel
        self.positions_by_rank: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        for start in range(0, sentinel, 2**18):
            self._add(np.arange(start, min(start + 2**18, sentinel), dtype=np.int32))

    def apply_lowest_rank(self) -> None:
        rank = heapq.heappop(self.active_ranks)
        left, right, merged = self.merges.by_rank[rank]
        positions = np.concatenate(self.positions_by_rank.pop(rank))
        positions = positions[
            (self.symbols[positions] == left)
            & (self.symbols[self.following[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(np.unique(positions))
        right_positions = self.following[positions]
        self.symbols[positions], self.symbols[right_positions] = merged, TOMBSTONE
        self.following[positions] = self.following[right_positions]
        self.preceding[self.following[positions]] = positions
        self._add(np.concatenate([self.preceding[positions], positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs: in a run of equal symbols, keep every other pair, starting from the left."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self.following[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _add(self, positions: np.ndarray) -> None:
        """Index the pairs that start at these positions."""
        ranks = self.merges.ranks(
            self.symbols[positions], self.symbols[self.following[positions]]
        )
        mergeable = np.flatnonzero(ranks != TOMBSTONE)
        order = mergeable[np.argsort(ranks[mergeable])]
        ranks, positions = ranks[order], positions[order]
        bounds = group_offsets(ranks)
        for rank, start, end in zip(
            ranks[bounds[:-1]].tolist(), bounds.tolist(), bounds[1:].tolist()
        ):
            if rank not in self.positions_by_rank:
                self.positions_by_rank[rank] = []
                heapq.heappush(self.active_ranks, rank)
            self.positions_by_rank[rank].append(positions[start:end])


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair into an int64 key. If either symbol is a tombstone, the key is negative and matches no rule."""
    return left.astype(np.int64) << 32 | right
