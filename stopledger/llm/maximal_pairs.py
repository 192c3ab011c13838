"""Find maximal pairs in word sequences by bottom-up LCP-interval tree traversal (Abouelhoda, Kurtz, Ohlebusch, 2004).

A maximal pair is two occurrences of the same word sequence that differ in both the preceding and the following word.
Each suffix array interval groups its positions into one list per *left word* (the preceding word). When a child is
merged into an interval, positions from different sides of the merge are right-maximal, and positions from different
lists are left-maximal.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from stopledger.llm import arrays

Pair = tuple[int, int, int]


def find_maximal_pairs(
    symbols: np.ndarray, min_length: int, min_overlap: int
) -> Iterator[Pair]:
    """Yield ``(first position, distance, length)`` for each maximal pair with ``length >= min_overlap * distance``.

    Pairs shorter than ``min_length`` are excluded. The last symbol must be a unique sentinel. Intervals with an LCP
    below ``min_length`` are never built, so the tree splits into many small subtrees. Subtrees with a single left
    word contain no pairs and are skipped.
    """
    suffix_array, ranks = _build_suffix_array(symbols)
    lcp = _build_lcp_array(suffix_array, ranks, min_length)
    left_symbols = np.roll(symbols, 1)
    starts, ends = arrays.find_true_runs(lcp >= min_length, np.array([0, len(lcp)]))
    left_change_counts = arrays.lengths_to_offsets(
        left_symbols[suffix_array[1:]] != left_symbols[suffix_array[:-1]]
    )
    is_left_diverse = left_change_counts[ends] > left_change_counts[starts]
    left_words = left_symbols.tolist() if is_left_diverse.any() else []
    for start, end in zip(
        starts[is_left_diverse].tolist(), ends[is_left_diverse].tolist()
    ):
        yield from _traverse_lcp_intervals(
            suffix_array[start : end + 1].tolist(),
            lcp[start:end].tolist(),
            left_words,
            min_overlap,
        )


@dataclass(slots=True)
class _ClassLists:
    """The positions in an LCP interval, grouped by left word, and their total count."""

    by_left_word: dict[int, set[int]]
    size: int

    def partners(
        self, position: int, max_distance: int, left_words: list[int]
    ) -> list[int]:
        """Return the positions within ``max_distance`` of ``position`` that have a different left word.

        Scans the other lists, unless a membership lookup for each position in range is cheaper.
        """
        left_word = left_words[position]
        lists = self.by_left_word
        if self.size - len(lists.get(left_word, ())) <= 2 * max_distance:
            return [
                other
                for word in lists
                if word != left_word
                for other in lists[word]
                if abs(other - position) <= max_distance
            ]
        window = range(
            max(0, position - max_distance),
            min(len(left_words), position + max_distance + 1),
        )
        return [
            other
            for other in window
            if left_words[other] != left_word
            and other in lists.get(left_words[other], ())
        ]

    def absorb(self, smaller: "_ClassLists") -> None:
        for word, positions in smaller.by_left_word.items():
            self.by_left_word.setdefault(word, set()).update(positions)
        self.size += smaller.size


def _traverse_lcp_intervals(
    suffixes: list[int], lcp: list[int], left_words: list[int], min_overlap: int
) -> Iterator[Pair]:
    """Yield pairs by traversing the LCP intervals of the sorted suffixes bottom-up, using small-to-large merging."""
    stack: list[tuple[int, _ClassLists]] = []
    for suffix, next_lcp in zip(suffixes, [*lcp, 0]):
        child = _ClassLists({left_words[suffix]: {suffix}}, 1)
        while stack and stack[-1][0] >= next_lcp:
            length, siblings = stack.pop()
            smaller, child = (
                (child, siblings) if child.size <= siblings.size else (siblings, child)
            )
            for positions in smaller.by_left_word.values():
                for position in positions:
                    for other in child.partners(
                        position, length // min_overlap, left_words
                    ):
                        yield min(position, other), abs(position - other), length
            child.absorb(smaller)
        stack.append((next_lcp, child))


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build the suffix array by prefix doubling, along with each position's rank at prefix lengths 1, 2, 4 and so on.

    A rank is the start index of the group of equal prefixes. Each pass sorts only the suffixes that are still tied.
    """
    suffix_array = np.arange(len(symbols))
    rank = np.zeros(len(symbols), np.int32)
    tied = suffix_array.copy()
    keys = symbols
    ranks = []
    while len(tied):
        key_order = np.argsort(keys)
        suffix_array[tied] = suffix_array[tied][key_order]
        offsets = arrays.group_offsets(keys[key_order])
        group_sizes = np.diff(offsets)
        rank = rank.copy()
        rank[suffix_array[tied]] = np.repeat(tied[offsets[:-1]], group_sizes)
        tied = tied[np.repeat(group_sizes > 1, group_sizes)]
        keys = (
            rank[suffix_array[tied]].astype(np.int64) << 32
            | rank[suffix_array[tied] + 2 ** len(ranks)]
        )
        ranks.append(rank)
    return suffix_array, ranks


def _build_lcp_array(
    suffix_array: np.ndarray, ranks: list[np.ndarray], min_length: int
) -> np.ndarray:
    """Return the LCP length of each sorted suffix and the next. Lengths below ``min_length`` may be reported as 0."""
    prefix_ranks = ranks[min(min_length.bit_length(), len(ranks)) - 1][suffix_array]
    candidates = np.flatnonzero(prefix_ranks[1:] == prefix_ranks[:-1])
    first = suffix_array[candidates]
    second = suffix_array[candidates + 1]
    lengths = np.zeros(len(candidates), np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lengths[rank[first + lengths] == rank[second + lengths]] += 2**level
    lcp = np.zeros(len(suffix_array) - 1, np.int64)
    lcp[candidates] = lengths
    return lcp
