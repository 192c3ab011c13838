"""Radix digits for suffix sorting, and the radix sort passes that run within a single task.

Suffixes are ordered only by their first ``depth`` bytes, called their *window*. Every digit is a function of the
window alone, so equal windows stay in the same group through all passes.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from stopledger.llm import arrays

MAX_RUN_LENGTH = 1_024
POSITIONS_PER_CHUNK = 2**16
COMPARE_CHUNK_BYTES = 2**17
LOW_32_BITS_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class MinimizerRuns:
    """Runs of consecutive suffixes with the same leading digit.

    The leading digit is the window's minimizer (Roberts et al., 2004): the minimum hash over its substrings of about a
    third of its length. Adjacent suffixes usually share a minimizer, so they can be shuffled with a single copy of
    their bytes. ``anchors`` counts the distinct minimizer positions in each run.
    """

    texts: np.ndarray
    starts: np.ndarray
    suffixes: np.ndarray
    digits: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(
        cls, data: np.ndarray, offsets: np.ndarray, depth: int, chunk_start: int
    ) -> Self:
        """Build the runs of ``POSITIONS_PER_CHUNK`` suffixes from ``chunk_start``. Windows never span two texts."""
        width = 2 ** (max(1, depth // 3).bit_length() - 1)
        hashes = substring_hashes(
            data[chunk_start : chunk_start + POSITIONS_PER_CHUNK + depth - 1], width
        )
        minimizers = _sliding_minimum(
            hashes & ~LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64),
            depth - width + 1,
        )
        is_run_start = arrays.group_start_mask(minimizers)
        boundaries = np.concatenate([offsets, offsets - depth + 1]) - chunk_start
        is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(minimizers))]] = (
            True
        )
        run_starts = np.flatnonzero(is_run_start)
        text_ids = np.searchsorted(offsets, chunk_start + run_starts, "right") - 1
        in_bounds = chunk_start + run_starts + depth <= offsets[text_ids + 1]
        run_starts, text_ids, lengths = (
            run_starts[in_bounds],
            text_ids[in_bounds],
            np.diff(run_starts, append=len(minimizers))[in_bounds],
        )
        starts = chunk_start + run_starts - offsets[text_ids]
        digits = hashes[minimizers[run_starts] & LOW_32_BITS_MASK].view(np.int64)

        # Merge adjacent runs with the same minimizer. Periodic text would otherwise produce very short runs.
        digit_offsets = arrays.group_offsets(text_ids, digits)
        merged_offsets = arrays.group_offsets(
            text_ids,
            digits,
            (starts - np.repeat(starts[digit_offsets[:-1]], np.diff(digit_offsets)))
            // MAX_RUN_LENGTH,
        )
        first_runs = merged_offsets[:-1]
        return cls(
            text_ids[first_runs],
            starts[first_runs],
            arrays.segment_sums(lengths, merged_offsets),
            digits[first_runs],
            np.diff(merged_offsets),
        )


def substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every substring of ``width`` bytes, using a polynomial hash over bit-mixed blocks."""
    current_width = min(width, 8)
    blocks = arrays.sliding_uint64(data)[: max(0, len(data) - current_width + 1)]
    hashes = arrays.mix64(blocks & np.uint64(256**current_width - 1))
    while current_width < width:
        step = min(current_width, width - current_width)
        factor = np.uint64(pow(int(arrays.GOLDEN_GAMMA), step, 2**64))
        hashes = hashes[:-step] * factor + hashes[step:]
        current_width = current_width + step
    return hashes


def group_equal_windows(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group suffixes by their first ``depth`` bytes with an MSD radix sort, eight bytes per pass.

    Each pass sorts within the groups left by earlier passes. Every fourth pass first prunes the groups whose windows
    are all equal, which in repetitive text is nearly all of them. Returns the indices of the suffixes in non-singleton
    groups, in sorted order, and a mask marking the first suffix of each group.
    """
    digit_at = arrays.sliding_uint64(data, ">")
    suffix_ids = np.arange(len(suffixes))
    is_group_start = arrays.group_start_mask(np.zeros(len(suffixes), bool))
    unresolved = suffix_ids.copy()
    positions = suffixes.copy()
    for pass_index, offset in enumerate(range(0, depth, 8)):
        if pass_index % 4 == 2:
            indices, _ = _find_mixed_groups(
                _differs_from_previous(data, positions, depth),
                is_group_start[unresolved],
            )
            unresolved = unresolved[indices]
            positions = positions[indices]
        digits = digit_at[offset:][positions].astype(np.uint64)
        if depth - offset < 8:
            digits >>= np.uint64(8 * (offset + 8 - depth))
        indices, lengths = _find_mixed_groups(
            arrays.group_start_mask(digits), is_group_start[unresolved]
        )
        order = indices[_order_within_groups(digits[indices], lengths)]
        suffix_ids[unresolved[indices]], positions[indices] = (
            suffix_ids[unresolved[order]],
            positions[order],
        )
        is_group_start[unresolved[indices]] |= arrays.group_start_mask(digits[order])
    is_repeated = ~(is_group_start & np.append(is_group_start[1:], True))
    return suffix_ids[is_repeated], is_group_start[is_repeated]


def _find_mixed_groups(
    differs_from_previous: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the member indices and lengths of the groups that contain more than one distinct value."""
    bounds = np.append(np.flatnonzero(is_group_start), len(is_group_start))
    mixed_groups = np.flatnonzero(
        arrays.segment_sums(differs_from_previous & ~is_group_start, bounds)
    )
    lengths = bounds[mixed_groups + 1] - bounds[mixed_groups]
    return arrays.concat_ranges(bounds[mixed_groups], lengths), lengths


def _differs_from_previous(
    data: np.ndarray, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Return a mask of the windows at ``positions`` that differ from the preceding window."""
    differs = np.ones(len(positions), bool)
    chunk_size = max(1, COMPARE_CHUNK_BYTES // depth)
    window_at = np.ndarray(
        (max(0, len(data) - depth + 1), depth), np.uint8, data, strides=(1, 1)
    )
    for start in range(1, len(positions), chunk_size):
        windows = window_at[positions[start - 1 : start + chunk_size]]
        differs[start : start + chunk_size] = (windows[1:] != windows[:-1]).any(axis=1)
    return differs


def _order_within_groups(digits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    digit_order = np.argsort(digits)
    group_and_rank = np.repeat(np.arange(len(lengths)) << 32, lengths)[
        digit_order
    ] + np.arange(len(digits))
    return digit_order[np.sort(group_and_rank) & 0xFFFFFFFF]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
