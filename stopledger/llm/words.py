"""Vectorized word tokenization and hashing for batches of texts."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from stopledger.llm.arrays import (
    combine_hashes,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    segment_sums,
    find_true_runs,
)

# Entry n (0 to 8) is the mask that keeps the first n bytes of a little-endian integer.
LEADING_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class TokenizedTexts:
    """The byte range and 64-bit hash of each word, and the offsets of each text's words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def find(
        cls, data: np.ndarray, text_offsets: np.ndarray, is_word_byte: np.ndarray
    ) -> Self:
        """Tokenize the texts into maximal runs of bytes for which ``is_word_byte`` is true."""
        starts, ends = find_true_runs(is_word_byte, text_offsets)
        return cls(
            starts,
            ends,
            _hash_words(data, starts, ends - starts),
            np.searchsorted(starts, text_offsets),
        )


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each word by summing its eight-byte block hashes, each salted with its distance from the word's end."""
    block_counts = (lengths + 7) // 8
    block_offsets = 8 * concat_ranges(np.zeros_like(starts), block_counts)
    remaining_bytes = np.repeat(lengths, block_counts) - block_offsets
    blocks = (
        sliding_uint64(data)[np.repeat(starts, block_counts) + block_offsets]
        & LEADING_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    return segment_sums(
        combine_hashes(mix64(remaining_bytes), blocks), lengths_to_offsets(block_counts)
    )
