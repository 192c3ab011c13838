"""A minimal perfect hash function over 128-bit keys (Limasset, Rizk, Chikhi and Peterlongo, 2017).

Keys are hashed into a bit array with two bits per key. Keys without a collision set their bit, and colliding keys
are rehashed into the next, smaller level. A key's slot is the rank of its bit. This takes about 3.3 bits per key.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from stopledger.llm.arrays import combine_hashes, lengths_to_offsets


@dataclass(frozen=True)
class PerfectHash:
    """Maps ``n`` keys, each given as two 64-bit halves, one-to-one onto the slots 0 to ``n - 1``."""

    level_sizes: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, high: np.ndarray, low: np.ndarray) -> Self:
        """Build the hash function for the given keys, which must be distinct."""
        levels = []
        while len(high):
            if len(levels) == 64:
                raise ValueError(
                    "The keys of a perfect hash function must be distinct."
                )
            size = 64 * (len(high) // 32 + 1)
            positions = _bit_positions(high, low, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            collided = ~levels[-1][positions]
            high, low = high[collided], low[collided]
        bits = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        )
        return cls(
            np.array([len(level) for level in levels], np.int64), bits.view(np.uint64)
        )

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        for level, (size, bit_offset) in enumerate(
            zip(self.level_sizes, lengths_to_offsets(self.level_sizes))
        ):
            word, bit = np.divmod(
                bit_offset + _bit_positions(high[pending], low[pending], level, size),
                64,
            )
            mask = np.uint64(1) << bit.astype(np.uint64)
            is_set = self.words[word] & mask != 0
            ranks = self._bits_before[word] + np.bitwise_count(
                self.words[word] & (mask - np.uint64(1))
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
        return slots

    @cached_property
    def _bits_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.words).astype(np.int64))


def _bit_positions(
    high: np.ndarray, low: np.ndarray, level: int, size: int
) -> np.ndarray:
    return (combine_hashes(combine_hashes(high, level), low) % np.uint64(size)).astype(
        np.int64
    )
