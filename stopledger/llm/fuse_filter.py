"""Binary fuse filters (Graf and Lemire, 2022): static membership filters for 64-bit keys at about 9 bits per key."""

import math
from dataclasses import dataclass
from itertools import count
from typing import Self

import numpy as np

from stopledger.llm import arrays

MAX_SEGMENT_BITS = 18
HEADER_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class FuseFilter:
    """An 8-bit binary fuse filter. Each key maps to three cells in consecutive segments that XOR to its fingerprint.

    There are no false negatives, and the false positive rate is 1/256.
    """

    seed: int
    segment_bits: int
    cells: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> Self:
        """Build a filter from ``keys``. The result is deterministic and unaffected by key order or duplicates."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        # Sizing parameters from the paper for a 3-wise filter.
        segment_bits = min(math.floor(math.log(size, 3.33) + 2.25), MAX_SEGMENT_BITS)
        cells_per_key = max(1.125, 0.875 + 0.25 * math.log(10**6, size))
        num_segments = max(3, math.ceil(size * cells_per_key / 2**segment_bits))
        for seed in count():
            # Add a segment after every fourth failed attempt so construction terminates for any key set.
            candidate = cls(
                seed,
                segment_bits,
                np.zeros(num_segments + seed // 4 << segment_bits, np.uint8),
            )
            if candidate._fill(keys):
                return candidate

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a filter produced by ``to_bytes``."""
        seed, segment_bits = np.frombuffer(data, HEADER_DTYPE, 2).tolist()
        return cls(
            seed,
            segment_bits,
            np.frombuffer(data, np.uint8, offset=2 * HEADER_DTYPE.itemsize),
        )

    def to_bytes(self) -> bytes:
        """Serialize the filter for storage in a binary column."""
        return (
            np.array([self.seed, self.segment_bits], HEADER_DTYPE).tobytes()
            + self.cells.tobytes()
        )

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the set."""
        positions, fingerprints = self._places_and_fingerprints(keys)
        return np.bitwise_xor.reduce(self.cells[positions]) == fingerprints

    def _places_and_fingerprints(
        self, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes = arrays.combine_hashes(keys, self.seed)
        segment_length = 2**self.segment_bits
        first = (hashes % np.uint64(len(self.cells) - 2 * segment_length)).astype(
            np.int64
        )
        rehashed = arrays.mix64(hashes).view(np.int64)
        second = (first + segment_length) ^ (rehashed >> 8) % segment_length
        third = (first + 2 * segment_length) ^ (rehashed >> 32) % segment_length
        return np.array([first, second, third]), rehashed.astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Populate the cells by hypergraph peeling. Return False if some keys can't be peeled.

        A key that is alone in one of its cells can be assigned last, regardless of the other keys. Each round peels
        these keys, exposing more singleton cells. Cells are then assigned in reverse order, also a round at a time.
        """
        positions, fingerprints = self._places_and_fingerprints(keys)
        degrees = np.bincount(positions.ravel(), minlength=len(self.cells))
        # When a cell's degree is 1, the sum of its key indices is the index of its only remaining key.
        key_index_sums = np.zeros(len(self.cells), np.int64)
        np.add.at(key_index_sums, positions.ravel(), np.tile(np.arange(len(keys)), 3))

        rounds = []
        singletons = np.flatnonzero(degrees == 1)
        while len(singletons):
            peeled, first_indices = np.unique(
                key_index_sums[singletons], return_index=True
            )
            rounds.append((peeled, singletons[first_indices]))
            affected_cells = positions[:, peeled].ravel()
            np.subtract.at(degrees, affected_cells, 1)
            np.subtract.at(key_index_sums, affected_cells, np.tile(peeled, 3))
            singletons = affected_cells[degrees[affected_cells] == 1]
        if degrees.any():
            return False
        for peeled, assigned_cells in reversed(rounds):
            self.cells[assigned_cells] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                self.cells[positions[:, peeled]]
            )
        return True
