"""Represent texts as sets of hashed word shingles."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stopledger.llm import arrays
from stopledger.llm.words import TokenizedTexts


@dataclass(frozen=True)
class ShingleSets:
    """Sets of sorted, distinct 64-bit shingle hashes, stored as one flat array with per-set offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Self:
        """Build sets of ``width``-word shingles from ASCII-lowercased texts.

        A text with fewer than ``width`` words yields one shingle, or none if it has no words.
        """
        data, text_offsets = arrays.flatten_bytes(pc.ascii_lower(texts))
        words = TokenizedTexts.find(
            data, text_offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        )
        word_counts = np.diff(words.offsets)
        # Zero-pad after each text to complete short shingles and keep shingles from spanning two texts.
        padded = np.insert(words.hashes, np.repeat(words.offsets[1:], width - 1), 0)
        shingle_counts = np.maximum(word_counts - (width - 1), word_counts > 0)
        starts = arrays.concat_ranges(
            words.offsets[:-1] + np.arange(len(shingle_counts)) * (width - 1),
            shingle_counts,
        )
        hashes = padded[starts]
        for shift in range(1, width):
            hashes = arrays.combine_hashes(hashes, padded[shift:][starts])

        offsets = arrays.lengths_to_offsets(shingle_counts)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        distinct_idx = np.flatnonzero(
            arrays.group_start_mask(hashes, arrays.segment_ids(offsets))
        )
        return cls(hashes[distinct_idx], np.searchsorted(distinct_idx, offsets))

    @classmethod
    def unpack(cls, packed: pa.Array | pa.ChunkedArray) -> Self:
        """Deserialize sets from the binary values produced by ``pack``."""
        data, offsets = arrays.flatten_bytes(packed)
        return cls(data.view(np.uint64), offsets // 8)

    def pack(self) -> pa.Array:
        """Serialize each set to one binary value."""
        return arrays.binary_array(self.hashes, self.offsets)

    def differences_from(self, shingles: np.ndarray) -> Self:
        """Return the symmetric difference of each set with ``shingles``, which must be distinct."""
        vocabulary, codes = np.unique(
            np.concatenate([self.hashes, shingles]), return_inverse=True
        )
        set_codes, reference_codes = np.split(codes, [len(self.hashes)])
        key_offsets = np.arange(len(self.offsets)) * len(vocabulary)
        set_keys = key_offsets[arrays.segment_ids(self.offsets)] + set_codes
        reference_keys = (key_offsets[:-1, None] + reference_codes).ravel()
        diff_keys = np.setxor1d(set_keys, reference_keys, assume_unique=True)
        return type(self)(
            vocabulary[diff_keys % len(vocabulary)],
            np.searchsorted(diff_keys, key_offsets),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    @property
    def ids(self) -> np.ndarray:
        """A 64-bit content hash of each set. Identical sets have the same id."""
        return arrays.segment_sums(arrays.mix64(self.hashes), self.offsets).view(
            np.int64
        )
