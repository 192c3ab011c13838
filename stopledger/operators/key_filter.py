"""Prefilter rows against a set of keys on the map side, before they are shuffled or parsed.

Small key sets are broadcast. Larger ones are summarized in a Bloom filter, whose size is capped regardless of the
key count. It is built and probed with Spark expressions, and each key's bits fall in one 64-bit word, so a probe
needs one memory access (Putze, Sanders and Singler, 2007). Spark's own runtime filter doesn't work here: the
optimizer injects it only when there is a selective predicate, and never below a Python operator.
"""

import math
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopledger.operators.skew import can_broadcast_rows, salted_join
from stopledger.workspace import stage, stage_with_count

MAX_FILTER_BYTES_SETTING = "spark.stopledger.maxBloomFilterBytes"
MAX_FILTER_BYTES = 128 * 2**20
BITS_PER_KEY = 16
# With fewer bits per key, most non-matching rows would pass as false positives.
MIN_BITS_PER_KEY = 2
MAX_HASH_FUNCTIONS = 6
WORDS_PER_BLOCK = 1024
BLOCK, WORDS = "_bloom_block", "_bloom_words"


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as ``word_count`` 64-bit words grouped into blocks. Each key sets ``probes`` bits.

    The false positive rate is about 1 in 250 at 16 bits per key, and 1 in 6 at 4 bits per key.
    """

    blocks: DataFrame
    word_count: int
    probes: int

    @classmethod
    def of(
        cls, keys: DataFrame, key_count: int, max_bytes: int = MAX_FILTER_BYTES
    ) -> Self:
        """Build a filter from a single-column DataFrame, using at most ``max_bytes`` but at least one word."""
        word_count = max(
            1, min(math.ceil(key_count * BITS_PER_KEY / 64), max_bytes // 8)
        )
        num_hashes = min(
            MAX_HASH_FUNCTIONS, max(1, round(0.6 * 64 * word_count / max(1, key_count)))
        )
        key = keys[0]
        key_masks = keys.select(
            _word_index(key, word_count).alias("word"),
            _bit_mask(key, num_hashes).alias("bits"),
        )
        zero_words = keys.sparkSession.range(word_count).withColumn("bits", F.lit(0))
        words = (
            key_masks.union(zero_words)
            .groupBy("word")
            .agg(F.bit_or("bits").alias("bits"))
        )
        sorted_words = F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
        blocks = words.groupBy(
            F.floor(F.col("word") / WORDS_PER_BLOCK).alias(BLOCK)
        ).agg(sorted_words.alias(WORDS))
        return cls(stage(blocks), word_count, num_hashes)

    def split(self, df: DataFrame, value: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches. ``value`` must have the same type as the keys."""
        word_index = _word_index(value, self.word_count)
        mask = _bit_mask(value, self.probes)
        probed = df.join(
            F.broadcast(self.blocks),
            F.floor(word_index / WORDS_PER_BLOCK) == F.col(BLOCK),
        )
        might_contain = (
            F.get(WORDS, (word_index % WORDS_PER_BLOCK).cast("int")).bitwiseAND(mask)
            == mask
        )
        return probed.filter(might_contain).drop(BLOCK, WORDS), probed.filter(
            ~might_contain
        ).drop(BLOCK, WORDS)


class KeyFilter:
    """Filter rows against a single-column DataFrame of at most ``count`` keys, joining on that column's name.

    The keys are read several times, so they should be materialized. Duplicates are allowed, and null never matches.
    """

    def __init__(self, keys: DataFrame, count: int):
        ((self._column, self._type),) = keys.dtypes
        self.keys, self.count = keys, count
        self.is_exact = can_broadcast_rows(keys.sparkSession, count)

    @classmethod
    def of(cls, df: DataFrame, column: str) -> Self:
        """Build a filter from a column's distinct values, which are materialized and counted first."""
        return cls(*stage_with_count(df.select(column).distinct()))

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all matching rows without a shuffle, plus some false positives unless the filter ``is_exact``.

        If there are too many keys even for the largest Bloom filter, all rows are returned.
        """
        if self.is_exact:
            return self._joined(df, "left_semi")
        return self._split(df)[0]

    def matching(self, df: DataFrame) -> DataFrame:
        """Return exactly the matching rows. At most the ``candidates`` are shuffled, with hot keys salted."""
        return self._joined(df if self.is_exact else self.candidates(df), "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return exactly the non-matching rows. At most the ``candidates`` are shuffled."""
        if self.is_exact:
            return self._joined(df, "left_anti")
        candidates, non_matches = self._split(df)
        return non_matches.unionByName(self._joined(candidates, "left_anti"))

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        if self.is_exact:
            return df.join(F.broadcast(self.keys), self._column, how)
        return salted_join(df, self.keys, [self._column], how)

    def _split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        if self._bloom_filter is None:
            return df, df.limit(0)
        return self._bloom_filter.split(df, F.col(self._column).try_cast(self._type))

    @cached_property
    def _bloom_filter(self) -> BloomFilter | None:
        max_bytes = int(
            self.keys.sparkSession.conf.get(
                MAX_FILTER_BYTES_SETTING, str(MAX_FILTER_BYTES)
            )
        )
        has_enough_bits = 8 * max_bytes >= MIN_BITS_PER_KEY * self.count
        return (
            BloomFilter.of(self.keys, self.count, max_bytes)
            if has_enough_bits
            else None
        )


def _word_index(value: Column, word_count: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(word_count))


def _bit_mask(value: Column, num_hashes: int) -> Column:
    """Build a value's bit mask. Each 6-bit slice of a second hash selects one bit of the word."""
    second_hash = F.xxhash64(F.xxhash64(value))
    positions = (
        F.shiftrightunsigned(second_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(num_hashes)
    )
    return reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
            for position in positions
        ),
    )
