"""Partition shingle sets into candidate components, the initial regions of the metric-space Jaccard join.

No similar pair spans two components. Pivots alone can't produce the initial partitioning: unrelated documents are
all at distance 1 from every pivot, so they all lie on every partition boundary. This step prunes that part of the
space without any pairwise comparison.

It relies on the pigeonhole principle (Arasu, Ganti and Kaushik, 2006). Similar sets differ in at most ``H``
shingles. Hash the shingles into more than ``H`` bins and treat the content of each bin as a signature. Two similar
sets then share one of the ``H + 1`` rarest signatures of each. A set's remaining signatures are *spare* and can be
ignored; passages that it shares with many documents end up there. A set whose rarest signatures are all unique to
it has no match. Every other set is connected to the sets that contain its rare signatures, and the connected
components of that graph are the candidate components (the ``island`` column).
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopledger.llm import arrays
from stopledger.llm.batches import iter_row_slices
from stopledger.llm.shingles import ShingleSets
from stopledger.operators.components import connected_components

SIGNATURES_PER_TASK = 1_000_000
HOT_SIGNATURE_MIN_SAMPLED_SETS = 30
MAX_HOT_SIGNATURES = 1_000_000
# Records store the low 32 bits of a signature; the bucket stands in for the high bits.
# ``notes`` packs the spare signature count above two flag bits.
RECORD_DTYPE = np.dtype([("signature", "u4"), ("set_id", "i8"), ("notes", "u2")])
ODD_BAND = 1
HOT = 2
SPARE_SHIFT = 2
MAX_SPARE = 2**14 - 1
SHARED_SIGNATURES_SCHEMA = "set_id bigint, band int, spare int, holders int, first_holder bigint, signatures int"


def find_candidate_components(
    texts: DataFrame,
    width: int,
    threshold: Fraction,
    total_shingles: int,
    signatures_per_task: int = SIGNATURES_PER_TASK,
) -> DataFrame:
    """Return ``set_id`` and ``island`` for every set that may have a match. A few IDs may not belong to any set."""
    hot = _find_hot_signatures(texts, width, threshold, signatures_per_task // 4)
    buckets = max(
        1,
        math.ceil(
            min(1, 2 * (1 / threshold - 1) + 0.05)
            * total_shingles
            / signatures_per_task
        ),
    )
    packed = texts.mapInArrow(
        partial(_pack_signatures, width, threshold, hot, buckets),
        "bucket int, records binary",
    )
    shared_signatures = packed.groupBy("bucket").applyInArrow(
        _count_shared_signatures, SHARED_SIGNATURES_SCHEMA
    )
    frequency_window = Window.partitionBy("set_id", "band").orderBy(
        F.desc("holders"), "first_holder"
    )
    rare_signatures = shared_signatures.withColumn(
        "passed", F.sum("signatures").over(frequency_window)
    ).filter(F.col("passed") > F.col("spare"))
    edges = rare_signatures.dropDuplicates(["set_id", "band", "first_holder"])
    components = connected_components(
        edges.select(F.col("set_id").alias("a"), F.col("first_holder").alias("b"))
    )
    return components.select(
        F.col("node").alias("set_id"), F.col("component").alias("island")
    )


def compute_signatures(
    sets: ShingleSets, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the signatures of the sets, with the set index and packed ``notes`` metadata of each signature.

    The number of bins depends on the set's size band. A pair is evaluated in the band of its smaller set, so a set
    near the lower edge of a band also gets signatures for the band below.
    """
    edges, sizes = _band_edges(threshold), sets.sizes
    own_band = np.searchsorted(edges, sizes, "right") - 1
    lowest_band = (
        np.searchsorted(
            edges, -(-sizes * threshold.numerator // threshold.denominator), "right"
        )
        - 1
    )
    set_indices = np.concatenate(
        [np.flatnonzero(sizes), np.flatnonzero(lowest_band < own_band)]
    )
    bands = np.concatenate([own_band[sizes > 0], lowest_band[lowest_band < own_band]])
    sizes = sizes[set_indices]
    band_max_sizes = edges[bands + 1] - 1

    def max_differences(smaller_size: np.ndarray) -> np.ndarray:
        return (
            smaller_size
            * (threshold.denominator - threshold.numerator)
            // threshold.numerator
        )

    # Each set gets one extra cell after its bins. It represents all empty bins when too few bins are non-empty.
    bin_counts = max_differences(band_max_sizes) * 5 // 4 + 8
    cell_offsets = arrays.lengths_to_offsets(bin_counts + 1)
    hashes = sets.hashes[arrays.concat_ranges(sets.offsets[set_indices], sizes)]
    shingle_bins = (hashes >> np.uint64(33)).view(np.int64) * np.repeat(
        bin_counts, sizes
    ) >> 31
    shingle_cells = np.repeat(cell_offsets[:-1], sizes) + shingle_bins
    cell_hashes = np.zeros(cell_offsets[-1], np.uint64)
    np.add.at(cell_hashes, shingle_cells, hashes)
    nonempty_counts = arrays.segment_sums(cell_hashes != 0, cell_offsets, np.int64)
    spare_counts = (
        nonempty_counts - max_differences(np.minimum(sizes, band_max_sizes)) - 1
    )
    cell_hashes[cell_offsets[1:] - 1] = spare_counts < 0

    nonempty_cells = np.flatnonzero(cell_hashes)
    segments = arrays.segment_ids(cell_offsets)[nonempty_cells]
    metadata = (
        np.clip(spare_counts, 0, MAX_SPARE) << SPARE_SHIFT | bands & ODD_BAND
    ).astype(np.uint16)
    return (
        arrays.combine_hashes(cell_hashes[nonempty_cells], bands[segments]),
        set_indices[segments],
        metadata[segments],
    )


def _band_edges(threshold: Fraction) -> np.ndarray:
    """Return the minimum set size of each band. Bands are wide enough that similar sets are at most one band apart."""
    edges = [1]
    while edges[-1] < 2**31:
        edges.append(
            max(
                edges[-1] * 3 // 2,
                edges[-1] * threshold.denominator // threshold.numerator,
            )
            + 1
        )
    return np.array(edges)


def _find_hot_signatures(
    texts: DataFrame, width: int, threshold: Fraction, min_set_count: int
) -> np.ndarray:
    """Detect signatures shared by many distinct sets from a sample. Missing one causes skew but never loses a match."""

    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_row_slices(batches):
            sets = ShingleSets.of(rows["text"], width)
            signatures, set_indices, _ = compute_signatures(sets, threshold)
            yield pa.record_batch(
                {
                    "signature": signatures.view(np.int64),
                    "set_id": sets.ids[set_indices],
                }
            )

    sample = texts.sample(
        min(1.0, HOT_SIGNATURE_MIN_SAMPLED_SETS / min_set_count), seed=0
    )
    counts = (
        sample.mapInArrow(emit_signatures, "signature bigint, set_id bigint")
        .distinct()
        .groupBy("signature")
        .count()
    )
    hot = (
        counts.filter(F.col("count") >= HOT_SIGNATURE_MIN_SAMPLED_SETS)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_SIGNATURES)
    )
    return hot.toArrow()["signature"].to_numpy().view(np.uint64)


def _pack_signatures(
    width: int,
    threshold: Fraction,
    hot: np.ndarray,
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row of packed records per batch and bucket, deduplicating sets within each task."""
    seen = set()
    for batch in batches:
        parts = []
        for rows in iter_row_slices([batch]):
            sets = ShingleSets.of(rows["text"], width)
            is_new = np.array(
                [
                    set_id not in seen and not seen.add(set_id)
                    for set_id in sets.ids.tolist()
                ]
            )
            signatures, set_indices, metadata = compute_signatures(sets, threshold)
            parts.append(
                [
                    values[is_new[set_indices]]
                    for values in (signatures, sets.ids[set_indices], metadata)
                ]
            )
        signatures, set_ids, metadata = map(np.concatenate, zip(*parts))
        is_hot = np.isin(signatures, hot)
        partition_keys = signatures >> np.uint64(32)
        partition_keys[is_hot] = arrays.mix64(set_ids[is_hot])
        metadata[is_hot] |= HOT
        bucket = (partition_keys % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket)
        records = np.rec.fromarrays(
            [signatures[order].astype(np.uint32), set_ids[order], metadata[order]],
            dtype=RECORD_DTYPE,
        )
        offsets = arrays.group_offsets(bucket[order])
        yield pa.record_batch(
            {
                "bucket": bucket[order[offsets[:-1]]],
                "records": arrays.binary_array(records, offsets),
            }
        )


def _count_shared_signatures(bucket: pa.Table) -> pa.Table:
    """Count each set's shared signatures, grouped by the number of sets containing them and the smallest such set ID.

    Hot signatures are spread across all buckets, so their frequency isn't counted. They rank as the most frequent
    and use their own key as ``first_holder``.
    """
    records = arrays.flatten_bytes(bucket["records"])[0].view(RECORD_DTYPE)
    keys = records["signature"].astype(np.int64) << 2 | records["notes"] & HOT
    order = np.argsort(keys)
    group_sizes = np.diff(arrays.group_offsets(keys[order]))
    order = order[np.repeat(group_sizes > 1, group_sizes) | (keys[order] & HOT > 0)]
    order = order[np.lexsort((records["set_id"][order], keys[order]))]
    order = order[arrays.group_start_mask(keys[order], records["set_id"][order])]
    keys = keys[order]
    set_ids = records["set_id"][order]
    metadata = records["notes"][order].astype(np.int32)

    offsets = arrays.group_offsets(keys)
    is_hot = keys & HOT > 0
    group_sizes = np.diff(offsets)
    group_columns = {
        "set_id": set_ids,
        "band": metadata & ODD_BAND,
        "spare": metadata >> SPARE_SHIFT,
        "holders": np.where(
            is_hot, 2**31 - 1, np.repeat(group_sizes, group_sizes)
        ).astype(np.int32),
        "first_holder": np.where(
            is_hot, keys, np.repeat(set_ids[offsets[:-1]], group_sizes)
        ),
    }
    counts = (
        pa.table(group_columns)
        .filter(group_columns["holders"] > 1)
        .group_by(list(group_columns), use_threads=False)
        .aggregate([([], "count_all")])
    )
    return counts.select(list(group_columns)).append_column(
        "signatures", counts["count_all"].cast(pa.int32())
    )
