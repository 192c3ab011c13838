"""Exact substring deduplication (Lee et al., 2022) using a depth-limited radix sort of all suffixes.

A full suffix array is not needed. Suffixes are sorted only up to the threshold length, most significant digit
first; the remaining groups are exactly the repeated windows.

1. A counting pass over the leading digit (see ``suffix_sort``) computes the group sizes. Suffixes in singleton groups
   are dropped, and their bytes are never copied.
2. The other groups are partitioned across tasks as text fragments, each holding a run of suffixes.
3. Each task finishes the sort on the raw bytes. Hashes are used only for partitioning and never decide a match.

A skewed group that is too large for one task is first deduplicated map-side, leaving one suffix per distinct
window, and is then salted with a second digit.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopledger.llm import arrays, columns
from stopledger.llm.batches import (
    limit_arrow_batch_size,
    prevent_udf_inlining,
    iter_row_slices,
)
from stopledger.llm.columns import ROW_KEY, ROW_KEY_SCHEMA
from stopledger.llm.suffix_sort import (
    POSITIONS_PER_CHUNK,
    MinimizerRuns,
    group_equal_windows,
    substring_hashes,
)
from stopledger.workspace import stage_with_metrics

MIN_BYTES = 200
SUFFIXES_PER_SORT = 500_000
RUN_SCHEMA = f"{ROW_KEY_SCHEMA}, start int, suffixes int, digit bigint, anchors int"
SPAN_SCHEMA = f"{ROW_KEY_SCHEMA}, start int, end int"
# A fragment is a span plus its bytes and a per-suffix active mask. If both are null, the span is a confirmed repeat.
FRAGMENT_SCHEMA = f"{SPAN_SCHEMA}, content binary, active binary, digit bigint"


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    suffixes_per_sort: int = SUFFIXES_PER_SORT,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that also occurs at another position.

    Adds ``spans`` (the maximal removed byte ranges, with 0-based ``start`` and exclusive ``end``), ``kept_bytes`` (the
    remaining bytes) and ``kept_text`` (the same bytes as a string, with U+FFFD for any character split by a span).

    All occurrences are removed, including overlapping ones and those within one document. Matches never cross document
    boundaries. Duplicate rows count as separate documents. A null text is treated as empty and has no spans.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    limit_arrow_batch_size(documents.sparkSession)
    repeats_col = columns.temp_column_name(documents, "repeats")
    repeated_spans = _find_repeated_spans(
        documents.select("doc_id", "text"), min_bytes, suffixes_per_sort
    )
    spans_by_row = repeated_spans.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias(repeats_col)
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "spans array<struct<start: int, end: int>>, kept_bytes binary"
    )
    cleaned = columns.expand_struct(
        columns.join_on_row_key(documents, spans_by_row),
        prevent_udf_inlining(remove_spans_udf)(_text_bytes(), repeats_col),
    )
    return cleaned.drop(repeats_col).withColumn(
        "kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )


def _find_repeated_spans(
    documents: DataFrame, depth: int, suffixes_per_sort: int
) -> DataFrame:
    """Return possibly overlapping byte ranges that cover exactly the repeated windows."""
    runs = documents.select(*columns.row_key(), _text_bytes()).mapInArrow(
        partial(_extract_runs, depth), RUN_SCHEMA
    )
    # A window can only repeat if its minimizer occurs at two or more positions, in the same run or in different runs.
    groups = (
        runs.groupBy("digit")
        .agg(F.sum("suffixes").alias("size"), F.sum("anchors").alias("anchors"))
        .filter("anchors > 1")
    )
    groups, metrics = stage_with_metrics(
        groups.select("digit", "size"), suffixes=F.sum("size")
    )
    num_salts = F.ceil(F.col("size") / suffixes_per_sort).alias("lanes")
    candidate_runs = (
        runs.join(groups, "digit")
        .groupBy(*ROW_KEY)
        .agg(
            F.collect_set(F.struct("start", "suffixes", "digit", num_salts)).alias(
                "runs"
            )
        )
    )

    texts = columns.join_on_row_key(documents, candidate_runs).filter(
        F.col("runs").isNotNull()
    )
    texts = texts.select(*columns.row_key(), _text_bytes(), "runs")
    fragments = texts.mapInArrow(
        partial(_partition_fragments, depth, suffixes_per_sort), FRAGMENT_SCHEMA
    )
    num_buckets = max(1, math.ceil(2 * (metrics["suffixes"] or 0) / suffixes_per_sort))

    def sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _sort_bucket(depth, suffixes_per_sort, batches)

    return (
        fragments.withColumn("digit", F.pmod("digit", F.lit(num_buckets)))
        .groupBy("digit")
        .applyInArrow(sort_bucket, SPAN_SCHEMA)
    )


def _text_bytes():
    return columns.text_or_empty().cast("binary").alias("text")


def _extract_runs(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = arrays.flatten_bytes(batch["text"])
        for chunk_start in range(0, len(data) - depth + 1, POSITIONS_PER_CHUNK):
            runs = MinimizerRuns.of(data, offsets, depth, chunk_start)
            starts, suffix_counts, anchor_counts = (
                values.astype(np.int32)
                for values in (runs.starts, runs.suffixes, runs.anchors)
            )
            fields = {
                "start": starts,
                "suffixes": suffix_counts,
                "digit": runs.digits,
                "anchors": anchor_counts,
            }
            yield pa.record_batch(_take_row_keys(batch, runs.texts) | fields)


def _partition_fragments(
    depth: int, suffixes_per_sort: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract a fragment per candidate run. Fragments of skewed groups are buffered, deduplicated and salted first."""
    buffer, buffered_suffixes = [], 0
    for batch in iter_row_slices(batches):
        runs = batch["runs"].flatten()
        row_indices = np.repeat(np.arange(len(batch)), batch["runs"].value_lengths())
        starts = runs.field("start").to_numpy()
        suffix_counts = runs.field("suffixes").to_numpy()
        (data, offsets), lengths = arrays.flatten_bytes(
            batch["text"]
        ), suffix_counts + (depth - 1)
        fields = {
            "start": starts,
            "end": starts + lengths,
            "content": arrays.binary_array(
                data[arrays.concat_ranges(offsets[row_indices] + starts, lengths)],
                arrays.lengths_to_offsets(lengths),
            ),
            "active": arrays.binary_array(
                np.ones(suffix_counts.sum(), bool),
                arrays.lengths_to_offsets(suffix_counts),
            ),
            "digit": runs.field("digit"),
            "lanes": runs.field("lanes"),
        }
        fragments = pa.record_batch(_take_row_keys(batch, row_indices) | fields)
        is_skewed = runs.field("lanes").to_numpy() > 1
        yield fragments.filter(~is_skewed).drop_columns("lanes")
        buffer = [*buffer, fragments.filter(is_skewed)]
        buffered_suffixes = buffered_suffixes + suffix_counts[is_skewed].sum()
        if buffered_suffixes >= suffixes_per_sort:
            yield from _deduplicate_and_salt(pa.concat_batches(buffer), depth)
            buffer, buffered_suffixes = [], 0
    if buffered_suffixes:
        yield from _deduplicate_and_salt(pa.concat_batches(buffer), depth)


def _deduplicate_and_salt(
    fragments: pa.RecordBatch, depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans repeated among these fragments, then each remaining fragment once per salt its suffixes use."""
    spans, fragments = _deduplicate_windows(fragments, depth)
    nulls = pa.nulls(len(spans), pa.binary())
    row_hashes = arrays.mix64(spans["row_id"].to_numpy()).view(np.int64)
    yield (
        spans.append_column("content", nulls)
        .append_column("active", nulls)
        .append_column("digit", pa.array(row_hashes))
    )

    for chunk in (
        fragments[start : start + 256] for start in range(0, len(fragments), 256)
    ):
        data, fragment_ids, local_positions, positions = _active_suffixes(chunk)
        salts = (
            substring_hashes(data, depth)[positions].view(np.int64)
            % chunk["lanes"].to_numpy()[fragment_ids]
        )
        order = np.lexsort((salts, fragment_ids))
        replica_offsets = arrays.group_offsets(fragment_ids[order], salts[order])
        replicas = chunk.take(fragment_ids[order[replica_offsets[:-1]]])
        mask_offsets = arrays.flatten_bytes(replicas["active"])[1]
        active_mask = np.zeros(mask_offsets[-1], bool)
        active_mask[
            mask_offsets[arrays.segment_ids(replica_offsets)] + local_positions[order]
        ] = True
        salted_digits = arrays.combine_hashes(
            replicas["digit"].to_numpy(), salts[order[replica_offsets[:-1]]]
        ).view(np.int64)
        yield _replace_columns(
            replicas,
            active=arrays.binary_array(active_mask, mask_offsets),
            digit=salted_digits,
        ).drop_columns("lanes")


def _sort_bucket(
    depth: int, suffixes_per_sort: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's repeated spans, sorting incrementally so memory holds little more than the distinct windows."""
    buffer, buffered_suffixes = [], 0
    for batch in batches:
        is_confirmed_repeat = batch["content"].is_null()
        yield batch.filter(is_confirmed_repeat).select([*ROW_KEY, "start", "end"])
        fragments = batch.filter(pc.invert(is_confirmed_repeat))
        for row_slice in arrays.bounded_slices(
            arrays.flatten_bytes(fragments["active"])[1], suffixes_per_sort
        ):
            if buffered_suffixes >= suffixes_per_sort:
                spans, deduplicated = _deduplicate_windows(
                    pa.concat_batches(buffer), depth
                )
                yield spans
                buffer, buffered_suffixes = [deduplicated], 0
            buffer.append(fragments[row_slice])
            buffered_suffixes += np.count_nonzero(
                arrays.flatten_bytes(buffer[-1]["active"])[0]
            )
    if buffer:
        yield _deduplicate_windows(pa.concat_batches(buffer), depth)[0]


def _deduplicate_windows(
    fragments: pa.RecordBatch, depth: int
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the spans of repeated windows, and the fragments reduced to one active suffix per distinct window."""
    data, fragment_ids, local_positions, positions = _active_suffixes(fragments)
    repeated_indices, is_first = group_equal_windows(data, positions, depth)
    active_mask, mask_offsets = arrays.flatten_bytes(fragments["active"])
    mask_indices = (mask_offsets[fragment_ids] + local_positions)[repeated_indices]
    repeat_mask = np.zeros(len(active_mask), bool)
    active_mask = active_mask.astype(bool)
    repeat_mask[mask_indices], active_mask[mask_indices[~is_first]] = True, False

    starts, ends = arrays.find_true_runs(repeat_mask, mask_offsets)
    span_fragment_ids = np.searchsorted(mask_offsets, starts, "right") - 1
    shift = (
        fragments["start"].to_numpy()[span_fragment_ids]
        - mask_offsets[span_fragment_ids]
    )
    spans = {
        "start": (starts + shift).astype(np.int32),
        "end": (ends + shift + depth - 1).astype(np.int32),
    }
    deduplicated = _replace_columns(
        fragments, active=arrays.binary_array(active_mask, mask_offsets)
    )
    return pa.record_batch(
        _take_row_keys(fragments, span_fragment_ids) | spans
    ), deduplicated.filter(arrays.segment_sums(active_mask, mask_offsets))


def _active_suffixes(
    fragments: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened bytes and each active suffix's fragment index, fragment offset and position in the bytes."""
    (data, offsets), (active_mask, mask_offsets) = arrays.flatten_bytes(
        fragments["content"]
    ), arrays.flatten_bytes(fragments["active"])
    mask_indices = np.flatnonzero(active_mask)
    fragment_ids = arrays.segment_ids(np.searchsorted(mask_indices, mask_offsets))
    local_positions = mask_indices - mask_offsets[fragment_ids]
    return data, fragment_ids, local_positions, offsets[fragment_ids] + local_positions


def _remove_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    data, offsets = arrays.flatten_bytes(texts)
    shift = np.repeat(offsets[:-1], repeats.value_lengths().fill_null(0))
    starts, ends = (
        np.sort(shift + repeats.flatten().field(name).to_numpy())
        for name in ("start", "end")
    )
    # With starts and ends sorted independently, the gaps between an end and the next start are the uncovered bytes.
    kept_lengths = np.maximum(np.append(starts, len(data)) - np.append(0, ends), 0)
    removed_lengths = np.diff(ends, prepend=0, append=len(data)) - kept_lengths
    is_removed = np.repeat(
        np.resize([False, True], 2 * len(kept_lengths)),
        np.column_stack([kept_lengths, removed_lengths]).ravel(),
    )

    starts, ends = arrays.find_true_runs(is_removed, offsets)
    span_offsets = np.searchsorted(starts, offsets)
    shift = offsets[arrays.segment_ids(span_offsets)]
    spans = arrays.struct_array(
        {
            "start": (starts - shift).astype(np.int32),
            "end": (ends - shift).astype(np.int32),
        }
    )
    kept_bytes = arrays.binary_array(
        data[~is_removed],
        offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets],
    )
    return arrays.struct_array(
        {"spans": arrays.list_array(spans, span_offsets), "kept_bytes": kept_bytes}
    )


def _take_row_keys(
    batch: pa.RecordBatch, row_indices: np.ndarray
) -> dict[str, pa.Array]:
    return {name: batch[name].take(row_indices) for name in ROW_KEY}


def _replace_columns(
    batch: pa.RecordBatch, **replacements: pa.Array | np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | replacements)
