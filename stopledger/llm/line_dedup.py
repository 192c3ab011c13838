"""Deduplicate lines shared by many documents by probing a sharded minimal perfect hash index.

Lines are counted by their 128-bit hash. Each shard of the distinct hashes gets a minimal perfect hash function that
indexes flat arrays: a fingerprint to reject lines that aren't in the index, the document count, and the ID of the
one document that keeps the line. This takes about 20 bytes per line and stores no text. Each document's lines are
then looked up in these arrays.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopledger.llm import arrays, columns
from stopledger.llm.batches import (
    limit_arrow_batch_size,
    prevent_udf_inlining,
    sanitized_text,
)
from stopledger.llm.columns import ROW_KEY, ROW_KEY_SCHEMA
from stopledger.llm.perfect_hash import PerfectHash
from stopledger.operators.skew import broadcast_if_small
from stopledger.workspace import stage, stage_with_count

MIN_CHARACTERS = 40
MIN_DOCUMENTS = 5
LINES_PER_SHARD = 500_000
BYTES_PER_LINE = 21
MAX_BROADCAST_BYTES = 64 * 2**20
PROBES_PER_TASK = 2_000_000
NULL_DOC_ID = -(2**63)
SHARD_ARRAYS = {
    "level_sizes": "i8",
    "words": "u8",
    "fingerprints": "i8",
    "counts": "u4",
    "keepers": "i8",
}


@dataclass(frozen=True)
class LineIndex:
    """An index of the lines that meet ``min_characters`` and ``min_documents``, with one row of arrays per shard."""

    shards: DataFrame
    shard_count: int
    line_count: int
    min_characters: int
    min_documents: int

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        min_characters: int = MIN_CHARACTERS,
        min_documents: int = MIN_DOCUMENTS,
        lines_per_shard: int = LINES_PER_SHARD,
    ) -> Self:
        """Count documents per line and index the frequent lines. Others need no slot, as no fingerprint matches."""
        line_stats = _build_line_hashes(documents, min_characters).groupBy(
            "line_hash", "fingerprint"
        )
        line_stats = line_stats.agg(
            F.count_distinct("doc_id").alias("count"), F.max("doc_id").alias("keeper")
        )
        lines, line_count = stage_with_count(
            line_stats.filter(F.col("count") >= min_documents)
        )
        shard_count = max(1, math.ceil(line_count / lines_per_shard))
        by_shard = lines.withColumn(
            "shard", F.pmod("line_hash", F.lit(shard_count))
        ).groupBy("shard")
        schema = ", ".join(
            ["shard bigint", *(f"{name} binary" for name in SHARD_ARRAYS)]
        )
        return cls(
            stage(by_shard.applyInArrow(_build_shard, schema)),
            shard_count,
            line_count,
            min_characters,
            min_documents,
        )

    def drop_lines(
        self,
        documents: DataFrame,
        min_documents: int | None = None,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
        probes_per_task: int = PROBES_PER_TASK,
    ) -> DataFrame:
        """Add ``kept_text``, ``n_lines`` and ``n_dropped``. ``min_documents`` may be raised above the index's value.

        An index that fits in ``max_broadcast_bytes`` is broadcast, which avoids shuffling the documents. For a
        larger index, the line hashes are shuffled to the shards instead. Both strategies give the same result.
        """
        min_documents = min_documents or self.min_documents
        if min_documents < self.min_documents:
            raise ValueError(
                f"The index holds only lines of {self.min_documents} documents or more."
            )
        if self.line_count * BYTES_PER_LINE <= max_broadcast_bytes:
            return self._probe_in_place(documents, min_documents)
        return self._probe_at_shards(documents, min_documents, probes_per_task)

    def _probe_in_place(self, documents: DataFrame, min_documents: int) -> DataFrame:
        broadcast_shards = documents.sparkSession.sparkContext.broadcast(
            self.shards.toArrow().to_pylist()
        )
        shard_count = self.shard_count
        min_characters = self.min_characters

        @F.arrow_udf("kept_text string, n_lines bigint, n_dropped bigint")
        def deduplicate_lines(doc_ids: pa.Array, texts: pa.Array) -> pa.Array:
            lines = _LineBatch.of(texts, min_characters)
            line_doc_ids = doc_ids.to_numpy()[lines.rows]
            drop_mask = np.zeros(len(lines.texts), bool)
            for shard in broadcast_shards.value:
                indices = np.flatnonzero(lines.hashes % shard_count == shard["shard"])
                shard_mask = _should_drop(
                    shard,
                    lines.hashes[indices],
                    lines.fingerprints[indices],
                    line_doc_ids[indices],
                    min_documents,
                )
                drop_mask[lines.places[indices]] = shard_mask
            n_lines = np.diff(lines.offsets)
            n_dropped = arrays.segment_sums(drop_mask, lines.offsets, np.int64)
            kept_lines = arrays.list_array(
                lines.texts.filter(~drop_mask),
                arrays.lengths_to_offsets(n_lines - n_dropped),
            )
            return arrays.struct_array(
                {
                    "kept_text": pc.binary_join(kept_lines, "\n"),
                    "n_lines": n_lines,
                    "n_dropped": n_dropped,
                }
            )

        limit_arrow_batch_size(documents.sparkSession)
        return columns.expand_struct(
            documents,
            prevent_udf_inlining(deduplicate_lines)(_doc_id(), sanitized_text()),
        )

    def _probe_at_shards(
        self, documents: DataFrame, min_documents: int, probes_per_task: int
    ) -> DataFrame:
        """Salt the probes and replicate each shard per salt (``lane``), so very frequent lines don't cause skew."""
        probes = _build_line_hashes(documents, self.min_characters)
        probes = stage(
            probes.withColumn("shard", F.pmod("line_hash", F.lit(self.shard_count)))
        )
        salt_counts = stage(
            probes.groupBy("shard").agg(
                F.ceil(F.count("*") / probes_per_task).alias("lanes")
            )
        )
        salt_counts = broadcast_if_small(salt_counts, self.shard_count)
        salt = F.pmod(F.xxhash64(*ROW_KEY, "line_no", F.spark_partition_id()), "lanes")
        salted_probes = probes.join(salt_counts, "shard").withColumn("lane", salt)
        all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
        salted_shards = self.shards.join(salt_counts, "shard").withColumn(
            "lane", all_salts
        )

        def probe_shard(lines: pa.Table, shard: pa.Table) -> pa.Table:
            keys = [
                lines[name].to_numpy()
                for name in ("line_hash", "fingerprint", "doc_id")
            ]
            drop_mask = (
                _should_drop(shard.to_pylist()[0], *keys, min_documents)
                if shard.num_rows
                else np.zeros(len(lines), bool)
            )
            return lines.filter(drop_mask).select([*ROW_KEY, "line_no"])

        cogrouped = salted_probes.groupBy("shard", "lane").cogroup(
            salted_shards.drop("lanes").groupBy("shard", "lane")
        )
        dropped_col = columns.temp_column_name(documents, "dropped")
        text = F.make_valid_utf8(columns.text_or_empty())
        dropped_lines = cogrouped.applyInArrow(
            probe_shard, f"{ROW_KEY_SCHEMA}, line_no int"
        )
        dropped_lines = dropped_lines.groupBy(*ROW_KEY).agg(
            F.collect_set("line_no").alias(dropped_col)
        )
        output_columns = {
            "kept_text": columns.remove_lines(text, F.col(dropped_col)),
            "n_lines": F.size(columns.split_lines(text)).cast("bigint"),
            "n_dropped": F.coalesce(F.array_size(dropped_col), F.lit(0)).cast("bigint"),
        }
        return (
            columns.join_on_row_key(documents, dropped_lines)
            .withColumns(output_columns)
            .drop(dropped_col)
        )


def drop_repeated_lines(
    documents: DataFrame,
    min_characters: int = MIN_CHARACTERS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Add ``kept_text`` (the text without repeated lines), ``n_lines`` (the original line count) and ``n_dropped``.

    Lines are compared by a normalized key, with ASCII whitespace trimmed and A to Z lowercased. If a key has at least
    ``min_characters`` code points and occurs in at least ``min_documents`` documents, its lines are removed from all
    of them except the one with the greatest ``doc_id``. A null or empty text counts as one empty line. Rows with the
    same ``doc_id`` count as one document, as do all rows with a null ``doc_id``, which sorts lowest.
    """
    return LineIndex.build(documents, min_characters, min_documents).drop_lines(
        documents
    )


@dataclass(frozen=True)
class _LineBatch:
    """The flattened lines of a batch of texts, with per-text offsets.

    ``places`` (indices into ``texts``), ``rows``, ``hashes`` and ``fingerprints`` cover only the lines whose key
    meets the minimum length.
    """

    texts: pa.Array
    offsets: np.ndarray
    places: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray
    fingerprints: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, min_characters: int) -> Self:
        line_lists = pc.split_pattern(texts.cast(pa.string()), "\n")
        lines = line_lists.flatten()
        offsets = arrays.lengths_to_offsets(line_lists.value_lengths().to_numpy())
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines))
        indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_characters)
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest, keys.cast(pa.binary()).take(indices).to_pylist()
            )
        )
        hashes, fingerprints = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        return cls(
            lines,
            offsets,
            indices,
            arrays.segment_ids(offsets)[indices],
            hashes,
            fingerprints,
        )


def _doc_id():
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_DOC_ID)).alias(
        "doc_id"
    )


def _build_line_hashes(documents: DataFrame, min_characters: int) -> DataFrame:
    limit_arrow_batch_size(documents.sparkSession)
    schema = f"{ROW_KEY_SCHEMA}, doc_id bigint, line_no int, line_hash bigint, fingerprint bigint"
    return documents.select(*columns.row_key(), _doc_id(), sanitized_text()).mapInArrow(
        partial(_hash_lines, min_characters), schema
    )


def _hash_lines(
    min_characters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = _LineBatch.of(batch["text"], min_characters)
        line_numbers = (lines.places - lines.offsets[lines.rows]).astype(np.int32)
        key_columns = {
            name: batch[name].take(lines.rows) for name in (*ROW_KEY, "doc_id")
        }
        yield pa.record_batch(
            key_columns
            | {
                "line_no": line_numbers,
                "line_hash": lines.hashes,
                "fingerprint": lines.fingerprints,
            }
        )


def _build_shard(lines: pa.Table) -> pa.Table:
    hashes = lines["line_hash"].to_numpy()
    fingerprints = lines["fingerprint"].to_numpy()
    perfect_hash = PerfectHash.of(hashes, fingerprints)
    slot_order = np.argsort(perfect_hash.slots(hashes, fingerprints))
    shard_arrays = {
        "level_sizes": perfect_hash.level_sizes,
        "words": perfect_hash.words,
        "fingerprints": fingerprints[slot_order],
        "counts": np.minimum(lines["count"].to_numpy(), 2**32 - 1)[slot_order],
        "keepers": lines["keeper"].to_numpy()[slot_order],
    }
    serialized = {
        name: [shard_arrays[name].astype(dtype).tobytes()]
        for name, dtype in SHARD_ARRAYS.items()
    }
    return pa.table({"shard": lines["shard"][:1]} | serialized)


def _should_drop(
    shard: dict,
    hashes: np.ndarray,
    fingerprints: np.ndarray,
    doc_ids: np.ndarray,
    min_documents: int,
) -> np.ndarray:
    """Return a mask of the lines that are in the shard, meet ``min_documents`` and are kept by another document."""
    shard_arrays = {
        name: np.frombuffer(shard[name], dtype) for name, dtype in SHARD_ARRAYS.items()
    }
    slots = PerfectHash(shard_arrays["level_sizes"], shard_arrays["words"]).slots(
        hashes, fingerprints
    )
    is_indexed = (slots >= 0) & (shard_arrays["fingerprints"][slots] == fingerprints)
    return (
        is_indexed
        & (shard_arrays["counts"][slots] >= min_documents)
        & (shard_arrays["keepers"][slots] != doc_ids)
    )
