"""Exact duplicate detection with radix tries: flag every text that also occurs under a smaller ``doc_id``.

Texts are range-partitioned on a key of increasingly long prefixes that ends with the full text. Range boundaries are
sampled, so each uses only as much of the key as the data requires: the first bytes separate most texts, and longer
prefixes separate those that start alike. Key fields after the first are hashed, which keeps boundaries small even
when texts share megabytes. Equality is decided only by the tries, which store full texts.

A partition boundary can still split a large group of identical texts. Each partition therefore leaves the
non-duplicate rows of its first and last key unresolved, and a small second pass reconciles them.
"""

from collections.abc import Iterator, Mapping
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopledger.functions import alias_columns
from stopledger.llm import arrays
from stopledger.llm.batches import limit_arrow_batch_size
from stopledger.llm.columns import temp_column_name, text_or_empty
from stopledger.llm.radix_trie import RadixTrie
from stopledger.workspace import stage

PREFIX_BYTES = (32, 128, 512, 2_048, 16_384)
TRIE_BYTES = 8 * 2**20


def flag_duplicates(
    documents: DataFrame, carried: Mapping[str, Column], trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``is_duplicate``, a struct of the ``carried`` pass-through columns and a ``rows`` count.

    Texts are compared byte for byte at any length; null equals the empty string. A null ``doc_id`` sorts last. Rows
    tied for the smallest id, such as repeated rows, are not duplicates, and only they may be collapsed into one row
    with ``rows`` above 1. A task starts a new trie after about ``trie_bytes``, which never affects the result.
    """
    limit_arrow_batch_size(documents.sparkSession)
    text = text_or_empty().cast("binary")
    key_col = temp_column_name(documents, "place")
    partition_id_col = temp_column_name(documents, "origin")
    keyed = documents.withColumns(
        {key_col: _prefix_hashes(text), partition_id_col: F.spark_partition_id()}
    )
    partitioned = keyed.repartitionByRange(
        key_col, "doc_id", partition_id_col
    ).sortWithinPartitions(key_col)
    # Compute the pass-through columns after the shuffle, or range sampling would evaluate them too.
    projection = {
        "doc_id": F.col("doc_id").cast("bigint"),
        "text": text,
        "carried": F.struct(*alias_columns(dict(carried))),
    }
    rows = partitioned.select(
        *alias_columns(projection),
        F.lit(1).cast("bigint").alias("rows"),
        F.col(key_col).alias("place"),
    )
    flagged = stage(_flag_within_partitions(rows, trie_bytes))

    unresolved = (
        flagged.dropna(subset="text")
        .groupBy(*projection)
        .agg(F.sum("rows").alias("rows"))
    )
    colocated = unresolved.withColumn(
        "place", _prefix_hashes(F.col("text"))
    ).repartitionByRange("place")
    resolved = _flag_within_partitions(
        colocated.sortWithinPartitions("place"), trie_bytes
    )
    return flagged.filter(F.col("text").isNull()).unionByName(resolved).drop("text")


def _prefix_hashes(text: Column) -> Column:
    shortest_prefix, *longer_prefixes = (
        F.substring(text, 1, length) for length in PREFIX_BYTES
    )
    return F.struct(
        shortest_prefix,
        *map(F.xxhash64, longer_prefixes),
        F.xxhash64(text).alias("whole"),
    )


def _flag_within_partitions(sorted_rows: DataFrame, trie_bytes: int) -> DataFrame:
    """Add a partition-local ``is_duplicate``. Only rows that may be duplicates across partitions keep their text."""

    def flag_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_index, (chunk, next_chunk) in enumerate(
            pairwise(chain(_iter_chunks(batches, trie_bytes), [None]))
        ):
            keys = chunk["place"].to_numpy()
            is_duplicate = _duplicate_mask(chunk)
            is_boundary = (keys == keys[0]) & (chunk_index == 0) | (
                keys == keys[-1]
            ) & (next_chunk is None)
            texts = chunk["text"].take(
                pa.array(np.arange(len(chunk)), mask=is_duplicate | ~is_boundary)
            )
            flagged = chunk.drop_columns(["text", "place"]).append_column("text", texts)
            yield from flagged.append_column(
                "is_duplicate", pa.array(is_duplicate)
            ).to_batches()

    rows = sorted_rows.withColumn("place", F.col("place.whole"))
    appended_columns = {
        "text": F.lit(None).cast("binary"),
        "is_duplicate": F.lit(False),
    }
    return rows.mapInArrow(
        flag_partition, rows.drop("text", "place").withColumns(appended_columns).schema
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Yield tables of about ``size`` bytes, never splitting rows with the same ``place`` key across tables."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        keys = batch["place"].to_numpy()
        last_group_start = int(arrays.group_offsets(keys)[-2])
        buffered_bytes += batch.nbytes
        if buffered_bytes >= size and (
            last_group_start or buffer and buffer[-1]["place"][-1].as_py() != keys[0]
        ):
            yield pa.Table.from_batches([*buffer, batch[:last_group_start]])
            buffer, batch = [], batch[last_group_start:]
            buffered_bytes = batch.nbytes
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _duplicate_mask(rows: pa.Table) -> np.ndarray:
    trie = RadixTrie()
    doc_ids = rows["doc_id"].to_pylist()
    for row, text in enumerate(rows["text"]):
        trie.insert(text.as_py(), doc_ids[row], row)
    is_duplicate = np.zeros(len(doc_ids), bool)
    is_duplicate[
        [
            row
            for node in trie.terminals()
            for row in node.rows
            if doc_ids[row] != node.min_id
        ]
    ] = True
    return is_duplicate
