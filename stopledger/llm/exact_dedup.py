"""Incremental exact deduplication of a corpus ingested in batches.

Earlier batches are stored as immutable *snapshots*. Each snapshot holds its texts bucketed by digest, plus a static
binary fuse filter of those digests. A new batch probes the filters with its digests only. Texts with a filter hit are
joined to that snapshot's buckets and compared byte for byte, so snapshot texts are never reshuffled. Duplicates within
the batch are grouped separately, also by full text. Digests are only used to rule out matches, never to confirm them.

Texts are compared after collapsing each run of ASCII whitespace to a single space. Null is treated as an empty string.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopledger.folders import Folder
from stopledger.llm.columns import (
    ROW_KEY,
    WHITESPACE,
    row_key,
    temp_column_name,
    text_or_empty,
    join_on_row_key,
)
from stopledger.llm.fuse_filter import FuseFilter
from stopledger.operators.filters import with_non_null_column
from stopledger.operators.key_filter import KeyFilter
from stopledger.operators.skew import broadcast_if_small
from stopledger.sinks.bucketed import bucket_count, read_bucketed, write_bucketed
from stopledger.workspace import (
    new_folder_path,
    stage,
    stage_with_count,
    stage_with_metrics,
)

BATCHES = 2
DIGESTS_PER_SHARD = 1_000_000
BYTES_PER_BUCKET = 128 * 2**20
MANIFEST = "snapshot.json"
TEXT_FIELDS = "digest bigint, doc_id bigint, text string"
FILTER_FIELDS = "shard bigint, cells binary"
POSITIVE_FIELDS = "digest bigint, snapshot_no int"


def normalized_text() -> Column:
    """Collapse whitespace in ``text`` for comparison. The regex skips single spaces, avoiding nearly all matches."""
    return F.regexp_replace(
        text_or_empty(), rf"[{WHITESPACE}](?:[{WHITESPACE}]+|(?<! ))", " "
    )


@dataclass(frozen=True)
class Snapshot:
    """A directory of deduplicated documents bucketed by digest, with a sharded fuse filter of their digests."""

    spark: SparkSession
    path: str
    buckets: int
    shards: int

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open a committed snapshot. A partially written snapshot has no manifest and can't be opened."""
        return cls(spark, path, **json.loads(Folder(spark, path).text(MANIFEST)))

    @cached_property
    def documents(self) -> DataFrame:
        """The stored documents: ``digest``, ``doc_id`` and the original, unnormalized ``text``."""
        return read_bucketed(
            self.spark, f"{self.path}/documents", TEXT_FIELDS, "digest", self.buckets
        )

    def filters(self, slots: int) -> DataFrame:
        """Return the filter shard (``cells``) for each ``slot``. ``slots`` must be a multiple of the shard count."""
        shards = self.spark.read.schema(FILTER_FIELDS).parquet(f"{self.path}/filters")
        shard_slots = F.sequence("shard", F.lit(slots - 1), F.lit(self.shards))
        return shards.select(F.explode(shard_slots).alias("slot"), "cells")


@dataclass(frozen=True)
class ScreenedBatch:
    """A batch of documents checked for duplicates, both within the batch and against existing snapshots.

    ``suspects`` holds the duplicate candidates: row keys whose digest repeats in the batch or hits a snapshot filter.
    Each has its row count (``rows``) and the survivor for its text (``keeper``). The survivor is the matching snapshot
    document if there is one, otherwise the batch document with the smallest ``doc_id``. All other rows are guaranteed
    to be new and unique.
    """

    documents: DataFrame
    suspects: DataFrame
    row_count: int
    byte_count: int

    @classmethod
    def of(cls, batch: DataFrame, snapshots: Sequence[Snapshot] = ()) -> Self:
        """Check a batch for duplicates. Only candidate texts are shuffled, and groups are salted to avoid skew."""
        documents = batch.select(F.col("doc_id").cast("bigint"), "text", *row_key())
        text_bytes = F.octet_length(text_or_empty()).alias("bytes")
        digests, metrics = stage_with_metrics(
            documents.select("row_id", _digest(), _salt(documents), text_bytes),
            rows=F.count("bytes"),
            bytes=F.sum("bytes"),
        )
        counts = stage(
            digests.groupBy("digest").agg(F.count("*").alias("count"), _collect_salts())
        )
        positives = (
            _probe_snapshot_filters(counts.select("digest"), metrics["rows"], snapshots)
            if snapshots
            else []
        )
        unique = counts.filter(F.col("count") == 1)
        repeated = counts.filter(F.col("count") > 1)
        candidate_digests = reduce(
            DataFrame.unionByName,
            (hits.candidates(unique) for hits in positives),
            repeated,
        )
        candidate_filter = KeyFilter.of(
            _salted_group_join(digests, candidate_digests, "digest"), "row_id"
        )

        candidate_docs = candidate_filter.candidates(documents)
        texts = stage(
            candidate_docs.select(
                _digest(), normalized_text().alias("normal"), _rank(), _salt(documents)
            )
        )
        groups = texts.groupBy("digest", "normal").agg(
            F.min("rank").alias("keeper"), _collect_salts()
        )
        if snapshots:
            groups = _resolve_snapshot_survivors(stage(groups), positives, snapshots)
        members = _salted_group_join(texts, groups.hint("merge"), "digest", "normal")
        candidates = members.groupBy("rank.row_id", "rank.row_check", "keeper").agg(
            F.count("*").alias("rows")
        )
        return cls(documents, stage(candidates), metrics["rows"], metrics["bytes"] or 0)

    def new_documents(self) -> DataFrame:
        """Return one row (``doc_id``, ``text``) for each distinct text that isn't already in a snapshot."""
        return _select_survivors(self.documents.drop(*ROW_KEY), self.suspects)

    def seal(self, path: str) -> Snapshot:
        """Write ``new_documents`` as a snapshot at ``path``, which must not exist. The manifest is written last."""
        spark = self.documents.sparkSession
        folder = Folder(self.documents.sparkSession, path)
        if folder.exists():
            raise FileExistsError(f"A snapshot never changes, and {path} exists.")
        buckets = bucket_count(spark, self.byte_count, BYTES_PER_BUCKET)
        shards = _shard_count(spark, self.row_count)
        texts = self.new_documents().select(_digest(), "doc_id", "text")
        write_bucketed(
            texts.repartition(buckets, "digest"), f"{path}/documents", "digest", buckets
        )

        snapshot = Snapshot(spark, path, buckets, shards)
        by_shard = snapshot.documents.select(
            "digest", F.pmod("digest", F.lit(shards)).alias("shard")
        ).groupBy("shard")
        by_shard.applyInArrow(_build_shard_filter, FILTER_FIELDS).write.parquet(
            f"{path}/filters"
        )
        folder.put(MANIFEST, json.dumps({"buckets": buckets, "shards": shards}))
        return snapshot


def mark_exact_duplicates(documents: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Add ``keep_id`` (the smallest ``doc_id`` with the same text), the group's ``group_size``, and a ``kept`` flag.

    The input is split into ``batches`` by ascending id, and each batch is checked against the snapshots of the earlier
    ones. The number of batches doesn't affect the result. Texts are compared in full, regardless of length. A null
    ``doc_id`` sorts last. Identical rows are counted individually, and every row whose ``doc_id`` equals its group's
    ``keep_id`` is ``kept``.
    """
    candidates = _find_all_candidates(documents, batches)
    group_col = temp_column_name(documents, "group")
    # A survivor that was unique in its own batch only appears as the ``keeper`` of its later duplicates.
    survivors = candidates.select(
        "keeper.row_id", "keeper.row_check", "keeper", F.lit(1)
    )
    members = (
        candidates.union(survivors)
        .groupBy(*ROW_KEY, "keeper")
        .agg(F.max("rows").alias("rows"))
    )
    members = stage(members.select("*", _salt(members)))
    sizes = members.groupBy("keeper").agg(F.sum("rows").alias("size"), _collect_salts())
    grouped = _salted_group_join(members, sizes.filter("size > 1"), "keeper")
    grouped, count = stage_with_count(
        grouped.select(*ROW_KEY, F.struct("keeper.doc_id", "size").alias(group_col))
    )

    group = F.col(group_col)
    doc_id = F.col("doc_id").cast("bigint")
    keep_id = F.coalesce(group["doc_id"], doc_id)
    size = F.coalesce(group["size"], F.lit(1))
    output_cols = {
        "keep_id": keep_id,
        "group_size": size,
        "kept": keep_id.eqNullSafe(doc_id),
    }
    return (
        join_on_row_key(documents, broadcast_if_small(grouped, count))
        .withColumns(output_cols)
        .drop(group_col)
    )


def drop_exact_duplicates(documents: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Return exactly one of the rows that ``mark_exact_duplicates`` keeps in each group, preserving all columns."""
    return _select_survivors(documents, _find_all_candidates(documents, batches))


def _find_all_candidates(documents: DataFrame, batches: int) -> DataFrame:
    """Return the duplicate candidates from all batches. The last batch includes the null ids and needs no snapshot."""
    if batches < 1:
        raise ValueError("There must be at least one batch.")
    fractions = [i / batches for i in range(1, batches + 1)]
    quantiles = documents.agg(F.percentile_approx("doc_id", fractions)).first()[0] or []
    snapshots = []
    candidates = []
    doc_id = F.col("doc_id")
    for upper_bound in sorted(set(quantiles[:-1])):
        screened = ScreenedBatch.of(documents.filter(doc_id <= upper_bound), snapshots)
        snapshots.append(
            screened.seal(new_folder_path(documents.sparkSession, "snapshot"))
        )
        candidates.append(screened.suspects)
        documents = documents.filter(doc_id.isNull() | (doc_id > upper_bound))
    return reduce(
        DataFrame.union, candidates, ScreenedBatch.of(documents, snapshots).suspects
    )


def _probe_snapshot_filters(
    digests: DataFrame, count: int, snapshots: Sequence[Snapshot]
) -> list[KeyFilter]:
    """Probe each snapshot's filter with the distinct ``digests`` and return the hits per snapshot.

    All snapshots are probed in a single shuffle, with no broadcast. A large batch uses more slots than shards.
    """
    slots = max(
        _shard_count(digests.sparkSession, count),
        *(snapshot.shards for snapshot in snapshots),
    )
    filters = (
        snapshot.filters(slots).withColumn("snapshot_no", F.lit(i))
        for i, snapshot in enumerate(snapshots)
    )
    by_slot = digests.withColumn("slot", F.pmod("digest", F.lit(slots))).groupBy("slot")
    hits = by_slot.cogroup(
        reduce(DataFrame.union, filters).groupBy("slot")
    ).applyInArrow(_probe_filters, POSITIVE_FIELDS)
    predicates = {
        f"snapshot_{i}": F.col("snapshot_no") == i for i in range(len(snapshots))
    }
    hits, counts = stage_with_metrics(
        hits, **{name: F.count_if(predicate) for name, predicate in predicates.items()}
    )
    return [
        KeyFilter(hits.filter(predicate).select("digest"), counts[name])
        for name, predicate in predicates.items()
    ]


def _resolve_snapshot_survivors(
    groups: DataFrame, positives: Sequence[KeyFilter], snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Replace each group's ``keeper`` with the document from the earliest snapshot that has the same text, if any."""

    def find_matches(snapshot_no: int, hits: KeyFilter) -> DataFrame:
        probe_groups = hits.candidates(groups).select(
            "digest", "normal", F.col("keeper").alias("own")
        )
        # Keep the text out of the join keys, which must match the bucketing columns to avoid a shuffle.
        joined = hits.candidates(snapshots[snapshot_no].documents).join(
            probe_groups.hint("merge"), "digest"
        )
        stored = F.when(
            normalized_text() == F.col("normal"),
            F.struct(F.lit(snapshot_no).alias("age"), _rank()),
        )
        return with_non_null_column(joined, "stored", stored).select("own", "stored")

    matches = reduce(
        DataFrame.union,
        (find_matches(*indexed_hits) for indexed_hits in enumerate(positives)),
    )
    matches, count = stage_with_count(
        matches.groupBy("own").agg(F.min("stored")["rank"].alias("stored"))
    )
    resolved = groups.join(
        broadcast_if_small(matches, count), F.col("keeper") == F.col("own"), "left"
    )
    return resolved.select(
        "digest", "normal", "lanes", F.coalesce("stored", "keeper").alias("keeper")
    )


def _select_survivors(documents: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one row per survivor. Rows known to be unique bypass the deduplication shuffle."""
    is_survivor = (F.col("row_id") == F.col("keeper.row_id")) & (
        F.col("row_check") == F.col("keeper.row_check")
    )
    key_col = temp_column_name(documents, "row_key")
    keep_col = temp_column_name(documents, "stays")
    affected = candidates.filter(~is_survivor | (F.col("rows") > 1)).select(
        *ROW_KEY, is_survivor.alias(keep_col)
    )
    affected_filter = KeyFilter.of(
        affected.select(F.col("row_id").alias(key_col)), key_col
    )
    keyed = documents.withColumn(key_col, row_key()[0])
    deduplicated = affected_filter.matching(keyed).dropDuplicates(["doc_id", "text"])
    survivors = (
        join_on_row_key(deduplicated, affected)
        .filter(F.coalesce(keep_col, F.lit(True)))
        .drop(keep_col)
    )
    return affected_filter.others(keyed).drop(key_col).union(survivors.drop(key_col))


def _salt(rows: DataFrame) -> Column:
    """Return a salt that spreads a group's rows, even identical ones, across partitions. Materialize it before use."""
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return F.pmod(F.hash("row_id", F.spark_partition_id()), F.lit(num_salts)).alias(
        "lane"
    )


def _collect_salts() -> Column:
    return F.collect_set("lane").alias("lanes")


def _salted_group_join(rows: DataFrame, groups: DataFrame, *keys: str) -> DataFrame:
    """Join rows to their group's aggregates, replicated for each salt in use so a hot key doesn't land in one task."""
    return rows.join(
        groups.withColumn("lane", F.explode("lanes")).drop("lanes"), [*keys, "lane"]
    )


def _digest() -> Column:
    return F.xxhash64(normalized_text()).alias("digest")


def _rank() -> Column:
    """Return a sort key that orders rows by ``doc_id``, nulls last, with the row key as a tiebreaker."""
    return F.struct(
        F.col("doc_id").isNull().alias("is_null"), "doc_id", *row_key()
    ).alias("rank")


def _shard_count(spark: SparkSession, digest_count: int) -> int:
    """Return a power-of-two shard count that bounds digests per shard and is at least the shuffle partition count."""
    min_shards = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        -(-digest_count // DIGESTS_PER_SHARD),
    )
    return 1 << (min_shards - 1).bit_length()


def _build_shard_filter(shard: pa.Table) -> pa.Table:
    return pa.table(
        {
            "shard": shard["shard"][:1],
            "cells": [FuseFilter.of(shard["digest"].to_numpy()).to_bytes()],
        }
    )


def _probe_filters(slot: pa.Table, filters: pa.Table) -> pa.Table:
    digests = slot["digest"].to_numpy()
    schema = pa.schema({"digest": pa.int64(), "snapshot_no": pa.int32()})
    tables = [schema.empty_table()]
    for cells, snapshot_no in zip(filters["cells"], filters["snapshot_no"]):
        hits = digests[FuseFilter.from_bytes(cells.as_py()).may_contain(digests)]
        tables.append(
            pa.table([hits, pa.repeat(snapshot_no, len(hits))], schema=schema)
        )
    return pa.concat_tables(tables)
