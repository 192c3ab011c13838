"""Exact top-k search by inner product.

Queries are partitioned into blocks and the corpus into shards. Each block-shard pair forms a tile: a matrix product
followed by a partial selection of ``k`` hits per query. A tree aggregation then merges each query's hit lists. No
task holds more than one block and one shard, and nothing is broadcast or collected.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from stopledger.llm import arrays
from stopledger.workspace import stage_with_count

ROWS_PER_TILE_SIDE = 8_192
MAX_SCORES_PER_CHUNK = 2**21
LISTS_PER_MERGE = 64
TILE_KEY = ("block", "shard")


def quantize_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """Drop invalid vectors and quantize each component ``x`` to ``floor(scale * x)``, clamped to the int64 range."""

    def quantize_component(value: Column) -> Column:
        return F.floor(
            F.greatest(
                F.least(scale * value.cast("double"), F.lit(2.0**63)), F.lit(-(2.0**63))
            )
        )

    return _filter_valid_vectors(vectors).withColumn(
        "embedding", F.transform("embedding", quantize_component)
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    exclude_self: bool = True,
    rows_per_side: int = ROWS_PER_TILE_SIDE,
    lists_per_merge: int = LISTS_PER_MERGE,
) -> DataFrame:
    """Return up to ``k`` best hits per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ties go to the smaller ``vec_id``. With
    ``exclude_self``, a query never matches its own id. Integer vectors give exact integer scores, which saturate at
    ±(2^63 - 1); other vectors give doubles. Shorter vectors are treated as zero-padded.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Duplicate corpus rows are
    separate candidates. Queries are deduplicated by id, keeping the lexicographically greatest vector.
    """
    if k < 1 or lists_per_merge < 2:
        raise ValueError("k must be at least 1 and lists_per_merge at least 2")
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, corpus)
    )
    score_type = "bigint" if is_integral else "double"
    typed_columns = [
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast(f"array<{score_type}>"),
    ]
    distinct_queries = (
        _filter_valid_vectors(queries)
        .select(*typed_columns)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )
    queries, query_count = stage_with_count(distinct_queries)
    corpus = _filter_valid_vectors(corpus).select(*typed_columns)
    num_blocks, num_shards = (
        max(1, math.ceil(count / rows_per_side))
        for count in (query_count, corpus.count())
    )

    query_tiles = (
        queries.withColumn("block", _assign_bucket(num_blocks))
        .withColumn("shard", _explode_buckets(num_shards))
        .groupBy(*TILE_KEY)
    )
    corpus_tiles = (
        corpus.withColumn("shard", _assign_bucket(num_shards))
        .withColumn("block", _explode_buckets(num_blocks))
        .groupBy(*TILE_KEY)
    )
    search = partial(_search_tile, k, exclude_self)
    hit_lists = query_tiles.cogroup(corpus_tiles).applyInArrow(
        lambda block, shard: search(block, shard),
        f"query_id bigint, shard int, hits array<struct<cost: {score_type}, vec_id: bigint>>",
    )
    while num_shards > 1:
        num_shards = math.ceil(num_shards / lists_per_merge)
        merged_hits = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k)
        hit_lists = hit_lists.groupBy(
            "query_id", (F.col("shard") % num_shards).alias("shard")
        ).agg(merged_hits.alias("hits"))
    hits = hit_lists.select("query_id", F.posexplode("hits").alias("place", "hit"))
    return hits.select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        "hit.vec_id",
        (0 - F.col("hit.cost")).alias("score"),
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return vectors.filter(F.col("vec_id").isNotNull() & is_finite)


def _assign_bucket(num_buckets: int) -> Column:
    """Hash each row to a bucket, salting with the partition id so that duplicate rows are spread out too."""
    return F.pmod(F.hash("vec_id", F.spark_partition_id()), F.lit(num_buckets))


def _explode_buckets(num_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))


def _search_tile(
    k: int, exclude_self: bool, block: pa.Table, shard: pa.Table
) -> pa.Table:
    """Return each query's top hits in rank order. ``cost`` is the negated score, so the best hit sorts first."""
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    corpus_ids = shard["vec_id"].to_numpy()
    dim = min(
        pc.max(pc.list_value_length(table["embedding"])).as_py() or 0
        for table in (block, shard)
    )
    queries = _to_matrix(block["embedding"], dim)
    vectors = _to_matrix(shard["embedding"], dim)
    chunk_hits = [
        (np.zeros(0, np.int64), np.zeros(0, queries.dtype), np.zeros(0, np.int64))
    ]
    chunk_size = max(1, MAX_SCORES_PER_CHUNK // max(1, len(corpus_ids)))
    for start in range(0, len(query_ids) if len(corpus_ids) else 0, chunk_size):
        scores = _inner_products(queries[start : start + chunk_size], vectors)
        is_excluded = (
            query_ids[start : start + chunk_size, None] == corpus_ids
        ) & exclude_self
        rows, columns = _select_top_k(scores, is_excluded, k)
        chunk_hits.append((start + rows, -scores[rows, columns], corpus_ids[columns]))
    rows, costs, hit_ids = map(np.concatenate, zip(*chunk_hits))
    order = np.lexsort((hit_ids, costs, rows))
    hits = arrays.struct_array({"cost": costs[order], "vec_id": hit_ids[order]})
    offsets = arrays.lengths_to_offsets(np.bincount(rows, minlength=len(query_ids)))
    return pa.table(
        {
            "query_id": block["vec_id"],
            "shard": block["shard"],
            "hits": arrays.list_array(hits, offsets),
        }
    )


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    """Return a matrix with one row per vector, truncated or zero-padded to ``dim`` columns."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), dim), values.dtype)
    value_indices = arrays.concat_ranges(
        arrays.lengths_to_offsets(lengths)[:-1], np.minimum(lengths, dim)
    )
    matrix[np.arange(dim) < lengths[:, None]] = values[value_indices]
    return matrix


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute inner products in float64 for speed. Integer pairs whose sums may reach 2^53 are recomputed exactly."""
    left = queries.astype(float)
    right = vectors.astype(float)
    if queries.dtype.kind == "f":
        return np.nan_to_num(left @ right.T)
    scores = np.clip(left @ right.T, -(2.0**53), 2.0**53).astype(np.int64)
    left_norms = np.linalg.norm(left, axis=1)
    right_norms = np.linalg.norm(right, axis=1)
    for row in np.flatnonzero(left_norms * right_norms.max() >= 2.0**52):
        columns = np.flatnonzero(left_norms[row] * right_norms >= 2.0**52)
        exact_scores = vectors[columns].astype(object) @ queries[row].astype(object)
        scores[row, columns] = np.clip(exact_scores, 1 - 2**63, 2**63 - 1)
    return scores


def _select_top_k(
    scores: np.ndarray, is_excluded: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's ``k`` highest scores, without sorting. Ties go to the leftmost columns."""
    scores[is_excluded] = (
        -np.inf if scores.dtype.kind == "f" else np.iinfo(np.int64).min
    )
    k = min(k, scores.shape[1])
    kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    remaining_slots = k - is_above.sum(1, keepdims=True)
    tie_break_rows = np.flatnonzero(is_tied.sum(1, keepdims=True) > remaining_slots)
    is_tied[tie_break_rows] &= (
        is_tied[tie_break_rows].cumsum(1, dtype=np.int32)
        <= remaining_slots[tie_break_rows]
    )
    return np.nonzero((is_above | is_tied) & ~is_excluded)
