import random
import re

import pyarrow as pa
import pytest

from stopledger.llm import queries
from stopledger.llm.queries_sql import NEAREST_VECTORS
from stopledger.llm.top_k import quantize_vectors, top_k
from tests.llm.corpus import query_rows, with_conflicting_columns
from tests.support import assert_rows, physical_plan, collect_sorted_rows


def create_vectors_df(spark, rows, component_type=pa.int64()):
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = pa.array([row[1] for row in rows], pa.list_(component_type))
    return with_conflicting_columns(
        spark.createDataFrame(pa.table({"vec_id": ids, "embedding": vectors}))
    )


def find_top_k_brute_force(query_vectors, corpus, k, exclude_self=True):
    neighbors = []
    for query_id, query in query_vectors:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in corpus
            if vec_id != query_id or not exclude_self
        ]
        ranked = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        neighbors += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(neighbors)


@pytest.mark.parametrize(
    "component_type, exclude_self", [(pa.int64(), True), (pa.float64(), False)]
)
def test_multiple_tiles_and_merge_levels_with_ties_duplicates_and_mixed_dimensions(
    spark, component_type, exclude_self
):
    rng = random.Random(0)
    rows = [
        (vec_id, [rng.randint(-2, 2) for _ in range(rng.choice([0, 2, 3, 3, 3]))])
        for vec_id in range(-20, 200)
    ]
    corpus = rows + rows[:3] * 4
    query_vectors = rows[::7]
    neighbors_df = top_k(
        create_vectors_df(spark, query_vectors * 2, component_type),
        create_vectors_df(spark, corpus, component_type),
        k=6,
        exclude_self=exclude_self,
        rows_per_side=16,
        lists_per_merge=3,
    )
    assert collect_sorted_rows(neighbors_df) == find_top_k_brute_force(
        query_vectors, corpus, 6, exclude_self
    )
    assert not re.search("Cartesian|Broadcast", physical_plan(neighbors_df))


def test_scores_beyond_double_precision_are_exact(spark):
    rows = [(1, [2**31, 1]), (2, [2**31, 2]), (3, [2**31, 3]), (4, [-(2**31), 0])]
    assert collect_sorted_rows(
        top_k(create_vectors_df(spark, rows), create_vectors_df(spark, rows), 5)
    ) == find_top_k_brute_force(rows, rows, 5)


def test_excludes_invalid_vectors_and_clamps_overflowing_scores(spark):
    invalid_rows = [
        (3, None),
        (4, [1.0, None]),
        (5, [float("nan"), 1.0]),
        (6, [float("-inf"), 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = quantize_vectors(
        create_vectors_df(
            spark,
            [(0, [0.5, -0.001]), (1, [1.0, 0.999]), (2, [3e38, 0.0]), *invalid_rows],
            pa.float32(),
        ),
        256,
    )
    neighbors = collect_sorted_rows(top_k(vectors_df, vectors_df, 5))
    assert (
        neighbors[:2] == [(0, 1, 2, 2**63 - 1), (0, 2, 1, 128 * 256 - 255)]
        and len(neighbors) == 6
    )


def test_returns_no_rows_for_empty_queries_empty_corpus_or_only_self_match(spark):
    single_df = create_vectors_df(spark, [(1, [1])])
    empty_df = create_vectors_df(spark, [])
    assert (
        top_k(single_df, empty_df, 5).collect()
        == top_k(empty_df, single_df, 5).collect()
        == top_k(single_df, single_df, 5).collect()
        == []
    )


def test_sample_tables_match_reference_sql(spark, corpus_dir):
    assert_rows(
        queries.nearest_vectors(spark, corpus_dir),
        query_rows(corpus_dir, "embeddings", NEAREST_VECTORS),
    )
