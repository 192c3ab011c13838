import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stopledger.llm import queries, regions
from stopledger.llm.jaccard import JaccardJoin, drop_near_duplicates
from stopledger.llm.pivots import JaccardSpace, join_region
from stopledger.llm.regions import join_regions
from stopledger.llm.remainders import assign_prefix_groups, with_residuals
from stopledger.llm.shingles import ShingleSets
from stopledger.workspace import stage
from tests import by_hand
from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
    words_in,
)
from tests.support import assert_rows, collect_sorted_rows, read_table_rows

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def get_shingles(text, width):
    words = words_in(ascii_lower(text or ""))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_pairs(sets, threshold):
    candidate_pairs = (
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if min(len(sets[a]), len(sets[b]))
        >= threshold * max(len(sets[a]), len(sets[b]), 1)
    )
    return {
        (a, b)
        for a, b in candidate_pairs
        if (overlap := len(sets[a] & sets[b]))
        >= threshold * (len(sets[a]) + len(sets[b]) - overlap)
    }


def compute_expected_rows(rows, width, threshold):
    sets = [get_shingles(text, width) for _, text in rows]
    components = by_hand.components(
        range(len(rows)), find_similar_pairs(sets, Fraction(str(threshold)))
    )
    for i, (doc_id, _) in enumerate(rows):
        ids = [
            rows[member][0] for member in components[i] if rows[member][0] is not None
        ]
        yield dict(zip(RESULT_COLUMNS, (doc_id, len(sets[i]), min(ids, default=None))))


def generate_near_duplicates(
    rng, num_clusters, cluster_size, lengths=(1, 2, 5, 12, 30, 70, 200)
):
    """Generate clusters of texts by making small edits to earlier ones, so similarities straddle any threshold."""
    texts = []
    for _ in range(num_clusters):
        cluster = [[f"w{rng.randrange(10**6)}" for _ in range(rng.choice(lengths))]]
        for _ in range(cluster_size - 1):
            words = list(rng.choice(cluster))
            pos = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[pos : pos + rng.randint(0, 2)] = [
                f"w{rng.randrange(10**6)}" for _ in range(rng.randint(0, 3))
            ]
            cluster.append(words)
        texts += map(" ".join, cluster)
    return texts


@pytest.mark.parametrize(
    "threshold", [Fraction(9, 10), Fraction(4, 5), Fraction(1, 2), Fraction(1)]
)
def test_pivot_join_returns_all_edges_or_spanning_subset(threshold):
    texts = [
        text for text in generate_near_duplicates(random.Random(0), 12, 25) if text
    ]
    expected = find_similar_pairs([get_shingles(text, 2) for text in texts], threshold)
    space = JaccardSpace(ShingleSets.of(pa.array(texts), 2), threshold)
    nodes = range(len(texts))
    assert {tuple(sorted(edge)) for edge in join_region(space).tolist()} == expected
    spanning_edges = [
        tuple(sorted(edge))
        for edge in join_region(space, np.arange(len(texts))).tolist()
    ]
    assert len(spanning_edges) < len(texts) and set(spanning_edges) <= expected
    assert by_hand.components(nodes, spanning_edges) == by_hand.components(
        nodes, expected
    )


@pytest.mark.parametrize(
    "width, threshold, signatures_per_task",
    [(3, 0.9, 10**6), (5, 0.8, 120), (1, 0.5, 10**6)],
)
def test_components_and_pairs_match_brute_force(
    spark, width, threshold, signatures_per_task
):
    rng = random.Random(width)
    texts = generate_near_duplicates(rng, 40, 8) + generate_near_duplicates(
        rng, 1, 60, [150]
    )
    rows = [
        *enumerate([*texts, texts[0].upper(), f"\t{texts[0]}\n", "É a b", "é a b"]),
        *make_edge_case_rows(),
    ]
    documents_df = with_conflicting_columns(create_documents_df(spark, rows))
    join = JaccardJoin.of(
        documents_df, width, threshold, signatures_per_task=signatures_per_task
    )
    components_df = join.components()
    assert_rows(
        components_df.select(*RESULT_COLUMNS),
        compute_expected_rows(rows, width, threshold),
    )

    set_ids = dict(collect_sorted_rows(components_df, "doc_id", "set_id"))
    edges = find_similar_pairs(
        [get_shingles(text, width) for _, text in rows[: -len(make_edge_case_rows())]],
        Fraction(str(threshold)),
    )
    assert collect_sorted_rows(join.pairs()) == sorted(
        {
            tuple(sorted((set_ids[a], set_ids[b])))
            for a, b in edges
            if set_ids[a] != set_ids[b]
        }
    )


@pytest.mark.parametrize("spanning", [False, True])
def test_oversized_region_matches_brute_force(spark, spanning):
    rng = random.Random(1)
    texts = list(
        dict.fromkeys(
            generate_near_duplicates(rng, 6, 12, [40])
            + generate_near_duplicates(rng, 1, 90, [90])
        )
    )
    edges_df = join_regions(
        create_single_region_df(spark, texts),
        Fraction(9, 10),
        spanning,
        load_per_task=6_000,
    )
    actual = {(min(edge), max(edge)) for edge in collect_sorted_rows(edges_df)}
    expected = find_similar_pairs(
        [get_shingles(text, 3) for text in texts], Fraction(9, 10)
    )
    assert actual <= expected if spanning else actual == expected
    assert by_hand.components(range(len(texts)), actual) == by_hand.components(
        range(len(texts)), expected
    )


def create_single_region_df(spark, texts):
    sets = ShingleSets.of(pa.array(texts), 3)
    columns = {
        "region": [0] * len(texts),
        "set_id": range(len(texts)),
        "size": sets.sizes,
        "shingles": sets.pack(),
    }
    return spark.createDataFrame(pa.table(columns))


def fill_template(*fillers):
    return " ".join([*(f"t{i}" for i in range(150)), *fillers])


@pytest.fixture
def slice_pairs(monkeypatch):
    """Capture the DataFrames of replicated rows returned by ``regions._slice_pairs``."""
    captured_dfs = []
    original_slice_pairs = regions._slice_pairs
    monkeypatch.setattr(
        regions,
        "_slice_pairs",
        lambda *args: captured_dfs.append(original_slice_pairs(*args))
        or captured_dfs[-1],
    )
    return captured_dfs


def test_templated_documents_avoid_all_pairs_comparison(spark, slice_pairs):
    texts = [
        fill_template(*(f"d{doc}w{word}" for word in range(9 + doc % 9)))
        for doc in range(300)
    ]
    texts += [f"{texts[5]} more", fill_template("a", "b"), fill_template(*"cdefghij")]
    edges_df = join_regions(
        create_single_region_df(spark, texts),
        Fraction(9, 10),
        spanning=False,
        load_per_task=8_000,
    )
    expected = find_similar_pairs(
        [get_shingles(text, 3) for text in texts], Fraction(9, 10)
    )
    assert {
        (min(edge), max(edge)) for edge in collect_sorted_rows(edges_df)
    } == expected and len(expected) > 100
    assert (
        0 < sum(replicated_df.count() for replicated_df in slice_pairs) < 2 * len(texts)
    )


def generate_texts_with_unique_fillers(rng, num_fillers, length=120):
    """Return the template text with ``num_fillers`` positions replaced by unique random words."""
    fillers = {
        pos: f"f{rng.randrange(10**9)}"
        for pos in rng.sample(range(2, length - 2, 3), num_fillers)
    }
    return " ".join(fillers.get(pos, f"t{pos}") for pos in range(length))


def test_templated_documents_without_candidates_are_not_replicated(spark, slice_pairs):
    rng = random.Random(4)
    texts = [generate_texts_with_unique_fillers(rng, 3) for _ in range(200)]
    texts += [
        f"{texts[7]} more",
        *(generate_texts_with_unique_fillers(rng, 2) for _ in range(4)),
    ]
    edges_df = join_regions(
        create_single_region_df(spark, texts),
        Fraction(9, 10),
        spanning=False,
        load_per_task=8_000,
    )
    expected = find_similar_pairs(
        [get_shingles(text, 3) for text in texts], Fraction(9, 10)
    )
    assert {
        (min(edge), max(edge)) for edge in collect_sorted_rows(edges_df)
    } == expected and (7, 200) in expected
    replicated_ids = {
        row.set_id
        for replicated_df in slice_pairs
        for row in replicated_df.select("set_id").collect()
    }
    assert replicated_ids == {7, 200}


def generate_texts_with_shared_fillers(rng, num_fillers, vocab_size, length=120):
    """Return the template text with ``num_fillers`` positions replaced from a small vocabulary shared across texts."""
    fillers = {
        pos: f"f{rng.randrange(vocab_size)}"
        for pos in rng.sample(range(length), num_fillers)
    }
    return " ".join(fillers.get(pos, f"t{pos}") for pos in range(length))


@pytest.mark.parametrize(
    "threshold, spanning", [(Fraction(9, 10), False), (Fraction(4, 5), True)]
)
def test_templated_documents_without_unique_shingles_match_brute_force(
    spark, slice_pairs, threshold, spanning
):
    rng = random.Random(5)
    texts = list(
        dict.fromkeys(
            generate_texts_with_shared_fillers(
                rng, rng.randrange(7), 2, rng.randint(58, 62)
            )
            for _ in range(300)
        )
    )
    edges_df = join_regions(
        create_single_region_df(spark, texts), threshold, spanning, load_per_task=4_000
    )
    actual = {(min(edge), max(edge)) for edge in collect_sorted_rows(edges_df)}
    nodes = range(len(texts))
    expected = find_similar_pairs([get_shingles(text, 3) for text in texts], threshold)
    assert (
        slice_pairs
        and len(expected) > 50
        and (actual <= expected if spanning else actual == expected)
    )
    assert by_hand.components(nodes, actual) == by_hand.components(nodes, expected)


def test_prefix_groups_cover_all_edges_with_bounded_replication(spark):
    rng, threshold = random.Random(6), Fraction(9, 10)
    texts = list(
        dict.fromkeys(
            generate_texts_with_shared_fillers(rng, 3, 2) for _ in range(1_200)
        )
    )
    region_columns = {
        "attached": F.lit(False),
        "members": F.lit(len(texts)).cast("long"),
        "load": F.lit(4).cast("long"),
    }
    members_df = stage(
        with_residuals(
            create_single_region_df(spark, texts).withColumns(region_columns),
            load_per_slice=1,
        )
    )
    groups_by_set = defaultdict(dict)
    for set_id, group_id, probe_only in collect_sorted_rows(
        assign_prefix_groups(members_df, threshold), "set_id", "circle", "aloof"
    ):
        groups_by_set[set_id][group_id] = probe_only
    edges = find_similar_pairs([get_shingles(text, 3) for text in texts], threshold)
    assert edges and max(map(len, groups_by_set.values())) <= 9
    for a, b in edges:
        assert any(
            not (groups_by_set[a][group_id] and groups_by_set[b][group_id])
            for group_id in groups_by_set[a].keys() & groups_by_set[b].keys()
        )

    # Without regrouping, this load would split the region into over 30 slices and replicate each document as many times.
    load_per_slice = F.lit(8_000)
    replicated_df = regions._slice_pairs(
        regions._regroup_by_prefix(members_df, threshold, load_per_slice),
        load_per_slice,
    )
    assert replicated_df.count() < 15 * len(texts)


@pytest.mark.parametrize("texts", [["a b c", "", "a b c d", "x", "c b a"], [""], []])
@pytest.mark.parametrize("common", ["a b c", ""])
def test_differences_from_returns_symmetric_difference(texts, common):
    def to_lists(sets):
        return [
            sets.hashes[start:end].tolist() for start, end in pairwise(sets.offsets)
        ]

    sets = ShingleSets.of(pa.array(texts, pa.string()), 1)
    common_hashes = ShingleSets.of(pa.array([common]), 1).hashes
    expected = [
        sorted(set(hashes) ^ set(common_hashes.tolist())) for hashes in to_lists(sets)
    ]
    assert (
        to_lists(ShingleSets.unpack(sets.differences_from(common_hashes).pack()))
        == expected
    )


def test_probe_only_document_matches_smaller_document_at_exact_threshold(
    spark, slice_pairs
):
    shared_text = " ".join(f"t{pos}" for pos in range(92))
    texts = [shared_text] + [
        " ".join([shared_text, *(f"d{doc}w{word}" for word in range(10 + doc % 2))])
        for doc in range(120)
    ]
    edges_df = join_regions(
        create_single_region_df(spark, texts),
        Fraction(9, 10),
        spanning=False,
        load_per_task=8_000,
    )
    assert {(min(edge), max(edge)) for edge in collect_sorted_rows(edges_df)} == {
        (0, set_id) for set_id in range(1, 121, 2)
    }
    replicated_ids = {
        row.set_id
        for replicated_df in slice_pairs
        for row in replicated_df.select("set_id").collect()
    }
    assert replicated_ids == {0, *range(1, 121, 2)}


def test_near_duplicate_cluster_is_split_across_tasks_even_if_it_fits_in_one(
    spark, slice_pairs, monkeypatch
):
    split_loads, original_split = [], regions._split
    monkeypatch.setattr(
        regions,
        "_split",
        lambda *args: split_loads.append(args[-1]) or original_split(*args),
    )
    nodes = range(1_200)
    near_duplicates_df = create_single_region_df(
        spark, [fill_template(str(node)) for node in nodes]
    )
    edges_df = join_regions(near_duplicates_df, Fraction(9, 10), spanning=True)
    assert len(by_hand.components(nodes, collect_sorted_rows(edges_df))[0]) == len(
        nodes
    )
    assert split_loads == [regions.MIN_LOAD_PER_TASK // 2] and not slice_pairs


def test_documents_sharing_only_a_passage_are_not_compared(spark):
    rng = random.Random(2)
    (passage,) = generate_near_duplicates(rng, 1, 1, [80])
    rows = [
        (doc_id, f"{passage} {unique_text}")
        for doc_id, unique_text in enumerate(
            generate_near_duplicates(rng, 300, 1, [80])
        )
    ]
    assert JaccardJoin.of(create_documents_df(spark, rows), 3, 0.9).sets.isEmpty()


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    words = [f"w{i}" for i in range(13)]
    chain = [
        (5, " ".join(words[:8])),
        (3, " ".join(words[:9])),
        (4, " ".join(words[:10])),
        (6, " ".join(words)),
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(
            spark, [*chain, (None, chain[0][1]), *make_edge_case_rows()]
        )
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    expected_df = create_documents_df(
        spark, [chain[1], chain[3], *dict.fromkeys(make_edge_case_rows())]
    )
    assert deduplicated_df.columns == documents_df.columns and collect_sorted_rows(
        deduplicated_df
    ) == collect_sorted_rows(with_conflicting_columns(expected_df))


def test_empty_input(spark):
    join = JaccardJoin.of(create_documents_df(spark, []))
    assert join.components().collect() == join.pairs().collect() == []


def test_matches_brute_force_on_sample_tables(spark, corpus_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(corpus_dir, "documents")
    ]
    assert_rows(
        queries.near_duplicate_components(spark, corpus_dir).select(*RESULT_COLUMNS),
        compute_expected_rows(rows, 3, 0.9),
    )
