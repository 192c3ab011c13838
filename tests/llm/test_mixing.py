import math
import random
from collections import Counter, defaultdict

import pytest
import xxhash

from stopledger.llm import queries
from stopledger.llm.mixing import cyclic_weights, mix_sources, plan_mix
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
    words_in,
)
from tests.support import create_df, collect_sorted_rows


def create_weights_df(spark, weights):
    return create_df(spark, list(weights.items()), "source string, weight double")


def make_corpus(doc_counts_by_source):
    rng = random.Random(0)
    sources = [
        source for source, count in doc_counts_by_source.items() for _ in range(count)
    ]
    return [
        (doc_id, "w " * rng.randint(5, 15), None, source)
        for doc_id, source in enumerate(sources)
    ]


def compute_redistributed_targets(sizes, weights):
    targets, remaining = {}, sum(sizes.values())
    while True:
        words_per_weight = remaining / sum(
            weights[source] for source in sizes if source not in targets
        )
        capped = {
            source: 3 * size
            for source, size in sizes.items()
            if source not in targets and words_per_weight * weights[source] > 3 * size
        }
        if not capped:
            return {
                source: words_per_weight * weights[source] for source in sizes
            } | targets
        targets, remaining = targets | capped, remaining - sum(capped.values())


def compute_expected_copies(doc_id, rate, seed=0):
    """Round ``rate`` stochastically using Spark's ``xxhash64``, which starts from 42 and seeds each hash with the previous one."""
    hash_value = 42
    for value in (seed, doc_id):
        hash_value = xxhash.xxh64_intdigest(value.to_bytes(8, "little"), hash_value)
    return math.floor(rate) + ((hash_value >> 11) / 2**53 < rate % 1)


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    documents_df = create_documents_df(
        spark,
        make_corpus(dict.fromkeys(["b", None, "B", "a10", "a2", "😀", "￿", ""], 2)),
    )
    sorted_sources = ["", "B", "a10", "a2", "b", "￿", "😀", None]
    assert dict(collect_sorted_rows(cyclic_weights(documents_df, [5, 2, 1]))) == dict(
        zip(sorted_sources, [5, 2, 1] * 3)
    )


def test_targets_are_redistributed_and_met_by_stochastic_rounding(spark):
    weights = {"tiny": 5.0, "second": 2.0, "hot": 1.0, None: 2.0}
    rows = make_corpus({"tiny": 20, "second": 400, "hot": 3_000, None: 1_000})
    plan = plan_mix(
        create_documents_df(spark, rows),
        create_weights_df(spark, weights | {"absent": 9.0}),
    ).collect()
    sizes, sampled_words = Counter(), Counter()
    for row in plan:
        sizes[row.source] += len(words_in(row.text))
        sampled_words[row.source] += row.size * row.copies
    targets = compute_redistributed_targets(sizes, weights)
    assert targets["second"] == 3 * sizes["second"] and sampled_words == pytest.approx(
        targets, rel=0.1
    )
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            row.copies
            == compute_expected_copies(row.doc_id, row.target / row.source_size)
            <= 3
        )


def test_single_document_sources_are_sampled_at_target_rate(spark):
    documents_df = create_documents_df(
        spark, [(doc_id, "one two", None, str(doc_id)) for doc_id in range(2_000)]
    )
    copies = collect_sorted_rows(
        plan_mix(
            documents_df, cyclic_weights(documents_df, [1]), total_share=0.3, seed=7
        ),
        "doc_id",
        "copies",
    )
    assert copies == [
        (doc_id, compute_expected_copies(doc_id, 0.3, seed=7))
        for doc_id in range(2_000)
    ]
    assert sum(count for _, count in copies) == pytest.approx(
        600, abs=3 * math.sqrt(2_000 * 0.3 * 0.7)
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    documents_df = create_documents_df(spark, make_corpus({"a": 50, "b": 200}))
    weights_df = create_weights_df(spark, {"a": 1.0, "b": 1.0})
    expected = [
        (doc_id, copy_no + 1)
        for doc_id, copies in collect_sorted_rows(
            plan_mix(documents_df, weights_df), "doc_id", "copies"
        )
        for copy_no in range(copies)
    ]
    assert (
        collect_sorted_rows(
            mix_sources(documents_df.repartition(7), weights_df), "doc_id", "copy_no"
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            mix_sources(documents_df, weights_df, seed=1), "doc_id", "copy_no"
        )
        != expected
    )


def test_edge_case_rows_and_empty_or_unweighted_sources(spark):
    rows = [
        *make_edge_case_rows(),
        (1, None, None, "silent"),
        (2, "some words", None, "unweighed"),
    ]
    plan = plan_mix(
        with_conflicting_columns(create_documents_df(spark, rows)),
        create_weights_df(spark, {None: 1.0, "silent": 1.0}),
    ).collect()
    assert sorted(row.size for row in plan) == sorted(
        len(words_in(row[1])) for row in rows
    )
    assert {(row.source, row.copies, row.mix) for row in plan} == {
        (None, 1, "extra"),
        ("silent", 0, "extra"),
        ("unweighed", 0, "extra"),
    }


def test_empty_input(spark):
    documents_df = create_documents_df(spark, [])
    assert mix_sources(documents_df, cyclic_weights(documents_df, [1])).collect() == []


def test_sources_meet_targets_within_sampling_error_on_sample_tables(spark, corpus_dir):
    sampled_words = defaultdict(int)
    variance = defaultdict(float)
    for row in queries.source_mix(spark, corpus_dir).collect():
        rate = row.target / row.source_size
        assert (
            row.taken
            == row.size * compute_expected_copies(row.doc_id, rate)
            <= 3 * row.size
        )
        sampled_words[row.source, row.target] += row.taken
        variance[row.source] += (rate % 1) * (1 - rate % 1) * row.size**2
    assert len(sampled_words) == 20
    assert all(
        abs(word_count - target) <= 3.5 * math.sqrt(variance[source])
        for (source, target), word_count in sampled_words.items()
    )
