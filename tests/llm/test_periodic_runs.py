import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stopledger.llm.maximal_pairs import find_maximal_pairs
from stopledger.llm.periodic_runs import collapse_periodic_runs, summarize_runs
from stopledger.llm.tables import read_corpus_table
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
    words_in,
)
from tests.support import assert_rows, physical_plan, read_table_rows


def find_runs_brute_force(words, min_words=6, min_repeats=4):
    """Return (start, length, period) for each run by comparing the word sequence with itself at every offset."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        for index in np.flatnonzero(lengths >= max(min_words, min_repeats * period)):
            period_by_span.setdefault((int(starts[index]), int(lengths[index])), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_runs(words, runs):
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )


def compute_expected_report(doc_id, text):
    runs = find_runs_brute_force(words := words_in(text))
    start, length, period = max(
        runs, key=lambda run: Fraction(*run[1:]), default=[None] * 3
    )
    return {
        "doc_id": doc_id,
        "n_runs": len(runs),
        "start": start,
        "length": length,
        "period": period,
        "exponent_milli": period and 1000 * length // period,
        "runs_sha256": hashlib.sha256(
            "".join("{},{},{}\n".format(*run) for run in runs).encode()
        ).hexdigest(),
        "collapsed_sha256": hashlib.sha256(
            collapse_runs(words, runs).encode()
        ).hexdigest(),
    }


def generate_nested_repeats(rng, depth=3):
    """Generate a word sequence whose runs can nest, overlap and end mid-period."""
    if not depth:
        return rng.choices(["a", "b", "A", "é"], k=rng.randint(1, 2))
    pattern = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, rng.randrange(depth))
    ]
    return pattern * rng.randint(1, 6) + pattern[: rng.randrange(len(pattern))]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 5), st.integers(1, 3))
def test_find_maximal_pairs_yields_each_overlapping_pair_once(
    symbols, min_length, min_overlap
):
    symbols, expected = [*symbols, 0], []
    for second in range(len(symbols)):
        for first in range(second):
            length = next(
                offset
                for offset in range(len(symbols))
                if symbols[first + offset] != symbols[second + offset]
            )
            if symbols[first - 1] != symbols[second - 1] and length >= max(
                min_length, min_overlap * (second - first)
            ):
                expected.append((first, second - first, length))
    assert sorted(
        find_maximal_pairs(np.array(symbols), min_length, min_overlap)
    ) == sorted(expected)


@pytest.mark.parametrize("min_words, min_repeats", [(6, 4), (2, 2), (11, 3)])
def test_runs_and_collapsed_texts_match_brute_force(spark, min_words, min_repeats):
    rng = random.Random(min_words)
    texts = [
        rng.choice([" ", "\n", " \t"]).join(
            generate_nested_repeats(rng) + generate_nested_repeats(rng)
        )
        for _ in range(400)
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, [*enumerate(texts), *make_edge_case_rows()])
    )
    actual = collapse_periodic_runs(documents_df, min_words, min_repeats).collect()
    assert len(actual) == len(texts) + len(make_edge_case_rows()) and {
        row["a.b"] for row in actual
    } == {"extra"}
    for row in actual:
        runs = find_runs_brute_force(words_in(row.text), min_words, min_repeats)
        assert (list(map(tuple, row.runs)), row.collapsed_text) == (
            runs,
            collapse_runs(words_in(row.text), runs),
        )


def test_thresholds_ties_and_document_boundaries(spark):
    texts = [
        "a a a a a",
        "a a a a a a",
        "a b a b a b a",
        "x a b a b a b a b c c c c c c d d d d d d",
        "a a a",
        "a a a",
    ]
    actual = summarize_runs(
        create_documents_df(spark, list(enumerate(texts))).coalesce(1)
    ).collect()
    no_runs = (0, None, None, None, None)
    assert [row[1:6] for row in actual] == [
        no_runs,
        (1, 0, 6, 1, 6000),
        no_runs,
        (3, 9, 6, 1, 6000),
        no_runs,
        no_runs,
    ]


def test_long_runs_long_periods_and_repetitive_tables(spark):
    pattern = [f"w{i}" for i in range(30_000)]
    numbered_rows = " ".join(f"{i} a b c d e f" for i in range(30_000))
    texts = [
        "ha " * 200_000,
        " ".join(["intro", *pattern * 4, *pattern[:7]]),
        f"{numbered_rows} {numbered_rows}",
    ]
    actual = collapse_periodic_runs(
        create_documents_df(spark, list(enumerate(texts)))
    ).collect()
    assert [list(map(tuple, row.runs)) for row in actual] == [
        [(0, 200_000, 1)],
        [(1, 120_007, 30_000)],
        [],
    ]
    assert [row.collapsed_text for row in actual] == [
        "ha",
        " ".join(["intro", *pattern]),
        texts[2],
    ]


def test_empty_input_and_invalid_min_repeats(spark):
    assert summarize_runs(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        collapse_periodic_runs(create_documents_df(spark, []), min_repeats=1)


def test_summary_matches_brute_force_on_sample_tables_without_shuffle(
    spark, corpus_dir
):
    summary_df = summarize_runs(read_corpus_table(spark, corpus_dir, "documents"))
    assert_rows(
        summary_df,
        [
            compute_expected_report(row["doc_id"], row["text"])
            for row in read_table_rows(corpus_dir, "documents")
        ],
    )
    assert "Exchange" not in physical_plan(summary_df)
