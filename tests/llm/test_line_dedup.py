import random
from collections import defaultdict

import numpy as np
import pytest

from stopledger.llm import queries
from stopledger.llm.line_dedup import LineIndex, drop_repeated_lines
from stopledger.llm.perfect_hash import PerfectHash
from stopledger.llm.queries_sql import REPEATED_LINES
from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    query_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, physical_plan

RESULT_COLUMNS = ("doc_id", "kept_text", "n_lines", "n_dropped")


def compute_expected_rows(rows, min_documents):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(-1 if doc_id is None else doc_id)
    canonical_ids = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 40 and len(ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield dict(
            zip(
                RESULT_COLUMNS,
                (
                    doc_id,
                    "\n".join(kept_lines),
                    len(lines),
                    len(lines) - len(kept_lines),
                ),
            )
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    lines = [
        *(generate_text(rng, 9) for _ in range(120)),
        "é" * 39,
        "É" * 40,
        "é" * 40,
        "😀" * 40,
        "",
        " " + "x" * 39,
    ]
    formatters = [str, str, str.upper, " \t{}\r\x0b".format]
    texts = [
        "\n".join(
            rng.choice(formatters)(line)
            for line in rng.choices(lines, k=rng.randint(1, 8))
        )
        for _ in range(150)
    ]
    hot_key_texts = [f"{lines[0]}\n{lines[0]}\n" + "\n".join(lines[-6:])] * 60
    return [
        *enumerate(texts + hot_key_texts),
        (3, texts[3]),
        (None, lines[0]),
        *make_edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def index(spark, rows):
    return LineIndex.build(
        with_conflicting_columns(create_documents_df(spark, rows)),
        min_documents=2,
        lines_per_shard=16,
    )


@pytest.mark.parametrize("count", [0, 1, 2, 1_000, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    high = np.arange(count) // 2
    low = np.arange(count) % 2
    perfect_hash = PerfectHash.of(high, low)
    assert sorted(perfect_hash.slots(high, low)) == list(range(count))
    assert (
        perfect_hash.slots(high + count, low).max(initial=-1) < max(count, 0)
        or not count
    )
    assert 64 * len(perfect_hash.words) <= 3.6 * count + 512


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**20])
@pytest.mark.parametrize("min_documents", [2, 5])
def test_broadcast_and_shuffle_lookups_match_reference(
    spark, rows, index, max_broadcast_bytes, min_documents
):
    documents_df = with_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = index.drop_lines(
        documents_df, min_documents, max_broadcast_bytes, probes_per_task=50
    )
    assert index.shard_count > 3 and set(documents_df.columns) <= set(
        deduplicated_df.columns
    )
    assert_rows(
        deduplicated_df.select(*RESULT_COLUMNS),
        compute_expected_rows(rows, min_documents),
    )


def test_rejects_min_documents_below_index_threshold(spark, index):
    with pytest.raises(ValueError, match="2 documents or more"):
        index.drop_lines(create_documents_df(spark, []), min_documents=1)


@pytest.mark.parametrize("few_rows", [[], [(1, None), (2, "a\n")]])
def test_input_without_repeated_lines(spark, few_rows):
    assert_rows(
        drop_repeated_lines(create_documents_df(spark, few_rows)).select(
            *RESULT_COLUMNS
        ),
        compute_expected_rows(few_rows, 5),
    )


def test_matches_reference_sql_on_sample_tables_without_shuffling_documents(
    spark, corpus_dir
):
    result_df = queries.repeated_lines(spark, corpus_dir)
    assert_rows(result_df, query_rows(corpus_dir, "documents", REPEATED_LINES))
    assert "Exchange" not in physical_plan(result_df)
