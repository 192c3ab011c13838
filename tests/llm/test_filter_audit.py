import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stopledger.llm import queries, queries_sql, text_tries
from stopledger.llm.filter_audit import audit_filters, standard_filters
from stopledger.llm.radix_trie import RadixTrie
from stopledger.llm.text_tries import flag_duplicates
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    query_rows,
    with_conflicting_columns,
    words_in,
)
from tests.support import (
    assert_rows,
    create_df,
    physical_plan,
    collect_sorted_rows,
    setting,
)

MANY_PARTITIONS_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "12",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def has_earlier_duplicate(doc_id, text, rows):
    earlier_rows = (
        row
        for row in rows
        if row[0] is not None and (doc_id is None or row[0] < doc_id)
    )
    return any((row[1] or "") == (text or "") for row in earlier_rows)


def get_failed_filters(doc_id, text, rows):
    words, text = words_in(text), text or ""
    filter_results = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": has_earlier_duplicate(doc_id, text, rows),
    }
    return {letter for letter, failed in filter_results.items() if failed}


def compute_expected_audit(rows, marked_ids):
    documents_by_part = defaultdict(list)
    audit_rows = []
    shapley = Counter()
    for doc_id, text, part in rows:
        documents_by_part[part].append((doc_id, get_failed_filters(doc_id, text, rows)))
    for part, documents in documents_by_part.items():
        for order in permutations("ABCDE"):
            remaining = documents
            for step, letter in enumerate(order, 1):
                removed = [doc_id for doc_id, failed in remaining if letter in failed]
                remaining = [
                    document for document in remaining if letter not in document[1]
                ]
                shapley[part, letter] += len(removed)
                counts = {
                    "kept": len(remaining),
                    "removed": len(removed),
                    "redundant": sum(letter in failed for _, failed in documents)
                    - len(removed),
                    "unique_fails": sum(failed == {letter} for _, failed in documents),
                    "mask": sum(doc_id in marked_ids for doc_id in removed),
                }
                audit_rows.append(
                    {
                        "part": part,
                        "filter_order": "".join(order),
                        "step": step,
                        "letter": letter,
                    }
                    | counts
                )
    return [
        row | {"shapley": shapley[row["part"], row["letter"]]} for row in audit_rows
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.text("ab\x00é", max_size=12).map(str.encode),
            st.none() | st.integers(-3, 3),
        )
    )
)
def test_trie_has_one_terminal_per_text_with_min_id(entries):
    trie = RadixTrie()
    rows_by_text = defaultdict(list)
    for row, (text, doc_id) in enumerate(entries):
        trie.insert(text, doc_id, row)
        rows_by_text[text].append(row)
    non_null_ids = {
        tuple(group): [entries[row][1] for row in group if entries[row][1] is not None]
        for group in rows_by_text.values()
    }
    expected = {group: min(ids, default=None) for group, ids in non_null_ids.items()}
    assert {tuple(node.rows): node.min_id for node in trie.terminals()} == expected


def test_trie_depth_can_exceed_recursion_limit():
    trie = RadixTrie()
    for length in range(2_000, 0, -1):
        trie.insert(b"a" * length, length, length)
    assert sorted(node.min_id for node in trie.terminals()) == list(range(1, 2_001))


@pytest.mark.parametrize("trie_bytes", [1, 2**20])
def test_flags_duplicates_without_partition_skew_on_hot_keys_and_long_prefixes(
    spark, monkeypatch, trie_bytes
):
    rng = random.Random(0)
    staged_dfs = []
    original_stage = text_tries.stage
    monkeypatch.setattr(
        text_tries, "stage", lambda df: staged_dfs.append(df) or original_stage(df)
    )
    header = generate_text(rng, 4_000)
    texts = ["hot"] * 300 + [f"{header}{rng.randrange(200)}" for _ in range(300)]
    texts += [generate_text(rng, 1) for _ in range(300)]
    rows = [
        *enumerate(rng.sample(texts, len(texts))),
        *make_edge_case_rows(),
        (None, "hot"),
        *[(-1, "ka")] * 20,
    ]
    with setting(spark, MANY_PARTITIONS_SETTINGS):
        flagged_rows = flag_duplicates(
            create_documents_df(spark, rows), {"size": F.length("text")}, trie_bytes
        ).collect()
        partition_sizes = [
            count
            for _, count in collect_sorted_rows(
                staged_dfs[0].groupBy(F.spark_partition_id()).count()
            )
        ]
    actual = Counter(
        (row.doc_id, row.carried.size, row.is_duplicate)
        for row in flagged_rows
        for _ in range(row.rows)
    )
    rows_with_size = (
        (doc_id, None if text is None else len(text), text) for doc_id, text in rows
    )
    assert actual == Counter(
        (doc_id, size, has_earlier_duplicate(doc_id, text, rows))
        for doc_id, size, text in rows_with_size
    )
    assert len(partition_sizes) == 12 and max(partition_sizes) < len(rows) / 8


def test_audit_matches_applying_filters_in_every_order(spark):
    rng = random.Random(1)
    distinct_words = [f"w{i}" for i in range(100)]
    boundary_cases = [
        distinct_words,
        distinct_words[:99],
        distinct_words[:80] + ["w0"] * 20,
        distinct_words[:79] + ["w0"] * 21,
    ]
    texts = [*map(" ".join, boundary_cases), "Abcdefghi😀", "Abcdefgh😀", "ÄÖÜ"]
    for _ in range(60):
        text = f"{generate_text(rng, rng.choice([20, 130]), 'bb')} {rng.choice(['', '', '|', '%'])} "
        texts.append(rng.choice([text, text, text.upper()]) * rng.choice([1, 1, 2]))
    texts += rng.choices(texts, k=40)
    rows = [
        (doc_id, text, rng.choice(["aa", "bb", None]))
        for doc_id, text in enumerate(texts)
    ]
    rows += [(*row, "") for row in make_edge_case_rows()] + [
        (500, " ".join(distinct_words[::-1]), "all clean")
    ]
    labels = [
        *((doc_id, doc_id % 3 == 0) for doc_id in range(90)),
        (3, False),
        (3, True),
        (95, None),
        (None, True),
    ]

    documents_df = with_conflicting_columns(create_documents_df(spark, rows))
    labels = create_df(spark, labels, "doc_id bigint, mask boolean")
    audit_df = audit_filters(documents_df, standard_filters(), F.col("lang"), labels)
    assert_rows(audit_df, compute_expected_audit(rows, set(range(0, 90, 3))))


def test_audits_custom_filters_and_treats_null_as_pass(spark):
    documents_df = create_documents_df(
        spark, [(1, "x", "aa"), (2, "x", None), (3, "x", "bb")]
    )
    audit_df = audit_filters(
        documents_df, {"L": F.col("lang") != "aa"}, F.lit("all"), duplicate_filter="D"
    )
    assert [row[1:] for row in collect_sorted_rows(audit_df)] == [
        ("DL", 1, 1, 2, 0, 1, 3),
        ("DL", 2, 1, 0, 1, 0, 1),
        ("LD", 1, 2, 1, 0, 0, 1),
        ("LD", 2, 1, 1, 1, 1, 3),
    ]


@pytest.mark.parametrize("names", [["E"], ["long"], [","], list("ABCDFGH")])
def test_rejects_invalid_filter_names(spark, names):
    with pytest.raises(ValueError):
        audit_filters(
            create_documents_df(spark, []),
            dict.fromkeys(names, F.lit(True)),
            F.col("lang"),
        )


def test_empty_input(spark):
    assert (
        audit_filters(
            create_documents_df(spark, []), standard_filters(), F.col("lang")
        ).collect()
        == []
    )


def test_matches_reference_sql_on_sample_tables(spark, corpus_dir):
    audit_df = queries.filter_interactions(spark, corpus_dir)
    assert_rows(
        audit_df,
        query_rows(corpus_dir, "documents labels", queries_sql.FILTER_INTERACTIONS),
    )
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition", physical_plan(audit_df)
    )
