import random
import re
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from stopledger.llm import exact_dedup, queries, queries_sql
from stopledger.llm.exact_dedup import (
    ScreenedBatch,
    Snapshot,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from stopledger.llm.fuse_filter import FuseFilter
from stopledger.operators.skew import HOT_ROWS_SETTING
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    query_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows,
    record_written_plans,
    collect_sorted_rows,
    setting,
)

RESULT_COLUMNS = ("doc_id", "text", "keep_id", "group_size", "kept")
SHUFFLE_AND_SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_ROWS_SETTING: "50",
}


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def compute_expected_rows(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[normal(text)].append(doc_id)
    for doc_id, text in rows:
        keep_id = min(
            (
                member_id
                for member_id in ids_by_text[normal(text)]
                if member_id is not None
            ),
            default=None,
        )
        yield dict(
            zip(
                RESULT_COLUMNS,
                (
                    doc_id,
                    text,
                    keep_id,
                    len(ids_by_text[normal(text)]),
                    doc_id == keep_id,
                ),
            )
        )


def make_corpus():
    """Return rows with duplicates within and across batches (a third share one text), plus near-duplicates."""
    rng = random.Random(0)
    texts = [generate_text(rng, 6) for _ in range(150)]
    texts = [
        text.replace(" ", rng.choice([" ", "  ", "\t", " \r\n"]))
        for text in rng.choices(texts, k=300)
    ]
    texts += ["hot text"] * 150 + [
        "a b",
        " a b",
        "a b\n",
        "a b ",
        "A b",
        "a\xa0b",
        "ab",
    ]
    rows = list(enumerate(rng.sample(texts, len(texts)), -5))
    return [
        *rows,
        rows[0],
        (None, "hot\ntext"),
        (700, "tied  ids"),
        (700, "tied ids"),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 3, 10, 1_000, 11_500, 300_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(count):
    keys, absent_keys = np.split(
        np.random.default_rng(count).integers(-(2**63), 2**63, count + 100_000), [count]
    )
    serialized = FuseFilter.of(np.concatenate([keys, keys[:5]])).to_bytes()
    assert (
        serialized == FuseFilter.of(keys[::-1]).to_bytes()
        and len(serialized) < 1.2 * count + 2_000
    )
    restored = FuseFilter.from_bytes(serialized)
    assert restored.may_contain(keys).all() and restored.may_contain(
        absent_keys
    ).mean() == pytest.approx(1 / 256, rel=0.25)


def test_mark_exact_duplicates_matches_python_reference(spark):
    marked_df = mark_exact_duplicates(
        with_conflicting_columns(create_documents_df(spark, make_corpus())), batches=3
    )
    assert_rows(marked_df.select(*RESULT_COLUMNS), compute_expected_rows(make_corpus()))
    assert collect_sorted_rows(
        marked_df.select("digest", "group", "row_id", "`a.b`").distinct()
    ) == [("extra",) * 4]


def test_hash_collisions_are_resolved_by_text_comparison_without_broadcast(
    spark, monkeypatch
):
    original_digest = exact_dedup._digest
    monkeypatch.setattr(
        exact_dedup,
        "_digest",
        lambda: F.pmod(original_digest(), F.lit(40)).alias("digest"),
    )
    with setting(spark, SHUFFLE_AND_SKEW_SETTINGS):
        marked_df = mark_exact_duplicates(create_documents_df(spark, make_corpus()))
        assert_rows(
            marked_df.select(*RESULT_COLUMNS), compute_expected_rows(make_corpus())
        )


def test_drop_exact_duplicates_keeps_one_row_per_group_and_all_columns(spark):
    documents_df = with_conflicting_columns(create_documents_df(spark, make_corpus()))
    deduplicated_df = drop_exact_duplicates(documents_df, batches=1)
    actual = [(normal(row.text), row.doc_id) for row in deduplicated_df.collect()]
    assert deduplicated_df.columns == documents_df.columns and len(actual) == len(
        set(actual)
    )
    assert set(actual) == {
        (normal(row["text"]), row["keep_id"])
        for row in compute_expected_rows(make_corpus())
    }


def test_batch_deduplicates_against_reopened_snapshot_without_shuffling_or_rewriting_it(
    spark, out, monkeypatch
):
    ScreenedBatch.of(
        create_documents_df(spark, [(5, "one"), (6, "two  words"), (7, "one")])
    ).seal(f"{out}/first")
    first_snapshot = Snapshot.open(spark, f"{out}/first")
    files_before = sorted(Path(out).rglob("*"))
    with setting(spark, SHUFFLE_AND_SKEW_SETTINGS):
        write_plans = record_written_plans(monkeypatch)
        batch = ScreenedBatch.of(
            create_documents_df(
                spark, [(1, "two\nwords"), (9, "new"), (8, "new"), (3, "")]
            ),
            [first_snapshot],
        )
        assert collect_sorted_rows(batch.suspects, "row_id", "keeper.doc_id") == [
            (1, 6),
            (8, 8),
            (9, 8),
        ]
    (bucketed_join_plan,) = (plan for plan in write_plans if "Bucketed: true" in plan)
    assert (
        "Exchange hash"
        not in bucketed_join_plan.partition("SortMergeJoin")[2].partition(
            "Bucketed: true"
        )[0]
    )

    assert collect_sorted_rows(
        batch.seal(f"{out}-second").documents, "doc_id", "text"
    ) == [(3, ""), (8, "new")]
    with pytest.raises(FileExistsError):
        batch.seal(f"{out}/first")
    assert sorted(Path(out).rglob("*")) == files_before
    assert collect_sorted_rows(first_snapshot.documents, "doc_id", "text") == [
        (5, "one"),
        (6, "two  words"),
    ]


def test_fuse_filters_skip_comparison_for_nearly_all_new_texts(spark, out):
    def create_unique_documents_df(start):
        return spark.range(start, start + 20_000).select(
            F.col("id").alias("doc_id"), F.hex("id").alias("text")
        )

    snapshot = ScreenedBatch.of(create_unique_documents_df(0)).seal(out)
    batch = ScreenedBatch.of(create_unique_documents_df(20_000), [snapshot])
    assert 20 < batch.suspects.count() < 200 and batch.new_documents().count() == 20_000


def test_handles_empty_input(spark, out):
    empty_df = create_documents_df(spark, [])
    assert mark_exact_duplicates(empty_df).collect() == []
    batch = ScreenedBatch.of(
        create_documents_df(spark, [(1, "one")]), [ScreenedBatch.of(empty_df).seal(out)]
    )
    assert collect_sorted_rows(batch.new_documents()) == [(1, "one")]


def test_exact_duplicates_match_reference_sql_on_sample_tables(spark, corpus_dir):
    expected = query_rows(corpus_dir, "documents", queries_sql.EXACT_DUPLICATES)
    assert_rows(queries.exact_duplicates(spark, corpus_dir), expected)
