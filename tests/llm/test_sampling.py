import random
from collections import Counter

import pytest

from stopledger.llm.sampling import ROW_BYTES, sample_labelled_documents
from tests.llm.corpus import create_documents_df, create_labels_df, generate_text
from tests.support import collect_sorted_rows


def test_sample_respects_byte_budget_stratifies_by_label_and_ignores_partitioning(
    spark,
):
    rng = random.Random(0)
    rows = [
        (doc_id, generate_text(rng, 5_000 if doc_id == 7 else 20))
        for doc_id in range(1_000)
    ]
    labels_df = create_labels_df(
        spark,
        [
            *((doc_id, int(doc_id < 30)) for doc_id in range(900)),
            (3, 1),
            (950, None),
            (None, 1),
        ],
    )
    documents_df = create_documents_df(spark, rows + rows[:50])
    sample = collect_sorted_rows(
        sample_labelled_documents(documents_df, labels_df, 40_000)
    )

    assert 20_000 < sum(len(text.encode()) + ROW_BYTES for text, *_ in sample) <= 40_000
    assert {text for text, *_ in sample} <= {text for _, text in rows[:900]}
    assert Counter(label for _, label, *_ in sample)[1] == 29
    assert sum(weight for _, _, weight, _ in sample) == pytest.approx(900)
    assert (
        collect_sorted_rows(
            sample_labelled_documents(documents_df.repartition(5), labels_df, 40_000)
        )
        == sample
    )


def test_falls_back_to_shortest_document_when_all_for_a_label_exceed_budget(spark):
    rows = [
        (1, "short"),
        (2, "x" * 3_000),
        (3, "y" * 2_000),
        (4, "z" * 2_000),
        (5, "w" * 5_000),
    ]
    documents_df = create_documents_df(spark, rows)
    labels_df = create_labels_df(spark, [(1, 0), (2, 1), (3, 1), (4, 1), (5, 2)])
    sample = collect_sorted_rows(
        sample_labelled_documents(documents_df, labels_df, 1_500),
        "label",
        "weight",
        "text",
    )
    assert [(label, weight, len(text)) for label, weight, text in sample] == [
        (0, 1, 5),
        (1, 3, 2_000),
        (2, 1, 5_000),
    ]
    with pytest.raises(ValueError, match="More than 2"):
        sample_labelled_documents(documents_df, labels_df, 1_500, max_labels=2)
