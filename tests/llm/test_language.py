import random

import numpy as np
import pytest

from stopledger.llm import queries
from stopledger.llm.language import (
    BUCKET_BITS,
    FIBONACCI_FACTOR,
    MAX_SUBWORD_LENGTH,
    fit_language_model,
)
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, read_table_rows


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, generate_text(rng, 40, lang), lang)
        for doc_id, lang in enumerate(["aa"] * 200 + ["bb", "cc"] * 40)
    ]
    invalid_rows = [(500, None, "dd"), (501, "123", "ee"), (502, "xyz xyz", None)]
    return fit_language_model(
        with_conflicting_columns(
            create_documents_df(spark, rows + invalid_rows + make_edge_case_rows())
        ),
        steps=300,
    )


def compute_expected_subwords(text):
    """Yield the hash bucket of every character n-gram (n = 1 to 4) in each space-padded word."""
    for word in "".join(
        char if char.isalpha() else " " for char in text.lower()
    ).split():
        padded = f" {word} "
        for start in range(len(padded)):
            hash_value = 0
            for end in range(start, min(start + MAX_SUBWORD_LENGTH, len(padded))):
                hash_value = (
                    (hash_value >> 15 ^ hash_value ^ ord(padded[end]))
                    * int(FIBONACCI_FACTOR)
                    % 2**32
                )
                if padded[start : end + 1] != " ":
                    yield max(1, hash_value >> 32 - BUCKET_BITS)


def test_scores_match_reference_forward_pass(spark, model):
    rng = random.Random(3)
    texts = [
        f"{generate_text(rng, 2, 'aa')}, {generate_text(rng, 1, 'bb').upper()}42{generate_text(rng, 1, 'cc')}"
        for _ in range(30)
    ]
    for row in model.identify(
        create_documents_df(spark, list(enumerate([*texts, "a", "x y!"])))
    ).collect():
        buckets = list(compute_expected_subwords(row.text))
        scale = model.sharpness * len(buckets) / (len(buckets) + model.half_length)
        exp_logits = np.exp(
            model.embeddings[buckets].astype(float).mean(0) @ model.output * scale
        )
        assert row.lang_pred == model.languages[exp_logits.argmax()]
        assert row.score == pytest.approx(exp_logits.max() / exp_logits.sum(), rel=1e-4)


def test_trains_on_single_document_larger_than_sample_size(spark):
    documents_df = create_documents_df(
        spark, [(1, f"{generate_text(random.Random(4), 1_000)} " * 650, "aa")]
    )
    assert documents_df.first().n_chars > 4 * 2**20
    assert collect_sorted_rows(
        fit_language_model(documents_df, steps=5).identify(documents_df),
        "lang_pred",
        "score",
    ) == [("aa", 1.0)]


def test_classifies_unseen_texts_regardless_of_case_and_label(spark, model):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, rng.randint(4, 80), lang).upper(), "aa", lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 30)
    ]
    predictions = model.identify(create_documents_df(spark, rows)).collect()
    assert model.languages == list(SYLLABLES)
    assert all(
        row.lang_pred == row.source and 0.6 < row.score <= 1 and not row.rejected
        for row in predictions
    )


def test_prediction_uses_full_text_without_truncation(spark, model):
    rng = random.Random(2)
    text = f"{generate_text(rng, 20_000, 'aa')} {generate_text(rng, 80_000, 'cc')}"
    assert collect_sorted_rows(
        model.identify(create_documents_df(spark, [(1, text)])), "lang_pred"
    ) == [("cc",)]


def test_unknown_script_is_rejected_with_low_confidence_prediction(spark, model):
    (row,) = model.identify(
        create_documents_df(
            spark, [(1, "αυτό είναι ένα μικρό κείμενο σε άγνωστη γλώσσα " * 20)]
        )
    ).collect()
    assert row.rejected and row.lang_pred in SYLLABLES and row.score < 0.5


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = model.identify(
        with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    ).collect()
    assert len(predictions) == len(make_edge_case_rows())
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
        ) != has_letter


@pytest.mark.parametrize(
    "rows, expected",
    [([], ("und", 0.0, True)), ([(1, "kalo", "aa")], ("aa", 1.0, False))],
)
def test_empty_or_single_language_training_set(spark, rows, expected):
    model = fit_language_model(create_documents_df(spark, rows), steps=5)
    assert collect_sorted_rows(
        model.identify(create_documents_df(spark, [(2, "mitu")])),
        "lang_pred",
        "score",
        "rejected",
    ) == [expected]
    assert model.identify(create_documents_df(spark, [])).collect() == []


def test_held_out_accuracy_and_calibration_on_sample_tables(spark, corpus_dir):
    lang_by_doc_id = {
        row["doc_id"]: row["lang"] for row in read_table_rows(corpus_dir, "documents")
    }
    held_out = (
        queries.language_predictions(spark, corpus_dir).filter("held_out").collect()
    )
    accuracy = sum(
        row.lang_pred == lang_by_doc_id[row.doc_id] for row in held_out
    ) / len(held_out)
    assert accuracy > 0.98 and sum(row.score for row in held_out) / len(
        held_out
    ) == pytest.approx(accuracy, abs=0.02)
    assert sum(row.rejected for row in held_out) < 0.02 * len(held_out)
