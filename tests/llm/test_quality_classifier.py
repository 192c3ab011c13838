import math
import random
import re
import unicodedata

import numpy as np
import pytest

from stopledger.llm import queries
from stopledger.llm.quality_classifier import (
    fit_rule_ensemble,
    fit_lasso_logistic,
    text_statistics,
)
from tests.llm.corpus import (
    create_documents_df,
    create_labels_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words_in,
)
from tests.support import physical_plan, collect_sorted_rows, read_table_rows


@pytest.fixture(scope="module")
def corpus():
    """Return (text, label) pairs where only short, uppercase texts are negative, so the model must learn a conjunction."""
    rng = random.Random(0)
    flags = [(rng.random() < 0.5, rng.random() < 0.5) for _ in range(600)]
    texts = [
        (
            generate_text(rng, rng.randint(5, 30) + 60 * (not is_short)),
            is_short,
            is_upper,
        )
        for is_short, is_upper in flags
    ]
    return [
        (text.upper() if is_upper else text, int(not (is_short and is_upper)))
        for text, is_short, is_upper in texts
    ]


@pytest.fixture(scope="module")
def documents(spark, corpus):
    return with_conflicting_columns(
        create_documents_df(
            spark,
            [
                *((doc_id, text) for doc_id, (text, _) in enumerate(corpus)),
                *make_edge_case_rows(),
            ],
        )
    )


@pytest.fixture(scope="module")
def model(spark, corpus, documents):
    labels = [
        *((doc_id, corpus[doc_id][1]) for doc_id in range(400)),
        (9_000, 0),
        (401, None),
        (None, 1),
    ]
    return fit_rule_ensemble(documents, create_labels_df(spark, labels))


def compute_expected_statistics(text):
    words = words_in(text)
    lines = [line for line in text.split("\n") if line]
    categories = [
        unicodedata.category(character)
        for character in "".join(words)
        if character not in ".,;:'\"()?-"
    ]
    ratios = {
        "words": (len(words), 1),
        "characters_per_word": (len(text), len(words)),
        "words_per_line": (len(words), len(lines)),
        "distinct_word_share": (len(set(words)), len(words)),
        "short_word_share": (sum(len(word) in (2, 3) for word in words), len(words)),
        "repeated_line_share": (len(lines) - len(set(lines)), len(lines)),
        "capital_share": (categories.count("Lu"), len(text)),
        "digit_share": (sum(category[0] == "N" for category in categories), len(text)),
        "symbol_share": (
            sum(category[0] not in "LNM" for category in categories),
            len(text),
        ),
        "full_stops_per_word": (text.count("."), len(words)),
        "commas_per_word": (text.count(","), len(words)),
    }
    return {name: count / max(total, 1) for name, (count, total) in ratios.items()}


def test_text_statistics_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        "ab",
        "c",
        "É",
        "Q",
        "7",
        "½",
        "#",
        "😀",
        ".",
        ",",
        "-",
        " ",
        " ",
        "\n",
        "\t",
        "\xa0",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(200))))
        for doc_id in range(100)
    ]
    for text, stats in (
        create_documents_df(spark, rows + make_edge_case_rows())
        .select("text", text_statistics())
        .collect()
    ):
        assert stats.asDict() == pytest.approx(compute_expected_statistics(text or ""))


def test_learns_conjunction_with_few_rules(corpus, documents, model):
    held_out_predictions = collect_sorted_rows(
        model.score(documents).filter("doc_id BETWEEN 400 AND 599"),
        "doc_id",
        "predicted",
    )
    assert (
        sum(
            predicted == corpus[doc_id][1] for doc_id, predicted in held_out_predictions
        )
        >= 197
    )
    assert len(model.rules) < 20 and " and " in str(model)


def test_compiled_scores_match_rule_evaluation_including_edge_cases(documents, model):
    scored_rows = (
        model.score(documents).withColumn("measured", text_statistics()).collect()
    )
    assert len(scored_rows) == documents.count()
    for row in scored_rows:
        matched_weights = (
            weight
            for rule, weight in model.rules.items()
            if all(condition.holds(row.measured) for condition in rule)
        )
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-model.intercept - sum(matched_weights)))
        )
        assert row.predicted == (row.score >= 0.5) and row.statistics == "extra"
        assert row.text or not any(row.measured)


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    design_matrix = np.column_stack([np.ones(500, bool), rng.random((500, 12)) < 0.4])
    labels = (rng.random(500) < np.where(design_matrix[:, 1], 0.9, 0.2)).astype(float)
    penalties = np.array([0, *[0.02] * 12])
    coefs = fit_lasso_logistic(design_matrix, labels, np.ones(500), penalties)
    gradient = (
        design_matrix.T @ (1 / (1 + np.exp(-(design_matrix @ coefs))) - labels) / 500
    )
    assert (
        coefs[1] > 1
        and (coefs == 0).sum() >= 9
        and (np.abs(gradient) <= penalties + 1e-3).all()
    )
    assert gradient[coefs != 0] == pytest.approx(
        -(penalties * np.sign(coefs))[coefs != 0], abs=1e-3
    )


@pytest.mark.parametrize(
    "labels, score",
    [([], 0.5), ([(1, 0)], 1 / 3), ([(1, 1)], 2 / 3), ([(1, 0), (2, 1)], 0.5)],
)
def test_handles_empty_single_class_or_conflicting_labels(spark, labels, score):
    documents = create_documents_df(spark, [(1, "kalo"), (2, "kalo")])
    model = fit_rule_ensemble(documents, create_labels_df(spark, labels))
    assert model.score(documents).first().score == pytest.approx(score)
    assert model.score(create_documents_df(spark, [])).collect() == []


def test_held_out_accuracy_on_sample_tables_without_python_udfs_or_shuffle(
    spark, corpus_dir
):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(corpus_dir, "labels")
    }
    scores_df = queries.quality_scores(spark, corpus_dir)
    is_correct = [
        labels[row.doc_id] == row.predicted
        for row in scores_df.collect()
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) > 0.97 * len(is_correct) and not re.search(
        "Python|Arrow|Exchange", physical_plan(scores_df)
    )
