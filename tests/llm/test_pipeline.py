import random
from collections import Counter

import corpus_pipeline
from stopledger.workspace import stage
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_table_rows


def collect_stage_results(spark, documents_df):
    input_dtypes, results = documents_df.dtypes, {}
    for name, apply_stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == input_dtypes
        documents_df = stage(apply_stage(spark, documents_df, "unused"))
        results[name] = documents_df.toArrow().to_pylist()
    return results


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, generate_text(rng, 100, lang), lang, "big" if doc_id % 4 else "a")
        for doc_id, lang in enumerate(["aa", "bb", "cc"] * 40)
    ]
    footer = generate_text(rng, 40)
    rows += [
        (200 + i, f"{generate_text(rng, 60)}\n{footer}", "aa", "big") for i in range(5)
    ]
    rows += [
        (150, footer, "aa", "a"),
        (151, f"{rows[0][1]} kalo\n{footer}", "aa", "a"),
        (152, "1 2 3", "aa", "a"),
    ]
    # Exclude the very long text because it would dominate the source mix; the next test covers it.
    edge_case_rows = [row for row in make_edge_case_rows() if len(row[1] or "") < 1_000]
    results = collect_stage_results(
        spark,
        with_conflicting_columns(create_documents_df(spark, rows + edge_case_rows)),
    )
    id_counts = {
        name: Counter(row["doc_id"] for row in result)
        for name, result in results.items()
    }

    assert {row[0] for row in rows} - set(id_counts["language_id"]) == {
        152
    } and 9_000 not in id_counts["language_id"]
    assert id_counts["language_id"] - id_counts["line_dedup"] == {150: 1}
    assert [
        row["doc_id"] for row in results["line_dedup"] if footer in row["text"]
    ] == [204]
    assert all(row["n_chars"] == len(row["text"]) for row in results["line_dedup"])
    assert id_counts["line_dedup"] - id_counts["near_duplicates"] == {151: 1, 9_020: 1}
    assert (
        set(id_counts["source_mixing"]) < set(id_counts["near_duplicates"])
        and id_counts["source_mixing"][0] >= 2
    )
    assert {
        row[name]
        for row in results["source_mixing"]
        for name in ("score", "size", "row", "a.b")
    } == {"extra"}
    assert id_counts["bpe_encoding"] == id_counts["source_mixing"]
    assert all(
        row["n_tokens"] == len(row["token_ids"]) == len(row["decoded"].split(" "))
        for row in results["bpe_encoding"]
    )


def test_language_filter_retains_language_with_only_very_long_documents(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, 100, lang), lang)
        for doc_id, lang in enumerate(["aa", "bb"] * 100)
    ]
    rows += [
        (doc_id, f"{generate_text(rng, 1_000, 'cc')} " * 120, "cc")
        for doc_id in (300, 301, 302)
    ]
    assert len(rows[-1][1].encode()) > 1_450_000
    documents_df = with_conflicting_columns(
        create_documents_df(spark, rows + make_edge_case_rows())
    )
    id_counts = Counter(
        corpus_pipeline.keep_identified_languages(spark, documents_df, "unused")
        .toArrow()["doc_id"]
        .to_pylist()
    )
    assert all(id_counts[doc_id] == 1 for doc_id, *_ in rows) and (
        id_counts[9_007],
        id_counts[9_020],
        id_counts[9_000],
    ) == (1, 2, 0)


def test_downstream_stages_handle_edge_case_rows(spark):
    documents_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows())
    )
    row_counts = [
        apply_stage(spark, documents_df, "unused").toArrow().num_rows
        for _, apply_stage in corpus_pipeline.STAGES[1:]
    ]
    assert [len(make_edge_case_rows()) - count for count in row_counts] == [0, 1, 0, 0]


def test_empty_input(spark):
    assert not any(
        collect_stage_results(spark, create_documents_df(spark, [])).values()
    )


def test_runs_end_to_end_on_sample_tables(spark, small_dir):
    tokenized_rows = (
        corpus_pipeline.run_pipeline(spark, small_dir)
        .select("doc_id", "n_tokens")
        .collect()
    )
    input_ids = {row["doc_id"] for row in read_table_rows(small_dir, "documents")}
    assert len(tokenized_rows) > len(input_ids) / 2 and all(
        row.doc_id in input_ids and row.n_tokens > 0 for row in tokenized_rows
    )
