import random
import re
from collections import Counter, defaultdict

from stopledger.llm import queries
from stopledger.llm.quality_rules import QualityThresholds, apply_quality_rules
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words_in,
)
from tests.support import (
    assert_rows,
    physical_plan,
    collect_sorted_rows,
    read_table_rows,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_statistics(doc_id, text):
    words = words_in(text)
    lines = [line for line in (text or "").split("\n") if words_in(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    values = (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )
    return dict(zip(BASE_COLUMNS, values))


def compute_expected_rows(rows):
    """Yield the expected statistics, boilerplate counts and filter flags for (id, text, language, host) rows."""

    def normalize_line(line):
        return re.sub("[0-9]+", "0", " ".join(words_in(line)).lower())

    doc_ids_by_line = defaultdict(set)
    doc_counts_by_host = Counter(host for *_, host in rows)
    for doc_id, text, _, host in rows:
        for line in filter(words_in, text.split("\n")):
            doc_ids_by_line[host, normalize_line(line)].add(doc_id)
    for doc_id, text, _, host in rows:
        threshold, base_stats = max(
            5, 0.005 * doc_counts_by_host[host]
        ), compute_base_statistics(doc_id, text)
        removed_word_counts = [
            len(words_in(line))
            for line in text.split("\n")
            if len(doc_ids_by_line[host, normalize_line(line)]) > threshold
        ]
        depleted = (
            10 * (base_stats["n_words"] - sum(removed_word_counts))
            < 3 * base_stats["n_words"]
        )
        boilerplate_stats = {
            "n_boilerplate_lines": len(removed_word_counts),
            "n_boilerplate_words": sum(removed_word_counts),
        }
        yield base_stats | boilerplate_stats | {
            "depleted": depleted,
            "kept": not (depleted or base_stats["base_failed"]),
        }


def test_per_host_boilerplate_filtering_matches_reference(spark):
    rng = random.Random(2)
    templates = [f"{generate_text(rng, rng.choice([5, 60]))} {{}}" for _ in range(40)]
    rows = []
    for doc_id in range(200):
        shared_lines = [
            rng.choice([line, f" {line.upper()}\t"]).format(doc_id)
            for line in rng.choices(templates, k=3)
        ]
        text = "\n".join(
            [generate_text(rng, rng.choice([3, 25, 90])), "", *shared_lines]
        )
        rows.append((doc_id, text, None, rng.choice(["big", "big", "small", None])))
    expected = list(compute_expected_rows(rows))
    assert_rows(
        apply_quality_rules(create_documents_df(spark, rows)).select(*expected[0]),
        expected,
    )
    assert sum(row["depleted"] and not row["base_failed"] for row in expected) > 10


def test_base_statistics_match_reference(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "A", "#|", "😀", " ", " ", " ", "\n", "\t", " ", "\r"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 400))))
        for doc_id in range(200)
    ]
    rows += [
        (300, "a a a"),
        (301, "a a a a"),
        (302, "x " * 30_000),
        *make_edge_case_rows(),
    ]
    result_df = apply_quality_rules(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert_rows(
        result_df.select(*BASE_COLUMNS), [compute_base_statistics(*row) for row in rows]
    )
    assert collect_sorted_rows(
        result_df.select("row_id", "boilerplate", "host").distinct()
    ) == [("extra",) * 3]


def test_removes_per_host_boilerplate_and_rejects_depleted_documents(spark):
    rng = random.Random(1)
    boilerplate = generate_text(rng, 80)
    bodies = [generate_text(rng, 60) for _ in range(20)]
    rows = [
        (
            doc_id,
            f"{bodies[doc_id]}\n\n Page\t{doc_id}  OF 9\n{boilerplate}",
            None,
            None,
        )
        for doc_id in range(6)
    ]
    rows += [(6, f"{boilerplate}\nkalo", None, None), (7, bodies[7], None, None)]
    rows += [
        (doc_id, f"{bodies[doc_id]}\n{boilerplate}", None, "small")
        for doc_id in (10, 11, 12, 13, 14, 14)
    ]
    result_df = apply_quality_rules(create_documents_df(spark, rows))
    assert collect_sorted_rows(
        result_df,
        "doc_id",
        "clean_text",
        "n_boilerplate_lines",
        "n_boilerplate_words",
        "depleted",
        "kept",
    ) == [
        *((doc_id, f"{bodies[doc_id]}\n", 2, 84, False, True) for doc_id in range(6)),
        (6, "kalo", 1, 80, True, False),
        *((doc_id, text, 0, 0, False, True) for doc_id, text, *_ in rows[7:]),
    ]
    lenient_df = apply_quality_rules(
        create_documents_df(spark, rows), limits=QualityThresholds(max_line_share=0.8)
    )
    assert collect_sorted_rows(
        lenient_df.where("doc_id = 0"), "n_boilerplate_lines"
    ) == [(1,)]


def test_empty_input(spark):
    assert apply_quality_rules(create_documents_df(spark, [])).collect() == []


def test_sample_tables_match_reference_without_python_udfs(spark, corpus_dir):
    result_df = queries.quality_verdicts(spark, corpus_dir)
    rows = [
        (row["doc_id"], row["text"], None, row["source"])
        for row in read_table_rows(corpus_dir, "documents")
    ]
    assert_rows(result_df, compute_expected_rows(rows))
    assert not re.search("Python|Arrow|Pandas", physical_plan(result_df))
    outcome_counts = Counter(collect_sorted_rows(result_df, "base_failed", "kept"))
    assert (
        outcome_counts[True, True] == 0
        and outcome_counts[False, True] > 50 * outcome_counts[False, False]
    )
