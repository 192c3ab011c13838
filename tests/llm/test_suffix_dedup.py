import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stopledger.llm import queries
from stopledger.llm.suffix_dedup import remove_repeated_passages
from stopledger.llm.suffix_sort import group_equal_windows
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_sorted_rows, read_table_rows


def compute_expected_rows(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + width]
        for text in texts
        for start in range(len(text) - width + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if counts[text[start : start + width]] > 1:
                removal_mask[start : start + width] = b"\1" * width
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", removal_mask)
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        sizes = {
            "n_bytes": len(text),
            "n_removed": len(text) - len(kept_bytes),
            "n_spans": len(spans),
        }
        yield {
            "doc_id": doc_id,
            "spans": spans,
            "kept_bytes": kept_bytes,
            "kept_sha256": hashlib.sha256(kept_bytes).hexdigest(),
        } | sizes


@given(
    st.lists(st.sampled_from([b"a", b"b", b"\0", b"ab" * 9]), min_size=1).map(b"".join),
    st.integers(1, 20),
)
def test_radix_sort_returns_duplicate_windows_in_order(data, depth):
    windows = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    offsets, is_group_start = group_equal_windows(
        np.frombuffer(data, np.uint8), np.arange(len(windows)), depth
    )
    duplicates = sorted(window for window in windows if windows.count(window) > 1)
    assert [windows[offset] for offset in offsets] == duplicates
    assert [windows[offset] for offset in offsets[is_group_start]] == sorted(
        set(duplicates)
    )


@pytest.mark.parametrize(
    "width, suffixes_per_sort", [(200, 500_000), (200, 300), (21, 150), (3, 20_000)]
)
def test_shared_passages_duplicates_and_periodic_texts_match_reference(
    spark, width, suffixes_per_sort
):
    rng = random.Random(width)
    passages = [
        generate_text(rng, 200, "bb")[: width + extra] for extra in (-40, -1, 0, 1, 300)
    ]
    texts = [
        f"{generate_text(rng, rng.randint(0, 50))}{rng.choice(passages)}{generate_text(rng, rng.randint(0, 50), 'cc')}"
        for _ in range(80)
    ]
    short_text = generate_text(rng, 200)[: width - 1]
    texts += [texts[0]] * 20 + [
        "z" * width,
        "y" * (width + 1),
        "xw" * 3_000,
        "éè" * width,
        short_text,
        short_text,
        short_text,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    deduplicated_df = remove_repeated_passages(
        with_conflicting_columns(create_documents_df(spark, rows)),
        width,
        suffixes_per_sort,
    )
    assert_rows(
        deduplicated_df.select("doc_id", "kept_bytes", "spans"),
        compute_expected_rows(rows, width),
    )


def test_span_splitting_multibyte_character_leaves_valid_text(spark):
    documents_df = with_conflicting_columns(
        create_documents_df(spark, [(1, "1 shared é"), (2, "2 shared è"), (3, None)])
    )
    deduplicated_df = remove_repeated_passages(documents_df, min_bytes=5)
    assert collect_sorted_rows(deduplicated_df, "kept_text", "repeats") == [
        ("", "extra"),
        ("1�", "extra"),
        ("2�", "extra"),
    ]


def test_empty_input(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_sample_tables_match_reference(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    ]
    assert_rows(
        queries.repeated_passages(spark, small_dir), compute_expected_rows(rows, 200)
    )
