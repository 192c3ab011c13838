import hashlib
import json
import os
import random
import struct
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stopledger.llm import queries
from stopledger.llm.bpe import BYTES_PER_INDEX, BytePairCodec
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, physical_plan, read_table_rows

TEXT_FRAGMENTS = [
    *"aaabe ' \n\t.!1",
    *(
        "the",
        " the",
        "'s",
        "'LL",
        "   ",
        " ",
        " ",
        "\x1c",
        "\x85",
        "é",
        "́",
        "ß",
        "Σ",
        "İ",
        "😀",
        "字",
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>", "ha" * 9, "." * 70),
]


def get_vocabulary_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 40))) for _ in range(600)
    ]
    texts += [
        " ".join(
            chr(rng.choice([rng.randrange(0xD800), rng.randrange(0xE000, 0x20000)])) * 2
            for _ in range(2_000)
        ),
        "a" * 50_001,
    ]
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_tokenizers_library(spark, rows, name):
    codec = BytePairCodec.load(get_vocabulary_path(name))
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    encoded_df = codec.encode(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).withColumn("decoded", codec.decoded("token_ids"))
    actual = encoded_df.toArrow().to_pylist()
    assert [(row["doc_id"], row["text"]) for row in actual] == rows
    for row in actual:
        assert (
            row["token_ids"]
            == tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["decoded"] == tokenizer.decode(
            row["token_ids"], skip_special_tokens=False
        )
        assert row["decoded"] == (row["text"] or "") or name.startswith("word")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_distinguishes_words_with_same_character_pattern_across_scripts(
    spark, name
):
    rng = random.Random(1)
    characters = [chr(code_point) for code_point in range(0x900)]
    texts = [
        f"{first}{second} {second}a{first},\n\n{first}-7{second} ({first}e) {second}'t"
        for first, second in zip(characters, rng.sample(characters, 0x900))
    ]
    encoded_df = BytePairCodec.load(get_vocabulary_path(name)).encode(
        create_documents_df(spark, list(enumerate(texts)))
    )
    expected = Tokenizer.from_file(get_vocabulary_path(name)).encode_batch(
        texts, add_special_tokens=False
    )
    assert encoded_df.toArrow()["token_ids"].to_pylist() == [
        encoding.ids for encoding in expected
    ]


@pytest.mark.parametrize("text", [None, "", " \n"])
def test_null_or_blank_batch_encodes_to_no_tokens(spark, text):
    encoded_df = BytePairCodec.load(get_vocabulary_path("word_bpe_49k.json")).encode(
        create_documents_df(spark, [(1, text)])
    )
    assert encoded_df.first().token_ids == []


def test_round_trip_handles_input_larger_than_bytes_per_index(spark, rows):
    path = get_vocabulary_path("word_bpe_49k.json")
    texts = [text for _, text in rows[:50] + make_edge_case_rows()] + [
        f"{number} kalo".ljust(BYTES_PER_INDEX // 3) for number in range(4)
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, list(enumerate(texts)))
    ).coalesce(1)
    actual = BytePairCodec.load(path).round_trip(documents_df).toArrow()
    tokenizer = Tokenizer.from_file(path)
    expected_ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]
    assert actual["token_ids"].to_pylist() == expected_ids
    assert actual["decoded"].to_pylist() == tokenizer.decode_batch(
        expected_ids, skip_special_tokens=False
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    codec = BytePairCodec.load(get_vocabulary_path("byte_bpe_50k.json"))
    token_id_arrays = [
        F.lit([64, None, -1, 99_999, 65, 127]),
        F.lit(None).cast("array<int>"),
    ]
    assert tuple(
        spark.range(1).select(*map(codec.decoded, token_id_arrays)).first()
    ) == ("ab�", "")
    assert codec.encode(create_documents_df(spark, [])).collect() == []


def test_load_rejects_unsupported_options(tmp_path):
    config = json.loads(Path(get_vocabulary_path("word_bpe_49k.json")).read_text())
    config["model"]["dropout"] = 0.1
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        BytePairCodec.load(tmp_path / "tokenizer.json")


def test_token_digests_match_reference_without_shuffle(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(queries.VOCABULARY_FILE))
    expected = []
    for row in read_table_rows(corpus_dir, "documents"):
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        contents = {
            "ids": struct.pack(f"<{len(ids)}I", *ids),
            "decoded": tokenizer.decode(ids, skip_special_tokens=False).encode(),
        }
        digests = {
            f"{name}_sha256": hashlib.sha256(content).hexdigest()
            for name, content in contents.items()
        }
        expected.append({"doc_id": row["doc_id"], "n_tokens": len(ids)} | digests)
    result_df = queries.token_digests(spark, corpus_dir)
    assert_rows(result_df, expected)
    assert "Exchange" not in physical_plan(result_df)
