"""Byte-pair encoding and decoding with a vocabulary in the JSON format of the ``tokenizers`` library.

Each task processes its partition in 2 MiB chunks of whole texts and deduplicates their words. The words are split
into pieces (see ``pieces``) by the tokenizer file's own normalizer and pre-tokenizer, so the Unicode tables match
those used to train the vocabulary. BPE merges are then applied to all distinct pieces at once using a single pair
occurrence index (see ``pair_index``). No shuffle is required.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopledger.functions import ColumnOrName
from stopledger.llm import arrays
from stopledger.llm.batches import (
    limit_arrow_batch_size,
    prevent_udf_inlining,
    sanitized_text,
)
from stopledger.llm.columns import expand_struct
from stopledger.llm.pair_index import TOMBSTONE, MergeTable, apply_merges
from stopledger.llm.pieces import ADDED_TOKEN_PLACEHOLDERS, PreTokenizer, code_points

UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
# Bytes that a byte-level vocabulary maps to the same code point. The rest map to code points 256 and up, in order.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
MAX_ITEMS_PER_CHUNK = 2**17
# A worker needs about 20 bytes of memory per byte of text in an index.
BYTES_PER_INDEX = 2 * 2**20


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE tokenizer. ``symbol_ids`` maps each code point to its id within a piece (row 0) and at its end (row 1)."""

    text_rules: str
    added_tokens: list[str]
    symbol_ids: np.ndarray
    merges: MergeTable
    token_bytes: pa.Array
    separator: bytes

    @classmethod
    def load(cls, path: str | Path) -> Self:
        """Load a local tokenizer file; executors don't need access to it. Unsupported options raise ``ValueError``."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_config(config)
        model = config["model"]
        added_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = MergeTable.of(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )

        alphabet = {token[0] for token in vocab if token[1:] in ("", suffix) and token}
        symbol_ids = np.full(
            (2, max(ADDED_TOKEN_PLACEHOLDERS.stop, *map(ord, alphabet)) + 2),
            TOMBSTONE,
            np.int32,
        )
        for char in alphabet:
            symbol_ids[:, ord(char)] = vocab.get(char, TOMBSTONE), vocab.get(
                char + suffix, TOMBSTONE
            )
        symbol_ids[:, ADDED_TOKEN_PLACEHOLDERS[: len(added_ids)]] = list(
            added_ids.values()
        )

        is_byte_level = config["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in (*vocab.items(), *added_ids.items())
        }
        to_bytes = _make_byte_level_decoder() if is_byte_level else str.encode
        token_bytes = [
            to_bytes(id_to_token[i]) if i in id_to_token else None
            for i in range(max(id_to_token) + 2)
        ]
        rules = {name: config[name] for name in ("normalizer", "pre_tokenizer")}
        rules["model"] = {"type": "BPE", "vocab": {}, "merges": []}
        separator = b"" if is_byte_level else b" "
        return cls(
            json.dumps(rules),
            list(added_ids),
            symbol_ids,
            merges,
            pa.array(token_bytes, pa.binary()),
            separator,
        )

    def encode(self, documents: DataFrame) -> DataFrame:
        """Tokenize ``text`` into a ``token_ids`` column. Null text produces an empty array.

        No special tokens are added, and there is no truncation or padding. An added token that appears literally in
        the text is encoded as its id.
        """

        @F.arrow_udf("array<int>")
        def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return self._encode_batches(batches)

        limit_arrow_batch_size(documents.sparkSession)
        return documents.withColumn(
            "token_ids", prevent_udf_inlining(encode_udf)(sanitized_text())
        )

    def decoded(self, token_ids: ColumnOrName) -> Column:
        """Decode token ids to text, keeping special tokens. Null and unknown ids are skipped; null input gives ``''``.

        A byte-level decoder reproduces the encoded text. If the tokenizer has no decoder, tokens are joined by spaces.
        """
        token_bytes = self.token_bytes
        separator = self.separator

        @F.arrow_udf("string")
        def decoded(id_lists: pa.Array) -> pa.Array:
            return _decode_batch(id_lists, token_bytes, separator)

        return decoded(token_ids)

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Add ``token_ids`` and their ``decoded`` text in a single UDF, so each task needs only one Python worker."""

        @F.arrow_udf("token_ids array<int>, decoded string")
        def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in self._encode_batches(batches):
                yield arrays.struct_array(
                    {
                        "token_ids": ids,
                        "decoded": _decode_batch(ids, self.token_bytes, self.separator),
                    }
                )

        limit_arrow_batch_size(documents.sparkSession)
        return expand_struct(
            documents, prevent_udf_inlining(round_trip_udf)(sanitized_text())
        )

    def _encode_batches(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pre_tokenizer = PreTokenizer(self.text_rules, self.added_tokens)
        for texts in batches:
            for rows in arrays.bounded_slices(
                arrays.flatten_bytes(texts)[1], BYTES_PER_INDEX
            ):
                yield self._encode_batch(texts[rows], pre_tokenizer)

    def _encode_batch(self, texts: pa.Array, pre_tokenizer: PreTokenizer) -> pa.Array:
        words, word_offsets = _split_on_spaces(texts)
        chunks = arrays.bounded_slices(
            arrays.flatten_bytes(words.dictionary)[1], MAX_ITEMS_PER_CHUNK
        )
        pieces_by_word = pa.chunked_array(
            [pre_tokenizer.cut(words.dictionary[chunk]) for chunk in chunks],
            pa.list_(pa.binary()),
        ).combine_chunks()
        pieces = pieces_by_word.flatten().dictionary_encode()
        piece_offsets = arrays.lengths_to_offsets(
            pieces_by_word.value_lengths().to_numpy()
        )
        ids_by_word = _concatenated(
            self._encode_pieces(pieces.dictionary), pieces.indices, piece_offsets
        )
        return _concatenated(ids_by_word, words.indices, word_offsets)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        codepoints, offsets = code_points(pieces)
        symbols = self.symbol_ids[0].take(codepoints, mode="clip")
        symbols[offsets[1:] - 1] = self.symbol_ids[1].take(
            codepoints[offsets[1:] - 1], mode="clip"
        )
        symbols, offsets = _drop_tombstones(symbols, offsets)
        return arrays.list_array(
            *_drop_tombstones(apply_merges(symbols, offsets, self.merges), offsets)
        )


def _decode_batch(
    id_lists: pa.Array, token_bytes: pa.Array, separator: bytes
) -> pa.Array:
    offsets = arrays.lengths_to_offsets(
        id_lists.value_lengths().fill_null(0).to_numpy()
    )
    texts = []
    for rows in arrays.bounded_slices(offsets, MAX_ITEMS_PER_CHUNK):
        ids = id_lists[rows].flatten().fill_null(-1).to_numpy()
        tokens = token_bytes.take(
            np.minimum(ids.astype(np.uint64), len(token_bytes) - 1)
        )
        valid_prefix_counts = arrays.lengths_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        chunk_offsets = valid_prefix_counts[
            offsets[rows.start : rows.stop + 1] - offsets[rows.start]
        ]
        joined = pc.binary_join(
            arrays.list_array(tokens.drop_null(), chunk_offsets), separator
        )
        texts.append(
            pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )
        )
    return pa.concat_arrays(texts)


def _concatenated(
    lists: pa.ListArray, indices: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Gather ``lists`` by ``indices`` and concatenate the results within each segment."""
    gathered = lists.take(indices)
    return pa.ListArray.from_arrays(gathered.offsets.take(offsets), gathered.values)


def _split_on_spaces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each space adjacent to a printable ASCII character, which is always a piece boundary."""
    data, offsets = arrays.flatten_bytes(texts)
    is_printable = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_printable[:-2] | is_printable[2:])
    is_boundary[offsets] = True
    splits = np.flatnonzero(is_boundary)
    return arrays.binary_array(data, splits).view(
        pa.string()
    ).dictionary_encode(), np.searchsorted(splits, offsets)


def _drop_tombstones(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    live_indices = np.flatnonzero(symbols != TOMBSTONE)
    return symbols[live_indices], np.searchsorted(live_indices, offsets)


def _make_byte_level_decoder() -> Callable[[str], bytes]:
    non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES}
    char_to_byte |= {
        chr(codepoint): byte for codepoint, byte in enumerate(non_printable, 256)
    }
    return lambda token: (
        bytes(map(char_to_byte.get, token))
        if char_to_byte.keys() >= set(token)
        else token.encode()
    )


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    decoder = config["decoder"]
    unsupported = [option for option in UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in UNSUPPORTED_TOKEN_OPTIONS
        if any(token.get(option) for token in added_tokens)
    ]
    checks = {
        "a model other than BPE": model["type"] != "BPE",
        "no pre-tokenizer": config["pre_tokenizer"] is None,
        "a decoder other than ByteLevel": decoder is not None
        and decoder["type"] != "ByteLevel",
        "added tokens with spaces": any(
            " " in token["content"] for token in added_tokens
        ),
        f"over {len(ADDED_TOKEN_PLACEHOLDERS)} added tokens": len(added_tokens)
        > len(ADDED_TOKEN_PLACEHOLDERS),
    }
    if unsupported := unsupported + [
        reason for reason, failed in checks.items() if failed
    ]:
        raise ValueError(
            f"The tokenizer file has what isn't supported: {', '.join(unsupported)}."
        )
