"""Pre-tokenization: split words into the pieces that BPE merges operate on, using a tokenizer file's rules.

Calling the file's normalizer and pre-tokenizer costs several times more than merging a word. Since they treat most
letters identically, they are run on a word's *shape*, in which each run of such letters is replaced by a placeholder.
A corpus has few distinct shapes. The letters are then substituted back for all words in one vectorized step.
"""

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stopledger.llm import arrays

# Valid text contains no surrogates, so they are safe placeholders: one for letter runs, the rest for added tokens.
RUN_PLACEHOLDER = "\udfff"
ADDED_TOKEN_PLACEHOLDERS = range(0xD800, ord(RUN_PLACEHOLDER))
REPRESENTATIVE_LETTER = "x"
# Covers the alphabets from Latin to Arabic. No two of their letters compose under Unicode normalization.
ALPHABETS_END = 0x800
SHAPE_CACHE_SIZE = 2**12


class PreTokenizer:
    """Applies a tokenizer file's rules. Each added token is encoded as one of ``ADDED_TOKEN_PLACEHOLDERS``.

    A word is used verbatim as its shape if it contains an added token, an apostrophe (which may start a contraction),
    or a character that is neither a plain letter (see ``_plain_spelling``) nor an ASCII non-letter.
    """

    def __init__(self, tokenizer_json: str, added_tokens: list[str]):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalize = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._stand_ins = dict(zip(added_tokens, map(chr, ADDED_TOKEN_PLACEHOLDERS)))
        self._added_token = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._cut_shape = lru_cache(SHAPE_CACHE_SIZE)(self._cut_shape)

        characters = [chr(codepoint) for codepoint in range(ALPHABETS_END)]
        normalized_forms = [self._plain_spelling(character) for character in characters]
        self._spellings = pa.array(map(_encode_utf32, normalized_forms), pa.binary())
        self._is_plain = np.array([*map(bool, normalized_forms), False])
        is_ascii_nonletter = [
            character.isascii() and not character.isalpha() and character != "'"
            for character in characters
        ]
        self._is_unusual = ~(self._is_plain | np.array([*is_ascii_nonletter, False]))

    def cut(self, words: pa.Array) -> pa.ListArray:
        """Split each word into UTF-32 encoded pieces."""
        shapes, letters, run_lengths = self._shapes(words)
        templates = [self._cut_shape(shape) for shape in shapes.dictionary.to_pylist()]
        templates = pa.array(templates, pa.list_(pa.binary())).take(shapes.indices)
        codepoints, offsets = code_points(templates.flatten())
        widths = np.ones(len(codepoints), np.int64)
        widths[codepoints == ord(RUN_PLACEHOLDER)] = run_lengths
        codepoints = np.repeat(codepoints, widths)
        codepoints[codepoints == ord(RUN_PLACEHOLDER)] = letters
        return pa.ListArray.from_arrays(
            templates.offsets,
            arrays.binary_array(codepoints, arrays.lengths_to_offsets(widths)[offsets]),
        )

    def _shapes(
        self, words: pa.Array
    ) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
        """Return each word's shape, the extracted letters in normalized form, and the length of each letter run."""
        codepoints = np.frombuffer(
            _encode_utf32(arrays.flatten_bytes(words)[0].tobytes().decode()), np.int32
        )
        offsets = arrays.lengths_to_offsets(pc.utf8_length(words).to_numpy())
        is_verbatim = arrays.segment_sums(
            self._is_unusual.take(codepoints, mode="clip"), offsets
        )
        if self._added_token:
            is_verbatim |= pc.match_substring_regex(words, self._added_token).to_numpy(
                zero_copy_only=False
            )
        in_run = self._is_plain.take(codepoints, mode="clip") & np.repeat(
            ~is_verbatim, np.diff(offsets)
        )
        starts, ends = arrays.find_true_runs(in_run, offsets)
        letters, letter_offsets = code_points(self._spellings.take(codepoints[in_run]))

        in_shape = ~in_run
        in_shape[starts] = True
        keep_indices = np.flatnonzero(in_shape)
        shapes = arrays.binary_array(
            np.where(
                in_run[keep_indices], ord(RUN_PLACEHOLDER), codepoints[keep_indices]
            ),
            np.searchsorted(keep_indices, offsets),
        )
        return (
            shapes.dictionary_encode(),
            letters,
            np.diff(letter_offsets[arrays.lengths_to_offsets(ends - starts)]),
        )

    def _cut_shape(self, shape: bytes) -> list[bytes]:
        text = shape.decode("utf-32-le", "surrogatepass")
        if RUN_PLACEHOLDER in text:
            return [
                _encode_utf32(piece.replace(REPRESENTATIVE_LETTER, RUN_PLACEHOLDER))
                for piece in self._by_rules(
                    text.replace(RUN_PLACEHOLDER, REPRESENTATIVE_LETTER)
                )
            ]
        pieces = []
        for part in (
            re.split(f"({self._added_token})", text) if self._added_token else [text]
        ):
            pieces += (
                [self._stand_ins[part]]
                if part in self._stand_ins
                else self._by_rules(part)
            )
        return [_encode_utf32(piece) for piece in pieces]

    def _plain_spelling(self, character: str) -> str:
        """Return a letter's normalized form if it is context-independent and never causes a split, else ``''``."""
        normalized = "".join(self._by_rules(character)) if character.isalpha() else ""
        probe = f"{{0}}{REPRESENTATIVE_LETTER}{{0}}{{0}}"
        return (
            normalized
            if normalized
            and self._by_rules(probe.format(character)) == [probe.format(normalized)]
            else ""
        )

    def _by_rules(self, text: str) -> list[str]:
        return [piece for piece, _ in self._pre_tokenize(self._normalize(text))]


def code_points(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code points and offsets of UTF-32 encoded values."""
    data, offsets = arrays.flatten_bytes(pieces)
    return data.view(np.int32), offsets >> 2


def _encode_utf32(text: str) -> bytes:
    return text.encode("utf-32-le", "surrogatepass")
