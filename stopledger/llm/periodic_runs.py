"""Detect and collapse periodic runs: consecutive repeats of a word sequence, typical of generation loops and spam.

Two occurrences of the same ``L`` words at distance ``q <= L`` form a span of ``L + q`` words with period ``q``.
If they are a maximal pair, the span cannot be extended in either direction. Maximal pairs with a small enough
distance therefore give the runs directly, with no further word comparisons. Words are compared byte for byte.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopledger.llm import arrays
from stopledger.llm.batches import with_text_udf_columns
from stopledger.llm.maximal_pairs import find_maximal_pairs

MIN_WORDS = 6
MIN_REPEATS = 4
RUN_FIELDS = ("start", "length", "period")
RESULT_SCHEMA = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed_text string"


def collapse_periodic_runs(
    documents: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Add the ``runs`` (ordered by start and period) and ``collapsed_text`` columns, without a shuffle.

    Words are split on ASCII whitespace and indexed from 0. A run has a ``start``, a ``length`` and its smallest
    ``period``; it spans at least ``min_words`` words and ``min_repeats`` full periods, and cannot be extended in
    either direction. Runs may overlap or nest, and the period is unbounded. The collapsed text drops every word that
    falls after the first period of any run containing it, and joins the remaining words with single spaces.

    A null text or one without words has no runs and collapses to the empty string. Long texts are not chunked and
    need about 200 bytes of memory per word. Rows are processed independently, so ids and duplicates have no effect.
    """
    if min_words < 2 or min_repeats < 2:
        raise ValueError("A run needs at least two words and two periods.")

    def collapse_batch(texts: pa.Array) -> dict:
        words = _WordBatch.of(texts)
        start, length, period = _find_periodic_runs(words, min_words, min_repeats)
        text_index = np.searchsorted(words.offsets, start, "right") - 1
        runs = arrays.struct_array(
            dict(zip(RUN_FIELDS, (start - words.offsets[text_index], length, period)))
        )
        return {
            "runs": arrays.list_array(runs, np.searchsorted(start, words.offsets)),
            "collapsed_text": words.joined_without(start + period, start + length),
        }

    return with_text_udf_columns(documents, collapse_batch, RESULT_SCHEMA)


def most_repeated_run(runs: Column) -> Column:
    """Return the first run with the highest ``length / period``, compared exactly, or null if there are no runs."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_repeats)


def summarize_runs(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``n_runs``, most repeated run, and digests of its runs and collapsed text.

    ``exponent_milli`` is that run's repeat count in thousandths. The run's four columns are null if there are no runs.
    """
    lines = F.transform(
        "runs",
        lambda run: F.concat(
            F.concat_ws(",", *(run[field] for field in RUN_FIELDS)), F.lit("\n")
        ),
    )
    runs_df = collapse_periodic_runs(documents.select("doc_id", "text")).withColumn(
        "run", most_repeated_run(F.col("runs"))
    )
    return runs_df.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "run.*",
        F.expr("1000 * run.length div run.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


@dataclass(frozen=True)
class _WordBatch:
    """The words of a batch of texts as one flat array, with per-text offsets."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        data, text_offsets = arrays.flatten_bytes(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        starts, ends = arrays.find_true_runs(in_word, text_offsets)
        values = arrays.binary_array(
            data[in_word], arrays.lengths_to_offsets(ends - starts)
        ).view(pa.string())
        return cls(values, np.searchsorted(starts, text_offsets))

    def symbols(self) -> np.ndarray:
        """Encode words as ids, with a terminator after each text. Only equal words in the same text share an id."""
        word_ids = self.values.dictionary_encode().indices.to_numpy().astype(np.int64)
        terminators = np.arange(len(self.offsets) - 1) << 32
        return np.insert(
            arrays.segment_ids(self.offsets) << 32 | word_ids + 1,
            self.offsets[1:],
            terminators,
        )

    def joined_without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Join each text's words with spaces, excluding the words in the given ranges."""
        size = len(self.values) + 1
        coverage = np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        )
        keep_indices = np.flatnonzero(coverage[:-1] == 0)
        return pc.binary_join(
            arrays.list_array(
                self.values.take(keep_indices),
                np.searchsorted(keep_indices, self.offsets),
            ),
            " ",
        )


def _find_periodic_runs(
    words: _WordBatch, min_words: int, min_repeats: int
) -> np.ndarray:
    """Return the starts (as word indices in the batch), lengths and periods of the runs, sorted by start and period.

    A run also yields maximal pairs at some multiples of its period. They share one span, so the smallest period is kept.
    """
    min_match_length = min_words - min_words // min_repeats
    period_by_span = {}
    for position, distance, match_length in find_maximal_pairs(
        words.symbols(), min_match_length, min_repeats - 1
    ):
        if (length := match_length + distance) >= min_words:
            period_by_span[position, length] = min(
                distance, period_by_span.get((position, length), distance)
            )
    start, length, period = (
        np.array([(*span, period) for span, period in period_by_span.items()], np.int64)
        .reshape(-1, 3)
        .T
    )
    text_ends = words.offsets[1:] + np.arange(len(words.offsets) - 1)
    return np.array([start - np.searchsorted(text_ends, start), length, period])[
        :, np.lexsort((period, start))
    ]
