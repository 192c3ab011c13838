"""Language identification from averaged embeddings of hashed subwords (Joulin et al., 2017).

A text's subwords are the character 1- to 4-grams of its lowercased words, including word boundaries. Their
embeddings are averaged and a linear softmax classifier predicts the language. Temperature scaling (Guo et al., 2017)
on held-out documents calibrates the softmax output into a probability, which is used to accept or reject a text.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopledger.llm import arrays
from stopledger.llm.batches import iter_text_slices, with_text_udf_columns
from stopledger.llm.sampling import MAX_LABELS, sample_labelled_documents

UNDETERMINED = "und"
SAMPLE_BYTES = 4 * 2**20
MIN_CONFIDENCE = 0.6
MAX_SUBWORD_LENGTH = 4
BUCKET_BITS = 18
NO_SUBWORD = 0
FIBONACCI_FACTOR = np.uint32(0x9E3779B1)
SNIPPET_LETTERS = 64
SNIPPETS_PER_STEP = 32
CALIBRATION_DIVISOR = 5


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: embeddings per hash bucket, softmax layer weights and calibration parameters.

    The logits of a text with ``n`` subwords are multiplied by ``sharpness * n / (n + half_length)``, since an
    average over a few subwords is less reliable than one over many.
    """

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_length: float = 0.0

    def identify(
        self, documents: DataFrame, min_confidence: float = MIN_CONFIDENCE
    ) -> DataFrame:
        """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected``, without a shuffle.

        A text is rejected if its score is below ``min_confidence``; ``lang_pred`` still holds the top prediction,
        with ties broken by name. A text that is null or has no letters is labelled ``und``, scores 0 and is
        rejected. The same applies to every text if the model had no training data.
        """
        labels = pa.array([*self.languages, UNDETERMINED])

        def predict_batch(texts: pa.Array) -> dict:
            logits, counts = self.logits(*hash_subwords(texts))
            predictions = np.full(len(texts), len(self.languages))
            scores = np.zeros(len(texts))
            if self.languages:
                probabilities = self.calibrated(logits[counts > 0], counts[counts > 0])
                predictions[counts > 0], scores[counts > 0] = probabilities.argmax(
                    1
                ), probabilities.max(1)
            rejected = (scores < min_confidence) | (predictions == len(self.languages))
            return {
                "lang_pred": labels.take(predictions),
                "score": scores,
                "rejected": rejected,
            }

        return with_text_udf_columns(
            documents, predict_batch, "lang_pred string, score double, rejected boolean"
        )

    def logits(
        self, buckets: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the raw logits and subword count for each segment of the ``hash_subwords`` output."""
        counts = arrays.segment_sums(
            (buckets != NO_SUBWORD).sum(0, dtype=np.int8), offsets, np.int64
        )
        sums = np.zeros((len(counts), self.embeddings.shape[1]))
        for start in range(0, buckets.shape[1], 2**17):
            chunk = buckets[:, start : start + 2**17]
            position_sums = sum(self.embeddings.take(row, axis=0) for row in chunk)
            sums += arrays.segment_sums(
                position_sums, np.clip(offsets - start, 0, chunk.shape[1]), np.float64
            )
        return sums / np.maximum(counts, 1)[:, None] @ self.output, counts

    def calibrated(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of each language for texts with at least one subword."""
        return _softmax(
            logits * (self.sharpness * counts / (counts + self.half_length))[:, None]
        )


def fit_language_model(
    documents: DataFrame,
    *,
    sample_bytes: int = SAMPLE_BYTES,
    max_languages: int = MAX_LABELS,
    dimensions: int = 16,
    steps: int = 1_500,
    learning_rate: float = 1.0,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on at most ``sample_bytes`` of whole documents, split equally among the values of ``lang``.

    Every language is represented: if all of its texts exceed its byte budget, the shortest is included in full.
    Raises an error if there are more than ``max_languages``. Documents with a null ``lang`` or ``doc_id``, or with
    no letters, are ignored. Every fifth sampled document of each language is held out for calibration.
    """
    labels = documents.select("doc_id", F.col("lang").alias("label"))
    sample = sample_labelled_documents(
        documents.filter(F.col("text").rlike(r"\p{L}")),
        labels,
        sample_bytes,
        max_languages,
    )
    sample = sample.toArrow().sort_by([("label", "ascending"), ("draw", "ascending")])
    if not sample.num_rows:
        return LanguageModel(
            [], np.zeros((2**BUCKET_BITS, 1), np.float32), np.zeros((1, 0))
        )
    languages, first_indices, label_ids = np.unique(
        sample["label"].to_numpy(), return_index=True, return_inverse=True
    )
    parts = [
        hash_subwords(texts)
        for texts in iter_text_slices(sample["text"].combine_chunks())
    ]
    buckets = np.concatenate([buckets for buckets, _ in parts], axis=1)
    offsets = arrays.lengths_to_offsets(
        np.concatenate([np.diff(offsets) for _, offsets in parts])
    )
    held_out = (
        np.arange(len(label_ids)) - first_indices[label_ids]
    ) % CALIBRATION_DIVISOR == CALIBRATION_DIVISOR - 1

    rng = np.random.default_rng(seed)
    # Initialize embeddings to zero so that subwords unseen in training don't favor any language.
    embeddings = np.zeros((2**BUCKET_BITS, dimensions), np.float32)
    output_weights = rng.normal(0, 1, (dimensions, len(languages))).astype(np.float32)
    probabilities = _sampling_probabilities(
        label_ids[~held_out], np.diff(offsets)[~held_out]
    )
    for step, batch in enumerate(
        rng.choice(
            np.flatnonzero(~held_out), (steps, SNIPPETS_PER_STEP), p=probabilities
        )
    ):
        snippets = _sample_snippets(buckets, offsets[batch], offsets[batch + 1], rng)
        _sgd_step(
            embeddings,
            output_weights,
            snippets,
            label_ids[batch],
            learning_rate * (1 - step / steps),
        )
    if len(languages) < dimensions:
        # Both layers are linear, so their product gives the same scores with fewer parameters per subword.
        embeddings = embeddings @ output_weights
        output_weights = np.eye(len(languages))
    model = LanguageModel(languages.tolist(), embeddings, output_weights)
    return _calibrate(
        model,
        buckets,
        offsets[:-1][held_out],
        np.diff(offsets)[held_out],
        label_ids[held_out],
        rng,
    )


def hash_subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the subword hash buckets by length (rows) and position (columns), and the offsets of the texts."""
    lowered = pc.utf8_lower(texts)
    joined = " ".join(["", *lowered.to_pylist(), " " * MAX_SUBWORD_LENGTH])
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    is_letter = np.strings.isalpha(code_points.view("U1"))
    code_points = np.where(is_letter, code_points, np.uint32(ord(" ")))
    offsets = arrays.lengths_to_offsets(pc.utf8_length(lowered).to_numpy() + 1)

    size = offsets[-1]
    buckets = np.empty((MAX_SUBWORD_LENGTH, size), np.int32)
    hashes = np.zeros(size, np.uint32)
    inside_word = is_letter[:size]
    for char_index in range(MAX_SUBWORD_LENGTH):
        hashes = (
            (hashes >> np.uint32(15))
            ^ hashes
            ^ code_points[char_index : char_index + size]
        ) * FIBONACCI_FACTOR
        if char_index == 1:
            inside_word = inside_word | is_letter[1 : 1 + size]
        elif char_index > 1:
            inside_word = (
                inside_word & is_letter[char_index - 1 : char_index - 1 + size]
            )
        buckets[char_index] = (
            np.maximum(hashes >> np.uint32(32 - BUCKET_BITS), 1) * inside_word
        )
    return buckets, offsets


def _sampling_probabilities(label_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each text's sampling probability.

    Languages are weighted by the square root of their character count, not by their number of texts.
    """
    weights = (np.sqrt(np.bincount(label_ids, lengths)) / np.bincount(label_ids))[
        label_ids
    ]
    return weights / weights.sum()


def _sample_snippets(
    buckets: np.ndarray, starts: np.ndarray, ends: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return the subwords of a random span of each text. Training on short spans helps classify short texts."""
    snippet_starts = rng.integers(
        starts, np.maximum(starts, ends - SNIPPET_LETTERS), endpoint=True
    )
    positions = snippet_starts[:, None] + np.arange(SNIPPET_LETTERS)
    snippets = buckets.take(positions, axis=1, mode="clip") * (
        positions < ends[:, None]
    )
    return np.concatenate(snippets, axis=1)


def _sgd_step(
    embeddings: np.ndarray,
    output_weights: np.ndarray,
    snippets: np.ndarray,
    label_ids: np.ndarray,
    learning_rate: float,
) -> None:
    """Apply one in-place stochastic gradient descent step on the cross-entropy loss of the snippets."""
    rows, cols = np.nonzero(snippets)
    counts = np.maximum(np.bincount(rows, minlength=len(snippets)), 1).astype(
        np.float32
    )[:, None]
    hidden = embeddings.take(snippets, axis=0).sum(1) / counts
    logit_grads = _softmax(hidden @ output_weights)
    logit_grads[np.arange(len(label_ids)), label_ids] -= 1
    embedding_updates = logit_grads @ output_weights.T * (learning_rate / counts)
    output_weights -= learning_rate * hidden.T @ logit_grads / len(label_ids)
    flat_indices = snippets[rows, cols][:, None] * embeddings.shape[1] + np.arange(
        embeddings.shape[1]
    )
    np.subtract.at(
        embeddings.reshape(-1),
        flat_indices.reshape(-1),
        embedding_updates[rows].reshape(-1),
    )


def _calibrate(
    model: LanguageModel,
    buckets: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    label_ids: np.ndarray,
    rng: np.random.Generator,
) -> LanguageModel:
    """Grid search for the scaling that minimizes log loss on the full texts and on excerpts of varying length."""
    excerpt_lengths = np.minimum(
        lengths, np.ceil(lengths ** rng.uniform(0.2, 1, (4, len(lengths))))
    ).astype(np.int64)
    starts = np.append(
        starts, starts + rng.integers(0, lengths - excerpt_lengths, endpoint=True)
    )
    lengths = np.append(lengths, excerpt_lengths)
    label_ids = np.tile(label_ids, len(excerpt_lengths) + 1)
    logits, counts = model.logits(
        buckets[:, arrays.concat_ranges(starts, lengths)],
        arrays.lengths_to_offsets(lengths),
    )
    logits, label_ids, counts = (
        logits[counts > 0],
        label_ids[counts > 0],
        counts[counts > 0],
    )
    if not len(label_ids):
        return model
    # Platt's smoothed targets keep the scaling finite when every text is classified correctly.
    targets = (np.eye(len(model.languages))[label_ids] * len(label_ids) + 1) / (
        len(label_ids) + len(model.languages)
    )
    candidates = [
        replace(model, sharpness=float(sharpness), half_length=float(half_length))
        for sharpness in np.geomspace(1 / 16, 16, 25)
        for half_length in np.geomspace(4, 1024, 9)
    ]
    return min(
        candidates,
        key=lambda candidate: -(
            targets * np.log(candidate.calibrated(logits, counts) + 1e-300)
        ).sum(),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(1, keepdims=True))
    return exp_logits / exp_logits.sum(1, keepdims=True)
