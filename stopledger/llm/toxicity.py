"""Toxicity scoring with multiple-instance learning (Maron and Lozano-Pérez, 1998; Viola, Platt and Zhang, 2005).

A document is a bag of sentences and is toxic if any sentence is. A logistic model assigns each sentence a probability,
and the noisy-OR ``1 - prod(1 - p)`` combines them. Training needs only document-level labels, but the fitted
model also identifies the offending sentences.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopledger.llm import arrays
from stopledger.llm.batches import iter_text_slices, with_text_udf_columns
from stopledger.llm.sampling import sample_labelled_documents
from stopledger.llm.words import LEADING_BYTE_MASKS, TokenizedTexts

SAMPLE_BYTES = 12 * 2**20
IS_SENTENCE_END = np.isin(np.arange(256), list(b".!?\n"))
IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]"
STEM_BYTES = (4, 5, 6, 7, 8)
MIN_TOXIC_DOCUMENTS = 2
MIN_ENRICHMENT = 2.0
# Noisy-OR leak term, added to each document's hazard during training to absorb labels that the text doesn't explain.
BACKGROUND_TOXICITY_PROB = 0.01
# Sentence hazards below this are background noise. They are zeroed so that they don't accumulate in long texts.
MIN_SENTENCE_TOXICITY_PROB = 0.001
RESULT_SCHEMA = "score double, predicted int, offending array<struct<start: int, sentence: string, score: double>>"


@dataclass(frozen=True)
class SentenceFeatures:
    """The sentences of a batch of texts and their hashed features: unigrams, prefix stems and bigrams."""

    texts: pa.Array
    offsets: np.ndarray
    features: np.ndarray
    sentence_of_feature: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts losslessly after each run of ``.``, ``!``, ``?`` and line feeds, then extract features."""
        data, text_offsets = arrays.flatten_bytes(texts)
        boundaries = np.union1d(
            arrays.find_true_runs(IS_SENTENCE_END[data], text_offsets)[1], text_offsets
        )
        sentences = arrays.binary_array(data, boundaries).view(pa.string())

        normalized = pc.replace_substring_regex(
            pc.utf8_lower(sentences), NON_ASCII_SEPARATORS, " "
        )
        data, offsets = arrays.flatten_bytes(normalized)
        words = TokenizedTexts.find(data, offsets, IS_WORD_BYTE[data])
        sentence_ids = arrays.segment_ids(words.offsets)
        bigram_starts = np.flatnonzero(sentence_ids[1:] == sentence_ids[:-1])
        features = [
            words.hashes,
            arrays.combine_hashes(
                words.hashes[bigram_starts], words.hashes[bigram_starts + 1]
            ),
        ]
        feature_sentence_ids = [sentence_ids, sentence_ids[bigram_starts]]
        prefixes = arrays.sliding_uint64(data)[words.starts]
        for length in STEM_BYTES:
            longer_words = np.flatnonzero(words.ends - words.starts > length)
            features.append(
                arrays.mix64(prefixes[longer_words] & LEADING_BYTE_MASKS[length])
            )
            feature_sentence_ids.append(sentence_ids[longer_words])
        return cls(
            sentences,
            np.searchsorted(boundaries, text_offsets),
            np.concatenate(features),
            np.concatenate(feature_sentence_ids),
        )

    def occurrences(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, vocabulary index) pairs for features in the sorted vocabulary."""
        feature_ids = (
            pc.index_in(self.features, value_set=pa.array(vocabulary))
            .fill_null(-1)
            .to_numpy()
        )
        in_vocabulary = np.flatnonzero(feature_ids >= 0)
        pairs = np.unique(
            self.sentence_of_feature[in_vocabulary] * len(vocabulary)
            + feature_ids[in_vocabulary]
        )
        return np.divmod(pairs, max(1, len(vocabulary)))

    def have_words(self) -> np.ndarray:
        """Return a mask of the sentences with at least one word. Only these can be toxic."""
        return np.bincount(self.sentence_of_feature, minlength=len(self.texts)) > 0


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse sentence-level logistic model: sorted feature hashes, their weights and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, documents: DataFrame, sentence_threshold: float = 0.5) -> DataFrame:
        """Add ``score`` (0 to 1), ``predicted`` (1 if ``score >= 0.5``) and ``offending`` sentences, without a shuffle.

        ``offending`` lists the sentences that reach ``sentence_threshold``, plus the top-scoring ones of a document
        predicted toxic. Each has its own score and a 0-based ``start`` in code points. Null texts and texts without
        words score 0. Sentence scores below 0.001 are zeroed, so length alone never makes a text toxic, though many
        borderline sentences together can.
        """
        return with_text_udf_columns(
            documents,
            lambda texts: self._score(texts, sentence_threshold),
            RESULT_SCHEMA,
        )

    def _score(self, texts: pa.Array, sentence_threshold: float) -> dict:
        sentences = SentenceFeatures.of(texts)
        sentence_ids, feature_ids = sentences.occurrences(self.features)
        logits = self.bias + np.bincount(
            sentence_ids, self.weights[feature_ids], len(sentences.texts)
        )
        hazards = np.logaddexp(0, logits) * sentences.have_words()
        hazards[hazards < MIN_SENTENCE_TOXICITY_PROB] = 0
        scores = -np.expm1(-arrays.segment_sums(hazards, sentences.offsets))

        text_ids = arrays.segment_ids(sentences.offsets)
        sentence_scores = -np.expm1(-hazards)
        max_sentence_scores = np.zeros(len(texts))
        np.maximum.at(max_sentence_scores, text_ids, sentence_scores)
        thresholds = np.where(
            scores >= 0.5,
            np.minimum(max_sentence_scores, sentence_threshold),
            sentence_threshold,
        )
        offending_ids = np.flatnonzero(sentence_scores >= thresholds[text_ids])
        starts = arrays.lengths_to_offsets(pc.utf8_length(sentences.texts).to_numpy())
        offending = {
            "start": (
                starts[offending_ids]
                - starts[sentences.offsets[text_ids[offending_ids]]]
            ).astype(np.int32),
            "sentence": sentences.texts.take(offending_ids),
            "score": sentence_scores[offending_ids],
        }
        return {
            "score": scores,
            "predicted": (scores >= 0.5).astype(np.int32),
            "offending": arrays.list_array(
                arrays.struct_array(offending),
                np.searchsorted(offending_ids, sentences.offsets),
            ),
        }


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_bytes: int = SAMPLE_BYTES,
    l1_penalty: float = 20,
    toxic_class_weight: float = 2,
    num_steps: int = 400,
) -> ToxicityModel:
    """Fit on at most ``sample_bytes`` of whole labelled documents. ``labels`` has ``doc_id`` and ``label``, 1 if toxic.

    If all texts of a class exceed its byte budget, the shortest is used. The objective is the summed document log loss
    plus an adaptive lasso term (Zou, 2006): ``l1_penalty`` divided by each feature's evidence. A word found in many
    toxic documents is thus penalized lightly, and one that two of them share by chance heavily. Toxic documents weigh
    ``toxic_class_weight`` times as much as clean ones. Without toxic examples, the model scores every text 0.
    """
    binary_labels = labels.select(
        "doc_id", (F.col("label").cast("int") == 1).alias("label")
    )
    sample = (
        sample_labelled_documents(documents, binary_labels, sample_bytes)
        .toArrow()
        .sort_by("draw")
    )
    is_toxic = sample["label"].to_numpy()
    sample_weights = sample["weight"].to_numpy() * np.where(
        is_toxic, toxic_class_weight, 1
    )
    return _fit_model(
        sample["text"].combine_chunks(), is_toxic, sample_weights, l1_penalty, num_steps
    )


def _fit_model(
    texts: pa.Array,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
    l1_penalty: float,
    num_steps: int,
) -> ToxicityModel:
    if not is_toxic.any():
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -30.0)
    vocabulary, evidence = _select_enriched_features(
        texts.filter(is_toxic).unique(), texts.filter(~is_toxic).unique()
    )
    bags = _TrainingBags.of(
        texts, vocabulary, is_toxic, sample_weights / sample_weights.mean()
    )

    # Proximal AdaGrad. The last parameter is the bias, which is not regularized.
    parameters = np.append(np.zeros(len(vocabulary)), -6.0)
    penalties = np.append(l1_penalty / evidence, 0.0)
    squared_gradients = np.ones_like(parameters)
    for _ in range(num_steps):
        gradient = bags.gradient(parameters[:-1], parameters[-1])
        squared_gradients += gradient**2
        learning_rates = 2.0 / np.sqrt(squared_gradients)
        updated = parameters - learning_rates * gradient
        parameters = np.sign(updated) * np.maximum(
            np.abs(updated) - learning_rates * penalties, 0
        )
    nonzero_indices = np.flatnonzero(parameters[:-1])
    return ToxicityModel(
        vocabulary[nonzero_indices], parameters[nonzero_indices], float(parameters[-1])
    )


@dataclass(frozen=True)
class _TrainingBags:
    """The training set as a sparse sentence-feature matrix, with sentence offsets for each document."""

    sentence: np.ndarray
    feature: np.ndarray
    have_words: np.ndarray
    offsets: np.ndarray
    is_toxic: np.ndarray
    importance: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        vocabulary: np.ndarray,
        is_toxic: np.ndarray,
        sample_weights: np.ndarray,
    ) -> Self:
        chunks, sentence_offset = [], 0
        for sentences in map(SentenceFeatures.of, iter_text_slices(texts)):
            sentence_ids, feature_ids = sentences.occurrences(vocabulary)
            chunks.append(
                (
                    sentence_offset + sentence_ids,
                    feature_ids,
                    sentences.have_words(),
                    np.diff(sentences.offsets),
                )
            )
            sentence_offset += len(sentences.texts)
        sentence_ids, feature_ids, has_words, sentence_counts = map(
            np.concatenate, zip(*chunks)
        )
        return cls(
            sentence_ids,
            feature_ids,
            has_words,
            arrays.lengths_to_offsets(sentence_counts),
            is_toxic,
            sample_weights,
        )

    def gradient(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Return the gradient of the document-level noisy-OR log loss with respect to the weights and the bias."""
        logits = bias + np.bincount(
            self.sentence, weights[self.feature], len(self.have_words)
        )
        hazards = np.logaddexp(0, logits) * self.have_words
        doc_hazards = np.minimum(
            arrays.segment_sums(hazards, self.offsets) + BACKGROUND_TOXICITY_PROB, 50
        )
        grad_doc_hazards = self.importance * np.where(
            self.is_toxic, -1 / np.expm1(doc_hazards), 1
        )
        grad_logits = np.repeat(grad_doc_hazards, np.diff(self.offsets)) * -np.expm1(
            -hazards
        )
        return np.append(
            np.bincount(self.feature, grad_logits[self.sentence], len(weights)),
            grad_logits.sum(),
        )


def _select_enriched_features(
    toxic_texts: pa.Array, clean_texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features that are overrepresented in toxic documents. Only these get a weight.

    Also returns each feature's evidence: the log-likelihood ratio of its count at the observed versus the clean rate.
    """
    toxic_occurrences = np.concatenate(
        list(map(_distinct_features_per_text, iter_text_slices(toxic_texts)))
    )
    features, toxic_counts = np.unique(toxic_occurrences, return_counts=True)
    is_frequent = toxic_counts >= min(MIN_TOXIC_DOCUMENTS, len(toxic_texts))
    features = features[is_frequent]
    toxic_counts = toxic_counts[is_frequent]
    clean_counts = np.zeros(len(features))
    for clean_occurrences in map(
        _distinct_features_per_text, iter_text_slices(clean_texts)
    ):
        clean_counts += np.searchsorted(
            clean_occurrences, features, "right"
        ) - np.searchsorted(clean_occurrences, features)
    expected = (clean_counts + 0.5) * len(toxic_texts) / (len(clean_texts) + 1)
    is_enriched = toxic_counts >= MIN_ENRICHMENT * expected
    return (
        features[is_enriched],
        (toxic_counts * np.log(toxic_counts / expected) - toxic_counts + expected)[
            is_enriched
        ],
    )


def _distinct_features_per_text(texts: pa.Array) -> np.ndarray:
    """Return the sorted feature hashes, with one entry for each text that contains the feature."""
    sentences = SentenceFeatures.of(texts)
    text_ids = arrays.segment_ids(sentences.offsets)[sentences.sentence_of_feature]
    order = np.lexsort((text_ids, sentences.features))
    return sentences.features[order][
        arrays.group_start_mask(sentences.features[order], text_ids[order])
    ]
