"""Queries that run each operator on a full table with production parameters, given a session and a data directory.

The results are reports with one row per document. Texts and ids in the operator output are replaced by digests.
"""

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopledger.llm.bpe import BytePairCodec
from stopledger.llm.columns import text_or_empty
from stopledger.llm.exact_dedup import mark_exact_duplicates, normalized_text
from stopledger.llm.filter_audit import audit_filters, standard_filters
from stopledger.llm.jaccard import JaccardJoin
from stopledger.llm.language import fit_language_model
from stopledger.llm.line_dedup import drop_repeated_lines
from stopledger.llm.mixing import cyclic_weights, plan_mix
from stopledger.llm.quality_classifier import fit_rule_ensemble
from stopledger.llm.quality_rules import apply_quality_rules
from stopledger.llm.suffix_dedup import remove_repeated_passages
from stopledger.llm.tables import read_corpus_table
from stopledger.llm.top_k import quantize_vectors, top_k
from stopledger.llm.toxicity import fit_toxicity

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
VOCABULARY_FILE = "word_bpe_49k.json"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and list its offending sentences. One fifth of the labels is held out."""
    documents = _read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = fit_toxicity(
        documents, _read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return model.score(documents).select(
        "doc_id", held_out, "score", "predicted", "offending"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those with Jaccard similarity >= 0.9 on three-word shingles."""
    return JaccardJoin.of(
        _read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    ).components()


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-confidence predictions. One third of the documents is held out."""
    documents = _read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = fit_language_model(documents.filter(~held_out))
    return model.identify(documents).select(
        "doc_id", held_out, "lang_pred", "score", "rejected"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which documents pass the base rules and retain enough words after per-source boilerplate removal."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    result_cols = (
        "base_failed",
        "kept",
        "depleted",
        "n_boilerplate_lines",
        "n_boilerplate_words",
    )
    return apply_quality_rules(_read_documents(spark, data_dir), host="source").select(
        "doc_id", *count_cols, *result_cols
    )


def token_digests(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    codec = load_codec(tokenizer_dir)
    return codec.encode(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.arrow_udf(_hash_token_ids, "string")("token_ids").alias("ids_sha256"),
        F.sha2(codec.decoded("token_ids"), 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be high quality. One third of the labels is held out."""
    documents = _read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = fit_rule_ensemble(
        documents, _read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return model.score(documents).select("doc_id", held_out, "score", "predicted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    documents = _read_documents(spark, data_dir)
    plan = plan_mix(documents, cyclic_weights(documents, SOURCE_WEIGHT_CYCLE))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans removed from each document when all repeated passages of at least 200 bytes are dropped."""
    byte_length = F.octet_length(text_or_empty()).cast("bigint")
    return remove_repeated_passages(
        _read_documents(spark, data_dir), min_bytes=200
    ).select(
        "doc_id",
        byte_length.alias("n_bytes"),
        (byte_length - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "spans",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors by inner product for every 50th vector, after quantizing to steps of 1/256."""
    vectors = quantize_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), scale=256
    )
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines dropped per document when lines of 40+ characters in 5+ documents are kept in only one of them."""
    deduplicated = drop_repeated_lines(
        _read_documents(spark, data_dir), min_characters=40, min_documents=5
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by whitespace-normalized text and report each group's retained document and size."""
    documents = _read_documents(spark, data_dir).withColumn(
        "text_sha256", F.sha2(normalized_text(), 256)
    )
    return mark_exact_duplicates(documents).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count removals per language for every ordering of five filters, breaking out good and toxic documents."""
    flag_cols = (F.col("quality") == 1).alias("good_lost"), (F.col("toxic") == 1).alias(
        "toxic_lost"
    )
    label_flags = read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", *flag_cols
    )
    return audit_filters(
        _read_documents(spark, data_dir),
        standard_filters(),
        F.coalesce("lang", F.lit("")),
        label_flags,
    )


def load_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the production vocabulary from ``tokenizer_dir``, or from the ``TOKENIZER_DIR`` environment variable."""
    return BytePairCodec.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", F.col(column).alias("label")
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of == fold).alias("held_out")


def _hash_token_ids(lists: pa.Array) -> pa.Array:
    """Return the SHA-256 of each token id list, encoded as little-endian unsigned 32-bit integers."""
    return pa.array(
        [
            hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
            for ids in lists
        ],
        pa.string(),
    )
