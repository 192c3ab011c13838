"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a session, the output of the previous stage and the data directory. Every stage except the last
preserves its input columns, including any extra ones. Empty input produces empty output. Texts are never truncated,
regardless of length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopledger.llm.jaccard import drop_near_duplicates
from stopledger.llm.language import fit_language_model
from stopledger.llm.line_dedup import drop_repeated_lines
from stopledger.llm.mixing import cyclic_weights, mix_sources
from stopledger.llm.queries import SOURCE_WEIGHT_CYCLE, load_codec
from stopledger.llm.tables import read_corpus_table
from stopledger.workspace import stage


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that a language model trained on the corpus's ``lang`` column cannot classify with confidence.

    Texts that are null or contain no letters are dropped. A null ``lang`` only excludes a document from training; if
    all are null, the model has no languages and every document is dropped. A language is learned even if all its
    texts are very long. Ties fall below the confidence threshold. Duplicate rows are kept or dropped together.
    """
    predictions_df = fit_language_model(docs).identify(
        _select_with_row_struct(docs, "text")
    )
    return predictions_df.filter(~F.col("rejected")).select("row.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long lines shared by many documents, keeping each in one document, and update ``n_chars``.

    A document that loses all its lines is dropped. One that loses none is unchanged, even if its text is null.
    Duplicate rows count as one document and receive the same edits.
    """
    deduped_df = drop_repeated_lines(
        _select_with_row_struct(docs, "doc_id", "text")
    ).filter("n_dropped < n_lines")
    updated = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        updated = updated.withField(
            "n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    return deduped_df.select(
        F.when(F.col("n_dropped") > 0, updated).otherwise(F.col("row")).alias("row")
    ).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each cluster of documents that share 80% of their five-word shingles.

    Duplicate rows are reduced to one. Texts with no words belong to no cluster and are all kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample and downsample documents to match source weights that cycle through 5, 2, 1, with the null source last.

    Copies keep their ``doc_id``. Duplicate rows are counted separately and get the same number of copies. Very long
    texts are copied or dropped whole, and texts with no words are sampled at their source's rate like any other.
    """
    weights = cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    return mix_sources(
        _select_with_row_struct(docs, "doc_id", "text", "source"), weights
    ).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``source``, ``token_ids``, ``n_tokens`` and the ``decoded`` text.

    A null or empty text has no tokens. Duplicate rows, such as upsampled copies, each produce an output row.
    """
    n_tokens = F.size("token_ids").cast("bigint").alias("n_tokens")
    return (
        load_codec()
        .round_trip(docs)
        .select("doc_id", "source", "token_ids", n_tokens, "decoded")
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encoding", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs


def _select_with_row_struct(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select an operator's inputs, plus a ``row`` struct of all columns so its outputs cannot overwrite them."""
    return docs.select(*required_cols, F.struct("*").alias("row"))
