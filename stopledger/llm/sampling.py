"""Size-bounded stratified sampling of labelled documents for classifier training."""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stopledger.llm.batches import sanitized_text
from stopledger.llm.columns import ROW_KEY, row_key, text_or_empty
from stopledger.workspace import stage

# Per-row overhead added to the text size, so that the byte budget also bounds the row count.
ROW_BYTES = 128
BUCKETS_PER_HALVING = 16
MAX_LABELS = 1_000


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    max_bytes: int,
    max_labels: int = MAX_LABELS,
) -> DataFrame:
    """Return ``text``, ``label`` and ``weight`` for a sample of whole documents within ``max_bytes``, covering every label.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are ignored, and duplicate rows count once.
    The byte budget is split equally across labels, and ``weight`` is the number of documents a sampled row represents.
    If nothing fits a label's budget, its shortest document is used; only these fallbacks can exceed ``max_bytes``.
    More than ``max_labels`` distinct labels suggests the wrong column was passed and raises ``ValueError``.
    Sampling is hash-based and independent of partitioning; sort by ``draw`` for a deterministic pseudo-random order.

    Documents are hashed into buckets of geometrically decreasing size, and whole buckets are selected while they fit.
    Selection needs only per-bucket totals, so only the sampled texts are shuffled.
    """
    sizes = documents.select(
        "doc_id",
        *row_key(),
        (F.octet_length(text_or_empty()) + ROW_BYTES).alias("bytes"),
    )
    row_hash = F.xxhash64(*ROW_KEY)
    bucket = F.floor(
        BUCKETS_PER_HALVING * F.log2(F.shiftrightunsigned(row_hash, 2) + 1)
    )
    valid_labels = labels.select("doc_id", "label").dropna().distinct()
    candidates = stage(
        sizes.distinct().join(valid_labels, "doc_id").withColumn("lot", bucket)
    )

    shortest = F.min(F.struct("bytes", row_hash.alias("draw"))).alias("shortest")
    bucket_stats = candidates.groupBy("label", "lot").agg(
        F.count("*").alias("rows"), F.sum("bytes").alias("bytes"), shortest
    )
    selected_buckets = _select_buckets_within_budget(
        bucket_stats.limit(64 * BUCKETS_PER_HALVING * (max_labels + 1)).collect(),
        max_bytes,
        max_labels,
    )
    schema = bucket_stats.select(
        "label",
        "lot",
        F.lit(0.0).alias("weight"),
        F.col("shortest.draw").alias("only_draw"),
    ).schema
    columns = {name: [row[name] for row in selected_buckets] for name in schema.names}
    weights = documents.sparkSession.createDataFrame(pa.table(columns), schema)

    sampled_keys = candidates.join(F.broadcast(weights), ["label", "lot"]).filter(
        F.coalesce("only_draw", row_hash) == row_hash
    )
    sampled_keys = F.broadcast(sampled_keys.select(*ROW_KEY, "label", "weight"))
    sample = (
        documents.select(*row_key(), "text")
        .join(sampled_keys, list(ROW_KEY))
        .distinct()
    )
    return sample.select(
        sanitized_text(), "label", "weight", F.xxhash64("label", *ROW_KEY).alias("draw")
    )


def _select_buckets_within_budget(
    buckets: list[Row], max_bytes: int, max_labels: int
) -> list[dict]:
    """Select the buckets to sample. If ``only_draw`` is set, only the document with that hash is sampled from one."""
    by_label = defaultdict(list)
    for bucket in sorted(buckets):
        by_label[bucket.label].append(bucket)
    if len(by_label) > max_labels:
        raise ValueError(
            f"More than {max_labels} different labels; is this the right column?"
        )
    selected = []
    for label, label_buckets in by_label.items():
        remaining_bytes, within_budget, total_rows = (
            max_bytes // len(by_label),
            [],
            sum(bucket.rows for bucket in label_buckets),
        )
        for bucket in label_buckets:
            if bucket.bytes <= remaining_bytes:
                remaining_bytes -= bucket.bytes
                within_budget.append(bucket)
        if within_budget:
            weight = total_rows / sum(bucket.rows for bucket in within_budget)
            selected += [
                {"label": label, "lot": bucket.lot, "weight": weight, "only_draw": None}
                for bucket in within_budget
            ]
        else:
            bucket = min(label_buckets, key=lambda bucket: bucket.shortest)
            selected.append(
                {
                    "label": label,
                    "lot": bucket.lot,
                    "weight": float(total_rows),
                    "only_draw": bucket.shortest.draw,
                }
            )
    return selected
