"""Resample sources to target mixture weights using only Spark expressions.

Each source gets a target word count, which determines its sampling rate. A document is emitted ``floor(rate)`` times,
plus once more with probability equal to the rate's fractional part. That extra copy is decided by a hash of the
document, so results are deterministic regardless of partitioning. Sources stay in DataFrames throughout, so there
can be as many sources as documents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopledger.llm.columns import row_key, temp_column_name, text_or_empty, word_count
from stopledger.operators.sequences import with_position
from stopledger.operators.skew import broadcast_if_small
from stopledger.workspace import stage_with_metrics

MAX_EPOCHS = 3.0


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = (
        documents.select("source")
        .distinct()
        .withColumn("is_null", F.col("source").isNull())
    )
    weight = F.get(
        F.lit([float(weight) for weight in cycle]),
        ((F.col("position") - 1) % len(cycle)).cast("int"),
    )
    return with_position(sources, ["is_null", "source"]).select(
        "source", weight.alias("weight")
    )


def mix_sources(documents: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Return the mixed corpus, with one row per planned copy. ``options`` are passed to ``plan_mix``."""
    return explode_copies(plan_mix(documents, weights, **options))


def explode_copies(plan: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 1-based ``copy_no``."""
    copy_numbers = F.when(F.col("copies") > 0, F.sequence(F.lit(1), F.col("copies")))
    return plan.withColumn("copy_no", F.explode(copy_numbers))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    *,
    total_share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size`` in words and its ``copies``, and its source's ``source_size`` and ``target``.

    A budget of ``total_share`` times the total word count is split among sources by their ``weight`` in ``weights``.
    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed by weight. A null
    source is treated like any other. A source with no positive weight or no words gets target 0 and no copies.
    Duplicate rows each count toward the size and get the same number of copies.

    All other documents are sampled independently, so a source meets its target in expectation, with a standard
    deviation of ``sqrt(f * (1 - f) * sum(size ** 2))`` where ``f`` is the rate's fractional part. The relative error
    is small for a large source, but can be large for one dominated by a few very long texts.
    """
    size = word_count(text_or_empty())
    mix_col = temp_column_name(documents, "mix")
    rates, source_count = _compute_sampling_rates(
        documents.select("source", size.alias("size")), weights, total_share, max_epochs
    )
    rate_lookup = broadcast_if_small(
        rates.select(F.struct("*").alias(mix_col)), source_count
    )
    source_stats = F.col(mix_col)
    joined = documents.withColumn("size", size).join(
        rate_lookup, F.col("source").eqNullSafe(source_stats["source"]), "left"
    )
    output_columns = {
        "source_size": source_stats["source_size"],
        "target": source_stats["target"],
        "copies": _sample_copy_count(source_stats["rate"], seed),
    }
    return joined.withColumns(output_columns).drop(mix_col)


def _compute_sampling_rates(
    sizes: DataFrame, weights: DataFrame, total_share: float, max_epochs: float
) -> tuple[DataFrame, int]:
    """Return ``source_size``, ``target`` and ``rate`` for each ``source``, along with the number of sources."""
    combined = sizes.select("source", "size").unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    )
    weight = F.greatest(F.max("weight").cast("double"), F.lit(0.0))
    sources = combined.groupBy("source").agg(
        F.sum("size").alias("source_size"), weight.alias("weight")
    )
    sources = sources.dropna(subset="source_size")
    sources, metrics = stage_with_metrics(
        sources, words=F.sum("source_size"), count=F.count("weight")
    )
    budget = total_share * (metrics["words"] or 0)
    cap = max_epochs * F.col("source_size")

    # Water-filling: increase the words per unit of weight until no additional source reaches its cap.
    words_per_weight = 0.0
    while True:
        is_capped = words_per_weight * F.col("weight") >= cap
        aggregations = F.sum(F.when(is_capped, F.col("source_size"))), F.sum(
            F.when(~is_capped, F.col("weight"))
        )
        capped_size, uncapped_weight = sources.agg(*aggregations).first()
        if (
            not uncapped_weight
            or (
                next_words_per_weight := (budget - max_epochs * (capped_size or 0))
                / uncapped_weight
            )
            <= words_per_weight
        ):
            break
        words_per_weight = next_words_per_weight
    targets = sources.select(
        "source",
        "source_size",
        F.least(words_per_weight * F.col("weight"), cap).alias("target"),
    )
    rate = F.least(
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)), F.lit(max_epochs)
    )
    return targets.withColumn("rate", rate), metrics["count"]


def _sample_copy_count(rate: Column, seed: int) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("bigint"), row_key()[0]), 11)
        / 2.0**53
    )
    return (F.floor(rate) + (uniform < rate - F.floor(rate)).cast("int")).cast("int")
