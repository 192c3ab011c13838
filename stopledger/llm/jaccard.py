"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

Documents with identical shingles are deduplicated into one set. The sets are partitioned into candidate components
(``islands``) without pairwise comparisons. A metric-space join within those components then finds every similar
pair (``regions``, ``pivots``). Results are neither capped nor sampled; shingles and sets are compared by 64-bit
hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopledger.llm import columns
from stopledger.llm.batches import (
    limit_arrow_batch_size,
    iter_row_slices,
    sanitized_text,
)
from stopledger.llm.columns import ROW_KEY, ROW_KEY_SCHEMA
from stopledger.llm.islands import SIGNATURES_PER_TASK, find_candidate_components
from stopledger.llm.regions import LOAD_PER_TASK, join_regions
from stopledger.llm.shingles import ShingleSets
from stopledger.operators.components import connected_components
from stopledger.operators.skew import broadcast_if_small
from stopledger.workspace import stage, stage_with_count, stage_with_metrics

SHINGLE_WORDS = 5
THRESHOLD = 0.8


@dataclass(frozen=True)
class JaccardJoin:
    """A prepared similarity join, holding each document's set ID and the shingles of the candidate sets.

    Text is split into words on ASCII whitespace, with A to Z lowercased. A document's set holds its distinct
    shingles; a text shorter than one shingle is treated as a single shingle. A text without words, including null,
    has an empty set and matches nothing. Two documents match if their similarity is at least the threshold.
    """

    profiles: DataFrame
    sets: DataFrame
    threshold: Fraction
    load_per_task: int

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        threshold: float = THRESHOLD,
        *,
        load_per_task: int = LOAD_PER_TASK,
        signatures_per_task: int = SIGNATURES_PER_TASK,
    ) -> Self:
        """Prepare the join, treating ``threshold`` as an exact decimal with up to six places.

        ``load_per_task`` and ``signatures_per_task`` only control task size and never change the result.
        """
        exact_threshold = Fraction(round(threshold * 10**6), 10**6)
        if not 0 < exact_threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a shingle needs a word."
            )
        limit_arrow_batch_size(documents.sparkSession)
        texts = documents.select(
            F.col("doc_id").cast("bigint"), *columns.row_key(), sanitized_text()
        )

        def compute_profiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in iter_row_slices(batches):
                sets = ShingleSets.of(rows["text"], shingle_words)
                yield (
                    rows.drop_columns("text")
                    .append_column("set_id", pa.array(sets.ids))
                    .append_column("size", pa.array(sets.sizes))
                )

        def pack_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in iter_row_slices(batches):
                yield (
                    rows.drop_columns("text").append_column(
                        "shingles", ShingleSets.of(rows["text"], shingle_words).pack()
                    )
                )

        profiles = texts.mapInArrow(
            compute_profiles,
            f"doc_id bigint, {ROW_KEY_SCHEMA}, set_id bigint, size bigint",
        )
        profiles, metrics = stage_with_metrics(profiles, shingles=F.sum("size"))
        components = find_candidate_components(
            texts.select("text"),
            shingle_words,
            exact_threshold,
            metrics["shingles"] or 0,
            signatures_per_task,
        )

        representatives = (
            profiles.groupBy("set_id", "size")
            .agg(F.min(F.struct(*ROW_KEY)).alias("row"))
            .join(components, "set_id")
        )
        candidates, count = stage_with_count(
            representatives.select(
                "row.*", F.col("island").alias("region"), "set_id", "size"
            )
        )
        candidate_texts = (
            texts.join(broadcast_if_small(candidates, count), list(ROW_KEY))
            .select("region", "set_id", "size", "text")
            .distinct()
        )
        sets = candidate_texts.mapInArrow(
            pack_shingles, "region bigint, set_id bigint, size bigint, shingles binary"
        )
        return cls(profiles, stage(sets), exact_threshold, load_per_task)

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``set_id`` for each row.

        ``component_id`` is the smallest ``doc_id`` in the row's connected component, and is null only if every
        ``doc_id`` in the component is null. Documents with identical shingles share a ``set_id``.
        """
        return self._grouped().select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.col("first.doc_id").alias("component_id"),
            "set_id",
        )

    def pairs(self) -> DataFrame:
        """Return each similar pair of distinct sets once, as ``left_set_id`` and ``right_set_id``.

        See ``components`` for each document's ``set_id``. Unlike that output, the number of pairs is quadratic in
        the size of a near-duplicate cluster.
        """
        edges = join_regions(
            self.sets, self.threshold, spanning=False, load_per_task=self.load_per_task
        )
        return edges.select(
            F.least("a", "b").alias("left_set_id"),
            F.greatest("a", "b").alias("right_set_id"),
        ).distinct()

    def keep_one_per_component(self, documents: DataFrame) -> DataFrame:
        """Deduplicate the documents the join was built from, keeping one row per component by smallest ``doc_id``."""
        keep_col = columns.temp_column_name(documents, "stays")
        is_first = (F.col("first.row_id") == F.col("row_id")) & (
            F.col("first.row_check") == F.col("row_check")
        )
        row_counts = (
            self._grouped()
            .filter("in_company")
            .groupBy(*ROW_KEY, is_first.alias(keep_col))
            .count()
        )
        duplicates = row_counts.filter(~F.col(keep_col) | (F.col("count") > 1)).drop(
            "count"
        )
        duplicates, metrics = stage_with_metrics(
            duplicates, all=F.count(keep_col), repeated=F.count_if(keep_col)
        )
        flagged = columns.join_on_row_key(
            documents, broadcast_if_small(duplicates, metrics["all"])
        )
        deduplicated = flagged.filter(F.col(keep_col).isNull())
        if metrics["repeated"]:
            deduplicated = deduplicated.union(
                flagged.filter(F.col(keep_col)).dropDuplicates(["doc_id", "text"])
            )
        return deduplicated.drop(keep_col)

    def _grouped(self) -> DataFrame:
        """Add each profile's component representative (``first``) and whether it has duplicates (``in_company``)."""
        edges = join_regions(
            self.sets, self.threshold, spanning=True, load_per_task=self.load_per_task
        )
        components = connected_components(edges).withColumnRenamed("node", "set_id")
        sort_key = F.struct(
            F.col("doc_id").isNull().alias("is_null"), "doc_id", *ROW_KEY
        )
        sets = (
            self.profiles.filter("size > 0")
            .groupBy("set_id")
            .agg(F.min(sort_key).alias("row"), F.count("*").alias("rows"))
        )
        sets = sets.join(components, "set_id", "left").filter(
            F.col("component").isNotNull() | (F.col("rows") > 1)
        )
        sets, count = stage_with_count(
            sets.select(
                "set_id", "row", F.coalesce("component", "set_id").alias("component")
            )
        )
        representatives = stage(
            sets.groupBy("component").agg(F.min("row").alias("first"))
        )
        by_set = stage(
            sets.join(broadcast_if_small(representatives, count), "component").select(
                "set_id", "first"
            )
        )
        grouped = self.profiles.join(
            broadcast_if_small(by_set, count), "set_id", "left"
        )
        return grouped.withColumns(
            {
                "in_company": F.col("first").isNotNull(),
                "first": F.coalesce("first", sort_key),
            }
        )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate cluster. Rows without words are all kept."""
    return JaccardJoin.of(documents, shingle_words, threshold).keep_one_per_component(
        documents
    )
