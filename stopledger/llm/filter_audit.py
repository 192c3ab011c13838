"""Audit how many documents each filter in a cleaning pipeline removes, for every possible filter order.

All filters are evaluated once per document, producing a *bitmask* of the filters it fails. Mask counts are partially
aggregated in each task before the shuffle, and every order is then evaluated on those counts instead of the documents.
"""

from collections.abc import Mapping
from functools import reduce
from itertools import permutations
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopledger.functions import let, alias_columns
from stopledger.llm.columns import text_or_empty, word_count, split_words
from stopledger.llm.text_tries import flag_duplicates
from stopledger.operators.skew import salted_join

DUPLICATE_FILTER = "E"
# Seven filters have 5,040 permutations, which produce 35,280 output rows per part.
MAX_FILTERS = 7


def standard_filters() -> dict[str, Column]:
    """Return the default filters: <100 words (A), <80% distinct words (B), >10% uppercase A-Z (C), markup symbols (D)."""
    text = text_or_empty()

    def is_repetitive(words: Column) -> Column:
        return 100 * F.size(F.array_distinct(words)).cast("bigint") < 80 * F.size(
            words
        ).cast("bigint")

    return {
        "A": word_count(text) < 100,
        "B": let(split_words(text), is_repetitive),
        "C": 10 * F.regexp_count(text, F.lit("[A-Z]")).cast("bigint") > F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def audit_filters(
    documents: DataFrame,
    filters: Mapping[str, Column],
    part: Column,
    labels: DataFrame | None = None,
    duplicate_filter: str = DUPLICATE_FILTER,
) -> DataFrame:
    """Return document counts for each corpus ``part``, ``filter_order`` and ``step``, including zero counts.

    ``filters`` maps a letter to a failure condition; a null condition passes. ``duplicate_filter`` names an additional
    filter, which fails a document if a smaller ``doc_id`` anywhere in the table has the same text, even if another
    filter removes that document. Each row counts the documents in the part that:

    - remain after the step (``kept``), or are removed by it (``removed``),
    - fail the step's filter but were already removed (``redundant``), or fail only that filter (``unique_fails``),
    - are removed by the step and have a given label. ``labels`` has ``doc_id`` and one boolean column per label, and
      each count is named after its label column.

    ``shapley`` sums the filter's removals over all orders, which equals its Shapley value times the number of orders.

    Null text is treated as empty, and texts are evaluated in full regardless of length. A null part forms its own
    group. Identical rows are counted individually and aren't duplicates of each other. A null ``doc_id`` sorts last
    and has no labels. A document has a label if it is true in any of the document's rows in ``labels``. Other columns
    are ignored, and empty input produces empty output.
    """
    letters = [*filters, duplicate_filter]
    if (
        len(set(letters)) < len(letters)
        or len(letters) > MAX_FILTERS
        or not all(map(_is_letter, letters))
    ):
        raise ValueError(
            f"There can be up to {MAX_FILTERS} filters, each named by a letter of its own."
        )
    bits = {letter: 1 << i for i, letter in enumerate(letters)}
    fail_mask = reduce(
        add,
        (F.when(fails, bits[letter]).otherwise(0) for letter, fails in filters.items()),
        F.lit(0),
    )
    flagged = flag_duplicates(documents, {"part": part, "mask": fail_mask})
    mask = (
        F.col("carried.mask")
        + F.col("is_duplicate").cast("int") * bits[duplicate_filter]
    )
    masks = flagged.select("doc_id", "carried.part", mask.alias("mask"), "rows")

    label_cols = [] if labels is None else labels.drop("doc_id").columns
    aliases = {f"mark_{i}": name for i, name in enumerate(label_cols)}
    if aliases:
        flags = labels.groupBy("doc_id").agg(
            *(F.bool_or(labels[name]).alias(alias) for alias, name in aliases.items())
        )
        masks = salted_join(masks, flags, ["doc_id"], sample_of=documents)
    counts = {"rows": F.sum("rows")} | {
        alias: _sum_where(F.col(alias), "rows") for alias in aliases
    }
    return _evaluate_filter_orders(
        masks.groupBy("part", "mask").agg(*alias_columns(counts)), bits, aliases
    )


def _evaluate_filter_orders(
    mask_counts: DataFrame, bits: Mapping[str, int], aliases: Mapping[str, str]
) -> DataFrame:
    """Compute the per-step counts for every filter order from each part's bitmask counts."""
    orders = F.split(F.lit(",".join(map("".join, permutations(sorted(bits))))), ",")
    letter_to_bit = F.map_from_arrays(F.lit(list(bits)), F.lit(list(bits.values())))
    order_bits = F.transform(
        F.split("filter_order", ""), lambda letter: letter_to_bit[letter]
    )
    with_orders = mask_counts.withColumn("filter_order", F.explode(orders)).withColumn(
        "order_bits", order_bits
    )
    steps = with_orders.select("*", F.posexplode("order_bits").alias("before", "bit"))

    earlier_bits = F.aggregate(
        F.slice("order_bits", F.lit(1), "before"), F.lit(0), lambda acc, bit: acc + bit
    )
    fails, already_removed = (
        F.col("mask").bitwiseAND(bitmask) != 0
        for bitmask in (F.col("bit"), earlier_bits)
    )
    counts = {
        "kept": _sum_where(~fails & ~already_removed, "rows"),
        "removed": _sum_where(fails & ~already_removed, "rows"),
        "redundant": _sum_where(fails & already_removed, "rows"),
        "unique_fails": _sum_where(F.col("mask") == F.col("bit"), "rows"),
    } | {alias: _sum_where(fails & ~already_removed, alias) for alias in aliases}
    audit = steps.groupBy(
        "part", "filter_order", (F.col("before") + 1).alias("step"), "bit"
    ).agg(*alias_columns(counts))
    shapley = F.sum("removed").over(Window.partitionBy("part", "bit"))
    return (
        audit.withColumn("shapley", shapley)
        .drop("bit")
        .withColumnsRenamed(dict(aliases))
    )


def _sum_where(condition: Column, count_col: str) -> Column:
    return F.sum(F.when(condition, F.col(count_col)).otherwise(0))


def _is_letter(name: str) -> bool:
    return len(name) == 1 and name.isalpha()
