"""Rule-based quality filtering, implemented entirely with Spark expressions.

The base rules evaluate each text independently. The boilerplate rule compares it with other documents from the same
host: a line shared by many of them is typically a menu, notice or footer. Such lines are removed, and documents with
too little remaining text are rejected.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopledger.functions import let
from stopledger.llm import columns
from stopledger.llm.columns import ROW_KEY, WORD_PATTERN, split_lines, text_or_empty
from stopledger.operators.skew import broadcast_if_small
from stopledger.workspace import stage, stage_with_count

SYMBOL_PATTERN = r"[#*$%&|<>]"
# Matches any run of ASCII whitespace other than a single space.
IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s+|(?<! ))"
POSITION_BITS = 30


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    A line is boilerplate if it appears in more than ``max_line_documents`` documents of a host and in more than
    ``max_line_share`` of that host's documents. The count prevents false positives on small hosts, and the share does
    so on large hosts, where short sentences recur by chance.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_line_documents: int = 5
    max_line_share: float = 0.005
    min_remaining_percent: int = 30


def apply_quality_rules(
    documents: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the columns from ``with_base_statistics`` and ``remove_boilerplate``, plus three boolean flags.

    - ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeated_percent`` of them are repeated.
    - ``depleted``: less than ``min_remaining_percent`` of the words remain after boilerplate removal.
    - ``kept``: neither flag is set. A null or empty text fails the base rules.
    """
    stats_df = remove_boilerplate(with_base_statistics(documents), host, limits)
    n_words = F.col("n_words")
    n_remaining = F.col("n_words") - F.col("n_boilerplate_words")
    base_failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeated_percent * n_words
    )
    depleted = 100 * n_remaining < limits.min_remaining_percent * n_words
    return stats_df.withColumns(
        {
            "base_failed": base_failed,
            "depleted": depleted,
            "kept": ~base_failed & ~depleted,
        }
    )


def with_base_statistics(documents: DataFrame) -> DataFrame:
    """Add counts computed over each full text, all 0 for a null text. Words are split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols``: occurrences of the characters ``# * $ % & | < >``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a word trigram that occurs at least twice in the text.
    """
    # Use temporary columns: outside of lambdas, splitting and sorting run as generated code on unboxed values.
    text = text_or_empty()
    temp_names = [
        columns.temp_column_name(documents, name) for name in ("words", "windows")
    ]
    words, trigram_hashes = map(F.col, temp_names)
    tokenized_df = documents.withColumn(
        temp_names[0], columns.split_words(text)
    ).withColumn(temp_names[1], _sorted_trigram_hashes(words))
    non_blank_lines = F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(
            non_blank_lines,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        "n_repeat_words": _count_repeated_trigram_words(words, trigram_hashes),
    }
    return tokenized_df.withColumns(
        {name: count.cast("bigint") for name, count in counts.items()}
    ).drop(*temp_names)


def remove_boilerplate(
    documents: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add ``clean_text`` (the text without boilerplate), ``n_boilerplate_lines`` and ``n_boilerplate_words``.

    Lines are normalized once, and only their hashes are staged and shuffled. The texts are also shuffled if
    ``clean_text`` is used and the table of removals is too large for Spark to broadcast.
    """
    lines_df = stage(_build_line_hashes(documents, host))
    boilerplate_df, count = stage_with_count(
        _filter_frequent_lines(lines_df, limits).select("line_hash")
    )
    matched_df = lines_df.join(broadcast_if_small(boilerplate_df, count), "line_hash")
    temp_name = columns.temp_column_name(documents, "boilerplate")
    removals_df = matched_df.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("line_no", "words")).alias(temp_name)
    )
    removed_lines = F.col(temp_name)
    n_removed_words = F.aggregate(
        removed_lines["words"],
        F.lit(0).cast("bigint"),
        lambda acc, n_words: acc + n_words,
    )
    output_columns = {
        "clean_text": columns.remove_lines(text_or_empty(), removed_lines["line_no"]),
        "n_boilerplate_lines": F.coalesce(F.array_size(removed_lines), F.lit(0)).cast(
            "bigint"
        ),
        "n_boilerplate_words": F.coalesce(n_removed_words, F.lit(0)),
    }
    return (
        columns.join_on_row_key(documents, removals_df, ("text", host))
        .withColumns(output_columns)
        .drop(temp_name)
    )


def find_boilerplate_lines(
    documents: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return ``line_hash`` (of host and normalized line), ``documents`` and ``host_documents`` per boilerplate line.

    Lines are normalized by lowercasing, replacing every number with 0 and collapsing whitespace. Blank lines are
    never boilerplate. Documents are counted by distinct ``doc_id``, or by distinct text where ``doc_id`` is null.
    A null host is treated as a regular host.
    """
    return _filter_frequent_lines(stage(_build_line_hashes(documents, host)), limits)


def _filter_frequent_lines(lines_df: DataFrame, limits: QualityThresholds) -> DataFrame:
    grouped_lines = lines_df.filter(F.col("line_hash").isNotNull()).groupBy(
        "host_hash", "line_hash"
    )
    frequent_df = grouped_lines.agg(
        F.count_distinct("row_id").alias("documents")
    ).filter(F.col("documents") > limits.max_line_documents)
    hosts_df = (
        lines_df.filter(F.col("line_no") == 0)
        .groupBy("host_hash")
        .agg(F.count_distinct("row_id").alias("host_documents"))
    )
    hosts_df, count = stage_with_count(
        hosts_df.filter(F.col("host_documents") > limits.max_line_documents)
    )
    joined_df = frequent_df.join(broadcast_if_small(hosts_df, count), "host_hash").drop(
        "host_hash"
    )
    return joined_df.filter(
        F.col("documents") > limits.max_line_share * F.col("host_documents")
    )


def _build_line_hashes(documents: DataFrame, host: str) -> DataFrame:
    """Return each line's row key, ``host_hash``, ``line_no``, ``line_hash`` and ``words`` (the last two null if blank)."""
    keyed_df = documents.select(
        *columns.row_key(("text", host)),
        F.xxhash64(host).alias("host_hash"),
        split_lines(text_or_empty()).alias("lines")
    )
    lines_df = keyed_df.select(
        *ROW_KEY, "host_hash", F.posexplode_outer("lines").alias("line_no", "line")
    )
    lines_df = lines_df.withColumn(
        "line", F.trim(F.regexp_replace("line", IRREGULAR_WHITESPACE_PATTERN, " "))
    )
    line = F.col("line")
    line_columns = {
        "line_hash": F.xxhash64(
            "host_hash", F.regexp_replace(F.lower(line), r"\d+", "0")
        ),
        "words": F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1,
    }
    return lines_df.withColumns(
        {name: F.when(line != "", value) for name, value in line_columns.items()}
    ).drop("line")


def _sorted_trigram_hashes(words: Column) -> Column:
    """Return one sorted integer per trigram: hash in the high bits, start in the low. The last two are partial and never match."""

    def pack_hash_and_start(word: Column, start: Column) -> Column:
        trigram_hash = F.xxhash64(
            word, F.get(words, start + 1), F.get(words, start + 2)
        )
        return F.shiftleft(trigram_hash, POSITION_BITS).bitwiseOR(start)

    return F.sort_array(F.transform(words, pack_hash_and_start))


def _count_repeated_trigram_words(words: Column, trigram_hashes: Column) -> Column:
    """Count the words in repeated trigrams. Equal hashes select a few candidates, which are then verified by their text."""

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**POSITION_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(
                " ", *(F.get(words, start + offset) for offset in range(3))
            ).alias("words"),
            start.alias("start"),
        )

    candidates = _adjacent_duplicates(
        trigram_hashes,
        lambda left, right: F.shiftright(left.bitwiseXOR(right), POSITION_BITS) == 0,
    )
    trigrams = F.sort_array(F.transform(candidates, unpack_trigram))
    repeated = let(
        trigrams,
        lambda items: _adjacent_duplicates(
            items, lambda left, right: left["words"] == right["words"]
        ),
    )
    covered_positions = F.flatten(
        F.transform(
            repeated["start"], lambda start: F.array(start, start + 1, start + 2)
        )
    )
    return F.size(F.array_distinct(covered_positions))


def _adjacent_duplicates(
    sorted_items: Column, is_equal: Callable[[Column, Column], Column]
) -> Column:
    """Return the elements that match an adjacent element according to ``is_equal``."""
    pair_starts = F.filter(
        F.sequence(F.lit(0), F.size(sorted_items)),
        lambda i: is_equal(F.get(sorted_items, i), F.get(sorted_items, i + 1)),
    )
    indices = let(
        pair_starts,
        lambda starts: F.array_union(starts, F.transform(starts, lambda i: i + 1)),
    )
    return F.transform(indices, lambda i: F.get(sorted_items, i))
