"""Column expressions and joins shared by the operators. All of them run in the JVM, without Python UDFs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopledger.functions import let

WHITESPACE = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE}]+"
ROW_KEY = ("row_id", "row_check")
ROW_KEY_SCHEMA = "row_id bigint, row_check int"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce("text", F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Splitting on a single character avoids a regex match per word."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def word_count(text: Column) -> Column:
    """Count the words returned by ``split_words``."""
    return F.array_size(split_words(text)).cast("bigint")


def split_lines(text: Column) -> Column:
    """Split text on line feeds. An empty string produces one empty line."""
    return F.split(text, "\n")


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the zero-based ``line_numbers``. If ``line_numbers`` is null, the text is unchanged."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: F.get(lines, index)), "\n"
        )

    return F.when(line_numbers.isNull(), text).otherwise(
        let(split_lines(text), join_remaining_lines)
    )


def temp_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as top-level columns."""
    temp_col = temp_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def row_key(content_cols: Sequence[str] = ("text",)) -> list[Column]:
    """Return a non-null, two-column key that distinguishes documents even when ``doc_id`` is null or duplicated."""
    row_id = F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64(*content_cols))
    return [row_id.alias("row_id"), F.hash(*content_cols).alias("row_check")]


def join_on_row_key(
    documents: DataFrame, results: DataFrame, content_cols: Sequence[str] = ("text",)
) -> DataFrame:
    """Left join ``results`` to ``documents`` on the row key. ``results`` must have at most one row per key."""
    key_cols = [temp_column_name(documents, name) for name in ROW_KEY]
    result_cols = [column for column in results.columns if column not in ROW_KEY]
    keyed = documents.withColumns(dict(zip(key_cols, row_key(content_cols)))).drop(
        *result_cols
    )
    return keyed.join(
        results.withColumnsRenamed(dict(zip(ROW_KEY, key_cols))), key_cols, "left"
    ).drop(*key_cols)
