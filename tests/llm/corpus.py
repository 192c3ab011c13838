"""Helpers for building small test corpora, including edge-case rows."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ne"],
    "bb": ["sch", "ür", "zt", "ein", "pf"],
    "cc": ["да", "ни", "ро", "жу"],
}

# Names that collide with the operators' output and temporary columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "size",
    "kept",
    "fields",
    "row",
    "row_id",
    "Row_Check",
    "mix",
    "statistics",
    "repeats",
    "dropped",
    "boilerplate",
    "stays",
    "set_id",
    "label",
    "weight",
    "line_no",
    "host",
    "rejected",
    "copies",
    "a.b",
    "runs",
    "digest",
    "keeper",
    "rank",
    "group",
    "row_key",
    "keep_id",
    "place",
    "origin",
    "rows",
    "mask",
    "part",
)


def generate_text(rng, num_words, lang="aa"):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(num_words)
    )


def make_edge_case_rows(first_id=9_000):
    """Return rows with null, empty, blank, non-ASCII and very long text, plus duplicate rows and duplicate or null IDs."""
    rng = random.Random(7)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "\n\n",
        "one",
        "12 34",
        "Ünï çödé   😀\x00 ΟΔΟΣ İ",
        generate_text(rng, 40_000),
    ]
    rows = list(enumerate(texts, first_id))
    duplicate_row = (first_id + 20, generate_text(rng, 60))
    duplicate_id = first_id + 21
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (duplicate_id, generate_text(rng, 9)),
        (duplicate_id, generate_text(rng, 9)),
        (None, generate_text(rng, 9)),
        (None, None),
    ]


def create_documents_df(spark, rows):
    """Create a documents DataFrame from tuples of ID, text and, optionally, language and source."""
    padded_rows = ((*row, None, None)[:4] for row in rows)
    return create_df(
        spark,
        [(*row, row[1] and len(row[1]) or None) for row in padded_rows],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def create_labels_df(spark, labels):
    return create_df(spark, labels, "doc_id bigint, label int")


def words_in(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return text.encode().lower().decode()


def query_rows(data_dir, table_names, sql):
    """Run ``sql`` in DuckDB and return the rows as dicts. ``table_names`` is a space-separated string."""
    with duckdb.connect() as connection:
        for table in table_names.split():
            connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return pa.table(connection.sql(sql)).to_pylist()
