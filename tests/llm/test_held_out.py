"""Data leakage tests: labels and metadata in the held-out fold must not affect a query's scores."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stopledger.llm import queries
from tests.support import collect_sorted_rows


def is_in_fold(doc_id, fold, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds == fold


@pytest.mark.parametrize(
    "query, fold",
    [
        (queries.toxicity_scores, (0, 5)),
        (queries.language_predictions, (1, 3)),
        (queries.quality_scores, (1, 3)),
    ],
)
def test_held_out_labels_and_languages_do_not_affect_scores(
    spark, small_dir, tmp_path, query, fold
):
    overrides_by_table = {
        "documents": lambda row: {"lang": "xx", "source": "elsewhere"},
        "labels": lambda row: {
            "toxic": 1 - row["toxic"],
            "quality": 1 - row["quality"],
        },
    }
    for table_name, get_overrides in overrides_by_table.items():
        table = pq.read_table(f"{small_dir}/{table_name}.parquet")
        rows = [
            row | get_overrides(row) if is_in_fold(row["doc_id"], *fold) else row
            for row in table.to_pylist()
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), tmp_path / f"{table_name}.parquet"
        )
    baseline_scores = collect_sorted_rows(
        query(spark, small_dir), "doc_id", "held_out", "score"
    )
    assert baseline_scores == collect_sorted_rows(
        query(spark, str(tmp_path)), "doc_id", "held_out", "score"
    )
    assert all(
        held_out == is_in_fold(doc_id, *fold) for doc_id, held_out, _ in baseline_scores
    )
