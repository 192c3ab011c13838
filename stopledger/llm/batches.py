"""Helpers for passing text to NumPy code on executors in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopledger.llm.arrays import bounded_slices, flatten_bytes, struct_array
from stopledger.llm.columns import text_or_empty, expand_struct

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 2**20
# Small enough that intermediate arrays using eight bytes per input byte still fit in the CPU cache.
SLICE_BYTES = 2**17


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size from Spark's default of 64 MiB to 8 MiB, unless the session already configures it.

    Several copies of each batch are held off-heap, where executor memory is limited.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def sanitized_text() -> Column:
    """Return ``text`` sanitized for Python UDFs: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of up to ``SLICE_BYTES`` of text. Texts are never split, so a longer one gets its own slice."""
    return (
        texts[rows] for rows in bounded_slices(flatten_bytes(texts)[1], SLICE_BYTES)
    )


def iter_row_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices of the record batches, bounded by the byte size of their ``text`` column."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in bounded_slices(flatten_bytes(batch["text"])[1], SLICE_BYTES)
        )


def with_text_udf_columns(
    documents: DataFrame, func: Callable[[pa.Array], dict], schema: str
) -> DataFrame:
    """Add the columns that ``func`` computes for each slice of texts. Only ``text`` is sent to the Python worker."""

    @F.arrow_udf(schema)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [struct_array(func(chunk)) for chunk in iter_text_slices(texts)]
        )

    limit_arrow_batch_size(documents.sparkSession)
    return expand_struct(documents, prevent_udf_inlining(text_udf)(sanitized_text()))


def prevent_udf_inlining(udf: Callable[..., Column]) -> Callable[..., Column]:
    """Mark an expensive UDF as nondeterministic so the optimizer doesn't duplicate it in filters on its result."""
    return udf.asNondeterministic()
