"""Readers for directories of plain files. Spark skips empty files and those whose names start with ``_`` or ``.``."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Options for ``sinks.files`` output or any other RFC 4180 file: quotes are doubled and quoted fields may span lines.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}
LISTING_TASKS_PER_CORE = 4
# Overhead added to each file's size when packing files into tasks: 2,048 tiny files fill a 128 MiB task.
OPEN_COST_BYTES = 64 * 2**10


@contextmanager
def packing_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to list and scan large numbers of small files with few tasks.

    By default, Spark uses one listing task per subdirectory and scans at most 32 files per task. Values already set
    on the session are not overridden. Other threads also see the temporary settings, but their results are unaffected.
    """
    listing_parallelism = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism,
        "spark.sql.files.openCostInBytes": OPEN_COST_BYTES,
    }
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def read_csv(spark: SparkSession, path: str | Sequence[str], schema: str) -> DataFrame:
    """Read CSV files of any size with an explicit schema. Schema inference would parse the code ``00742`` as 742."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def list_files(spark: SparkSession, path: str, glob_pattern: str = "*") -> DataFrame:
    """List the ``file_path``, ``modified_at`` and ``size`` of the files under a directory without opening them."""
    return _load_binary_files(spark, path, glob_pattern, F.col("length").alias("size"))


def read_files(spark: SparkSession, path: str, glob_pattern: str = "*") -> DataFrame:
    """Read the files under a directory as one row per file, like ``csv_files``.

    Files are limited to 2 GB; use ``split_files`` for larger ones. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return _load_binary_files(
        spark,
        path,
        glob_pattern,
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
    )


def _load_binary_files(
    spark: SparkSession, path: str, glob_pattern: str, extra_column: Column
) -> DataFrame:
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=glob_pattern, recursiveFileLookup=True)
        .load(path)
    )
    modified_at = F.col("modificationTime").cast("timestamp_ntz").alias("modified_at")
    return files_df.select(F.col("path").alias("file_path"), modified_at, extra_column)
