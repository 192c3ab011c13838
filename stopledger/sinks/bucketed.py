"""Parquet directories bucketed and sorted by a key, so that joins on that key avoid a shuffle.

Spark only gets bucketing metadata from its catalog, so a directory is registered as an external table just long
enough to write it or plan its scan. Dropping the table leaves the files intact, and nothing depends on the catalog
afterwards: any session can read the directory given its bucket column and bucket count.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stopledger.folders import Folder


def bucket_count(spark: SparkSession, total_size: int, size_per_bucket: int) -> int:
    """Return a bucket count large enough for the data size and the default parallelism.

    The count is a power of two, so it evenly divides any larger count this function returns.
    """
    min_buckets = max(
        spark.sparkContext.defaultParallelism, -(-total_size // size_per_bucket)
    )
    return 1 << (min_buckets - 1).bit_length()


def write_bucketed(
    df: DataFrame,
    path: str,
    key: str,
    num_buckets: int,
    partition_by: str | None = None,
) -> None:
    """Write a new bucketed directory. Call ``repartition(num_buckets, key)`` first for one sorted file per bucket."""
    with _temporary_table_name(df.sparkSession) as table_name:
        writer = df.write.format("parquet").bucketBy(num_buckets, key).sortBy(key)
        writer.saveAsTable(
            table_name,
            partitionBy=partition_by,
            path=Folder(df.sparkSession, path).uri(),
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: str, num_buckets: int
) -> DataFrame:
    """Read a bucketed directory, or one of its partitions, using the key and bucket count it was written with."""
    with _temporary_table_name(spark) as name:
        bucket_spec = f"USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE {name} ({schema}) {bucket_spec} LOCATION :path",
            {"path": Folder(spark, path).uri()},
        )
        return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"stopledger_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
