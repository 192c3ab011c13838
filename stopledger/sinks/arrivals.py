"""Streaming sink that partitions rows by snapshot date and micro-batch ID."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stopledger.folders import Folder
from stopledger.sinks.files import create_writer
from stopledger.sources.tables import create_empty_df

DATE_PARTITION_PREFIX = "snapshot_date="


class MicroBatchTable:
    """A table under ``snapshot_date=D/batch_id=N``. A batch that runs again replaces its own rows and no others."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType([*schema, StructField("batch_id", LongType())])

    def add(self, batch_df: DataFrame, batch_id: int) -> list[date]:
        """Write a micro-batch and return the snapshot dates it contains."""
        writer = create_writer(
            batch_df.withColumn("batch_id", F.lit(batch_id))
        ).partitionBy("snapshot_date", "batch_id")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(
            self._folder.path
        )
        return [
            day
            for day in self.dates()
            if self._folder.has(f"{DATE_PARTITION_PREFIX}{day}/batch_id={batch_id}")
        ]

    def dates(self) -> list[date]:
        """Return all stored dates, parsed from the partition folder names without reading any data."""
        partition_names = (
            name
            for name in self._folder.names()
            if name.startswith(DATE_PARTITION_PREFIX)
        )
        return sorted(
            date.fromisoformat(name.removeprefix(DATE_PARTITION_PREFIX))
            for name in partition_names
        )

    def has_other_batches(self, day: date, batch_id: int) -> bool:
        """Return whether any batch other than ``batch_id`` wrote rows for ``day``."""
        return any(
            name != f"batch_id={batch_id}"
            for name in self._folder.inside(f"{DATE_PARTITION_PREFIX}{day}").names()
        )

    def read(self, days: Sequence[date]) -> DataFrame:
        """Read the given existing date partitions, including ``batch_id``, without listing other partitions' files."""
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._folder.path
        )
        paths = [f"{self._folder.path}/{DATE_PARTITION_PREFIX}{day}" for day in days]
        return (
            reader.parquet(*paths)
            if paths
            else create_empty_df(self._spark, self._schema)
        )
