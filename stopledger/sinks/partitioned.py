"""Tables written by overwriting whole partitions, so reruns are idempotent and failed runs lose no data."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, IntegralType, StructType

from stopledger.folders import Folder
from stopledger.sinks.commits import Commit, open_staging_area
from stopledger.sinks.drafts import StagingArea, drafting
from stopledger.sinks.files import create_writer
from stopledger.sources.tables import create_empty_df

SUCCESS_MARKER = "_SUCCESS"

PartitionValue = date | int | str


class PartitionedTable:
    """A Hive-style partitioned table with one ``column=value`` subdirectory per partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        column: str,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self.column = column
        self.file_format = file_format
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._folder = Folder(spark, path)

    def finished(self) -> list[PartitionValue]:
        """Return the partitions that ``replace`` completed (those with a success marker), in ascending order."""
        prefix = f"{self.column}="
        names = [name for name in self._folder.names() if name.startswith(prefix)]
        return sorted(
            self._parse(name[len(prefix) :])
            for name in names
            if self._folder.has(f"{name}/{SUCCESS_MARKER}")
        )

    def read(self, partitions: Sequence[PartitionValue] | None = None) -> DataFrame:
        """Read the given partitions of a Parquet table, defaulting to all finished partitions."""
        partitions = (
            self.finished() if partitions is None else self._existing(partitions)
        )
        if not partitions:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(self._path_of, partitions)).select(
            *self.schema.names
        )

    def replace(self, rows: DataFrame, partitions: Sequence[PartitionValue]) -> None:
        """Overwrite the partitions and give each a success marker, which a restarted job can rely on."""
        self._write(rows, partitions, mark_finished=True)

    @contextmanager
    def replacing_in_turn(
        self, rows: DataFrame, partitions: Sequence[PartitionValue]
    ) -> Iterator[Callable[[PartitionValue], None]]:
        """Stage all rows in one job and yield a function that performs ``replace`` for one partition by renaming it.

        Partitions not passed to that function within the block are left unchanged.
        """
        with drafting(self.spark, self.path) as staging:
            self._fill(staging, rows, partitions)
            yield partial(self._adopt, staging, mark_finished=True)

    def draft(
        self, rows: DataFrame, partitions: Sequence[PartitionValue], commit: Commit
    ) -> DataFrame:
        """Stage a ``replace`` of the partitions and return the staged rows, which are readable until the commit."""
        return self._write(rows, partitions, mark_finished=True, commit=commit).read(
            partitions
        )

    def overwrite(
        self,
        rows: DataFrame,
        partitions: Sequence[PartitionValue],
        commit: Commit | None = None,
    ) -> Self:
        """Overwrite ``partitions`` with ``rows``, which must all belong to them. Other partitions are unchanged.

        Nothing is replaced until all rows are written, so they may be derived from the existing data. Columns not in
        the schema are dropped. The partition column is optional when writing a single partition. Returns the table
        that currently holds the rows: this one, or the staged table until ``commit`` takes effect.
        """
        return self._write(rows, partitions, mark_finished=False, commit=commit)

    def _write(
        self,
        rows: DataFrame,
        partitions: Sequence[PartitionValue],
        mark_finished: bool,
        commit: Commit | None = None,
    ) -> Self:
        if not partitions:
            return self
        with open_staging_area(self.spark, self.path, commit) as staging:
            self._fill(staging, rows, partitions)
            for partition in partitions:
                self._adopt(staging, partition, mark_finished)
        return (
            type(self)(
                self.spark,
                staging.folder.path,
                self.schema,
                self.column,
                self.file_format,
            )
            if commit
            else self
        )

    def _fill(
        self,
        staging: StagingArea,
        rows: DataFrame,
        partitions: Sequence[PartitionValue],
    ) -> None:
        if len(partitions) == 1:
            path = f"{staging.folder.path}/{self._name_of(partitions[0])}"
            create_writer(rows.select(*self._stored_columns()), self.file_format).save(
                path
            )
        else:
            create_writer(
                rows.select(*self.schema.names), self.file_format
            ).partitionBy(self.column).save(staging.folder.path)

    def _adopt(
        self, staging: StagingArea, partition: PartitionValue, mark_finished: bool
    ) -> None:
        dir_name = self._name_of(partition)
        if mark_finished:
            staging.folder.put(f"{dir_name}/{SUCCESS_MARKER}")
        elif self._folder.has(dir_name):
            staging.folder.make(dir_name)
        if staging.folder.has(dir_name):
            staging.adopt(dir_name)

    def _stored_columns(self) -> list[str]:
        return [name for name in self.schema.names if name != self.column]

    def _existing(self, partitions: Sequence[PartitionValue]) -> list[PartitionValue]:
        dir_names = set(self._folder.names())
        return [
            partition
            for partition in partitions
            if self._name_of(partition) in dir_names
        ]

    def _name_of(self, partition: PartitionValue) -> str:
        return f"{self.column}={partition}"

    def _path_of(self, partition: PartitionValue) -> str:
        return f"{self.path}/{self._name_of(partition)}"

    def _parse(self, raw_value: str) -> PartitionValue:
        data_type = self.schema[self.column].dataType
        if isinstance(data_type, DateType):
            return date.fromisoformat(raw_value)
        return int(raw_value) if isinstance(data_type, IntegralType) else raw_value


def save_by_date(
    rows: DataFrame, path: str, dates: Sequence[date], commit: Commit | None = None
) -> DataFrame:
    """Overwrite the given ``snapshot_date`` partitions of a Parquet table and read them back."""
    table = PartitionedTable(rows.sparkSession, path, rows.schema, "snapshot_date")
    return table.overwrite(rows, dates, commit).read(dates)


def export_by_date(
    rows: DataFrame,
    path: str,
    dates: Sequence[date],
    file_format: str,
    commit: Commit | None = None,
) -> None:
    """Overwrite the given ``snapshot_date`` partitions of a ``csv``, ``json`` or ``text`` dataset."""
    PartitionedTable(
        rows.sparkSession, path, rows.schema, "snapshot_date", file_format
    ).overwrite(rows, dates, commit)
