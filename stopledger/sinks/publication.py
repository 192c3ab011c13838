"""Publish the stop register as a version history, plus a copy of the latest version at a fixed path."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopledger.folders import Folder
from stopledger.operators.sequences import OrderedGroups
from stopledger.sinks.commits import Commit
from stopledger.sinks.files import export
from stopledger.sinks.partitioned import PartitionedTable
from stopledger.sinks.plain_files import export_csv_file
from stopledger.sources.files import read_csv

PUBLISHED_COLUMNS = (
    "code",
    "name",
    "street",
    "lat",
    "lon",
    "corrected_name",
    "name_source",
)
PUBLISHED_SCHEMA = "code string, name string, street string, lat double, lon double, corrected_name string, name_source string"
VERSION_SCHEMA = f"row_id bigint, {PUBLISHED_SCHEMA}, version string"
LATEST = "latest"
VERSION_PREFIX = "register_"


class VersionedCsvPublisher:
    """Publishes the register as CSV, with one ``register_<stamp>`` directory per version plus ``latest``.

    Sorting a version's part files by name gives the source row order, and each file has a header. Nulls, empty
    strings and NaN are written as empty fields.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder)

    def write(
        self, register: DataFrame, stamp: str, commit: Commit, is_latest: bool = True
    ) -> None:
        """Stage a materialized table with ``row_id`` as version ``stamp`` and, if ``is_latest``, as ``latest``."""
        sorted_df = (
            _with_empty_as_null(register).orderBy("row_id").select(*PUBLISHED_COLUMNS)
        )
        for version in (stamp, None) if is_latest else (stamp,):
            export(sorted_df, self._path_of(version), "csv", commit=commit)

    def read(self, stamp: str) -> DataFrame:
        """Read version ``stamp`` and ``latest``, adding ``edition`` (``stamped`` or ``latest``) and ``record_no``."""

        def read_edition(edition: str, path: str) -> DataFrame:
            sort_keys = F.col(
                "_metadata.file_name"
            ), F.monotonically_increasing_id().alias("place")
            return read_csv(self._spark, path, PUBLISHED_SCHEMA).select(
                F.lit(edition).alias("edition"), *sort_keys, "*"
            )

        combined_df = read_edition("stamped", self._path_of(stamp)).union(
            read_edition(LATEST, self._path_of(None))
        )
        ordered_groups = OrderedGroups.by_range(
            combined_df, ["edition"], ["file_name", "place"]
        )
        return ordered_groups.with_running_sums(record_no=F.lit(1)).select(
            "edition", "record_no", *PUBLISHED_COLUMNS
        )

    def _path_of(self, stamp: str | None) -> str:
        return (
            f"{self._folder.path}/{LATEST if stamp is None else VERSION_PREFIX + stamp}"
        )


class Publication:
    """Versions of the corrected table: Parquet under ``versions/`` and ``latest/``, and CSV under ``csv/``.

    Version names start with the snapshot's ISO date, so they sort chronologically. In addition to the published
    columns, each version stores ``row_id``, the source row order. With ``as_csv``, every version is also published as
    CSV. With ``export_path``, the latest version is also exported there as a single CSV file. All outputs are written
    through a commit, so they change together.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_csv: bool = False,
        export_path: str | None = None,
    ):
        self.versions = PartitionedTable(
            spark, f"{folder}/versions", VERSION_SCHEMA, "version"
        )
        self.editions = VersionedCsvPublisher(spark, f"{folder}/csv")
        self._latest_path = f"{folder}/{LATEST}"
        self._as_csv = as_csv
        self._export_path = export_path

    def copies(
        self, df: DataFrame, version: str, commit: Commit
    ) -> list[Callable[[], None]]:
        """Return the independent write callbacks for a staged version. Only the newest version updates ``latest``."""
        is_latest = version >= max(self.versions.finished(), default="")
        writes = []
        if self._as_csv:
            writes.append(partial(self.editions.write, df, version, commit, is_latest))
        if is_latest:
            writes.append(
                partial(
                    export,
                    df.select(*PUBLISHED_COLUMNS),
                    self._latest_path,
                    "parquet",
                    commit=commit,
                )
            )
        if is_latest and self._export_path:
            writes.append(partial(export_register, df, self._export_path, commit))
        return writes

    def draft_dates(
        self, corrected_df: DataFrame, snapshot_dates: Sequence[date], commit: Commit
    ) -> DataFrame:
        """Stage one version per ``snapshot_date``, named after that date, and return the staged rows."""
        versions = [snapshot_date.isoformat() for snapshot_date in snapshot_dates]
        staged_df = self.versions.draft(
            corrected_df.withColumnRenamed("snapshot_date", "version"), versions, commit
        )
        if versions:
            for write in self.copies(
                staged_df.filter(F.col("version") == max(versions)),
                max(versions),
                commit,
            ):
                write()
        return _with_snapshot_date(staged_df)

    def read_dates(self, snapshot_dates: Sequence[date]) -> DataFrame:
        """Read the versions named after the given dates."""
        return _with_snapshot_date(
            self.versions.read(
                [snapshot_date.isoformat() for snapshot_date in snapshot_dates]
            )
        )

    def read(self, version: str) -> DataFrame:
        """Read a single version, including its ``row_id`` column."""
        return self.versions.read([version]).drop("version")

    def newest(self) -> DataFrame:
        """Read the version that ``latest`` mirrors, or return an empty DataFrame if there is none."""
        return self.versions.read(self.versions.finished()[-1:])

    def newest_of(self, day: date) -> DataFrame:
        """Read the latest version for a snapshot date, or return an empty DataFrame if there is none."""
        return self.versions.read(
            [
                name
                for name in self.versions.finished()
                if name.startswith(day.isoformat())
            ][-1:]
        )

    def latest_date(self, max_date: date) -> date | None:
        """Return the latest published snapshot date on or before ``max_date``."""
        published_dates = (
            date.fromisoformat(version.partition("_")[0])
            for version in self.versions.finished()
        )
        return max((day for day in published_dates if day <= max_date), default=None)


def export_register(register: DataFrame, path: str, commit: Commit) -> None:
    """Stage a materialized table with ``row_id`` as a single CSV file, with the same fields as the versioned CSVs."""
    export_csv_file(
        _with_empty_as_null(register), PUBLISHED_COLUMNS, "row_id", path, commit
    )


def _with_empty_as_null(register: DataFrame) -> DataFrame:
    def null_if_empty(name: str, dtype: str) -> Column:
        is_empty = F.isnan(name) if dtype == "double" else F.col(name) == ""
        return F.when(~is_empty, F.col(name))

    return register.withColumns(
        {
            name: null_if_empty(name, dtype)
            for name, dtype in register.select(*PUBLISHED_COLUMNS).dtypes
        }
    )


def _with_snapshot_date(versions_df: DataFrame) -> DataFrame:
    return versions_df.select(
        "row_id",
        F.col("version").cast("date").alias("snapshot_date"),
        *PUBLISHED_COLUMNS,
    )
