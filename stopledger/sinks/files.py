"""Write a DataFrame to a single output directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from stopledger.sinks.commits import Commit, open_staging_area

# By default Spark's CSV writer trims values and escapes quotes with a backslash, which other readers treat literally.
WRITE_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {"ignoreNullFields": False},
}


def create_writer(frame: DataFrame, file_format: str = "parquet") -> DataFrameWriter:
    """Return a writer that preserves values exactly and fails if the output directory already exists."""
    return frame.write.format(file_format).options(**WRITE_OPTIONS.get(file_format, {}))


def export(
    frame: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    commit: Commit | None = None,
) -> None:
    """Write the DataFrame as ``parquet``, ``csv``, ``json`` or ``text``.

    Existing data at ``path`` is replaced once the write completes or, if ``commit`` is given, at commit time.
    """
    parent, _, name = path.rpartition("/")
    with open_staging_area(frame.sparkSession, parent or ".", commit) as staging:
        create_writer(frame, file_format).save(
            f"{staging.folder.path}/{name}", partitionBy=list(partition_by) or None
        )
        staging.adopt(name)


def save(frame: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Export the DataFrame as ``parquet`` or ``json`` and read it back to avoid recomputing it downstream."""
    export(frame, path, file_format)
    return frame.sparkSession.read.schema(frame.schema).format(file_format).load(path)
