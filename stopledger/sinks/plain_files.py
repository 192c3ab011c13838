"""Write files with exact names, for consumers that can't read Spark's directories of part files.

Lines are sorted and written by all tasks, so a large file is split into many parts and small files are distributed
evenly. Each task moves its complete files to their final paths. Only its first and last files, which may span
adjacent partitions, are left for ``Folder.join_parts``, so driver work doesn't grow with the number of files.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopledger.folders import Folder, resolve_arrow_filesystem
from stopledger.functions.csv_text import format_csv_record
from stopledger.sinks.commits import Commit


def write_files(lines_df: DataFrame, order_by: Sequence[str], folder: Folder) -> None:
    """Write one UTF-8 file per relative path in ``file``, ending each of its ``line`` values with a line feed.

    ``folder`` must be a staging directory that contains none of these files yet. If Arrow can't access the storage,
    Spark's writer produces part files for every output and the driver merges them one output at a time.
    """
    parts_dir_name = f"_parts_{uuid.uuid4().hex}"
    parts_dir = folder.inside(parts_dir_name)
    try:
        folder.make(parts_dir_name)
        sorted_df = lines_df.orderBy("file", *order_by).select("file", "line")
        if _can_executors_write(lines_df.sparkSession, parts_dir):
            encoded_df = sorted_df.withColumn(
                "line", F.concat_ws("", "line", F.lit("\n")).cast("binary")
            )
            encoded_df.mapInArrow(
                partial(_write_partition, folder.uri(), parts_dir_name), "file string"
            ).collect()
        else:
            sorted_df.write.mode("append").partitionBy("file").text(
                parts_dir.path, compression="none"
            )
        for partition_dir in parts_dir.names("file=*"):
            folder.join_parts(
                f"{parts_dir_name}/{partition_dir}",
                unquote(partition_dir.removeprefix("file=")),
            )
    finally:
        parts_dir.remove()


def export_csv_file(
    rows: DataFrame, columns: Sequence[str], order_by: str, path: str, commit: Commit
) -> None:
    """Stage one CSV file with a single header, published at ``path`` on commit. ``rows`` should be materialized."""
    spark = rows.sparkSession
    destination = Folder(rows.sparkSession, path)
    if destination.exists() and not destination.is_file():
        raise IsADirectoryError(
            f"{path} is a folder, and an export would put a file in its place."
        )
    parent, _, file_name = destination.uri().rpartition("/")
    header = spark.range(1, numPartitions=1).select(
        format_csv_record(*map(F.lit, columns)).alias("line")
    )
    records = rows.select(
        format_csv_record(*columns).alias("line"), F.struct(order_by).alias("order")
    )
    lines = (
        header.unionByName(records, allowMissingColumns=True)
        .orderBy(F.asc_nulls_first("order"))
        .select("line")
    )
    staging = commit.draft_in(parent)
    lines.write.text(f"{staging.folder.path}/_parts", compression="none")
    staging.folder.join_parts("_parts", file_name)
    staging.adopt(file_name)


def _can_executors_write(spark: SparkSession, scratch: Folder) -> bool:
    """Check whether tasks can write to ``scratch`` through Arrow, which doesn't share Hadoop's configuration."""
    uri, probe_name = scratch.uri(), "_probe"

    def write_probe(_batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with suppress(pa.ArrowException, OSError):
            fs, path = resolve_arrow_filesystem(uri)
            if fs.get_file_info(path).type == FileType.Directory:
                fs.open_output_stream(f"{path}/{probe_name}").close()
        return iter(())

    spark.range(1, numPartitions=1).mapInArrow(write_probe, "id bigint").collect()
    return scratch.has(probe_name)


def _write_partition(
    uri: str, parts: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's sorted lines and return no rows.

    Each file is written to a temporary path and renamed once complete, so task retries are safe.
    """
    (fs, base_path), task_context = resolve_arrow_filesystem(uri), TaskContext.get()
    temp_path = f"{base_path}/{parts}/attempt-{task_context.taskAttemptId()}"
    pending_file = None

    def finalize_file(file: str, is_complete: bool) -> None:
        target = (
            file
            if is_complete
            else f"{parts}/file={quote(file, safe='')}/part-{task_context.partitionId()}"
        )
        fs.create_dir(f"{base_path}/{target}".rpartition("/")[0])
        fs.move(temp_path, f"{base_path}/{target}")

    for file_index, (file, chunks) in enumerate(
        groupby(_pieces(batches), itemgetter(0))
    ):
        if pending_file is not None:
            finalize_file(pending_file, is_complete=file_index > 1)
        with fs.open_output_stream(temp_path, compression=None) as stream:
            for _, content in chunks:
                stream.write(content)
        pending_file = file
    if pending_file is not None:
        finalize_file(pending_file, is_complete=False)
    return iter(())


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Yield the path and concatenated lines of each file in each batch."""
    for batch in batches:
        files = pc.run_end_encode(batch["file"])
        lines = batch["line"]
        lines_by_file = pa.ListArray.from_arrays(
            [0, *files.run_ends.to_pylist()], lines
        )
        yield from zip(
            files.values.to_pylist(),
            pc.binary_join(lines_by_file, pa.scalar(b"", lines.type)).to_pylist(),
        )
