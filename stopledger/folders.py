"""Helpers to list and rename directories and write small files on any Hadoop-compatible file system."""

import re
from collections.abc import Iterator
from contextlib import closing
from functools import cached_property
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


class Folder:
    """A directory on shared storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._spark = spark
        self._jvm = spark._jvm
        self._location = getattr(self._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._location.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, regardless of how the path was specified."""
        return self._file_system.makeQualified(self._location).toString()

    def inside(self, relative_path: str) -> "Folder":
        """Return the subdirectory at the given relative path."""
        return Folder(self._spark, f"{self.path}/{relative_path}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._location)

    def is_file(self) -> bool:
        """Return whether this path is a file rather than a directory."""
        return self._file_system.isFile(self._location)

    def names(self, pattern: str = "*") -> Iterator[str]:
        """Yield the names of the immediate files and subdirectories that match a glob pattern."""
        if self.exists():
            glob_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
            for status in self._file_system.listStatus(self._location, glob_filter):
                yield status.getPath().getName()

    def has(self, relative_path: str) -> bool:
        """Return whether the given relative path exists."""
        return self._file_system.exists(self._location.suffix(f"/{relative_path}"))

    def make(self, relative_path: str) -> None:
        """Create a directory at the given relative path if it does not exist."""
        self._file_system.mkdirs(self._location.suffix(f"/{relative_path}"))

    def rename(self, name: str, new_name: str) -> None:
        """Move a file or subdirectory to another relative path, which must not already exist."""
        source, target = (
            self._location.suffix(f"/{relative_path}")
            for relative_path in (name, new_name)
        )
        self._file_system.mkdirs(target.getParent())
        if self._file_system.exists(target) or not self._file_system.rename(
            source, target
        ):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}.")

    def remove(self) -> None:
        """Delete the directory recursively. Use only for temporary directories that the caller has just created."""
        self._file_system.delete(self._location, True)

    def text(self, relative_path: str) -> str:
        """Read a small text file at the given relative path."""
        with closing(
            self._file_system.open(self._location.suffix(f"/{relative_path}"))
        ) as stream:
            return bytes(stream.readAllBytes()).decode()

    def join_parts(self, name: str, new_name: str) -> None:
        """Merge a subdirectory's part files, in name order, into one file at a relative path that must not exist.

        A single part is renamed, and HDFS concatenates multiple parts without copying data. Other file systems copy
        them through a small buffer. No checksum file is written locally, as it would go stale if the file were edited.
        """
        fs = self._without_checksum_files
        parts_dir, target = (
            self._location.suffix(f"/{relative_path}")
            for relative_path in (name, new_name)
        )
        statuses = fs.listStatus(
            parts_dir, getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")("part-*")
        )
        parts = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        merged_path = (
            parts[0]
            if len(parts) == 1
            else self._concatenated(fs, parts, parts_dir.suffix("/whole"))
        )
        fs.mkdirs(target.getParent())
        if fs.exists(target) or not fs.rename(merged_path, target):
            raise OSError(f"Could not make {new_name} in {self.path}.")

    def put(self, relative_path: str, text: str = "") -> None:
        """Write a small text file at the given relative path."""
        stream = self._file_system.create(
            self._location.suffix(f"/{relative_path}"), True
        )
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    @cached_property
    def _without_checksum_files(self) -> JavaObject:
        is_checksum_fs = "getChecksumFile" in dir(self._file_system)
        return (
            self._file_system.getRawFileSystem()
            if is_checksum_fs
            else self._file_system
        )

    def _concatenated(
        self, fs: JavaObject, parts: JavaObject, merged_path: JavaObject
    ) -> JavaObject:
        for index, part in enumerate(
            sorted(parts, key=lambda part: _numeric_sort_key(part.getName()))
        ):
            parts[index] = part
        supports_concat = fs.hasPathCapability(
            merged_path, "fs.capability.paths.concat"
        )
        with closing(fs.create(merged_path, False)) as output_stream:
            for part in () if supports_concat else parts:
                with closing(fs.open(part)) as input_stream:
                    input_stream.transferTo(output_stream)
        if supports_concat:
            fs.concat(merged_path, parts)
        return merged_path


def resolve_arrow_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a ``Folder.uri``, for use in tasks, which have no JVM access."""
    return FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://", 1))


def _numeric_sort_key(name: str) -> list[int]:
    """Return a numeric sort key, since ``part-100000`` sorts before ``part-99999`` lexicographically."""
    return [int(number) for number in re.findall(r"\d+", name)]
