"""File listing and small text file I/O through the Hadoop file systems that Spark reads from."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

# Approximate input size per micro-batch when a stream processes a backlog of files.
MICRO_BATCH_BYTES = 64 * 2**30


class FileInfo(NamedTuple):
    path: str
    size: int
    modified_ms: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def stamp(self) -> str:
        """A fingerprint of the file's name, size and modification time, used for change detection."""
        return f"{self.name} {self.size} {self.modified_ms}"


def to_glob_pattern(path: str) -> str:
    """Return a glob matching only `path`. A streaming source must be a glob unless it is an existing directory."""
    return f"{path[:-1]}[{path[-1]}]"


class FileSystem:
    """A wrapper around the Hadoop file system for `root`: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._jvm = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._files = self._path(root).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._files.isFile(self._path(path))

    def absolute(self, path: str) -> str:
        return self._files.makeQualified(self._path(path)).toString()

    def data_files(self, path: str, *, nested: bool = False) -> list[FileInfo]:
        """List the data files Spark would read from a file or directory. Returns an empty list if `path` is missing."""
        files = []
        for status in (
            self._files.listStatus(self._path(path)) if self.exists(path) else ()
        ):
            entry = FileInfo(
                status.getPath().toString(),
                status.getLen(),
                status.getModificationTime(),
            )
            if entry.name.startswith(("_", ".")):
                continue
            if status.isFile():
                files.append(entry)
            elif nested:
                files += self.data_files(entry.path, nested=True)
        return sorted(files)

    def usage(self, path: str) -> tuple[int, int]:
        """Return the number of files under a directory and their total size in bytes."""
        summary = self._files.getContentSummary(self._path(path))
        return summary.getFileCount(), summary.getLength()

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path(pattern)) or ()
        ]

    def first_filled_line(self, path: str) -> str:
        """Return the first non-blank line of an optionally compressed UTF-8 file, or "" if there is none."""
        hadoop_path = self._path(path)
        codec = self._java("org.apache.hadoop.io.compress.CompressionCodecFactory")(
            self._settings
        ).getCodec(hadoop_path)
        with closing(self._files.open(hadoop_path)) as stream:
            decompressed = codec.createInputStream(stream) if codec else stream
            reader = self._java("java.io.InputStreamReader")(decompressed, "UTF-8")
            lines = iter(self._java("java.io.BufferedReader")(reader).readLine, None)
            return next((line for line in lines if line.strip()), "")

    def read_text(self, path: str) -> str:
        with closing(self._files.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raises `FileExistsError` instead of overwriting an existing file."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists(path) or not self._files.rename(temp_path, self._path(path)):
            raise FileExistsError(f"{path} was written by another job")

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique temporary directory path under `parent`. Only that directory is deleted on exit."""
        temp_dir = f"{parent}/temporary-{uuid.uuid4().hex}"
        try:
            yield temp_dir
        finally:
            self._files.delete(self._path(temp_dir), True)

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)
