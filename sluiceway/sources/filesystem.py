"""Lightweight file operations on any storage that Spark supports (HDFS, S3, ABFS, local, ...)."""

import io
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``. For metadata only, not bulk data."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, as Spark reports it."""
        return self._fs.makeQualified(self._path(path)).toString()

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path(path))

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named folder in ``parent``, and delete only that folder on exit."""
        temp_folder = f"{parent}/temporary-{uuid.uuid4().hex}"
        self.make_folder(temp_folder)
        try:
            yield temp_folder
        finally:
            self._fs.delete(self._path(temp_folder), True)

    def modification_times(self, pattern: str) -> dict[str, int]:
        """Map each file matching a glob pattern to its modification time in epoch milliseconds."""
        matches = self._fs.globStatus(self._path(pattern)) or ()
        return {
            m.getPath().toString(): m.getModificationTime()
            for m in matches
            if m.isFile()
        }

    def entries(self, folder: str) -> dict[str, int]:
        """Map each name in a folder to its modification time, skipping those that Spark hides."""
        listing = (
            (status.getPath().getName(), status) for status in self._statuses(folder)
        )
        return {
            name: s.getModificationTime() for name, s in listing if name[0] not in "_."
        }

    def files_under(self, folder: str) -> Iterator[str]:
        """Recursively yield the file paths under a folder, skipping hidden entries as Spark does."""
        for status in self._statuses(folder):
            path = status.getPath().toString()
            if path.rpartition("/")[2].startswith(("_", ".")):
                continue
            if status.isDirectory():
                yield from self.files_under(path)
            else:
                yield path

    @contextmanager
    def open_lines(self, path: str) -> Iterator[Iterator[str]]:
        """Read a UTF-8 file lazily, line by line, preserving line endings (LF, CRLF or CR)."""
        stream = self._fs.open(self._path(path))
        try:
            yield io.TextIOWrapper(
                _JavaStreamReader(stream), "utf-8", "replace", newline=""
            )
        finally:
            stream.close()

    def create(self, path: str, text: str, modified_millis: int | None = None) -> None:
        """Write a small UTF-8 file, which must not exist, and optionally set its modification time."""
        self._write(path, text, overwrite=False)
        if modified_millis is not None:
            self._fs.setTimes(self._path(path), modified_millis, -1)

    def rewrite(self, path: str, text: str) -> None:
        """Write a small UTF-8 file, overwriting it if it exists."""
        self._write(path, text, overwrite=True)

    def _write(self, path: str, text: str, overwrite: bool) -> None:
        stream = self._fs.create(self._path(path), overwrite)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def _statuses(self, folder: str) -> list[JavaObject]:
        return self._fs.listStatus(self._path(folder))


class _JavaStreamReader(io.RawIOBase):
    """Adapter that exposes a Java input stream as a Python binary stream."""

    def __init__(self, stream: JavaObject) -> None:
        self._stream = stream

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: bytearray) -> int:
        chunk = self._stream.readNBytes(len(buffer))
        buffer[: len(chunk)] = chunk
        return len(chunk)
