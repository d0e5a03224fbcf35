"""File system operations not provided by Spark's readers and writers.

These use the Hadoop FileSystem API, so they work on any storage the session can access, with the
session's credentials. This is the only module that calls the JVM directly.
"""

from __future__ import annotations

import io
import re
import shutil
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_GLOB_CHARACTER = re.compile(r"[\\{}\[\]*?]")
_COPY_BUFFER_BYTES = 1 << 20


def escape_glob(path: str) -> str:
    """Escape glob characters in `path`, since Spark's readers treat every path as a pattern."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


class FolderSize(NamedTuple):
    files: int
    bytes: int


@contextmanager
def _as_os_errors() -> Iterator[None]:
    try:
        yield
    except Py4JJavaError as error:
        raise OSError(error.java_exception.toString()) from error


class _JvmInputStream(io.RawIOBase):
    """A file-like wrapper around a JVM input stream."""

    def __init__(self, stream):
        self._stream = stream

    def readable(self) -> bool:
        return True

    @_as_os_errors()
    def readinto(self, buffer) -> int:
        data = self._stream.readNBytes(len(buffer))
        buffer[: len(data)] = data
        return len(data)

    def close(self) -> None:
        if not self.closed:
            self._stream.close()
        super().close()


class FileSystem:
    """A wrapper around the Hadoop file system that contains `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(folder).getFileSystem(hadoop_conf)

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def uri(self, qualified_path: str) -> str:
        """Return the percent-encoded URI, as Spark reports it in `_metadata.file_path`."""
        return self._path(qualified_path).toUri().toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def paths(self, folder: str, pattern: str) -> Iterator[str]:
        """Yield sorted paths under `folder` matching a glob, or nothing if it does not exist."""
        for status in (
            self._fs.globStatus(self._path(f"{escape_glob(folder)}/{pattern}")) or ()
        ):
            yield status.getPath().toString()

    def names(self, folder: str, pattern: str) -> Iterator[str]:
        """Yield the base names of the paths under `folder` matching a glob."""
        return (path.rpartition("/")[2] for path in self.paths(folder, pattern))

    def entries(self, folder: str) -> Iterator[tuple[str, int | None, int]]:
        """Yield each entry's name, size (None for folders) and mtime in microseconds."""
        for status in self._fs.listStatus(self._path(folder)):
            size = None if status.isDirectory() else status.getLen()
            yield status.getPath().getName(), size, status.getModificationTime() * 1000

    @_as_os_errors()
    def open(self, path: str) -> io.RawIOBase:
        return _JvmInputStream(self._fs.open(self._path(path)))

    def write_from(self, path: str, source: io.RawIOBase) -> None:
        with closing(self._fs.create(self._path(path), False)) as stream:
            shutil.copyfileobj(source, stream, _COPY_BUFFER_BYTES)

    def size(self, folder: str) -> FolderSize:
        summary = self._fs.getContentSummary(self._path(folder))
        return FolderSize(summary.getFileCount(), summary.getLength())

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Move `source` to `target`, which must not exist yet."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        if not self.exists(path):
            return None
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        with closing(self._fs.create(self._path(path), True)) as stream:
            stream.write(text.encode())

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a folder in `parent`, hidden from Spark's file listing, and delete it on exit."""
        folder = f"{parent}/_temporary-{uuid.uuid4().hex}"
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)

    @contextmanager
    def marker(self, path: str, text: str) -> Iterator[None]:
        """Write a marker file on entry and delete it only if the block succeeds."""
        self.write_text(path, text)
        yield
        self._fs.delete(self._path(path), False)
