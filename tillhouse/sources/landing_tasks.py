"""Executor-side tasks for listing landing folders and reading file headers.

Spark's file listing skips zero-byte files and names starting with `_` or `.`, and its CSV reader
uses a single header for all files. These helpers cover those cases and leave parsing the data rows
to Spark. The module is pickled by value with the tasks that use it, so it imports nothing from the
rest of the package.
"""

from __future__ import annotations

import csv
import io
import posixpath
import re
import zlib
from collections import deque
from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import BinaryIO, Protocol

import pyarrow as pa
import pyarrow.fs

# Spark's CSV reader skips lines containing only spaces and control characters (0x00-0x20).
_NOT_BLANK = re.compile(r"[^\x00-\x20]")

_PLAIN_BLOCK_BYTES = 1 << 16
_DECOMPRESSED_BLOCK_BYTES = 1 << 20

# Maximum subfolders listed per task. The rest are returned for redistribution across the cluster.
_FOLDERS_PER_TASK = 256

# Maximum uncompressed chunk size for Hadoop's block codecs, given the default 256 KiB buffer.
_CHUNK_BYTES = {"lz4_raw": 261_100, "snappy": 218_422}

# Spark fails on truncated files in these formats. Other decoders may silently return partial data.
_SPARK_VERIFIED_EXTENSIONS = (".gz", ".deflate")

LISTING_SCHEMA = pa.schema(
    {"file_path": pa.string(), "size_bytes": pa.int64(), "modified_micros": pa.int64()}
)
HEADER_SCHEMA = pa.schema(
    {"header": pa.list_(pa.string()), "has_rows": pa.bool_(), "error": pa.string()}
)

Batches = Iterator[pa.RecordBatch]


class Store(Protocol):
    """Read access to the files under a root folder, addressed by relative path."""

    def entries(self, folder: str) -> Iterator[tuple[str, int | None, int]]:
        """Yield each entry's name, size (None for folders) and mtime in microseconds."""

    def open(self, path: str) -> BinaryIO:
        """Open a file as a raw byte stream, without decompressing it."""


class ArrowStore:
    """A store backed by a PyArrow file system, which executors can access directly."""

    def __init__(self, root_uri: str):
        self._files, self._root = _open_location(root_uri)
        if self._files.get_file_info(self._root).type != pyarrow.fs.FileType.Directory:
            raise FileNotFoundError(root_uri)

    def entries(self, folder: str) -> Iterator[tuple[str, int | None, int]]:
        for info in self._files.get_file_info(
            pyarrow.fs.FileSelector(f"{self._root}/{folder}")
        ):
            if info.is_file:
                yield info.base_name, info.size, info.mtime_ns // 1000
            elif info.type == pyarrow.fs.FileType.Directory:
                yield info.base_name, None, 0

    def open(self, path: str) -> BinaryIO:
        return self._files.open_input_stream(f"{self._root}/{path}", compression=None)


class _InMemoryFileStore:
    """A single-file store backed by the bytes that Spark passed to the task."""

    def __init__(self, content: pa.Buffer):
        self._content = content

    def open(self, path: str) -> BinaryIO:
        return pa.BufferReader(self._content)


def _open_location(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def list_folders(store: Store, batches: Batches) -> Batches:
    """List files under each `file_path`. Folders deferred to other tasks have a null size."""
    folders = deque(
        path for batch in batches for path in batch["file_path"].to_pylist()
    )
    folder_budget = _FOLDERS_PER_TASK
    while folders:
        folder, rows = folders.popleft(), []
        for name, size, modified_micros in store.entries(folder):
            path = posixpath.join(folder, name)
            if size is None and folder_budget:
                folders.append(path)
                folder_budget -= 1
            else:
                rows.append(
                    dict(zip(LISTING_SCHEMA.names, (path, size, modified_micros)))
                )
        yield pa.RecordBatch.from_pylist(rows, LISTING_SCHEMA)


def read_headers(store: Store, batches: Batches, verify_all: bool) -> Batches:
    """Add `header`, `has_rows` and `error` columns, leaving them null unless `wanted` is true."""
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            if row["wanted"]:
                try:
                    row["header"], row["has_rows"] = _read_header(
                        store, row["file_path"], verify_all
                    )
                except (OSError, ValueError, csv.Error, zlib.error) as error:
                    row["error"] = str(error)
        yield pa.RecordBatch.from_pylist(
            rows, pa.schema([*batch.schema, *HEADER_SCHEMA])
        )


def read_fetched_headers(batches: Batches, verify_all: bool) -> Batches:
    """Like `read_headers`, but read each file's bytes from the `content` column."""
    for batch in batches:
        for index, content in enumerate(batch["content"]):
            file_row = batch.select(["file_path", "wanted"]).slice(index, 1)
            yield from read_headers(
                _InMemoryFileStore(content.as_buffer()), [file_row], verify_all
            )


def get_verified_extensions(verify_all: bool) -> list[str]:
    """Return the extensions of files that are read in full to verify their integrity."""
    return [
        ext for ext in _DECODERS if verify_all or ext not in _SPARK_VERIFIED_EXTENSIONS
    ]


def copy_files(batches: Batches) -> Batches:
    """Copy the file at each row's `source` URI to its `target` URI."""
    for batch in batches:
        for row in batch.to_pylist():
            source_fs, source = _open_location(row["source"])
            target_fs, target = _open_location(row["target"])
            pyarrow.fs.copy_files(source, target, source_fs, target_fs)
        yield batch


def _read_header(store: Store, path: str, verify_all: bool) -> tuple[list[str], bool]:
    """Return the column names from the first non-blank line and whether a data row follows."""
    extension = posixpath.splitext(path)[1].lower()
    with store.open(path) as stream:
        blocks = _DECODERS.get(extension, _read_blocks)(stream)
        lines = list(islice(filter(_NOT_BLANK.search, _iter_lines(blocks)), 2))
        # Truncation of a compressed file can only be detected by reading to the end.
        if extension in get_verified_extensions(verify_all):
            deque(blocks, maxlen=0)
    header_line = lines[0].removesuffix("\r") if lines else ""
    return next(csv.reader([header_line.replace('\\"', '""')])), len(lines) == 2


def _iter_lines(blocks: Iterator[bytes]) -> Iterator[str]:
    """Yield decoded lines, splitting only on LF and stripping a leading byte-order mark."""
    fragments, encoding = [], "utf-8-sig"
    for block in blocks:
        for fragment in io.BytesIO(block):
            fragments.append(fragment)
            if fragment.endswith(b"\n"):
                yield b"".join(fragments)[:-1].decode(encoding, "replace")
                fragments, encoding = [], "utf-8"
    yield b"".join(fragments).decode(encoding, "replace")


def _read_blocks(stream: BinaryIO, size: int = _PLAIN_BLOCK_BYTES) -> Iterator[bytes]:
    return iter(partial(stream.read, size), b"")


def _decompress_stream(codec: str, stream: BinaryIO) -> Iterator[bytes]:
    return _read_blocks(
        pa.CompressedInputStream(stream, codec), _DECOMPRESSED_BLOCK_BYTES
    )


def _inflate(stream: BinaryIO) -> Iterator[bytes]:
    decoder = zlib.decompressobj()
    yield from map(decoder.decompress, _read_blocks(stream))
    if not decoder.eof:
        raise OSError("the compressed file is cut off")


def _decompress_hadoop_blocks(codec: str, stream: BinaryIO) -> Iterator[bytes]:
    """Decompress a stream in Hadoop's block format.

    Each block is prefixed with its uncompressed size, and each chunk with its compressed size.
    """

    def read_exact(size: int) -> bytes:
        if len(data := stream.read(size)) < size:
            raise OSError("the compressed file is cut off")
        return data

    while first_byte := stream.read(1):
        remaining = int.from_bytes(first_byte + read_exact(3), "big")
        while remaining:
            size, compressed_size = min(remaining, _CHUNK_BYTES[codec]), int.from_bytes(
                read_exact(4), "big"
            )
            if compressed_size > _DECOMPRESSED_BLOCK_BYTES:
                raise OSError("the file is not in Hadoop's block format")
            yield pa.decompress(read_exact(compressed_size), size, codec, asbytes=True)
            remaining -= size


# Decoders for the file extensions that Spark decompresses.
_DECODERS = {
    ".gz": partial(_decompress_stream, "gzip"),
    ".gzip": partial(_decompress_stream, "gzip"),
    ".bz2": partial(_decompress_stream, "bz2"),
    ".zst": partial(_decompress_stream, "zstd"),
    ".zstd": partial(_decompress_stream, "zstd"),
    ".deflate": _inflate,
    ".lz4": partial(_decompress_hadoop_blocks, "lz4_raw"),
    ".snappy": partial(_decompress_hadoop_blocks, "snappy"),
}
