"""Serialise many small records into one compressed packet to reduce shuffle rows and bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard

from tillhouse.llm.kernels.arrays import run_starts

PACKETS_SCHEMA = "shard int, packet binary"

# Below this size, entropy coding each block separately costs more than it saves.
_SMALL_BYTES = 1 << 13


def pack(keys: np.ndarray, values: np.ndarray) -> bytes:
    """Compress keys and values into a packet, with one entropy-coded block per byte plane.

    A byte plane holds all bytes of the same significance. Floats compress poorly when split this
    way, so they are dictionary-encoded first, with ids from 0 in order of descending frequency.
    """
    dictionary = values[:0]
    if values.dtype.kind == "f":
        dictionary, indices, counts = np.unique(
            values, return_inverse=True, return_counts=True
        )
        frequency_order = np.argsort(-counts, kind="stable")
        dictionary, values = (
            dictionary[frequency_order],
            np.argsort(frequency_order).astype(f"i{dictionary.itemsize}")[indices],
        )
    planes = [
        plane for column in (keys, values) for plane in column[:, None].view(np.uint8).T
    ]
    parts = [np.int64([len(dictionary)]), dictionary, *planes]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        sum(part.nbytes for part in parts)
    )
    blocks = [
        compressor.compress(part.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for part in parts
    ]
    return b"".join(blocks) + compressor.flush()


def unpack_packet(packet: bytes, value_type: type) -> tuple[np.ndarray, np.ndarray]:
    """Decompress a packet into its 64-bit keys and its values."""
    data = zstandard.decompress(packet)
    dictionary = np.frombuffer(
        data, value_type, count=np.frombuffer(data, np.int64, 1)[0], offset=8
    )
    planes = np.frombuffer(data, np.uint8, offset=8 + dictionary.nbytes).reshape(
        8 + dictionary.itemsize, -1
    )
    keys, values = (
        rows.T.copy().view(f"i{len(rows)}").ravel() for rows in np.split(planes, [8])
    )
    return keys, dictionary[values] if dictionary.dtype.kind == "f" else values


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Compress 1-D arrays of any length, with one block per byte plane unless they are small."""
    planes = [plane for array in arrays for plane in array[:, None].view(np.uint8).T]
    parts = [np.int64([len(array) for array in arrays]), *planes]
    total_bytes = sum(part.nbytes for part in parts)
    if total_bytes < _SMALL_BYTES:
        return zstandard.compress(b"".join(part.tobytes() for part in parts), 1)
    compressor = zstandard.ZstdCompressor(level=1).compressobj(total_bytes)
    blocks = [
        compressor.compress(part.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for part in parts
    ]
    return b"".join(blocks) + compressor.flush()


def unpack_arrays(packet: bytes, *dtypes: type) -> list[np.ndarray]:
    data = zstandard.decompress(packet)
    arrays = []
    offset = 8 * len(dtypes)
    for dtype, length in zip(
        map(np.dtype, dtypes), np.frombuffer(data, np.int64, len(dtypes))
    ):
        planes = np.frombuffer(data, np.uint8, length * dtype.itemsize, offset)
        arrays.append(
            planes.reshape(dtype.itemsize, length).T.copy().view(dtype).ravel()
        )
        offset += len(planes)
    return arrays


def dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values, most frequent first, and each input value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    indices = encoded.indices.to_numpy()
    frequency_order = np.argsort(-np.bincount(indices), kind="stable")
    return (
        encoded.dictionary.to_numpy()[frequency_order],
        np.argsort(frequency_order).astype(np.int32)[indices],
    )


def pack_by_shard(
    shards: np.ndarray, keys: np.ndarray, values: np.ndarray, pack_fn: Callable = pack
) -> pa.RecordBatch:
    """Return a `PACKETS_SCHEMA` batch with one packet per shard, preserving record order."""
    order = np.sort(shards << 32 | np.arange(len(shards))) & 0xFFFFFFFF
    shard_starts = run_starts(shards[order])
    packets = [
        pack_fn(keys.take(indices, -1), values[indices])
        for indices in np.split(order, shard_starts)[1:]
    ]
    return pa.record_batch(
        {
            "shard": shards[order[shard_starts]].astype(np.int32),
            "packet": pa.array(packets, pa.binary()),
        }
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()
