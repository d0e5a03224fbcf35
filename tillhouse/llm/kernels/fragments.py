"""Content-defined chunking of texts into fragments, and per-shard detection of repeated windows."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from tillhouse.llm.kernels.arrays import (
    byte_view,
    concat_ranges,
    run_starts,
    slice_batches,
    slice_batches_by_key,
)
from tillhouse.llm.kernels.suffix_arrays import build_lcp_array, sort_by_induction

FRAGMENTS_SCHEMA = (
    "row_id long, row_check long, copies long, start int, length int, "
    "anchor long, periodic boolean, digest_high long, digest_low long"
)
REPEATS_SCHEMA = "digest_high long, digest_low long, repeat_start int, repeat_end int"

SECTION_BYTES = 1 << 16
_SHARD_BYTES = 3 << 20

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15


def keep_dense(
    batches: Iterator[pa.RecordBatch], words: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Keep rows where a span of `data` under `width` bytes overlaps more than `words` words."""
    for batch in slice_batches(batches, _SHARD_BYTES):
        data, offsets = byte_view(batch["data"])
        is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        edges = np.diff(is_whitespace, prepend=False, append=False).nonzero()[0]
        # A minimal span extends from the byte before a whitespace run to the byte after a later one.
        span_ends = edges[1::2][words - 1 :]
        span_starts = edges[0::2][: len(span_ends)] - 1
        is_short = span_ends - span_starts + 1 < width
        row_indices = (
            np.searchsorted(
                offsets, [span_starts[is_short], span_ends[is_short]], side="right"
            )
            - 1
        )
        yield batch.take(np.unique(row_indices[0][row_indices[0] == row_indices[1]]))


def cut_fragments(
    batches: Iterator[pa.RecordBatch], width: int, anchor_width: int
) -> Iterator[pa.RecordBatch]:
    """Yield fragment metadata for input rows with a row key, `copies`, `offset` and `data`.

    A window's anchor (minimizer) is the minimum hash of its `anchor_width`-byte substrings, so
    identical windows have the same anchor. A fragment is a run of windows sharing an anchor, and
    every `width`-byte window belongs to exactly one fragment. Only a `periodic` fragment, in which
    the anchor occurs more than once, can contain duplicate windows.
    """
    hashes_per_window = width - anchor_width + 1
    powers, inverse_powers = (
        np.cumprod(np.full(2 * SECTION_BYTES + width, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    for batch in slice_batches(batches, SECTION_BYTES):
        data, offsets = byte_view(batch["data"])
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * powers[1 : len(data) + 1], out=prefix_sums[1:])
        hashes = prefix_sums[anchor_width:] - prefix_sums[:-anchor_width]
        hashes *= inverse_powers[: len(hashes)]
        anchors = _sliding_minima(hashes, hashes_per_window)

        window_ends = offsets[1:] - width + 1
        boundaries = np.unique(np.r_[run_starts(anchors), offsets[:-1], window_ends])
        row_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
        # Periodic text can keep one anchor indefinitely, so split runs at the usual maximum length.
        fragment_counts = -(-np.diff(boundaries) // hashes_per_window) * (
            boundaries[:-1] < window_ends[row_indices]
        )
        starts = (
            np.repeat(boundaries[:-1], fragment_counts)
            + concat_ranges(0, fragment_counts) * hashes_per_window
        )
        ends = (
            np.minimum(
                starts + hashes_per_window, np.repeat(boundaries[1:], fragment_counts)
            )
            + width
            - 1
        )
        row_indices = np.repeat(row_indices, fragment_counts)
        anchor_starts = (hashes[: len(anchors)] == anchors).nonzero()[0]
        is_periodic = np.searchsorted(anchor_starts, starts) < np.searchsorted(
            anchor_starts, ends - width
        )

        view, spans = memoryview(data), zip(starts.tolist(), ends.tolist())
        digests = b"".join(
            [blake2b(view[a:b], digest_size=16).digest() for a, b in spans]
        )
        digest_halves = np.frombuffer(digests, "<i8")
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(row_indices)
                    for name in ("row_id", "row_check", "copies")
                },
                "start": (
                    starts + (batch["offset"].to_numpy() - offsets[:-1])[row_indices]
                ).astype("i4"),
                "length": (ends - starts).astype("i4"),
                "anchor": anchors[starts].view(np.int64),
                "periodic": is_periodic,
                "digest_high": digest_halves[0::2],
                "digest_low": digest_halves[1::2],
            }
        )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def find_repeats(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans covered by repeated windows, given distinct fragments sorted by anchor."""
    for shard in slice_batches_by_key(batches, "anchor", _SHARD_BYTES):
        data, offsets = byte_view(shard["data"])
        # Weight each window by its occurrence count, capped at 2, or 0 if it overruns its fragment.
        copies = np.minimum(shard["copies"].to_numpy(), 2).astype(np.int8)
        run_lengths = np.c_[
            np.diff(offsets) - width + 1, np.full(len(shard), width - 1)
        ]
        weights = np.repeat(
            np.c_[copies, np.zeros_like(copies)].ravel(), run_lengths.ravel()
        )

        # Only windows with a count of 1 need the suffix sort, and only within their anchor group.
        group_starts = run_starts(shard["anchor"].to_numpy())
        group_bytes = np.diff(offsets[group_starts], append=len(data))
        needs_sort = np.repeat(
            np.minimum.reduceat(copies, group_starts) == 1, group_bytes
        )
        is_repeated = weights > 1
        if needs_sort.any():
            is_repeated[needs_sort] = _find_repeated_windows(
                data[needs_sort], weights[needs_sort], width
            )
        edges = np.diff(is_repeated, prepend=False, append=False).nonzero()[0]
        starts = edges[0::2]
        ends = edges[1::2] + width - 1
        row_indices = np.searchsorted(offsets, starts, side="right") - 1
        yield pa.record_batch(
            {
                **{
                    name: shard[name].take(row_indices)
                    for name in ("digest_high", "digest_low")
                },
                "repeat_start": (starts - offsets[row_indices]).astype("i4"),
                "repeat_end": (ends - offsets[row_indices]).astype("i4"),
            }
        )


def _find_repeated_windows(
    data: np.ndarray, weights: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the positions where a repeated window starts.

    Identical windows form one suffix array interval, and repeat if its total weight is at least 2.
    """
    suffix_array = sort_by_induction(data)
    interval_ids = np.cumsum(
        build_lcp_array(data, suffix_array) < width, dtype=np.int32
    )
    valid_ranks = weights[suffix_array].nonzero()[0]
    window_starts = suffix_array[valid_ranks]
    interval_ids = interval_ids[valid_ranks]
    is_repeated = np.zeros(len(data), bool)
    is_repeated[window_starts] = (
        np.bincount(interval_ids, weights[window_starts])[interval_ids] >= 2
    )
    return is_repeated
