"""Suffix array and longest common prefix (LCP) array construction for integer arrays."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.kernels.arrays import run_starts

_PENDING = -1
_MAX_SWEEP_BATCH_SIZE = 1 << 15
_SUFFIXES_PER_BUCKET = 8
_MAX_COMPARISON_WIDTH = 256
_PAIRS_PER_BATCH = 1 << 15


def sort_by_induction(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of dense non-negative symbols with SA-IS (Nong, Zhang and Chan, 2009).

    A suffix is S-type if it is smaller than the next suffix, and L-type if it is larger. Once the
    leftmost S-type (LMS) suffixes are sorted, two sweeps induce the order of all others. The same
    sweeps first sort the LMS substrings, whose ranks form a reduced text of at most half the length
    that is sorted recursively. The recursion stops when nearly all symbols are distinct, because
    prefix doubling resolves the few ties faster than sweeps over tiny buckets would.
    """
    if len(text) < 2:
        return np.arange(len(text), dtype=np.int32)
    run_offsets = run_starts(text)
    is_s_run = np.r_[text[run_offsets[:-1]] < text[run_offsets[1:]], False]
    is_s_type = np.repeat(is_s_run, np.diff(run_offsets, append=len(text)))
    is_lms = np.r_[False, is_s_type[1:] & ~is_s_type[:-1]]
    lms_positions = is_lms.nonzero()[0].astype(np.int32)
    del run_offsets, is_s_run

    induced_sort = _make_induced_sorter(text, is_s_type)
    suffix_array = induced_sort(
        lms_positions[_stable_sort_with_indices(text[lms_positions])[1]]
    )
    if len(lms_positions) < 2:
        return suffix_array
    sorted_lms = suffix_array[is_lms[suffix_array]]
    lms_indices = (np.cumsum(is_lms, dtype=np.int32) - 1)[sorted_lms]
    lengths = (np.diff(lms_positions, append=np.int32(len(text))) + 1)[lms_indices]
    lcp = common_prefix_lengths(text, sorted_lms[1:], sorted_lms[:-1], lengths[1:])
    is_distinct = (lengths[1:] != lengths[:-1]) | (lcp < lengths[1:])
    if not is_distinct.all():
        reduced_text = np.zeros(len(lms_positions), np.int32)
        reduced_text[lms_indices[1:]] = np.cumsum(is_distinct, dtype=np.int32)
        has_large_buckets = (
            len(reduced_text) >= _SUFFIXES_PER_BUCKET * reduced_text.max()
        )
        sorted_lms = lms_positions[
            (sort_by_induction if has_large_buckets else sort_by_doubling)(reduced_text)
        ]
    return induced_sort(sorted_lms)


def _make_induced_sorter(text: np.ndarray, is_s_type: np.ndarray):
    """Return a function that induces the order of all suffixes from the sorted LMS suffixes."""
    counts = np.bincount(
        text.astype(np.int32) * 2 + is_s_type, minlength=2 * int(text.max()) + 2
    )
    is_s_slot = np.repeat(np.arange(len(counts)) % 2 == 1, counts)
    bucket_ends = np.cumsum(counts)[1::2]
    bucket_starts = np.r_[0, bucket_ends[:-1]]

    # The symbol preceding each suffix, or -1 if the sweep does not induce that predecessor.
    prev_symbols = text[:-1].astype(np.promote_types(text.dtype, np.int16)) + 1
    prev_l_symbols = np.insert(prev_symbols * ~is_s_type[:-1] - 1, 0, -1)
    prev_s_symbols = np.insert(prev_symbols * is_s_type[:-1] - 1, 0, -1)

    def induced_sort(lms_suffixes: np.ndarray) -> np.ndarray:
        # Unused slots hold suffix 0, which has no predecessor and so induces nothing.
        suffix_array = is_s_slot.astype(np.int32) + _PENDING
        _append_to_buckets(
            suffix_array[::-1],
            lms_suffixes[::-1],
            text[lms_suffixes[::-1]],
            len(text) - bucket_ends,
        )
        next_slots = bucket_starts.copy()
        _append_to_buckets(
            suffix_array, np.array([len(text) - 1]), text[-1:], next_slots
        )
        _induce_sweep(suffix_array, prev_l_symbols, next_slots)
        suffix_array[is_s_slot] = _PENDING
        reversed_suffix_array = suffix_array[::-1].copy()
        _induce_sweep(reversed_suffix_array, prev_s_symbols, len(text) - bucket_ends)
        return reversed_suffix_array[::-1]

    return induced_sort


def _induce_sweep(
    suffix_array: np.ndarray, prev_symbols: np.ndarray, next_slots: np.ndarray
) -> None:
    """Scan `suffix_array` once, writing each suffix's predecessor to its bucket's next free slot.

    All suffixes before the first pending slot are final, so they are processed as one batch.
    """
    offset, batch_size = 0, 64
    while offset < len(suffix_array):
        batch = suffix_array[offset : offset + batch_size]
        min_index = batch.argmin()
        if batch[min_index] == _PENDING:
            batch = batch[:min_index]
        offset += len(batch)
        batch_size = min(4 * len(batch) + 1024, _MAX_SWEEP_BATCH_SIZE)
        symbols = prev_symbols.take(batch)
        inducing_indices = (symbols >= 0).nonzero()[0]
        if len(inducing_indices):
            symbols, symbol_order = _stable_sort_with_indices(symbols[inducing_indices])
            _append_to_buckets(
                suffix_array,
                batch[inducing_indices[symbol_order]] - 1,
                symbols,
                next_slots,
            )


def _stable_sort_with_indices(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted symbols and their original indices. Packing both is faster than a stable argsort."""
    packed = symbols.astype(np.int64) << 32 | np.arange(len(symbols))
    packed.sort()
    return packed >> 32, packed & 0xFFFFFFFF


def _append_to_buckets(
    suffix_array: np.ndarray,
    suffixes: np.ndarray,
    buckets: np.ndarray,
    next_slots: np.ndarray,
) -> None:
    """Append suffixes to their buckets. The input must already be grouped by bucket."""
    group_starts = run_starts(buckets)
    counts = np.concatenate((group_starts[1:], (len(buckets),))) - group_starts
    bucket_ids = buckets[group_starts]
    suffix_array[
        (next_slots[bucket_ids] - group_starts).repeat(counts) + np.arange(len(buckets))
    ] = suffixes
    next_slots[bucket_ids] += counts


def sort_by_doubling(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of arbitrary integers by prefix doubling, re-sorting only tied suffixes.

    This suits word-level texts, where one or two rounds resolve nearly all ties.
    """
    size = len(text)
    suffix_array = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    tied_slots = np.arange(size)
    keys = text
    prefix_length = 1
    while len(tied_slots):
        key_order = np.argsort(keys)
        suffixes = suffix_array[tied_slots] = suffix_array[tied_slots[key_order]]
        group_starts = run_starts(keys[key_order])
        group_sizes = np.diff(group_starts, append=len(tied_slots))
        rank[suffixes] = np.repeat(tied_slots[group_starts] + 1, group_sizes)
        tied_slots = tied_slots[np.repeat(group_sizes > 1, group_sizes)]
        keys = (
            rank[suffix_array[tied_slots]] * (size + 1)
            + rank[np.minimum(suffix_array[tied_slots] + prefix_length, size)]
        )
        prefix_length *= 2
    return suffix_array


def build_lcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each suffix in `suffix_array` and the one before it.

    It is computed in text order, as the permuted LCP array of Kärkkäinen, Manzini and Puglisi
    (2009). Where a suffix and its neighbour are preceded by the same symbol, the value is one less
    than the previous one, so only the remaining, irreducible values require comparisons.
    """
    size = len(text)
    if size == 0:
        return np.zeros(0, np.int32)
    prev_suffix = np.empty(size, np.int32)
    prev_suffix[suffix_array[0]], prev_suffix[suffix_array[1:]] = (
        size,
        suffix_array[:-1],
    )
    is_irreducible = (text[prev_suffix - 1] != np.roll(text, 1)) | (prev_suffix == 0)
    is_irreducible[[0, suffix_array[0]]] = True
    positions = is_irreducible.nonzero()[0]
    match_end = np.zeros(size, np.int32)
    match_end[positions] = positions + common_prefix_lengths(
        text, positions, prev_suffix[positions], size
    )
    return (np.maximum.accumulate(match_end) - np.arange(size, dtype=np.int32))[
        suffix_array
    ]


def common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, max_length: np.ndarray | int
) -> np.ndarray:
    """Return the common prefix length of each pair of suffixes, capped at `max_length`."""
    max_length = np.minimum(max_length, len(text) - np.maximum(left, right))
    windows = sliding_window_view(
        np.pad(text, (0, _MAX_COMPARISON_WIDTH)), _MAX_COMPARISON_WIDTH
    )
    lcp = np.zeros(len(left), np.int32)
    for batch_start in range(0, len(left), _PAIRS_PER_BATCH):
        pairs = np.arange(batch_start, min(batch_start + _PAIRS_PER_BATCH, len(left)))
        offset, width = 0, max(16 // text.itemsize, 4)
        while len(pairs):
            mismatches = (
                windows[left[pairs] + offset, :width]
                != windows[right[pairs] + offset, :width]
            )
            first_mismatch = mismatches.argmax(axis=1)
            is_full_match = (first_mismatch == 0) & ~mismatches[:, 0]
            lcp[pairs] = offset + first_mismatch + width * is_full_match
            offset = offset + width
            width = min(2 * width, _MAX_COMPARISON_WIDTH)
            pairs = pairs[is_full_match & (max_length[pairs] > offset)]
    return np.minimum(lcp, max_length)
