"""b-bit MinHash signatures of word shingles, and near-duplicate matching within a batch."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.kernels.arrays import (
    to_binary_array,
    byte_view,
    to_list_array,
    splitmix64,
    concat_ranges,
    run_starts,
    split_words,
    slice_batches_by_key,
)

SKETCHES_SCHEMA = (
    "n_shingles long, digest binary, buckets array<long>, signature binary"
)
EDGES_SCHEMA = "node long, root long"

_BATCH_BYTES = 1 << 20
_SHINGLE_BITS = 40

# Prune a pair only if its Jaccard estimate is this many standard deviations below the threshold.
_MARGIN_STD_DEVS = 6


class SimilarityConfig(NamedTuple):
    """Near-duplicate threshold and MinHash LSH parameters.

    Two texts match if the Jaccard similarity of their `shingle_words`-word shingle sets is at least
    `min_percent` percent. A pair with similarity s collides in no band with probability
    (1 - s ** rows) ** bands: by default 8 in a million at 0.8, and 1 in a billion at 0.85.
    A signature stores `bits` bits per MinHash value.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 64
    rows: int = 8
    bits: int = 2


class _Shingles:
    """Word shingles for a batch of texts, stored as columns of dictionary-encoded word ids."""

    def __init__(self, texts: pa.Array, width: int):
        words, row_indices = split_words(pc.ascii_lower(texts))
        word_counts = np.bincount(row_indices, minlength=len(texts))
        self.words = pa.LargeListArray.from_arrays(
            np.r_[0, word_counts.cumsum()], words.cast("binary")
        )
        encoded = self.words.values.dictionary_encode()
        self.dictionary = encoded.dictionary
        # Pad each text so that one with fewer than `width` words still produces a single shingle.
        padded = np.full(
            len(words) + len(texts) * width, len(self.dictionary), np.int32
        )
        padded[np.arange(len(words)) + row_indices * width] = encoded.indices
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        starts = concat_ranges(
            np.cumsum(word_counts + width) - word_counts - width, shingle_counts
        )
        self.owner = np.repeat(np.arange(len(texts)), shingle_counts)
        self.columns = [padded[starts + offset] for offset in range(width)]

    def hashes(self) -> np.ndarray:
        """Return a hash of each shingle that is stable across batches."""
        words = self.dictionary.to_numpy(zero_copy_only=False)
        word_hashes = np.append(
            pd.util.hash_array(words, categorize=False), np.uint64(0)
        )
        hashes = np.zeros(len(self.owner), np.uint64)
        for column in self.columns:
            hashes = splitmix64(hashes + word_hashes[column])
        return hashes

    def sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle ids, concatenated, and the count per text.

        The ids are exact rather than hashed, so they cannot collide.
        """
        shingle_ids = np.zeros(len(self.owner), np.int64)
        base = len(self.dictionary) + 1
        for column in self.columns:
            if int(shingle_ids.max(initial=0)) * base >> 62:
                shingle_ids = pd.factorize(shingle_ids)[0]
            shingle_ids = shingle_ids * base + column
        if shingle_ids.max(initial=0) >> _SHINGLE_BITS:
            shingle_ids = pd.factorize(shingle_ids)[0]
        packed_keys = np.sort(self.owner << _SHINGLE_BITS | shingle_ids)
        row_indices, shingle_ids = np.divmod(
            packed_keys[run_starts(packed_keys)], 1 << _SHINGLE_BITS
        )
        return shingle_ids, np.bincount(row_indices, minlength=len(self.words))


def sketch(texts: pa.Array, similarity: SimilarityConfig) -> list:
    """Compute the `SKETCHES_SCHEMA` columns: shingle count, word digest, band keys, signature."""
    shingles = _Shingles(texts, similarity.shingle_words)
    num_hashes = similarity.bands * similarity.rows
    multipliers = splitmix64(np.arange(1, num_hashes + 1)).astype(np.uint32) | 1
    hashes = shingles.hashes().astype(np.uint32) | 1
    text_starts = run_starts(shingles.owner)
    minhashes = np.zeros((len(texts), num_hashes), np.int64)
    minhashes[shingles.owner[text_starts]] = np.transpose(
        [
            np.minimum.reduceat(hashes * multiplier, text_starts)
            for multiplier in multipliers
        ]
    )
    # The low bits of a product are poorly mixed, so rehash each minimum before extracting them.
    minhashes = splitmix64(minhashes | np.arange(num_hashes) << 32)

    buckets = (
        minhashes.reshape(len(texts), similarity.bands, -1).sum(axis=2).view(np.int64)
    )
    bit_planes = (
        minhashes.astype(np.uint8)[:, None]
        >> np.arange(similarity.bits, dtype=np.uint8)[:, None]
    )
    signatures = np.packbits(bit_planes & 1, axis=2)
    normalised_texts = pc.binary_join(shingles.words, b" ").to_numpy(
        zero_copy_only=False
    )
    return [
        shingles.sets()[1],
        pa.array([blake2b(text, digest_size=16).digest() for text in normalised_texts]),
        to_list_array(buckets),
        to_binary_array(
            signatures.ravel(), np.arange(len(texts) + 1) * signatures[0].size
        ),
    ]


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Estimate Jaccard similarity from signatures stored as bit planes (Li and Konig, 2010).

    Corrects for the 1 in 2 ** bits chance that different MinHash values match in their low bits.
    """
    mismatches = np.bitwise_count(np.bitwise_or.reduce(left ^ right, axis=-2)).sum(
        axis=-1
    )
    match_rate = 1 - mismatches / (similarity.bands * similarity.rows)
    collision_prob = 0.5**similarity.bits
    return (match_rate - collision_prob) / (1 - collision_prob)


def _min_jaccard_estimate(similarity: SimilarityConfig) -> float:
    threshold = similarity.min_percent / 100
    collision_prob = 0.5**similarity.bits
    match_rate = collision_prob + (1 - collision_prob) * threshold
    variance = match_rate * (1 - match_rate) / (similarity.bands * similarity.rows)
    return threshold - _MARGIN_STD_DEVS * variance**0.5 / (1 - collision_prob)


def link_cells(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield just enough verified edges to merge similar components, given rows sorted by `cell`."""
    for batch in slice_batches_by_key(batches, "cell", _BATCH_BYTES):
        batch = batch.take(np.unique(batch["node"], return_index=True)[1])
        edges = np.array(
            list(_find_spanning_edges(batch, similarity)), np.int64
        ).reshape(-1, 2)
        yield pa.record_batch({"node": edges[:, 0], "root": edges[:, 1]})


def _find_spanning_edges(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> set[tuple[int, int]]:
    shingle_ids, sizes = _Shingles(batch["text"], similarity.shingle_words).sets()
    shingle_ids = pd.factorize(shingle_ids)[0]
    starts = np.cumsum(sizes) - sizes
    last_seen_row = np.full(len(shingle_ids), -1)
    signatures = byte_view(batch["signature"])[0].reshape(
        len(batch), similarity.bits, -1
    )
    initial_components = batch["component"].to_numpy()
    components = initial_components.copy()
    min_estimate = _min_jaccard_estimate(similarity)

    for row, candidates in _find_lsh_candidates(batch["buckets"]):
        candidates = np.unique(candidates[components[candidates] != components[row]])
        candidates = candidates[
            estimate_jaccard(signatures[row], signatures[candidates], similarity)
            >= min_estimate
        ]
        if len(candidates):
            last_seen_row[shingle_ids[starts[row] :][: sizes[row]]] = row
            is_shared = (
                last_seen_row[
                    shingle_ids[concat_ranges(starts[candidates], sizes[candidates])]
                ]
                == row
            )
            intersection = np.add.reduceat(
                is_shared,
                np.cumsum(sizes[candidates]) - sizes[candidates],
                dtype=np.int64,
            )
            union = sizes[row] + sizes[candidates] - intersection
            is_similar = 100 * intersection >= similarity.min_percent * union
            components_to_merge = components[np.append(candidates[is_similar], row)]
            components[np.isin(components, components_to_merge)] = (
                components_to_merge.min()
            )
    return {
        (old, new)
        for old, new in zip(initial_components.tolist(), components.tolist())
        if old != new
    }


def _find_lsh_candidates(buckets: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Yield `(row, candidates)` for each row that shares an LSH bucket with later rows.

    `candidates` holds the indices of those later rows and may contain duplicates.
    """
    keys = buckets.flatten().to_numpy()
    order = np.argsort(keys, kind="stable")
    bucket_sizes = np.diff(run_starts(keys[order]), append=len(keys))
    ranks = np.argsort(order).reshape(len(buckets), -1)
    candidate_counts = (
        np.repeat(np.cumsum(bucket_sizes), bucket_sizes)[ranks] - ranks - 1
    )
    row_indices = order // ranks.shape[1]
    for row in candidate_counts.any(axis=1).nonzero()[0]:
        yield row, row_indices[concat_ranges(ranks[row] + 1, candidate_counts[row])]
