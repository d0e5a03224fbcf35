"""Sample rows of a random matrix with fixed row and column sums, without materialising it."""

from __future__ import annotations

import numpy as np


def sample_without_replacement(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Draw per-category counts for `sample_size` items from a multivariate hypergeometric.

    NumPy's own sampler is limited to a billion items. This takes a Bernoulli sample of all items,
    then adds or removes items the same way until the size is exact. No step favours any item, so
    the sample is uniform, and each step reduces the size error to about its square root.
    """
    sampled = np.zeros_like(counts)
    while size_error := sample_size - int(sampled.sum()):
        pool = counts - sampled if size_error > 0 else sampled
        sampled += np.sign(size_error) * rng.binomial(
            pool, abs(size_error) / pool.sum()
        )
    return sampled


def sample_shuffle_matrix_row(
    row: int, row_sums: np.ndarray, column_sums: np.ndarray, seed: int
) -> np.ndarray:
    """Return how many items source `row` sends to each target under a uniform random permutation.

    Target slots are split between the two halves of the sources, then recursively within the half
    containing `row`. Each split has its own deterministic seed, so all tasks sample the same matrix.
    """
    low, high, slots = 0, len(row_sums), column_sums
    while high - low > 1:
        mid = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        lower_slots = sample_without_replacement(
            rng, slots, int(row_sums[low:mid].sum())
        )
        low, high, slots = (
            (low, mid, lower_slots) if row < mid else (mid, high, slots - lower_slots)
        )
    return slots
