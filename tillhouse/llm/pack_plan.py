"""Plan sequence packing using only the histogram of piece lengths.

The method is non-negative least-squares histogram packing, from Krell et al., "Efficient Sequence
Packing without Cross-contamination" (2021). Its cost depends on sequence capacity, not on corpus
size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from tillhouse.llm.least_squares import fit_nnls

_EPSILON = 1e-6


class PackingPattern(NamedTuple):
    """A layout shared by `repeats` sequences.

    `pieces` maps each piece length to its count per sequence, and `room` is the unused capacity.
    """

    pieces: Mapping[int, int]
    repeats: int
    room: int = 0


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that exactly cover `histogram`, at most three per distinct length."""
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must be from 1 to {capacity}")
    remaining = Counter(histogram)
    lengths = np.array([0, *sorted(remaining)])
    candidates = _enumerate_full_patterns(lengths, capacity)
    weights = fit_nnls(
        candidates, np.array([remaining[length] for length in lengths], float)
    )

    plan = []
    for index in np.argsort(-weights, kind="stable")[: np.count_nonzero(weights)]:
        pieces = Counter(
            length for length in lengths[candidates[index]].tolist() if length
        )
        max_repeats = min(
            remaining[length] // count for length, count in pieces.items()
        )
        # Rounding up would consume short pieces needed to pair with the leftover long pieces.
        if repeats := min(int(weights[index] + _EPSILON), max_repeats):
            plan.append(PackingPattern(pieces, repeats))
            remaining.subtract(
                {length: count * repeats for length, count in pieces.items()}
            )
    return plan + best_fit_decreasing(+remaining, capacity)


def _enumerate_full_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return all ways to fill a sequence with up to three pieces, as rows of `lengths` indexes."""
    middle, shortest = np.tril_indices(
        np.searchsorted(lengths, capacity // 2, side="right")
    )
    remaining_capacity = capacity - lengths[middle] - lengths[shortest]
    longest = np.minimum(np.searchsorted(lengths, remaining_capacity), len(lengths) - 1)
    return np.c_[longest, middle, shortest][
        (lengths[longest] == remaining_capacity) & (longest >= middle)
    ]


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Run best-fit decreasing bin packing, filling sequences with the same pattern in one step."""
    by_free_space = attrgetter("room")
    plan = [PackingPattern({}, sum(histogram.values()), capacity)]
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            best_fit = plan.pop(bisect_left(plan, length, key=by_free_space))
            per_sequence = min(best_fit.room // length, count)
            repeats = min(best_fit.repeats, count // per_sequence)
            count -= per_sequence * repeats
            pieces = {**best_fit.pieces, length: per_sequence}
            insort(
                plan,
                PackingPattern(pieces, repeats, best_fit.room - per_sequence * length),
                key=by_free_space,
            )
            if best_fit.repeats > repeats:
                insort(
                    plan,
                    best_fit._replace(repeats=best_fit.repeats - repeats),
                    key=by_free_space,
                )
    return [pattern for pattern in plan if pattern.pieces]
