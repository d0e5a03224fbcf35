"""Non-negative least squares (NNLS) for a sparse count matrix with few nonzeros per column."""

from __future__ import annotations

import numpy as np

# Rank-one updates to the inverse are batched, as one matrix product is far faster than many sums.
_BATCH = 64


def fit_nnls(
    columns: np.ndarray, target: np.ndarray, tolerance: float = 0.05
) -> np.ndarray:
    """Find weights x >= 0 that minimise ||A x - target||, using the Lawson-Hanson active set method.

    Column j of A counts how often each row index occurs in `columns[j]`. Row 0 is padding and is
    ignored. The fit stops when no column's gain exceeds `tolerance`. The solution has at most as
    many positive weights as there are rows, which makes it suitable for rounding.
    """
    weights = np.zeros(len(columns))
    if not len(columns):
        return weights
    row_indices = columns.T.copy()
    norms = np.sqrt(sum((a == b) & (a > 0) for a in row_indices for b in row_indices))
    active_set = _ActiveSet(columns, target)
    for _ in range(30 * len(target)):
        residual = active_set.residual()
        gains = sum(residual.take(rows) for rows in row_indices) / norms
        best_column = int(gains.argmax())
        if gains[best_column] <= max(
            tolerance, 1e-9 * target.max()
        ) or not active_set.add(best_column):
            break
    is_occupied = active_set.members >= 0
    weights[active_set.members[is_occupied]] = active_set.weights[is_occupied]
    return weights


class _ActiveSet:
    """The active columns, their least-squares weights, and the inverse of their Gram matrix."""

    def __init__(self, columns: np.ndarray, target: np.ndarray):
        n_rows = len(target)
        self._columns, self._target = columns, target
        self.members = np.full(n_rows, -1)
        self.weights = np.zeros(n_rows)
        self._rows = np.zeros((n_rows, columns.shape[1]), np.int64)
        self._inverse = np.zeros((n_rows, n_rows))
        self._updates = np.zeros((_BATCH, n_rows))
        self._scales = np.zeros(_BATCH)
        self._waiting = 0

    def residual(self) -> np.ndarray:
        entry_weights = np.repeat(self.weights, self._rows.shape[1])
        residual = self._target - np.bincount(
            self._rows.ravel(), entry_weights, len(self._target)
        )
        residual[0] = 0
        return residual

    def add(self, column: int) -> bool:
        """Add a column and drop any columns whose weights would become negative.

        Return False if the column is linearly dependent on the active columns.
        """
        counts = np.bincount(self._columns[column], minlength=len(self._target)).astype(
            float
        )
        counts[0] = 0
        dot_products = counts[self._rows].sum(axis=1)
        direction = -self._solve(dot_products)
        schur_complement = counts @ counts + dot_products @ direction
        if schur_complement < 1e-9:
            return False
        slot = int(self.members.argmin())
        direction[slot] = 1
        optimum = (
            self.weights + direction * (counts @ self.residual()) / schur_complement
        )
        self.members[slot], self._rows[slot] = column, self._columns[column]
        self._update(direction, 1 / schur_complement)

        while len(negative_slots := (optimum < 0).nonzero()[0]):
            step_sizes = self.weights[negative_slots] / (
                self.weights[negative_slots] - optimum[negative_slots]
            )
            self.weights = np.maximum(
                self.weights + step_sizes.min() * (optimum - self.weights), 0
            )
            optimum = self._drop(negative_slots[step_sizes.argmin()], optimum)
        self.weights = optimum
        return True

    def _drop(self, slot: int, optimum: np.ndarray) -> np.ndarray:
        """Remove the column in `slot` and return the unconstrained optimum of the remaining columns."""
        direction = self._solve((np.arange(len(optimum)) == slot).astype(float))
        self._update(direction, -1 / direction[slot])
        self.members[slot], self._rows[slot], self.weights[slot] = -1, 0, 0
        return (optimum - direction * optimum[slot] / direction[slot]) * (
            self.members >= 0
        )

    def _solve(self, rhs: np.ndarray) -> np.ndarray:
        """Multiply the inverse Gram matrix, including pending updates, by the sparse vector `rhs`."""
        indices = rhs.nonzero()[0]
        updates = self._updates[: self._waiting]
        pending_correction = (
            updates[:, indices] @ rhs[indices] * self._scales[: self._waiting]
        ) @ updates
        return (rhs[indices] @ self._inverse[indices] + pending_correction) * (
            self.members >= 0
        )

    def _update(self, vector: np.ndarray, scale: float) -> None:
        """Buffer the update `scale * outer(vector, vector)`, flushing full batches to the inverse."""
        self._updates[self._waiting], self._scales[self._waiting] = vector, scale
        self._waiting = (self._waiting + 1) % _BATCH
        if not self._waiting:
            self._inverse += (self._updates.T * self._scales) @ self._updates
