"""Lawson-Hanson active-set solver for non-negative least squares (NNLS) with sparse count columns."""

import numpy as np

_TOLERANCE = 1e-7


def solve_nnls(columns: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the non-negative column weights that minimize the squared error against ``target``.

    ``columns[j]`` lists the indices at which column j is 1. Repeated indices are summed, and shorter
    lists are padded with ``len(target)``. At most ``len(target)`` weights are positive, so rounding
    them introduces little error.
    """
    size = len(target)
    scale = max(float(target.max()), 1.0)
    scaled_target = np.append(target / scale, 0.0)
    basis = _Basis(size + 1)
    weights = np.empty(0)
    previous_error = np.inf
    while True:
        residual = scaled_target - weights @ basis.vectors
        neg_gradient = sum(residual[indices] for indices in columns.T)
        best = int(neg_gradient.argmax())
        if neg_gradient[best] <= _TOLERANCE or residual @ residual >= previous_error:
            break
        previous_error = residual @ residual
        basis.add(
            best, np.bincount(columns[best][columns[best] < size], minlength=size + 1)
        )
        weights = _step_toward_optimum(basis, np.append(weights, 0.0), scaled_target)
    solution = np.zeros(len(columns))
    solution[basis.members] = weights * scale
    return solution


def _step_toward_optimum(
    basis: "_Basis", weights: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Step toward the unconstrained optimum, removing columns from the basis as their weights reach zero."""
    while True:
        optimum = basis.least_squares(target)
        infeasible = np.flatnonzero(optimum < 0)
        if not len(infeasible):
            return optimum
        step_sizes = weights[infeasible] / (weights[infeasible] - optimum[infeasible])
        blocking_index = infeasible[step_sizes.argmin()]
        weights = np.maximum(
            np.delete(weights + step_sizes.min() * (optimum - weights), blocking_index),
            0,
        )
        basis.remove(blocking_index)


class _Basis:
    """The selected columns and their inverse Gram matrix, updated in quadratic time on each add or remove."""

    def __init__(self, size: int) -> None:
        self.members: list[int] = []
        self.vectors = np.empty((0, size))
        self._inverse = np.empty((0, 0))

    def add(self, column_index: int, vector: np.ndarray) -> None:
        dot_products = self.vectors @ vector
        direction = np.append(self._inverse @ dot_products, -1.0)
        schur_complement = vector @ vector - dot_products @ direction[:-1]
        self._inverse = np.pad(self._inverse, (0, 1)) + np.outer(
            direction, direction / schur_complement
        )
        self.vectors = np.vstack([self.vectors, vector])
        self.members.append(column_index)

    def remove(self, index: int) -> None:
        row = self._inverse[index]
        reduced = self._inverse - np.outer(row, row / row[index])
        self._inverse = np.delete(np.delete(reduced, index, 0), index, 1)
        self.vectors = np.delete(self.vectors, index, 0)
        del self.members[index]

    def least_squares(self, target: np.ndarray) -> np.ndarray:
        return self._inverse @ (self.vectors @ target)
