"""Platt scaling: map raw votes to probabilities with a logistic function."""

from dataclasses import dataclass

import numpy as np

_L2_PENALTY = 1e-3
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class Calibration:
    slope: float = 0.0
    intercept: float = 0.0

    def __call__(self, votes: np.ndarray) -> np.ndarray:
        return (1 + np.tanh((self.slope * votes + self.intercept) / 2)) / 2


def fit_calibration(votes: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit Platt scaling to binary ``labels``, smoothing them to avoid overconfidence on small samples."""
    num_positive = labels.sum()
    targets = np.where(
        labels,
        (num_positive + 1) / (num_positive + 2),
        1 / (len(labels) - num_positive + 2),
    )
    features = np.column_stack([votes, np.ones(len(votes))])
    params = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        predicted = Calibration(*params)(votes)
        hessian = features.T * (
            predicted * (1 - predicted)
        ) @ features + _L2_PENALTY * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (predicted - targets) + _L2_PENALTY * params
        )
        params -= step / max(1.0, np.abs(step).max())
    return Calibration(*params.tolist())
