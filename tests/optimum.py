"""Exact in-memory L2-regularized logistic regression, used as a reference for the Spark fits."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from mastline.ml.features import FEATURES


def _feature_matrix(rows: Sequence[dict]) -> np.ndarray:
    return np.array([[row[name] or 0.0 for name in FEATURES] for row in rows])


def targets(rows: Sequence[dict]) -> np.ndarray:
    return np.array([row["target"] for row in rows])


class ReferenceLogisticRegression:
    """Minimizes ``c`` times the summed log-loss plus half the squared weights, on standardized features."""

    def __init__(self, rows: Sequence[dict], c: float = 1.0) -> None:
        features = _feature_matrix(rows)
        self.means = features.mean(axis=0)
        self.scales = np.where(np.ptp(features, axis=0) > 0, features.std(axis=0), 1.0)
        design = self._design(rows)
        penalty = np.diag([1.0, 1.0, 1.0, 1.0, 0.0])
        self.coefficients = np.zeros(5)
        target = targets(rows)
        for _ in range(60):
            probability = 1 / (1 + np.exp(-design @ self.coefficients))
            gradient = (
                c * design.T @ (probability - target) + penalty @ self.coefficients
            )
            hessian = (
                c * (design.T * (probability * (1 - probability))) @ design + penalty
            )
            self.coefficients -= np.linalg.solve(hessian, gradient) / 2
        assert np.abs(gradient).max() < 1e-6 * max(c, 1)

    def probabilities(self, rows: Sequence[dict]) -> np.ndarray:
        return 1 / (1 + np.exp(-self._design(rows) @ self.coefficients))

    def log_loss(self, rows: Sequence[dict]) -> float:
        margin = self._design(rows) @ self.coefficients
        return float(np.mean(np.logaddexp(0, margin) - targets(rows) * margin))

    def _design(self, rows: Sequence[dict]) -> np.ndarray:
        return np.column_stack(
            [(_feature_matrix(rows) - self.means) / self.scales, np.ones(len(rows))]
        )
