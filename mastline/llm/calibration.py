"""Platt scaling: calibrate a small set of raw scores into probabilities (Platt, 1999)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_RIDGE_PENALTY = 1e-3
_MAX_ITERATIONS = 100


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class Calibration:
    """A linear model that maps scores (one row per example) to log odds."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, scores: np.ndarray, is_positive: np.ndarray) -> Calibration:
        """Fit a logistic regression to smoothed labels. It stays finite if classes are separable or one is absent."""
        n_positive = is_positive.sum()
        n_negative = (~is_positive).sum()
        targets = np.where(
            is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        design = np.column_stack([scores, np.ones(len(scores))])

        def loss(params: np.ndarray) -> float:
            log_odds = design @ params
            return (
                np.logaddexp(0, log_odds) - targets * log_odds
            ).sum() + _RIDGE_PENALTY / 2 * params @ params

        params = np.zeros(design.shape[1])
        for _ in range(_MAX_ITERATIONS):
            probs = sigmoid(design @ params)
            hessian = design.T * (
                probs * (1 - probs)
            ) @ design + _RIDGE_PENALTY * np.eye(len(params))
            step = np.linalg.solve(
                hessian, design.T @ (probs - targets) + _RIDGE_PENALTY * params
            )
            while loss(params - step) > loss(params):
                step /= 2
            params -= step
            if np.abs(step).max() < 1e-7:
                break
        return cls(params[:-1], float(params[-1]))

    def log_odds(self, scores: np.ndarray) -> np.ndarray:
        return (scores * self.weights).sum(axis=1) + self.bias

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.log_odds(scores))
