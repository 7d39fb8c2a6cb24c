"""Gradient-boosted trees for a yes-or-no label (Friedman, 2001), on features that are whole numbers up to 255.

The fit is for a bounded set of examples. The result is a few arrays, which tasks apply to candidates
as they find them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from mastline.llm.calibration import sigmoid

_NUM_BINS = 256
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """One row per tree. Node ``n`` leads to ``2n + 1`` if its feature exceeds its threshold, else to ``2n``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        depth: int = 5,
        rate: float = 0.3,
    ) -> BoostedTrees:
        """Each tree takes a Newton step on the logistic loss that the trees before it leave."""
        shape = (trees, 1 << depth)
        model = cls(np.zeros(shape, int), np.zeros(shape, int), np.zeros(shape))
        log_odds = np.zeros(len(rows))
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            chance = sigmoid(log_odds)
            residuals, curvatures = labels - chance, chance * (1 - chance)
            places = np.zeros(len(rows), int)
            for width in 1 << np.arange(depth):
                level = slice(width, 2 * width)
                features[level], thresholds[level] = _find_best_splits(
                    rows, places, width, residuals, curvatures
                )
                places = 2 * places + (
                    rows[np.arange(len(rows)), features[level][places]]
                    > thresholds[level][places]
                )
            residual, curvature = (
                np.bincount(places, values, len(leaves))
                for values in (residuals, curvatures)
            )
            leaves[:] = rate * residual / (curvature + _L2_REGULARIZATION)
            log_odds += leaves[places]
        return model

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        each = np.arange(len(rows))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            nodes = np.ones(len(rows), int)
            for _ in range(len(leaves).bit_length() - 1):
                nodes = 2 * nodes + (rows[each, features[nodes]] > thresholds[nodes])
            total += leaves[nodes - len(leaves)]
        return total


def _find_best_splits(
    rows: np.ndarray,
    places: np.ndarray,
    width: int,
    residuals: np.ndarray,
    curvatures: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """For each node of a level, the feature and threshold that lower the loss most, from histograms."""
    n_features = rows.shape[1]
    n_values = min(int(rows.max()) + 1, _NUM_BINS)
    cells = (
        (places[:, None] * n_features + np.arange(n_features)) * n_values + rows
    ).ravel()

    def sides(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        histogram = np.bincount(
            cells, np.repeat(values, n_features), width * n_features * n_values
        )
        below = histogram.reshape(width, n_features, n_values).cumsum(axis=2)
        return below, below[:, :, -1:] - below

    pairs = zip(sides(residuals), sides(curvatures))
    gains = sum(
        residual**2 / (curvature + _L2_REGULARIZATION) for residual, curvature in pairs
    )
    return np.divmod(gains.reshape(width, -1).argmax(axis=1), n_values)
