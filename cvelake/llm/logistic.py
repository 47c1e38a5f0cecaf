"""Logistic regression on a sample that fits in memory."""

from dataclasses import dataclass, replace

import numpy as np

# Stop fitting when a full Newton step would reduce the loss by less than about half this value.
_TOLERANCE = 1e-3
# Intercept of the constant model used when there are no positive examples.
_MIN_LOGIT = -20.0


@dataclass(frozen=True)
class Features:
    """Feature matrix: `width` sparse columns in COO format, then `dense` columns starting with the intercept."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int
    dense: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        sparse_product = np.bincount(
            self.rows, self.values * weights[self.columns], len(self.dense)
        )
        return sparse_product + self.dense @ weights[self.width :]

    def transposed_times(self, row_values: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(self.columns, self.values * row_values[self.rows], self.width),
            row_values @ self.dense,
        )

    def only(self, column_mask: np.ndarray) -> "Features":
        """Return a copy with the sparse columns outside `column_mask` set to zero."""
        entry_mask = column_mask[self.columns]
        return replace(
            self,
            rows=self.rows[entry_mask],
            columns=self.columns[entry_mask],
            values=self.values[entry_mask],
        )

    def with_column(self, values: np.ndarray) -> "Features":
        return replace(self, dense=np.column_stack([self.dense, values]))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    features: Features, truth: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the weights that minimize L2-regularized log loss on the rows selected by the `counts` mask.

    The L2 term is `penalty / 2` times the sum of squared weights. It makes the loss strictly convex,
    so both loops converge without an iteration limit.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive")
    weights = np.zeros(features.width + features.dense.shape[1])
    if not (truth[counts] == 1).any():
        weights[features.width] = _MIN_LOGIT
        return weights

    def compute_loss(candidate_weights: np.ndarray) -> float:
        margins = features.times(candidate_weights)
        return (
            counts @ (np.logaddexp(0, margins) - truth * margins)
            + penalty / 2 * candidate_weights @ candidate_weights
        )

    while True:
        probabilities = sigmoid(features.times(weights))
        gradient = (
            features.transposed_times(counts * (probabilities - truth))
            + penalty * weights
        )
        step = _solve_newton_step(
            features, counts * probabilities * (1 - probabilities), penalty, gradient
        )
        if gradient @ step < _TOLERANCE:
            return weights
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss - gradient @ step / 100:
            step /= 2
        weights = weights - step


def _solve_newton_step(
    features: Features, curvature: np.ndarray, penalty: float, gradient: np.ndarray
) -> np.ndarray:
    """Approximately solve `Hessian @ step = gradient` using the conjugate gradient method."""
    step = np.zeros_like(gradient)
    residual = gradient
    direction = gradient
    while (residual_norm_sq := residual @ residual) > 0.01 * gradient @ gradient:
        hessian_product = (
            features.transposed_times(curvature * features.times(direction))
            + penalty * direction
        )
        step_size = residual_norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return step
