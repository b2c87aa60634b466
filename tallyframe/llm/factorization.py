"""A sparse second-order factorization machine for binary classification (Rendle 2010)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_STEPS = 1500
_BATCH_ROWS = 256
_LEARNING_RATE = 0.05
# Regularization relative to the summed loss: group lasso on weights and factors, and L2 on factors.
_SPARSITY_PENALTY = 1.0
_FACTOR_DECAY = 2.0


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted factorization machine.

    The logit is ``bias + sum(weights[i] x[i]) + sum(dot(factors[i], factors[j]) x[i] x[j])``,
    where the second sum is over pairs i < j.
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(
        self, rows: np.ndarray, features: np.ndarray, values: np.ndarray, num_rows: int
    ) -> np.ndarray:
        """Predict probabilities from sparse COO input. Interactions take one pass per factor."""
        self_terms = (self.factors**2).sum(axis=1)[features] * values**2 / 2
        logits = self.bias + np.bincount(
            rows, self.weights[features] * values - self_terms, num_rows
        )
        for factor in self.factors.T:
            logits += np.bincount(rows, factor[features] * values, num_rows) ** 2 / 2
        return _sigmoid(logits)


class _ProximalAdam:
    """Row-wise Adam optimizer that applies group soft-thresholding to each row after every step."""

    def __init__(self, values: np.ndarray, penalty: float):
        self.values = values.astype(np.float32)
        self._penalty = penalty
        self._mean, self._square = np.zeros_like(self.values), np.zeros_like(
            self.values[:, :1]
        )

    def step(self, gradient: np.ndarray, iteration: int) -> None:
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (
            (gradient**2).sum(axis=1, keepdims=True) - self._square
        )
        rms = np.sqrt(self._square / (1 - 0.999**iteration)) + 1e-6
        step_size = _LEARNING_RATE * min(1, 2 - 2 * iteration / _STEPS) / rms
        self.values -= step_size * self._mean / (1 - 0.9**iteration)
        row_norms = np.linalg.norm(self.values, axis=1, keepdims=True) + 1e-12
        self.values *= np.maximum(1 - step_size * self._penalty / row_norms, 0)


def fit_factorization_machine(
    features: np.ndarray, labels: np.ndarray, rank: int
) -> FactorizationMachine:
    """Fit a model by minimizing regularized log loss.

    Training is deterministic, and rank 0 gives a linear model. With no features, the model predicts
    the smoothed positive rate, which is 1/4 if there are also no rows.
    """
    num_rows, num_features = features.shape
    prior = np.log((labels.sum() + 0.5) / (num_rows - labels.sum() + 1.5))
    if not num_features:
        return FactorizationMachine(prior, np.zeros(0), np.zeros((0, rank)))
    rng = np.random.default_rng(0)
    bias = _ProximalAdam(np.full((1, 1), prior), 0)
    weights = _ProximalAdam(np.zeros((num_features, 1)), _SPARSITY_PENALTY / num_rows)
    factors = _ProximalAdam(
        rng.normal(0, 0.05, (num_features, rank)), _SPARSITY_PENALTY / num_rows
    )
    for iteration in range(1, _STEPS + 1):
        batch = rng.choice(num_rows, min(num_rows, _BATCH_ROWS), replace=False)
        x, v = features[batch], factors.values
        squares, sums = x**2, x @ v
        interactions = (sums**2).sum(axis=1, keepdims=True) - squares @ (v**2).sum(
            axis=1, keepdims=True
        )
        logits = bias.values + x @ weights.values + interactions / 2
        errors = (_sigmoid(logits) - labels[batch, None]).astype(np.float32) / len(
            batch
        )
        bias.step(errors.sum(keepdims=True), iteration)
        weights.step(x.T @ errors, iteration)
        effective_decay = _FACTOR_DECAY / num_rows - squares.T @ errors
        factors.step(x.T @ (errors * sums) + effective_decay * v, iteration)
    return FactorizationMachine(
        bias.values.item(), weights.values[:, 0], factors.values
    )
