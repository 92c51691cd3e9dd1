"""A second-order factorization machine for binary classification (Rendle, "Factorization Machines", 2010)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from shelfcast.llm.kernels.arrays import Ragged

BATCH_ROWS = 256
# Minimum feature scale. A feature that is uninformative on its own may still matter in an interaction.
MIN_SCALE = 0.25


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. For n examples, L1 is divided by n but L2 only by sqrt(n), as interactions overfit more easily."""

    n_factors: int = 4
    steps: int = 1000
    learning_rate: float = 0.05
    weight_lasso: float = 1.0
    factor_ridge: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log-odds as the sum of the bias, the feature weights and the pairwise dot products of their factors."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        feature_rows: Sequence[np.ndarray],
        n_features: int,
        labels: np.ndarray,
        training: TrainingConfig,
    ) -> FactorizationMachine:
        """Minimise the regularised log loss over rows of distinct feature indices with boolean labels.

        Each feature is scaled by its log odds ratio (Wang and Manning, "Baselines and Bigrams", 2012), which favours
        rare, discriminative terms over spurious patterns among common ones. Its factors are also scaled by the square
        root of its frequency; otherwise the many interactions between rare terms would overfit the training data.
        """
        rng = np.random.default_rng(training.seed)
        n_positive = labels.sum()
        n_negative = (~labels).sum()
        bias = np.log([(n_positive + 0.5) / (n_negative + 1.0)])
        weights = np.zeros(n_features, np.float32)
        factors = (
            rng.normal(0, 0.02, (n_features, training.n_factors))
            .astype(np.float32)
            .T.copy()
        )
        if not n_features:
            return cls(bias.item(), weights, factors.T)
        counts = np.zeros((2, n_features), np.int64)
        for features, label in zip(feature_rows, labels, strict=True):
            counts[int(label)][features] += 1
        scales = np.abs(_log_odds(counts[1], labels) - _log_odds(counts[0], ~labels))
        scales = np.maximum(scales, MIN_SCALE).astype(np.float32)
        damping = np.sqrt(counts.sum(axis=0) / len(labels)).astype(np.float32)
        lasso = training.weight_lasso / len(labels)
        ridge = training.factor_ridge / len(labels) ** 0.5
        optimisers = [_Adam(bias), _Adam(weights, lasso), _Adam(factors)]
        for step in range(training.steps):
            rows = rng.integers(len(labels), size=BATCH_ROWS)
            batch, scaled_factors = (
                Ragged.of_rows([feature_rows[row] for row in rows]),
                scales * damping * factors,
            )
            features, unary_terms = (
                batch.values.astype(np.intp),
                scales * weights - np.square(scaled_factors).sum(axis=0) / 2,
            )
            unary_sums, *factor_sums = (
                batch.holding(column.take(features)).sums()
                for column in (unary_terms, *scaled_factors)
            )
            errors = (
                _sigmoid(bias + unary_sums + np.square(factor_sums).sum(axis=0) / 2)
                - labels[rows]
            ) / BATCH_ROWS
            grad_terms = (
                np.repeat(term, batch.sizes)
                for term in (errors, *(errors * factor_sums))
            )
            totals = scales * np.array(
                [np.bincount(features, term, n_features) for term in grad_terms],
                np.float32,
            )
            weight_grad = totals[0]
            factor_grad = (
                damping * (totals[1:] - totals[0] * scaled_factors) + ridge * factors
            )
            for optimiser, gradient in zip(
                optimisers, (errors.sum(keepdims=True), weight_grad, factor_grad)
            ):
                optimiser.descend(
                    gradient, training.learning_rate * (1 - step / training.steps)
                )
        return cls(bias.item(), scales * weights, (scales * damping * factors).T.copy())

    def probabilities(self, features: Ragged) -> np.ndarray:
        """Predict probabilities for rows of distinct feature indices. Squared sums give all interactions in O(n)."""
        factors = self.factors[features.values].astype(np.float64)
        unary_sums = features.holding(
            self.weights[features.values] - np.square(factors).sum(axis=1) / 2
        ).sums()
        return _sigmoid(
            self.bias
            + unary_sums
            + np.square(features.holding(factors).sums()).sum(axis=1) / 2
        )


class _Adam:
    """Adam optimiser that updates parameters in place, with a proximal step for the lasso (L1) penalty."""

    def __init__(self, parameters: np.ndarray, lasso: float = 0.0):
        self.parameters = parameters
        self.lasso = lasso
        self.steps = 0
        self.mean = np.zeros_like(parameters)
        self.square = np.zeros_like(parameters)

    def descend(self, gradient: np.ndarray, learning_rate: float) -> None:
        self.steps += 1
        self.mean += (gradient - self.mean) / min(self.steps, 10)
        self.square += (np.square(gradient) - self.square) / min(self.steps, 200)
        step_sizes = learning_rate / (np.sqrt(self.square) + 1e-6)
        updated = self.parameters - step_sizes * self.mean
        if self.lasso:
            updated = np.sign(updated) * np.maximum(
                np.abs(updated) - step_sizes * self.lasso, 0
            )
        self.parameters[:] = updated


def _log_odds(counts: np.ndarray, class_mask: np.ndarray) -> np.ndarray:
    """Return each feature's log-odds within a class, smoothed using the class prior as a pseudocount."""
    return np.log(
        (counts + class_mask.mean()) / (class_mask.sum() - counts + class_mask.mean())
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
