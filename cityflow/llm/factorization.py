"""A second-order factorization machine with a logistic link (Rendle, 2010)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_TRAINING_STEPS = 800
_BATCH_SIZE = 128
_LEARNING_RATE = 0.1
# Stronger regularization would keep the factors of interaction-only features stuck at zero.
_MAX_FACTOR_PENALTY = 0.005


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: row ``i`` spans ``starts[i]:starts[i + 1]`` in ``columns`` and ``values``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[np.ndarray, np.ndarray]]) -> SparseRows:
        """Build a matrix from one or more rows, each a (column indices, values) pair."""
        columns, values = zip(*rows)
        starts = np.cumsum([0, *map(len, columns)])
        return cls(
            starts,
            np.concatenate(columns, dtype=int),
            np.concatenate(values, dtype=float),
        )

    def sum_by_row(self, entries: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``entries``, an array aligned with ``values``."""
        sums = np.zeros((len(self.starts) - 1, *entries.shape[1:]))
        non_empty = np.diff(self.starts) > 0
        sums[non_empty] = np.add.reduceat(entries, self.starts[:-1][non_empty])
        return sums

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each element of ``per_row`` once for every stored value in its row."""
        return np.repeat(per_row, np.diff(self.starts), axis=0)


@dataclass(frozen=True)
class FactorizationMachine:
    """Models the logit as ``bias + sum(w[i] x[i]) + sum(<v[i], v[j]> x[i] x[j] for i < j)``."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict each row's probability of label 1, in time linear in its stored values."""
        return self._evaluate(rows)[0]

    def gradients(self, rows: SparseRows, labels: np.ndarray) -> list[np.ndarray]:
        """Return the mean log loss gradients with respect to the bias, weights and factors."""
        probabilities, factor_sums = self._evaluate(rows)
        errors = (probabilities - labels) / len(labels)

        def sum_by_column(per_row: np.ndarray, values: np.ndarray) -> np.ndarray:
            return np.bincount(
                rows.columns, rows.spread(per_row) * values, len(self.weights)
            )

        self_interaction = sum_by_column(errors, rows.values**2)
        factor_grads = np.empty_like(self.factors)
        for grad, factor, factor_sum in zip(
            factor_grads.T, self.factors.T, factor_sums
        ):
            grad[:] = (
                sum_by_column(errors * factor_sum, rows.values)
                - factor * self_interaction
            )
        return [
            errors.sum(keepdims=True),
            sum_by_column(errors, rows.values),
            factor_grads,
        ]

    def _evaluate(self, rows: SparseRows) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the probabilities and, for each latent factor, the per-row ``sum(v[i] x[i])``."""
        feature_terms = self.weights[rows.columns] * rows.values
        factor_sums = []
        for factor in self.factors.T:
            scaled = factor[rows.columns] * rows.values
            factor_sums.append(rows.sum_by_row(scaled))
            feature_terms -= 0.5 * scaled * scaled
        logits = (
            self.bias
            + rows.sum_by_row(feature_terms)
            + sum(total**2 for total in factor_sums) / 2
        )
        return np.exp(-np.logaddexp(0, -logits)), factor_sums


def fit_factorization_machine(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    penalties: np.ndarray,
    rank: int,
    seed: int,
    extra_penalties: np.ndarray | float = 0,
) -> FactorizationMachine:
    """Fit the model by minimizing log loss with Adam on class-balanced mini-batches.

    Args:
        labels: 0 or 1 for each row; both classes must be present.
        penalties: per-feature L2 regularization strength for the weight and factors.
        rank: the number of latent factors per feature; 0 gives a linear model.
        extra_penalties: additional per-feature L2 penalty. Unlike ``penalties``, it is not capped
            for the factors.
    """
    rng = np.random.default_rng(seed)
    factors = np.asfortranarray(rng.normal(0, 0.01, (len(penalties), rank)))
    model = FactorizationMachine(np.zeros(1), np.zeros(len(penalties)), factors)
    # Update one factor at a time so that each step's arrays fit in the CPU cache.
    parameters = [model.bias, model.weights, *factors.T]
    factor_penalties = np.minimum(penalties, _MAX_FACTOR_PENALTY) + extra_penalties
    decays = [0, penalties + extra_penalties, *[factor_penalties] * rank]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    for step in range(1, _TRAINING_STEPS + 1):
        batch = np.concatenate(
            [rng.choice(indices, _BATCH_SIZE // 2) for indices in class_indices]
        )
        grads = model.gradients(SparseRows.of([rows[i] for i in batch]), labels[batch])
        grads = [*grads[:2], *grads[2].T]
        step_size = (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, grad, decay, m, v in zip(
            parameters, grads, decays, first_moments, second_moments
        ):
            grad = grad + decay * param
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return model
