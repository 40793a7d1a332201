"""A second-order factorization machine for sparse rows (Rendle, "Factorization machines", 2010)."""

from typing import NamedTuple

import numpy as np

from aislewise.llm.arrays import (
    ragged_indices,
    lengths_to_offsets,
    offsets_to_row_indices,
)


class SparseRows(NamedTuple):
    """Feature indices and values in compressed sparse row (CSR) format. Rows must not be empty."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        output_rows, positions = ragged_indices(lengths)
        positions += self.offsets[row_indices][output_rows]
        return SparseRows(
            self.features[positions],
            self.values[positions],
            lengths_to_offsets(lengths),
        )


class FactorizationMachine(NamedTuple):
    """Model parameters: a bias, one weight per feature and ``factors`` of shape (rank, features).

    The interaction weight of two features is the dot product of their factors.
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log-odds and value-weighted factor sums.

        A row's pairwise interactions sum to (square of the sum - sum of the squares) / 2, which takes
        time linear in its number of features.
        """
        terms = self.factors.take(rows.features, axis=1) * rows.values
        factor_sums = np.add.reduceat(terms, rows.offsets[:-1], axis=1)
        unary_terms = (
            self.weights[rows.features] * rows.values
            - np.einsum("ij,ij->j", terms, terms) / 2
        )
        return (
            self.bias
            + np.add.reduceat(unary_terms, rows.offsets[:-1])
            + np.sum(factor_sums**2, axis=0) / 2,
            factor_sums,
        )

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return _sigmoid(self.logits(rows)[0])


def fit_factorization_machine(
    rows: SparseRows,
    labels: np.ndarray,
    feature_count: int,
    rank: int = 8,
    steps: int = 600,
    batch_size: int = 48,
    learning_rate: float = 0.2,
    l2_penalty: float = 1e-3,
) -> FactorizationMachine:
    """Minimize L2-regularized logistic loss with AdaGrad and a fixed seed. With no training rows, every score is 0.5.

    Each step updates only the features present in its mini-batch of ``batch_size`` rows.
    """
    if not len(labels):
        return FactorizationMachine(
            0.0, np.zeros(feature_count), np.zeros((rank, feature_count))
        )
    rng = np.random.default_rng(0)
    # The first row holds the linear weights; the remaining rows hold the factors.
    params = np.vstack(
        [np.zeros(feature_count), rng.normal(0, 0.02, (rank, feature_count))]
    )
    grad_sq_sums = np.full_like(params, 0.01)
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    bias_grad_sq_sum = 0.01

    for batch_indices in np.resize(rng.permutation(len(labels)), (steps, batch_size)):
        batch = rows.take(batch_indices)
        active_features, local_ids = np.unique(batch.features, return_inverse=True)
        active_params = params[:, active_features]
        logits, factor_sums = FactorizationMachine(
            bias, active_params[0], active_params[1:]
        ).logits(batch._replace(features=local_ids))
        errors, row_indices = (
            _sigmoid(logits) - labels[batch_indices]
        ) / batch_size, offsets_to_row_indices(batch.offsets)

        grad_terms = errors[row_indices] * batch.values
        gradient = np.stack(
            [
                np.bincount(local_ids, grad_terms),
                *(
                    np.bincount(local_ids, grad_terms * factor_sum[row_indices])
                    for factor_sum in factor_sums
                ),
            ]
        )
        gradient[1:] -= active_params[1:] * np.bincount(
            local_ids, grad_terms * batch.values
        )
        gradient += l2_penalty * active_params
        grad_sq_sums[:, active_features] = active_sq_sums = (
            grad_sq_sums[:, active_features] + gradient**2
        )
        params[:, active_features] = active_params - learning_rate * gradient / np.sqrt(
            active_sq_sums
        )
        bias_grad_sq_sum += errors.sum() ** 2
        bias -= learning_rate * errors.sum() / np.sqrt(bias_grad_sq_sum)
    return FactorizationMachine(float(bias), params[0], params[1:])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
