"""Factorization machine for binary classification (Rendle, "Factorization Machines", 2010).

Each feature has a linear weight and a low-dimensional vector of latent factors. Each pair of co-occurring features
contributes the dot product of their vectors, which lets the model capture pairwise interactions.
"""

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from payloom.llm.hashing import find_matching_indices, mark_run_starts

_ROWS_PER_CLASS = 48


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, with nonzero entries sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int
    n_columns: int

    @classmethod
    def of(cls, matrix: np.ndarray) -> "SparseRows":
        """Build a sparse matrix from a dense one."""
        nonzero_indices = matrix.nonzero()
        return cls(*nonzero_indices, matrix[nonzero_indices], *matrix.shape)

    def narrowed(self, row_indices: np.ndarray) -> tuple["SparseRows", np.ndarray]:
        """Select rows and drop all-zero columns. Return the submatrix and the original indices of its columns."""
        entries, rows = find_matching_indices(
            self.rows, row_indices.astype(self.rows.dtype)
        )
        columns = self.columns[entries]
        is_active = np.zeros(self.n_columns, bool)
        is_active[columns] = True
        active = np.flatnonzero(is_active)
        column_map = np.empty(self.n_columns, np.intp)
        column_map[active] = np.arange(len(active))
        return (
            SparseRows(
                rows,
                column_map[columns],
                self.values[entries],
                len(row_indices),
                len(active),
            ),
            active,
        )

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values``, which holds one scalar or vector per stored entry, by row."""
        row_starts = np.flatnonzero(mark_run_starts(self.rows))
        sums = np.zeros((self.n_rows, *entry_values.shape[1:]), entry_values.dtype)
        sums[self.rows[row_starts]] = np.add.reduceat(entry_values, row_starts)
        return sums


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters: a global ``bias``, plus a linear weight and a row of latent ``factors`` per feature."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @cached_property
    def squared_lengths(self) -> np.ndarray:
        """The squared L2 norm of each feature's factor vector."""
        return np.einsum("cf,cf->c", self.factors, self.factors)

    def probabilities(self, features: SparseRows | np.ndarray) -> np.ndarray:
        """Return the positive-class probability of each row, in time linear in the number of features."""
        sparse = (
            features if isinstance(features, SparseRows) else SparseRows.of(features)
        )
        return _sigmoid(
            _compute_logits(
                self, replace(sparse, values=sparse.values.astype(np.float64))
            )[0]
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a factorization machine.

    Attributes:
        rank: the number of latent factors per feature; 0 gives a linear model.
        steps: the number of mini-batches, each sampled equally from both classes.
        learning_rate: the AdaGrad learning rate.
        sparsity: the L1 penalty, which keeps spuriously correlated features at zero. It is divided by the square
            root of the minority class size, because spurious correlations decay at that rate.
    """

    rank: int = 8
    steps: int = 1200
    learning_rate: float = 1.0
    sparsity: float = 0.018


def fit_factorization_machine(
    features: SparseRows, labels: np.ndarray, config: TrainingConfig
) -> FactorizationMachine:
    """Fit a factorization machine by minimising the class-balanced logistic loss.

    With far more features than rows, the factors would overfit before the linear weights had converged. A linear
    model is therefore fitted first, followed by a full model that uses the linear logits as a fixed offset.
    """
    matrix, active_columns = features.narrowed(np.arange(features.n_rows))
    linear = _fit_adagrad(
        matrix, labels, np.zeros(len(labels)), replace(config, rank=0)
    )
    residual = _fit_adagrad(matrix, labels, _compute_logits(linear, matrix)[0], config)
    weights, factors = (
        np.zeros((features.n_columns, *extra_dims), np.float32)
        for extra_dims in ([], [config.rank])
    )
    weights[active_columns], factors[active_columns] = (
        linear.weights + residual.weights,
        residual.factors,
    )
    return FactorizationMachine(linear.bias + residual.bias, weights, factors)


def _fit_adagrad(
    features: SparseRows,
    labels: np.ndarray,
    base_logits: np.ndarray,
    config: TrainingConfig,
) -> FactorizationMachine:
    """Fit a model on top of ``base_logits`` using AdaGrad with dual averaging (Duchi, Hazan and Singer, 2011).

    Each parameter is derived from its gradient sum, soft-thresholded by the cumulative L1 penalty. A step therefore
    updates only the features in its batch, while absent features still accrue the penalty.
    """
    rng = np.random.default_rng(0)
    class_rows = [
        rows for label in (False, True) if len(rows := np.flatnonzero(labels == label))
    ]
    steps = config.steps if class_rows else 0
    l1_penalty = config.sparsity / min(map(len, class_rows), default=1) ** 0.5

    # Accumulators have one row per feature: column 0 is for the weight, the rest for the factors.
    dual_sums = np.zeros((features.n_columns, 1 + config.rank), np.float32)
    bias, bias_sq_sum, sq_sums = (
        np.zeros(1, np.float32),
        1e-3,
        np.full_like(dual_sums, 1e-3),
    )
    dual_sums[:, 1:] = (
        rng.normal(0, 0.05, dual_sums[:, 1:].shape)
        * np.sqrt(sq_sums[:, 1:])
        / config.learning_rate
    )

    def build_model(
        dual_sum: np.ndarray, sq_sum: np.ndarray, step: int
    ) -> FactorizationMachine:
        params = (
            config.learning_rate
            * _soft_threshold(dual_sum, step * l1_penalty)
            / np.sqrt(sq_sum)
        )
        return FactorizationMachine(bias, params[:, 0], params[:, 1:])

    for step in range(steps):
        sample = np.concatenate(
            [rng.choice(rows, _ROWS_PER_CLASS) for rows in class_rows]
        )
        batch, active_columns = features.narrowed(sample)
        dual_sum, sq_sum = dual_sums.take(active_columns, axis=0), sq_sums.take(
            active_columns, axis=0
        )
        bias_grad, grad = _compute_gradients(
            build_model(dual_sum, sq_sum, step),
            batch,
            labels[sample],
            base_logits[sample],
        )
        dual_sums[active_columns], sq_sums[active_columns] = (
            dual_sum - grad,
            sq_sum + grad**2,
        )
        bias_sq_sum += bias_grad**2
        bias -= config.learning_rate / bias_sq_sum**0.5 * bias_grad
    return build_model(dual_sums, sq_sums, steps)


def _soft_threshold(values: np.ndarray, threshold: float) -> np.ndarray:
    return values - values.clip(-threshold, threshold)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _compute_logits(
    model: FactorizationMachine, features: SparseRows
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's logit and the value-weighted sum of its factor vectors."""
    squared_norms = model.squared_lengths[features.columns]
    nonzero = np.flatnonzero(squared_norms > 0)
    active = replace(
        features,
        rows=features.rows[nonzero],
        columns=features.columns[nonzero],
        values=features.values[nonzero],
    )
    factor_sums = active.row_sums(
        model.factors[active.columns] * active.values[:, None]
    )
    unary_terms = (
        model.weights[features.columns] - 0.5 * squared_norms * features.values
    ) * features.values
    return (
        model.bias
        + features.row_sums(unary_terms)
        + 0.5 * (factor_sums**2).sum(axis=1),
        factor_sums,
    )


def _compute_gradients(
    model: FactorizationMachine,
    features: SparseRows,
    labels: np.ndarray,
    base_logits: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the bias gradient and a matrix of weight and factor gradients, with one row per feature in the batch."""
    logits, factor_sums = _compute_logits(model, features)
    errors = (_sigmoid(base_logits + logits) - labels) / len(labels)
    entry_grads = errors[features.rows] * features.values
    grad = np.empty((features.n_columns, 1 + factor_sums.shape[1]), np.float32)
    grad[:, 0] = np.bincount(features.columns, entry_grads, features.n_columns)
    self_terms = np.bincount(
        features.columns, entry_grads * features.values, features.n_columns
    )
    for factor, row_sums in enumerate(factor_sums.T.astype(np.float64)):
        interaction_terms = np.bincount(
            features.columns,
            entry_grads * row_sums.take(features.rows),
            features.n_columns,
        )
        grad[:, 1 + factor] = interaction_terms - self_terms * model.factors[:, factor]
    return errors.sum(), grad
