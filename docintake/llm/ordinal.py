"""Cumulative-link (ordered logit) regression on sparse binary features: P(grade >= g) = sigmoid(score - threshold_g)."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from docintake.llm.arrays import lengths_to_offsets

_MAX_ROUNDS = 200
_STEPS_PER_ROUND = 40
_REMEMBERED_STEPS = 20
_MIN_NEW_FEATURES = 128
_ROWS_PER_BLOCK = 1024


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A binary matrix in CSR format. The nonzero columns of row ``i`` are ``columns[bounds[i]:bounds[i + 1]]``."""

    columns: np.ndarray
    bounds: np.ndarray
    n_columns: int

    def _blocks(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (row slice, column indices, local offsets) for each block of rows, to keep temporary arrays small."""
        for start in range(0, len(self.bounds) - 1, _ROWS_PER_BLOCK):
            offsets = self.bounds[start : start + _ROWS_PER_BLOCK + 1]
            yield slice(start, start + _ROWS_PER_BLOCK), self.columns[
                offsets[0] : offsets[-1]
            ], offsets - offsets[0]

    def row_sums(self, weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product ``X @ weights``."""
        sums = np.zeros(len(self.bounds) - 1)
        for rows, columns, offsets in self._blocks():
            nonempty_rows = np.flatnonzero(np.diff(offsets))
            sums[rows][nonempty_rows] = np.add.reduceat(
                weights.take(columns), offsets[nonempty_rows]
            )
        return sums

    def column_sums(self, values: np.ndarray) -> np.ndarray:
        """Compute the vector-matrix product ``values @ X``."""
        sums = np.zeros(self.n_columns)
        for rows, columns, offsets in self._blocks():
            np.add.at(sums, columns, np.repeat(values[rows], np.diff(offsets)))
        return sums

    def select(self, column_mask: np.ndarray) -> SparseBinaryMatrix:
        """Return the submatrix of the columns selected by ``column_mask``."""
        new_indices = np.cumsum(column_mask) - 1
        lengths = self.row_sums(column_mask).astype(np.int64)
        selected_columns = [
            new_indices[columns[column_mask[columns]]]
            for _, columns, _ in self._blocks()
        ]
        return SparseBinaryMatrix(
            np.concatenate(selected_columns),
            lengths_to_offsets(lengths),
            column_mask.sum(),
        )


@dataclass(frozen=True)
class OrdinalModel:
    """Ordered logit model with weights shared by all ``grades`` and an ascending threshold per grade above the lowest."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def probabilities(self, features: SparseBinaryMatrix) -> np.ndarray:
        """Predict the probability of each grade for each row of ``features``."""
        prob_at_least = _sigmoid(
            features.row_sums(self.weights)[:, None] - self.thresholds
        )
        return -np.diff(prob_at_least, axis=1, prepend=1, append=0)


class _Objective:
    """The penalised negative log-likelihood over a parameter vector of weights followed by thresholds.

    The probability of a grade factors into one logistic term per adjacent threshold and a term for the
    gap between the two. The gap term tends to zero as the gap closes, which keeps the thresholds ordered.
    """

    def __init__(
        self,
        features: SparseBinaryMatrix,
        levels: np.ndarray,
        ridge: float,
        lasso: float,
    ) -> None:
        self._flags = features
        self._levels = levels
        self._counts = np.bincount(levels)
        self._ridge = ridge
        self._is_weight = (
            np.arange(features.n_columns + len(self._counts) - 1) < features.n_columns
        )
        self.lasso = lasso * self._is_weight

    def _terms(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (lower threshold - score) and (score - upper threshold) per row, and the gap term per grade."""
        cutpoints = np.concatenate([[-np.inf], params[~self._is_weight], [np.inf]])
        scores = self._flags.row_sums(params)
        return (
            cutpoints[self._levels] - scores,
            scores - cutpoints[self._levels + 1],
            -np.expm1(-np.diff(cutpoints).clip(0)),
        )

    def _per_value(
        self, d_lower: np.ndarray, d_upper: np.ndarray, d_gap: np.ndarray, sign: int
    ) -> np.ndarray:
        lower, upper = (
            np.bincount(self._levels, derivative) + d_gap
            for derivative in (d_lower, d_upper)
        )
        return np.concatenate(
            [
                self._flags.column_sums(d_upper + sign * d_lower),
                lower[1:] + sign * upper[:-1],
            ]
        )

    def __call__(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the loss and its gradient. The gradient excludes the L1 penalty."""
        (lower_logit, upper_logit, gap_term), ridge_grad = (
            self._terms(params),
            self._ridge * self._is_weight * params,
        )
        if not gap_term.all():
            return np.inf, params
        nll = (
            np.logaddexp(0, lower_logit).sum()
            + np.logaddexp(0, upper_logit).sum()
            - self._counts @ np.log(gap_term)
        )
        grad = self._per_value(
            _sigmoid(lower_logit),
            _sigmoid(upper_logit),
            self._counts * (1 - gap_term) / gap_term,
            -1,
        )
        return (
            nll + ridge_grad @ params / 2 + self.lasso @ abs(params),
            grad + ridge_grad,
        )

    def descent(self, params: np.ndarray, grad: np.ndarray) -> np.ndarray:
        """Return the negative pseudo-gradient. A zero weight moves only if ``abs(grad)`` exceeds the L1 penalty."""
        return (
            np.where(
                params != 0,
                -self.lasso * np.sign(params),
                grad.clip(-self.lasso, self.lasso),
            )
            - grad
        )

    def preconditioner(self, params: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that divides a gradient by the curvature of the centred features.

        Without centring, frequent words are nearly collinear with the thresholds.
        """
        *logits, gap_term = self._terms(params)
        lower, upper = (_sigmoid(logit) * _sigmoid(-logit) for logit in logits)
        curvature = self._per_value(
            lower, upper, self._counts * (1 - gap_term) / gap_term**2, 1
        )
        means = self._is_weight * curvature / (lower.sum() + upper.sum() + self._ridge)
        is_threshold = ~self._is_weight

        def precondition(grad: np.ndarray) -> np.ndarray:
            centred = (grad + means * grad[is_threshold].sum()) / (
                curvature * (1 - means) + self._ridge
            )
            return centred + is_threshold * (means @ centred)

        return precondition


def _run_owlqn(objective: _Objective, params: np.ndarray) -> np.ndarray:
    """Run one round of orthant-wise L-BFGS (OWL-QN; Andrew and Gao, 2007). No weight crosses zero within a step."""
    (loss, grad), precondition = objective(params), objective.preconditioner(params)
    history = deque(maxlen=_REMEMBERED_STEPS)
    scale = 1.0
    for _ in range(_STEPS_PER_ROUND):
        step, alphas = objective.descent(params, grad), []
        orthant = np.sign(np.where(params != 0, params, step))
        is_active = (orthant != 0) | (objective.lasso == 0)
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step -= alphas[-1] * grad_delta * is_active
        step = scale * precondition(step) * is_active
        for param_delta, grad_delta in history:
            step += (
                (alphas.pop() - grad_delta @ step / (param_delta @ grad_delta))
                * param_delta
                * is_active
            )

        while True:
            trial_params = np.where(
                (objective.lasso > 0) & (np.sign(params + step) != orthant),
                0,
                params + step,
            )
            if (trial_result := objective(trial_params))[0] <= loss:
                break
            step /= 4
        param_delta = trial_params - params
        grad_delta = (trial_result[1] - grad) * is_active
        params, (loss, grad) = trial_params, trial_result
        if param_delta @ grad_delta <= 0:
            break
        history.append((param_delta, grad_delta))
        scale = param_delta @ grad_delta / (grad_delta @ precondition(grad_delta))
    return params


def fit_ordinal(
    features: SparseBinaryMatrix,
    ratings: np.ndarray,
    ridge: float,
    lasso: float = 0.0,
    tolerance: float = 0.01,
) -> OrdinalModel:
    """Fit the model by maximum likelihood with ``ridge`` (L2) and ``lasso`` (L1) penalties on the weights.

    An L1 penalty leaves most weights at zero, so each round optimises only an active set: the nonzero
    weights plus the zero weights with the largest absolute gradients. Fitting stops once the relative loss
    improvement is within ``tolerance``. The active set can grow without limit.
    """
    if ridge <= 0:
        raise ValueError("The ridge penalty must be positive.")
    grades, levels, counts = np.unique(ratings, return_inverse=True, return_counts=True)
    cumulative_probs = np.cumsum(counts)[:-1] / len(ratings)
    n_weights = features.n_columns
    params = np.concatenate(
        [np.zeros(n_weights), np.log(cumulative_probs / (1 - cumulative_probs))]
    )
    full_objective = _Objective(features, levels, ridge, lasso)
    prev_loss = np.inf
    for _ in range(_MAX_ROUNDS):
        loss, grad = full_objective(params)
        if prev_loss - loss <= tolerance * loss:
            break
        is_active = (params != 0) | (full_objective.lasso == 0)
        prev_loss = loss
        candidates = np.flatnonzero(~is_active & (abs(grad) > lasso))
        is_active[
            candidates[
                np.argsort(-abs(grad[candidates]), kind="stable")[
                    : max(_MIN_NEW_FEATURES, is_active.sum())
                ]
            ]
        ] = True
        params[is_active] = _run_owlqn(
            _Objective(features.select(is_active[:n_weights]), levels, ridge, lasso),
            params[is_active],
        )
    return OrdinalModel(grades, params[:n_weights], params[n_weights:])
