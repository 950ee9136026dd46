"""Cumulative-link ordinal regression (McCullagh, 1980): P(grade > k) = sigmoid(w·x − θ_k), with θ ascending."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# A fit has converged when no pseudo-gradient component of the penalised loss exceeds this magnitude, in nats per unit.
TOLERANCE = 0.05
MAX_STEPS = 2000

# Number of previous steps used to estimate the curvature.
_LBFGS_HISTORY_SIZE = 20


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    n_rows: int
    n_columns: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def transposed_times(self, per_row: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * per_row[self.rows], self.n_columns
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade > k) for each row and k. Each row sums to its expected grade."""
    return sigmoid(scores[:, None] - thresholds)


def gradients(
    scores: np.ndarray, thresholds: np.ndarray, grades: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood with respect to the scores and the thresholds.

    To avoid cancellation, the likelihood σ(a) − σ(b) is factored as σ(a) · σ(−b) · (1 − e^(b − a)).
    """
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    p_above = sigmoid(scores - edges[grades + 1])
    p_below = sigmoid(edges[grades] - scores)
    gap_term = (1 / np.expm1(np.minimum(np.diff(edges), 700)))[grades]
    edge_grad = np.bincount(grades, p_below + gap_term, len(edges))
    edge_grad -= np.bincount(grades + 1, p_above + gap_term, len(edges))
    return p_above - p_below, edge_grad[1:-1]


def loss(scores: np.ndarray, thresholds: np.ndarray, grades: np.ndarray) -> float:
    """Return the negative log-likelihood, using the same factorisation as ``gradients``."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    tail_loss = np.logaddexp(0, scores - edges[grades + 1]) + np.logaddexp(
        0, edges[grades] - scores
    )
    return float(np.sum(tail_loss - np.log(-np.expm1(-np.diff(edges)))[grades]))


class OrdinalFit(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray
    converged: bool


def fit_ordinal(
    features: SparseRows,
    grades: np.ndarray,
    *,
    l1: float = 1.0,
    l2: float = 0.01,
    start: OrdinalFit | None = None,
) -> OrdinalFit:
    """Fit weights and thresholds to 0-based ``grades``, with an elastic-net penalty on the weights.

    Thresholds are parameterised as the first value followed by log gaps, which keeps them ordered.
    ``start`` warm-starts the fit; if it has a different number of thresholds, only its weights are used.
    """
    n_weights = features.n_columns
    n_thresholds = int(grades.max(initial=0))
    if not n_thresholds:
        return OrdinalFit(np.zeros(n_weights), np.zeros(0), True)
    cumulative_counts = np.cumsum(np.bincount(grades) + 0.5)
    prior = np.log(
        cumulative_counts[:-1] / (cumulative_counts[-1] - cumulative_counts[:-1])
    )
    initial = (
        start.thresholds if start and len(start.thresholds) == n_thresholds else prior
    )
    params = np.concatenate(
        [
            start.weights if start else np.zeros(n_weights),
            initial[:1],
            np.log(np.diff(initial)),
        ]
    )

    def unpack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, first_threshold, log_gaps = np.split(
            values, [n_weights, n_weights + 1]
        )
        return weights, np.cumsum(np.append(first_threshold, np.exp(log_gaps)))

    def smooth_objective(values: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(values)
        scores = features.times(weights)
        score_grad, threshold_grad = gradients(scores, thresholds, grades)
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        grad = np.append(features.transposed_times(score_grad) + l2 * weights, gap_grad)
        return loss(scores, thresholds, grades) + l2 / 2 * weights @ weights, grad

    with np.errstate(all="ignore"):
        params, converged = _minimise_owlqn(
            smooth_objective, l1 * (np.arange(len(params)) < n_weights), params
        )
    return OrdinalFit(*unpack(params), converged)


def _minimise_owlqn(
    smooth_objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    penalties: np.ndarray,
    x: np.ndarray,
) -> tuple[np.ndarray, bool]:
    """Minimise a smooth objective plus ``penalties`` · |x| by orthant-wise quasi-Newton (Andrew and Gao, 2007)."""
    value, grad = smooth_objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(MAX_STEPS):
        pseudo_grad = grad + np.where(
            x != 0, penalties * np.sign(x), np.clip(-grad, -penalties, penalties)
        )
        if np.abs(pseudo_grad).max() <= TOLERANCE:
            return x, True
        # A zero weight may only move in the descent direction, and no weight may cross zero within a step.
        orthant, is_free = np.where(x != 0, np.sign(x), -np.sign(pseudo_grad)), (
            x != 0
        ) | (pseudo_grad != 0)
        direction = -_apply_inverse_hessian(
            pseudo_grad, [(s * is_free, y * is_free) for s, y in history]
        )
        for step_size in 0.5 ** np.arange(40):
            new_x = x + step_size * direction
            new_x[(penalties > 0) & (np.sign(new_x) != orthant)] = 0
            new_value, new_grad = smooth_objective(new_x)
            decrease = value - new_value + penalties @ (np.abs(x) - np.abs(new_x))
            if decrease > max(1e-4 * pseudo_grad @ (x - new_x), 0):
                history.append((new_x - x, new_grad - grad))
                x, value, grad = new_x, new_value, new_grad
                break
        else:
            if not history:
                break
            history.clear()
    return x, False


def _apply_inverse_hessian(
    vector: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over the history of steps ``s`` and gradient differences ``y``."""
    pairs = [(s, y, s @ y) for s, y in history if s @ y > 0]
    if not pairs:
        return vector / np.abs(vector).max()
    alphas = []
    for s, y, curvature in reversed(pairs):
        alphas.append(s @ vector / curvature)
        vector = vector - alphas[-1] * y
    _, last_y, curvature = pairs[-1]
    vector = vector * curvature / (last_y @ last_y)
    for (s, y, curvature), alpha in zip(pairs, reversed(alphas)):
        vector = vector + (alpha - y @ vector / curvature) * s
    return vector
