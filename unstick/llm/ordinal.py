"""Cumulative-link ordinal regression: P(grade > j) = sigmoid(score - threshold j), with one score for all grades."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-5


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade > j) for each score and each threshold j."""
    return np.exp(-np.logaddexp(0, thresholds - scores[:, None]))


def fit_cumulative_link(
    entries: tuple[np.ndarray, np.ndarray, np.ndarray],
    features: int,
    levels: np.ndarray,
    penalty: float,
    steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and increasing thresholds by maximum likelihood with an L2 (ridge) `penalty`.

    `entries` is a sparse matrix in COO format: (row, feature, value). `levels` holds each row's grade, encoded as
    consecutive integers from 0.
    """
    row_idx, feature_idx, values = entries
    n_thresholds = levels.max()
    rows = np.arange(len(levels))
    if not n_thresholds:
        return np.zeros(features), np.zeros(0)

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Each threshold after the first adds a softplus increment to the previous one, which keeps them ordered.
        return params[n_thresholds:], np.cumsum(
            np.r_[params[0], np.logaddexp(0, params[1:n_thresholds])]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(params)
        scores = np.bincount(row_idx, values * weights[feature_idx], len(levels))
        tail_probs = tail_probabilities(scores, np.r_[-np.inf, thresholds, np.inf])
        p_at_least = tail_probs[rows, levels]
        p_above = tail_probs[rows, levels + 1]
        likelihood = np.maximum(p_at_least - p_above, 1e-300)
        d_lower = p_at_least * (1 - p_at_least) / likelihood
        d_upper = -p_above * (1 - p_above) / likelihood
        d_thresholds = (
            np.bincount(levels, d_lower)[1:] + np.bincount(levels, d_upper)[:-1]
        )
        d_increments = (
            np.cumsum(d_thresholds[::-1])[::-1]
            * np.r_[1, np.exp(-np.logaddexp(0, -params[1:n_thresholds]))]
        )
        d_weights = penalty * weights - np.bincount(
            feature_idx, values * (d_lower + d_upper)[row_idx], features
        )
        return (
            penalty * weights @ weights / 2 - np.log(likelihood).sum(),
            np.r_[d_increments, d_weights],
        )

    return unpack(_minimize(objective, np.zeros(n_thresholds + features), steps))


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimize `objective` using L-BFGS with a backtracking line search."""
    loss, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    scale = 1 / max(np.linalg.norm(gradient), 1)
    for _ in range(steps):
        direction, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction = direction - alphas[-1] * delta_grad
        direction = direction * scale
        for delta_x, delta_grad in history:
            direction = (
                direction
                + (alphas.pop() - delta_grad @ direction / (delta_x @ delta_grad))
                * delta_x
            )
        while (trial := objective(x + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        delta_grad = trial[1] - gradient
        improvement = loss - trial[0]
        if direction @ delta_grad > 1e-12:
            history.append((direction, delta_grad))
            scale = direction @ delta_grad / (delta_grad @ delta_grad)
        x, (loss, gradient) = x + direction, trial
        if improvement <= _TOLERANCE * loss:
            break
    return x
