"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse binary features.

All grades share one weight vector. The probability of a grade above the ``k``-th is the logistic
function of the row's score minus the ``k``-th ordered threshold.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from quotemill.llm.blocks import offsets_to_segment_ids

_MAX_ITERATIONS = 300
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class OrdinalModel:
    """Feature weights, grades in ascending order, and the thresholds between adjacent grades."""

    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def scores(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Sum the feature weights of each row, given feature indices and row offsets."""
        return np.bincount(
            offsets_to_segment_ids(offsets), self.weights[features], len(offsets) - 1
        )

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return the probability of each grade for each score."""
        cutpoints = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        return np.diff(_logistic(cutpoints - scores[:, None]))


def fit_ordinal(
    features: np.ndarray,
    offsets: np.ndarray,
    grades: np.ndarray,
    sample_weights: np.ndarray,
    feature_count: int,
    ridge: float,
) -> OrdinalModel:
    """Fit by ridge-penalised maximum likelihood, with ``sample_weights`` as row frequencies."""
    levels, labels = np.unique(grades, return_inverse=True)
    if len(levels) < 2:
        return OrdinalModel(
            np.zeros(feature_count), np.append(levels, 0)[:1], np.zeros(0)
        )
    row_ids = offsets_to_segment_ids(offsets)

    def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = np.split(params, [feature_count])
        if (np.diff(thresholds) <= 0).any():
            return np.inf, params
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        scores = np.bincount(row_ids, weights[features], len(grades))
        lower = cutpoints[labels] - scores
        upper = cutpoints[labels + 1] - scores
        interval_factor = -np.expm1(lower - upper)
        nll = np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(interval_factor)
        grad_lower = sample_weights * (_logistic(lower) + 1 / interval_factor - 1)
        grad_upper = -sample_weights * (_logistic(-upper) + 1 / interval_factor - 1)
        grad_weights = -np.bincount(
            features, (grad_lower + grad_upper)[row_ids], feature_count
        )
        grad_thresholds = (
            np.bincount(labels, grad_lower)[1:] + np.bincount(labels, grad_upper)[:-1]
        )
        loss = sample_weights @ nll + ridge * weights @ weights / 2
        return loss, np.concatenate([grad_weights + ridge * weights, grad_thresholds])

    cdf = np.cumsum(np.bincount(labels, sample_weights))[:-1] / sample_weights.sum()
    initial_params = np.concatenate([np.zeros(feature_count), np.log(cdf / (1 - cdf))])
    weights, thresholds = np.split(
        _minimise_lbfgs(compute_loss, initial_params), [feature_count]
    )
    return OrdinalModel(weights, levels, thresholds)


def _minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking on a convex ``loss_fn`` that returns ``(loss, gradient)``."""
    loss, gradient = loss_fn(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = _quasi_newton_step(gradient, history)
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement <= _TOLERANCE * loss or step @ grad_diff <= 0:
            break
        history.append((step, grad_diff))
    return params


def _quasi_newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(1.0, np.abs(gradient).max())
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction = (
            direction
            + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
