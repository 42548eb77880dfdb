"""Market regime detection (falling, calm, rising) with a hidden Markov model.

Spark aggregates all symbols into three measures per date. The model is then fitted on that daily
series, whose length is bounded by the number of dates regardless of the number of symbols.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.prices import clip
from quotemill.models.fitting import with_rolling_means
from quotemill.operators.averages import with_moving_averages
from quotemill.operators.history import (
    symbol_window,
    load_sessions,
    compute_daily_returns,
    cumulative_window,
)

REGIMES = ("falling", "calm", "rising")
MEASURES = ("mean_return", "share_above", "volume_surprise")

_LOOKBACK = 20
_RETURN_LIMIT = 0.15
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-4

# Keep a state from collapsing onto a few identical days, such as holidays, or becoming unreachable.
_MIN_VARIANCE = 0.01
_PRIOR_COUNT = 0.1


class _GaussianHMM(NamedTuple):
    """Gaussian HMM parameters. The diagonal covariance is tied, so emissions differ only by mean."""

    means: np.ndarray
    variances: np.ndarray
    transitions: np.ndarray


def compute_daily_measures(sessions: DataFrame) -> DataFrame:
    """Compute each date's mean clipped return, breadth and log volume relative to its rolling mean."""
    log_volume = F.log(F.when(F.col("volume") > 0, F.col("volume")))
    df = with_rolling_means(
        with_moving_averages(sessions, [_LOOKBACK]),
        symbol_window(),
        {"usual": (log_volume, _LOOKBACK)},
    )
    measures = (
        clip(F.col("daily_return"), -_RETURN_LIMIT, _RETURN_LIMIT),
        F.col(f"above{_LOOKBACK}").cast("double"),
        F.coalesce(log_volume - F.col("usual"), F.lit(0.0)),
    )
    means = (
        F.avg(value).alias(name) for name, value in zip(MEASURES, measures, strict=True)
    )
    return compute_daily_returns(df).groupBy("date").agg(*means)


def label_regimes(measures: DataFrame) -> DataFrame:
    """Add each date's most likely ``regime``, its start date and the probability of every regime.

    The probabilities are smoothed over the whole series, so they are retrospective and must not be
    used as a trading signal.
    """
    table = measures.toArrow().sort_by("date")
    posteriors = fit_state_probabilities(
        np.column_stack([table[name].to_numpy() for name in MEASURES])
    )
    table = table.append_column(
        "regime", pa.array(REGIMES).take(posteriors.argmax(axis=1))
    )
    for regime, posterior in zip(REGIMES, posteriors.T, strict=True):
        table = table.append_column(f"p_{regime}", pa.array(posterior))

    date_window = Window.orderBy("date")
    regime_changed = F.coalesce(
        F.col("regime") != F.lag("regime").over(date_window), F.lit(False)
    )
    regime_start = F.coalesce(
        F.max(F.when(F.col("switched"), F.col("date"))).over(
            cumulative_window(date_window)
        ),
        F.min("date").over(cumulative_window(date_window)),
    )
    labelled_df = measures.sparkSession.createDataFrame(table)
    return labelled_df.withColumn("switched", regime_changed).withColumn(
        "since", regime_start
    )


def fit_state_probabilities(observations: np.ndarray) -> np.ndarray:
    """Fit with Baum-Welch and return daily posteriors, with states in ascending mean-return order."""
    if (
        len(observations) < len(REGIMES)
        or not np.ptp(observations[:, :2], axis=0).any()
    ):
        return np.tile([0.0, 1.0, 0.0], (len(observations), 1))
    scale = np.where(np.ptp(observations, axis=0) > 0, observations.std(axis=0), 1)
    standardised = (observations - observations.mean(axis=0)) / scale

    sorted_observations = standardised[
        np.argsort(standardised[:, :2].sum(axis=1), kind="stable")
    ]
    means = np.array(
        [
            chunk.mean(axis=0)
            for chunk in np.array_split(sorted_observations, len(REGIMES))
        ]
    )
    initial_transitions = 0.85 * np.eye(len(REGIMES)) + 0.15 / len(REGIMES)
    model = _GaussianHMM(means, np.ones(standardised.shape[1]), initial_transitions)
    for _ in range(_MAX_ITERATIONS):
        posteriors, transition_counts = _forward_backward(standardised, model)
        previous_model = model
        model = _estimate_parameters(standardised, posteriors, transition_counts)
        if np.abs(model.means - previous_model.means).max() < _CONVERGENCE_TOLERANCE:
            break
    return posteriors[:, np.argsort(model.means[:, 0], kind="stable")]


def _forward_backward(
    observations: np.ndarray, model: _GaussianHMM
) -> tuple[np.ndarray, np.ndarray]:
    """Return the daily state posteriors and the expected transition counts between states."""
    distance = ((observations[:, None] - model.means) ** 2 / model.variances).sum(
        axis=2
    ) / 2
    emissions = np.exp(distance.min(axis=1, keepdims=True) - distance)
    forward = _normalised(emissions)
    backward = np.ones_like(emissions)
    for t in range(1, len(observations)):
        forward[t] = _normalised(forward[t - 1] @ model.transitions * emissions[t])
        backward[-t - 1] = _normalised(
            model.transitions @ (emissions[-t] * backward[-t])
        )
    joint_weights = (
        forward[:-1, :, None] * model.transitions * (emissions * backward)[1:, None, :]
    )
    transition_counts = (
        joint_weights / joint_weights.sum(axis=(1, 2), keepdims=True)
    ).sum(axis=0)
    return _normalised(forward * backward), transition_counts


def _estimate_parameters(
    observations: np.ndarray, posteriors: np.ndarray, transition_counts: np.ndarray
) -> _GaussianHMM:
    means = (
        posteriors.T @ observations / (posteriors.sum(axis=0)[:, None] + _PRIOR_COUNT)
    )
    variances = (
        (posteriors[:, :, None] * (observations[:, None] - means) ** 2)
        .sum(axis=1)
        .mean(axis=0)
    )
    return _GaussianHMM(
        means,
        np.maximum(variances, _MIN_VARIANCE),
        _normalised(transition_counts + _PRIOR_COUNT),
    )


def _normalised(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def hidden_market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rising, falling and calm market regimes and their dates without a fixed threshold."""
    return label_regimes(compute_daily_measures(load_sessions(spark, data_dir)))
