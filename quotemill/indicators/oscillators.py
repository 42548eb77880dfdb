"""Indicators based on exponential smoothing.

Each value depends on the previous result, which window functions cannot express, so the smoothing
runs inside the task that already holds the symbol's sessions.
"""

from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.history import load_sessions
from quotemill.operators.kernels import Columns, apply_per_symbol
from quotemill.schemas import QUOTE_KEY

RSI_LENGTH = 14
NEUTRAL_RSI = 50.0
FAST_LENGTH = 12
SLOW_LENGTH = 26
SIGNAL_LENGTH = 9


def compute_rsi(sessions: DataFrame) -> DataFrame:
    """Compute the RSI with Wilder's smoothing, starting at each symbol's 15th session."""
    smoothed = apply_per_symbol(
        sessions.select(*QUOTE_KEY, "close"),
        _compute_rsi_averages,
        "date date, avg_gain double, avg_loss double",
    )
    avg_gain = F.col("avg_gain")
    avg_loss = F.col("avg_loss")
    rsi = F.coalesce(
        F.try_divide(100 * avg_gain, avg_gain + avg_loss), F.lit(NEUTRAL_RSI)
    )
    return smoothed.withColumn("rsi", rsi)


def compute_macd(sessions: DataFrame) -> DataFrame:
    """Compute the fast and slow EMAs, the MACD line and its signal line."""
    return apply_per_symbol(
        sessions.select(*QUOTE_KEY, "close"),
        _compute_macd_columns,
        "date date, ema12 double, ema26 double, macd double, signal double",
    )


def _compute_ema(values: np.ndarray, alpha: float) -> np.ndarray:
    """Compute an EMA with smoothing factor ``alpha``, seeded with the first value."""
    ema_values = accumulate(
        values.tolist(), lambda ema, value: ema + alpha * (value - ema)
    )
    return np.fromiter(ema_values, float)


def _compute_rsi_averages(dates: np.ndarray, closes: np.ndarray) -> Columns:
    if len(closes) <= RSI_LENGTH:
        return {"date": dates[:0], "avg_gain": np.empty(0), "avg_loss": np.empty(0)}

    def apply_wilder_smoothing(values: np.ndarray) -> np.ndarray:
        seeded = np.append(values[:RSI_LENGTH].mean(), values[RSI_LENGTH:])
        return _compute_ema(seeded, 1 / RSI_LENGTH)

    deltas = np.diff(closes).astype(float)
    return {
        "date": dates[RSI_LENGTH:],
        "avg_gain": apply_wilder_smoothing(np.where(deltas > 0, deltas, 0.0)),
        "avg_loss": apply_wilder_smoothing(np.where(deltas < 0, -deltas, 0.0)),
    }


def _compute_macd_columns(dates: np.ndarray, closes: np.ndarray) -> Columns:
    fast, slow = (
        _compute_ema(closes, 2 / (length + 1)) for length in (FAST_LENGTH, SLOW_LENGTH)
    )
    signal = _compute_ema(fast - slow, 2 / (SIGNAL_LENGTH + 1))
    return {
        "date": dates,
        "ema12": fast,
        "ema26": slow,
        "macd": fast - slow,
        "signal": signal,
    }


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's 14-session relative strength index over its full history."""
    return compute_rsi(load_sessions(spark, data_dir))


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages, MACD and the signal line for each symbol."""
    return compute_macd(load_sessions(spark, data_dir))
