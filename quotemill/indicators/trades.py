"""Path-dependent trading rules: swing points and trailing stops.

Prices are compared as Python integers to avoid floating-point error at the thresholds.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.averages import with_moving_averages
from quotemill.operators.history import symbol_window, load_sessions
from quotemill.operators.kernels import Columns, apply_per_symbol
from quotemill.schemas import QUOTE_KEY

SWING_PERCENT = 10
ENTRY_MA_LENGTH = 50
TRAILING_STOP_PERCENT = 8


def find_swings(sessions: DataFrame) -> DataFrame:
    """Find alternating peaks and troughs, each confirmed by a 10% reversal."""
    return apply_per_symbol(
        sessions.select(*QUOTE_KEY, "close"),
        _scan_swings,
        "date date, kind string, close bigint, confirmed_on date",
    )


def find_trades(sessions: DataFrame) -> DataFrame:
    """Simulate entering on a cross above the long-term average, with an 8% trailing stop."""
    is_above = F.col(f"above{ENTRY_MA_LENGTH}")
    crosses_above = is_above & ~F.lag(is_above, 1, True).over(symbol_window())
    signals = with_moving_averages(sessions, [ENTRY_MA_LENGTH]).select(
        *QUOTE_KEY, "close", crosses_above.alias("crosses")
    )
    trades = apply_per_symbol(
        signals,
        _simulate_trades,
        "entry_date date, entry_close bigint, exit_date date, exit_close bigint, is_sold boolean",
    )
    exit_cols = {
        name: F.when(F.col("is_sold"), F.col(name))
        for name in ("exit_date", "exit_close")
    }
    growth = F.col("exit_close") / F.col("entry_close")
    return trades.withColumns(exit_cols).withColumn("growth", growth).drop("is_sold")


def _scan_swings(dates: np.ndarray, closes: np.ndarray) -> Columns:
    prices = closes.tolist()
    swing_indices, confirmation_indices = [], []
    direction, extreme_idx = 1, 0
    for i, price in enumerate(prices):
        gain = direction * (price - prices[extreme_idx])
        if gain > 0:
            extreme_idx = i
        elif -gain * 100 >= prices[extreme_idx] * SWING_PERCENT:
            swing_indices.append(extreme_idx)
            confirmation_indices.append(i)
            direction, extreme_idx = -direction, i
    return {
        "date": dates[swing_indices],
        "kind": np.where(np.arange(len(swing_indices)) % 2, "trough", "peak"),
        "close": closes[swing_indices],
        "confirmed_on": dates[confirmation_indices],
    }


def _simulate_trades(
    dates: np.ndarray, closes: np.ndarray, crosses: np.ndarray
) -> Columns:
    entries, exits = [], []
    peak_price = None
    for i, (price, signal) in enumerate(
        zip(closes.tolist(), crosses.tolist(), strict=True)
    ):
        if peak_price is None:
            if signal:
                entries.append(i)
                peak_price = price
        elif price > peak_price:
            peak_price = price
        elif price * 100 <= peak_price * (100 - TRAILING_STOP_PERCENT):
            exits.append(i)
            peak_price = None
    padded_exits = exits + entries[len(exits) :]
    return {
        "entry_date": dates[entries],
        "entry_close": closes[entries],
        "exit_date": dates[padded_exits],
        "exit_close": closes[padded_exits],
        "is_sold": np.arange(len(entries)) < len(exits),
    }


def swing_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peaks and troughs at which each symbol's trend reversed by ten percent."""
    return find_swings(load_sessions(spark, data_dir))


def trailing_stop_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """List trades that enter on a cross above the long-term average and exit on a trailing stop."""
    return find_trades(load_sessions(spark, data_dir))
