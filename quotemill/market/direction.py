"""Breadth-based market direction and evaluation of its predictive value.

Quotes are first aggregated across symbols to one row per date. Subsequent windows run over dates
only, so their size is bounded by the number of dates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.trend import SIDEWAYS, UPTREND
from quotemill.operators.averages import compute_trading_averages
from quotemill.operators.breadth import count_above_below_ma
from quotemill.operators.history import (
    preceding_window,
    symbol_window,
    load_quotes,
    cumulative_window,
)
from quotemill.schemas import MA_LENGTHS

FORWARD_HORIZONS = (1, 5, 20)
TIMING_MA_LENGTH = 20


def compute_daily_direction(quotes: DataFrame) -> DataFrame:
    """Count symbols above and below each moving average per date, and label the direction."""
    above, below = F.col("above"), F.col("below")
    share_above = (above / (above + below)).alias("share_above")
    breadth = count_above_below_ma(compute_trading_averages(quotes), MA_LENGTHS)
    return breadth.select("date", "ma_length", above, below, share_above, "direction")


def find_trend_runs(
    directions: DataFrame, key_cols: Sequence[str] = ("ma_length",)
) -> DataFrame:
    """Group consecutive dates with the same ``direction`` into runs (gaps and islands).

    Expects one row per ``key_cols`` and date.
    """
    key_window = Window.partitionBy(*key_cols)
    date_window = key_window.orderBy("date")
    return (
        directions.withColumn(
            "turned", F.col("direction") != F.lag("direction").over(date_window)
        )
        .withColumn("spell", F.count_if("turned").over(cumulative_window(date_window)))
        .groupBy(*key_cols, "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.max("direction").alias("direction"),
            F.count("*").alias("sessions"),
        )
        .withColumn(
            "next_direction", F.lead("direction").over(key_window.orderBy("spell"))
        )
        .drop("spell")
    )


def compute_forward_returns_by_direction(quotes: DataFrame) -> DataFrame:
    """Aggregate forward returns over 1, 5 and 20 trading rows by market direction."""
    close = F.col("close")
    forward_closes = {
        f"later{n}": F.when(
            close > 0, F.lead(_positive_or_null(close), n).over(symbol_window())
        )
        for n in FORWARD_HORIZONS
    }
    outcomes = F.array(
        *(
            F.struct(
                F.lit(horizon).alias("horizon"),
                F.count(name).alias("observations"),
                F.count_if(F.col(name) > close).alias("up"),
                F.count_if(F.col(name) < close).alias("down"),
                F.sum(F.try_divide(name, close)).alias("growth"),
            )
            for horizon, name in zip(FORWARD_HORIZONS, forward_closes, strict=True)
        )
    )
    quotes_with_ma = compute_trading_averages(quotes).withColumns(forward_closes)
    observations = F.sum("observations")
    return (
        count_above_below_ma(quotes_with_ma, MA_LENGTHS, outcomes.alias("outcomes"))
        .select("ma_length", "direction", F.inline("outcomes"))
        .filter(F.col("observations") > 0)
        .groupBy("ma_length", "direction", "horizon")
        .agg(
            observations.alias("observations"),
            (F.sum("up") / observations).alias("share_up"),
            (F.sum("down") / observations).alias("share_down"),
            (F.sum("growth") / observations).alias("mean_growth"),
        )
    )


def backtest_timing(quotes: DataFrame, ma_length: int = TIMING_MA_LENGTH) -> DataFrame:
    """Backtest market timing against buy-and-hold for an equal-weight portfolio.

    The strategy enters on an uptrend and exits on a downtrend. Each signal takes effect on the
    next date to avoid look-ahead bias.
    """
    close = _positive_or_null(F.col("close"))
    quotes_with_ma = compute_trading_averages(quotes, [ma_length]).withColumn(
        "growth", close / F.lag(close).over(symbol_window())
    )
    market_growth = F.coalesce(F.avg("growth"), F.lit(1.0)).alias("market_growth")
    date_window = Window.orderBy("date")
    signal = F.nullif("direction", F.lit(SIDEWAYS))
    last_signal = F.last(signal, ignorenulls=True).over(preceding_window(date_window))
    strategy_growth = F.when(F.col("invested"), F.col("market_growth")).otherwise(1.0)
    return (
        count_above_below_ma(quotes_with_ma, [ma_length], market_growth)
        .withColumn("invested", last_signal.eqNullSafe(UPTREND))
        .select(
            "date",
            "direction",
            "market_growth",
            "invested",
            F.product("market_growth")
            .over(cumulative_window(date_window))
            .alias("hold_equity"),
            F.product(strategy_growth)
            .over(cumulative_window(date_window))
            .alias("timed_equity"),
        )
    )


def _positive_or_null(close: Column) -> Column:
    return F.when(close > 0, close)


def market_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each trading day as uptrend, downtrend or sideways for each moving average."""
    return compute_daily_direction(load_quotes(spark, data_dir))


def market_trend_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split market history into runs of the same direction to measure trend duration."""
    return find_trend_runs(market_direction(spark, data_dir))


def direction_forward_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether most symbols rise after an uptrend day and fall after a downtrend day."""
    return compute_forward_returns_by_direction(load_quotes(spark, data_dir))


def market_timing_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a strategy that enters the market in an uptrend and exits in a downtrend."""
    return backtest_timing(load_quotes(spark, data_dir))
