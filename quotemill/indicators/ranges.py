"""Per-symbol range and volume indicators: OHLCV bars, Bollinger Bands, drawdowns, volume spikes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.prices import percent_change, clamp_non_negative
from quotemill.operators.history import symbol_window, load_sessions, cumulative_window
from quotemill.operators.reshape import explode_variants
from quotemill.operators.skew import first_per_key
from quotemill.schemas import QUOTE_KEY

BAR_PERIODS = ("week", "month")
BOLLINGER_LENGTH = 20
BOLLINGER_NUM_STDDEV = 2
VOLUME_BASELINE_SESSIONS = 20
SPIKE_FACTOR = 3


def build_period_bars(sessions: DataFrame) -> DataFrame:
    """Build weekly and monthly OHLCV bars from closes, with percent change from the prior bar."""
    close = F.col("close")
    period_cols = explode_variants(
        {"period": period, "period_start": F.trunc("date", period)}
        for period in BAR_PERIODS
    )
    bar_window = Window.partitionBy("symbol", "period").orderBy("period_start")
    return (
        sessions.select("*", period_cols)
        .groupBy("symbol", "period", "period_start")
        .agg(
            F.min_by(close, "date").alias("open"),
            F.max(close).alias("high"),
            F.min(close).alias("low"),
            F.max_by(close, "date").alias("close"),
            F.sum(clamp_non_negative("volume")).alias("volume"),
            F.count("*").alias("sessions"),
        )
        .withColumn(
            "price_change", percent_change(close, F.lag(close).over(bar_window))
        )
    )


def compute_bollinger_bands(sessions: DataFrame) -> DataFrame:
    """Compute Bollinger Bands two standard deviations around the medium-term moving average.

    Prior closes are expressed as offsets from the current close, so the standard deviation is
    independent of the price level and loses no precision to a bad price outside the window frame.
    """
    close = F.col("close")
    moving_avg = F.col(f"ma{BOLLINGER_LENGTH}")
    offsets = {
        f"offset{lag}": (F.lag(close, lag).over(symbol_window()) - close).cast("double")
        for lag in range(1, BOLLINGER_LENGTH + 1)
    }
    mean = sum(map(F.col, offsets)) / (BOLLINGER_LENGTH + 1)
    mean_square = sum(F.col(name) * F.col(name) for name in offsets) / (
        BOLLINGER_LENGTH + 1
    )
    half_width = BOLLINGER_NUM_STDDEV * F.col("deviation")
    return (
        sessions.withColumns(offsets)
        .filter(F.isnotnull(f"offset{BOLLINGER_LENGTH}"))
        .select(
            *QUOTE_KEY,
            close,
            (close + mean).alias(f"ma{BOLLINGER_LENGTH}"),
            F.sqrt(mean_square - mean * mean).alias("deviation"),
        )
        .withColumns(
            {
                "lower_band": moving_avg - half_width,
                "upper_band": moving_avg + half_width,
            }
        )
    )


def compute_max_drawdowns(sessions: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery dates.

    Each close at the running maximum starts a drawdown period; the next such close is its recovery.
    """
    running_window = cumulative_window(symbol_window())
    close = F.col("close")
    peak = F.col("peak")
    drawdown = F.col("drawdown")
    next_peak = F.lead("peak_date").over(
        Window.partitionBy("symbol").orderBy("peak_date")
    )
    drawdowns = (
        sessions.withColumn("peak", F.max(close).over(running_window))
        .withColumn(
            "peak_date",
            F.max(F.when(close == peak, F.col("date"))).over(running_window),
        )
        .groupBy("symbol", "peak_date")
        .agg(
            F.max((peak - close) / peak).alias("drawdown"),
            F.min(F.struct(close, "date"))["date"].alias("trough_date"),
        )
        .select(
            "symbol",
            drawdown,
            "peak_date",
            "trough_date",
            next_peak.alias("recovery_date"),
        )
    )
    max_drawdowns = first_per_key(
        drawdowns, ["symbol"], [drawdown.desc(), F.asc("peak_date")]
    )
    date_cols = ("peak_date", "trough_date", "recovery_date")
    return max_drawdowns.withColumns(
        {name: F.when(drawdown > 0, F.col(name)) for name in date_cols}
    )


def find_volume_spikes(sessions: DataFrame) -> DataFrame:
    """Find sessions with at least three times the median volume of the previous 20 sessions."""
    window = symbol_window()
    volume = F.col("volume")
    median_volume = F.col("usual_volume")
    close = F.col("close")
    prev_close = F.col("previous_close")
    prior_volumes = F.collect_list(volume).over(
        window.rowsBetween(-VOLUME_BASELINE_SESSIONS, -1)
    )
    median_low, median_high = (
        F.get("ordered", VOLUME_BASELINE_SESSIONS // 2 - offset).cast("double")
        for offset in (1, 0)
    )
    ratio = volume / median_volume
    direction = (
        F.when(close > prev_close, "up")
        .when(close < prev_close, "down")
        .otherwise("flat")
    )
    return (
        sessions.filter(volume > 0)
        .withColumns(
            {"earlier": prior_volumes, "previous_close": F.lag(close).over(window)}
        )
        .filter(F.size("earlier") == VOLUME_BASELINE_SESSIONS)
        .withColumn("ordered", F.sort_array("earlier"))
        .withColumn("usual_volume", (median_low + median_high) / 2)
        .filter(volume >= SPIKE_FACTOR * median_volume)
        .select(
            *QUOTE_KEY,
            volume,
            median_volume,
            ratio.alias("ratio"),
            direction.alias("price_move"),
        )
    )


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily closes into weekly and monthly bars for each symbol."""
    return build_period_bars(load_sessions(spark, data_dir))


def volatility_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands two standard deviations around each symbol's medium-term average."""
    return compute_bollinger_bands(load_sessions(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's maximum drawdown and its recovery date."""
    return compute_max_drawdowns(load_sessions(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a symbol traded at least three times its trailing median volume."""
    return find_volume_spikes(load_sessions(spark, data_dir))
