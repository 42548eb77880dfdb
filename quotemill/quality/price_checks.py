"""Detect stale closing prices and implausible price jumps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.prices import margin_over
from quotemill.operators.history import symbol_window, load_sessions, cumulative_window
from quotemill.schemas import QUOTE_KEY

STALE_SESSIONS = 5
JUMP_PERCENT = 15

SPIKE = "spike"
REBOUND = "rebound"
LEVEL_SHIFT = "level_shift"


def find_stale_runs(
    sessions: DataFrame, min_sessions: int = STALE_SESSIONS
) -> DataFrame:
    """Find runs of at least ``min_sessions`` consecutive sessions with an unchanged close."""
    window = symbol_window()
    return (
        sessions.withColumns(
            {
                "moved": F.col("close") != F.lag("close").over(window),
                "is_last": F.lead("date").over(window).isNull(),
            }
        )
        .withColumn("run", F.count_if("moved").over(cumulative_window(window)))
        .groupBy("symbol", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("sessions"),
            F.max("close").alias("close"),
            F.count_if(F.col("volume") == 0).alias("idle_sessions"),
            F.max("is_last").alias("ongoing"),
        )
        .filter(F.col("sessions") >= min_sessions)
        .drop("run")
    )


def with_jump_kind(sessions: DataFrame, percent: int = JUMP_PERCENT) -> DataFrame:
    """Add the previous and next close, and a ``kind`` column classifying moves over ``percent``.

    A spike reverts in the next session, which is its rebound. Any other jump is a level shift.
    """

    def exceeds_threshold(price_col: str) -> Column:
        prices = F.col(price_col), F.col("previous_close")
        return (margin_over(*prices, 100 + percent) > 0) | (
            margin_over(*prices, 100 - percent) < 0
        )

    window = symbol_window()
    kind = (
        F.when(F.col("is_spike"), SPIKE)
        .when(F.lag("is_spike").over(window), REBOUND)
        .when(F.col("is_jump"), LEVEL_SHIFT)
    )
    return (
        sessions.withColumns(
            {
                "previous_close": F.lag("close").over(window),
                "next_close": F.lead("close").over(window),
            }
        )
        .withColumn("is_jump", exceeds_threshold("close"))
        .withColumn("is_spike", F.col("is_jump") & ~exceeds_threshold("next_close"))
        .withColumn("kind", F.when(F.col("is_jump"), kind))
        .drop("is_jump", "is_spike")
    )


def find_jumps(sessions: DataFrame, percent: int = JUMP_PERCENT) -> DataFrame:
    """Find sessions whose close changes by more than ``percent`` of the previous close."""
    ratio = F.col("close") / F.col("previous_close")
    return (
        with_jump_kind(sessions, percent)
        .filter(F.isnotnull("kind"))
        .select(
            *QUOTE_KEY,
            "previous_close",
            "close",
            "next_close",
            ratio.alias("ratio"),
            "kind"
        )
    )


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale closes, which count as being at their moving average and so inflate breadth."""
    return find_stale_runs(load_sessions(spark, data_dir))


def price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag implausible jumps, distinguishing one-day misprints from level shifts such as splits."""
    return find_jumps(load_sessions(spark, data_dir))
