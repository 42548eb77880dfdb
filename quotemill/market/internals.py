"""Daily market internals: advances and declines, new highs and lows, and top movers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.prices import clamp_non_negative
from quotemill.operators.history import (
    preceding_window,
    load_sessions,
    compute_daily_returns,
    cumulative_window,
    with_daily_return,
)
from quotemill.operators.skew import top_n_per_key

LOOKBACK_DAYS = 365
MIN_LOOKBACK_SESSIONS = 20
TOP_MOVERS = 10


def count_advances_and_declines(sessions: DataFrame) -> DataFrame:
    """Compute daily advance, decline and unchanged counts, up and down volume, and the A/D line."""
    close = F.col("close")
    prev_close = F.col("previous_close")
    volume = clamp_non_negative("volume")
    daily_totals = (
        with_daily_return(sessions)
        .groupBy("date")
        .agg(
            F.count_if(close > prev_close).alias("advances"),
            F.count_if(close < prev_close).alias("declines"),
            F.count_if(close == prev_close).alias("unchanged"),
            F.sum(F.when(close > prev_close, volume).otherwise(0)).alias("up_volume"),
            F.sum(F.when(close < prev_close, volume).otherwise(0)).alias("down_volume"),
        )
    )
    # Only one row per date remains, so the unpartitioned window fits in a single task.
    ad_line = F.sum(F.col("advances") - F.col("declines")).over(
        cumulative_window(Window.orderBy("date"))
    )
    return daily_totals.withColumn("ad_line", ad_line)


def with_lookback_stats(sessions: DataFrame, days: int) -> DataFrame:
    """Add the count, max and min of each symbol's closes from 1 to ``days`` days earlier.

    A sliding frame would rescan a year of rows for each row. Instead, dates are bucketed into
    blocks of ``days``: each lookback is a prefix of the current block plus a suffix of the previous
    one, and both are running aggregates. Each session is duplicated into the next block to supply
    that suffix.
    """
    close = F.col("close")
    is_carryover = F.col("carried")
    day = F.unix_date("date")
    block_window = Window.partitionBy("symbol", "block")
    parts = {
        "start": (~is_carryover, block_window.orderBy("offset", "carried")),
        "end": (
            is_carryover,
            block_window.orderBy(F.desc("offset"), F.desc("carried")),
        ),
    }
    running_aggs = {
        f"{part}_{agg_fn.__name__}": agg_fn(F.when(condition, close)).over(
            preceding_window(window)
        )
        for part, (condition, window) in parts.items()
        for agg_fn in (F.count, F.max, F.min)
    }
    return (
        sessions.withColumn("carried", F.explode(F.lit([False, True])))
        .withColumns(
            {
                "block": F.floor(day / days) + is_carryover.cast("int"),
                "offset": F.pmod(day, days),
            }
        )
        .withColumns(running_aggs)
        .filter(~is_carryover)
        .select(
            *sessions.columns,
            (F.col("start_count") + F.col("end_count")).alias("earlier"),
            F.greatest("start_max", "end_max").alias("highest"),
            F.least("start_min", "end_min").alias("lowest"),
        )
    )


def count_highs_and_lows(sessions: DataFrame) -> DataFrame:
    """Count symbols per date that close strictly above or below all their past year's closes."""
    is_eligible = F.col("earlier") >= MIN_LOOKBACK_SESSIONS
    return (
        with_lookback_stats(sessions, LOOKBACK_DAYS)
        .groupBy("date")
        .agg(
            F.count_if(is_eligible).alias("eligible"),
            F.count_if(is_eligible & (F.col("close") > F.col("highest"))).alias(
                "new_highs"
            ),
            F.count_if(is_eligible & (F.col("close") < F.col("lowest"))).alias(
                "new_lows"
            ),
        )
    )


def find_top_movers(sessions: DataFrame, n: int = TOP_MOVERS) -> DataFrame:
    """Return the top ``n`` gainers and losers per date, breaking ties by ascending symbol."""
    change = F.col("daily_return")
    nonzero_returns = compute_daily_returns(sessions).filter(change != 0)
    movers = nonzero_returns.withColumn(
        "side", F.when(change > 0, "gainer").otherwise("loser")
    )
    top_movers = top_n_per_key(
        movers, ["date", "side"], [F.abs(change).desc(), F.asc("symbol")], n
    )
    return top_movers.select(
        "date", "side", "place", "symbol", "close", (change * 100).alias("price_change")
    )


def advance_decline_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advances and declines, their volume, and the advance-decline line."""
    return count_advances_and_declines(load_sessions(spark, data_dir))


def new_highs_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the symbols that set a one-year closing high or low on each day."""
    return count_highs_and_lows(load_sessions(spark, data_dir))


def top_movers_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten biggest gainers and losers of every trading day."""
    return find_top_movers(load_sessions(spark, data_dir))
