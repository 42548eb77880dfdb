"""Breadth, trend and a price index for every watchlist, using point-in-time membership."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.functions.trend import direction_label
from quotemill.market.direction import find_trend_runs
from quotemill.operators.averages import compute_trading_averages
from quotemill.operators.history import (
    load_quotes,
    load_sessions,
    compute_daily_returns,
    cumulative_window,
)
from quotemill.operators.membership import aggregate_by_list_and_date
from quotemill.operators.reshape import explode_variants
from quotemill.schemas import MA_LENGTHS, QUOTE_KEY
from quotemill.sources.inputs import WATCHLISTS

INDEX_BASE_VALUE = 100


def watchlist_window() -> WindowSpec:
    """Return a window partitioned by watchlist and ordered by date."""
    return Window.partitionBy("list_id").orderBy("date")


def compute_watchlist_breadth(quotes: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Count members with a close, and those at or above each moving average, per list and date."""
    quoted = compute_trading_averages(quotes).filter(F.isnotnull("close"))
    above_counts = (F.count_if(f"above{n}").alias(f"above_ma{n}") for n in MA_LENGTHS)
    return aggregate_by_list_and_date(
        quoted, watchlists, F.count("*").alias("quoted"), *above_counts
    )


def compute_watchlist_direction(breadth: DataFrame) -> DataFrame:
    """Derive the direction per list, date and moving average from ``compute_watchlist_breadth``."""
    above = F.col("above")
    unpivot = explode_variants(
        {"ma_length": n, "above": F.col(f"above_ma{n}")} for n in MA_LENGTHS
    )
    counts = breadth.select("list_id", "date", "quoted", unpivot)
    return counts.withColumn(
        "direction", direction_label(above, F.col("quoted") - above)
    )


def compute_watchlist_index(sessions: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Compute mean member growth per list and date, and compound it into an equal-weight index."""
    returns = compute_daily_returns(sessions).select(*QUOTE_KEY, "daily_return")
    aggs = F.count("*").alias("members"), (1 + F.avg("daily_return")).alias("growth")
    level = INDEX_BASE_VALUE * F.product("growth").over(
        cumulative_window(watchlist_window())
    )
    return aggregate_by_list_and_date(returns, watchlists, *aggs).withColumn(
        "index_level", level
    )


def watchlist_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market breadth for every watchlist."""
    return compute_watchlist_breadth(
        load_quotes(spark, data_dir), WATCHLISTS.read(spark, data_dir)
    )


def watchlist_trend_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the start and end dates of each watchlist's trend runs, based on its own breadth."""
    directions = compute_watchlist_direction(watchlist_breadth(spark, data_dir))
    return find_trend_runs(directions, ["list_id", "ma_length"])


def watchlist_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weight price index per watchlist, accounting for membership changes."""
    return compute_watchlist_index(
        load_sessions(spark, data_dir), WATCHLISTS.read(spark, data_dir)
    )
