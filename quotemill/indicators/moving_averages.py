"""Moving-average trend screens, crossovers and backtests."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.averages import (
    Mean,
    compute_trading_averages,
    with_moving_averages,
    with_trailing_totals,
)
from quotemill.operators.history import (
    preceding_window,
    symbol_window,
    load_quotes,
    load_sessions,
    cumulative_window,
    trading_rows,
)
from quotemill.operators.reshape import explode_variants
from quotemill.schemas import MA_LENGTHS, QUOTE_KEY
from quotemill.sources.scratch import materialize

BACKTEST_LENGTHS = (5, 10, 20, 50, 100, 200)


def screen_trends(quotes: DataFrame) -> DataFrame:
    """Return each symbol's streak above or below each average on the market's last trading date."""
    window = symbol_window()
    helper_cols = {
        "row_no": F.row_number().over(window),
        "next_date": F.lead("date").over(window),
    }
    streak_cols = {}
    for length in MA_LENGTHS:
        is_above = F.col(f"above{length}")
        side_changed = F.col(f"turned{length}")
        helper_cols[f"turned{length}"] = ~is_above.eqNullSafe(
            F.lag(is_above).over(window)
        )
        streak_cols[f"start{length}"] = F.max(
            F.when(side_changed, F.col("row_no"))
        ).over(cumulative_window(window))
        streak_cols[f"since{length}"] = F.max(F.when(side_changed, F.col("date"))).over(
            cumulative_window(window)
        )
    streaks = (
        compute_trading_averages(quotes)
        .withColumns(helper_cols)
        .withColumns(streak_cols)
    )
    latest_rows = materialize(streaks.filter(F.isnull("next_date")))

    is_latest_date = F.col("date") == latest_rows.agg(F.max("date")).scalar()
    trend_cols = explode_variants(
        {
            "ma_length": length,
            "date": F.col("date"),
            "close": F.col("close"),
            "ma": F.col(f"ma{length}"),
            "side": F.when(F.col(f"above{length}"), "above").otherwise("below"),
            "streak": (F.col("row_no") - F.col(f"start{length}") + 1).cast("bigint"),
            "since": F.col(f"since{length}"),
        }
        for length in MA_LENGTHS
    )
    return latest_rows.filter(is_latest_date & F.isnotnull("close")).select(
        "symbol", trend_cols
    )


def find_crossovers(quotes: DataFrame) -> DataFrame:
    """Find trading days on which the close or a moving average crosses the next slower average."""
    means = {
        "close": Mean.of_close(),
        **{f"ma{n}": Mean.trailing(n) for n in MA_LENGTHS},
    }
    pairs = {
        f"{fast}_{slow}": (means[fast], means[slow]) for fast, slow in pairwise(means)
    }
    above_flags = {pair: fast.at_least(slow) for pair, (fast, slow) in pairs.items()}
    prior_window = preceding_window(symbol_window())
    crossover_flags = {
        f"crossed_{pair}": F.col(pair)
        != F.last(pair, ignorenulls=True).over(prior_window)
        for pair in pairs
    }
    crossover_cols = explode_variants(
        {
            "pair": pair,
            "crossing": F.when(F.col(pair), "up").otherwise("down"),
            "fast": fast.value(),
            "slow": slow.value(),
            "crossed": F.col(f"crossed_{pair}"),
        }
        for pair, (fast, slow) in pairs.items()
    )
    return (
        with_trailing_totals(trading_rows(quotes), MA_LENGTHS)
        .withColumns(above_flags)
        .withColumns(crossover_flags)
        .filter(F.greatest(*crossover_flags))
        .select(*QUOTE_KEY, crossover_cols)
        .filter("crossed")
        .drop("crossed")
    )


def backtest_ma_lengths(
    sessions: DataFrame, lengths: Sequence[int] = BACKTEST_LENGTHS
) -> DataFrame:
    """Backtest holding only after closes at or above the moving average, per symbol and length."""
    window = symbol_window()
    close = F.col("close")
    next_close = F.col("next_close")
    lag_lead_cols = {
        "next_close": F.lead(close).over(window),
        "is_first": F.lag(close).over(window).isNull(),
        **{f"was_above{n}": F.lag(f"above{n}", 1, False).over(window) for n in lengths},
    }

    def aggregate_metrics(length: int) -> Column:
        in_position = F.col(f"above{length}") & next_close.isNotNull()
        return F.struct(
            F.lit(length).alias("ma_length"),
            F.count_if(in_position).alias("held_sessions"),
            F.count_if(in_position & ~F.col(f"was_above{length}")).alias("entries"),
            F.product(F.when(in_position, next_close / close).otherwise(1.0)).alias(
                "timed_growth"
            ),
        )

    first_close = F.max(F.when(F.col("is_first"), close))
    last_close = F.max(F.when(next_close.isNull(), close))
    return (
        with_moving_averages(sessions, lengths)
        .withColumns(lag_lead_cols)
        .groupBy("symbol")
        .agg(
            F.array(*map(aggregate_metrics, lengths)).alias("results"),
            (last_close / first_close).alias("hold_growth"),
        )
        .select("symbol", F.inline("results"), "hold_growth")
    )


def trend_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show whether each symbol is above or below its three moving averages, and since when."""
    return screen_trends(load_quotes(spark, data_dir))


def ma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every day on which a symbol's close or a faster average crosses a slower average."""
    return find_crossovers(load_quotes(spark, data_dir))


def ma_length_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare moving-average lengths by their backtested returns."""
    return backtest_ma_lengths(load_sessions(spark, data_dir))
