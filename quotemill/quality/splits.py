"""Validate announced stock splits, infer splits from prices and compute split-adjusted closes.

Price ratios are the earlier close divided by the later one, so a 2-for-1 split has a ratio of 2.
"""

import math
from fractions import Fraction
from functools import reduce
from operator import and_
from statistics import mean

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import weekdays_between
from quotemill.functions.prices import margin_over
from quotemill.operators.actions import with_corporate_actions
from quotemill.operators.history import (
    preceding_window,
    symbol_window,
    load_sessions,
    cumulative_window,
)
from quotemill.operators.kernels import with_batch_column
from quotemill.operators.ranking import get_median_rows
from quotemill.operators.skew import ShuffleSizing
from quotemill.schemas import QUOTE_KEY
from quotemill.sources.inputs import ACTIONS
from quotemill.sources.scratch import materialize

# Price changes above this threshold exceed normal daily volatility.
SHIFT_PERCENT = 15
# A split is confirmed if the observed price ratio is within this tolerance of its ratio.
TOLERANCE_PERCENT = 10

# Candidate ratios for inferring unannounced splits. Their reciprocals cover reverse splits.
PLAUSIBLE_SPLITS = (1.5, 2, 3, 4, 5, 10)

# Minimum number of symbols on a date for their median to represent the market.
_MARKET_SYMBOLS = 3

MISPRINT = "misprint"
SPLIT = "split"
JUMP = "jump"


def check_splits(sessions_df: DataFrame, actions_df: DataFrame) -> DataFrame:
    """Return sessions with an announced split or a persistent price shift, each with a ``verdict``.

    Announced splits are ``confirmed`` or ``contradicted`` by the price change, net of the median
    market move. A shift with no announcement is ``unannounced`` if it exceeds the threshold both
    net of the market and between each of the two previous closes and the current and next closes.
    """
    window = symbol_window()
    price_changes_df = (
        _with_price_ratio(sessions_df)
        .withColumn("second_last", F.lag("close", 2).over(window))
        .withColumn("next_close", F.lead("close").over(window))
        .withColumn("shift", _persistent_shift_direction())
    )
    ratios_df = materialize(
        with_corporate_actions(price_changes_df, actions_df).filter(
            F.isnotnull("price_ratio")
        )
    )
    market_df = _group_median_steps(ratios_df).agg(
        F.avg("price_ratio").alias("market_ratio"),
        F.collect_list(F.array("previous_close", "close")).alias("middle"),
    )
    candidates_df = ratios_df.filter("announced_ratio IS NOT NULL OR shift != 0").join(
        F.broadcast(market_df), "date"
    )

    def classify_batch(batch: pa.RecordBatch) -> pa.Array:
        return pa.array(map(_classify_split, batch.to_pylist()), pa.string())

    classified_df = with_batch_column(
        candidates_df, classify_batch, "verdict string"
    ).filter(F.isnotnull("verdict"))
    return classified_df.select(
        *QUOTE_KEY, "price_ratio", "market_ratio", "announced_ratio", "verdict"
    )


def adjust_for_splits(sessions_df: DataFrame, actions_df: DataFrame) -> DataFrame:
    """Adjust each close to the price scale of the symbol's latest session and label its ``event``.

    One-day outliers (``misprint``) are excluded first and get a null ``adjusted_close``. Price
    changes are then measured net of the market move over the same period. A ``split`` is either
    announced and confirmed by prices, or inferred from a persistent shift near a plausible ratio.
    ``factor`` adjusts for all later splits using their exact ratios. Any other change too large
    for the elapsed days is labelled a ``jump`` and is not adjusted for.
    """
    flagged_df = materialize(
        sessions_df.select(*QUOTE_KEY, "close", _is_misprint().alias("is_misprint"))
    )
    sizing = ShuffleSizing.of(flagged_df, flagged_df.count())
    valid_df = sizing.by(flagged_df.filter("NOT is_misprint"), "symbol")
    ratios_df = materialize(
        with_corporate_actions(_with_price_ratio(valid_df), actions_df)
    )
    window = symbol_window()
    market_log_ratio = F.col("market") - F.lag("market").over(window)
    excess_log_ratio = F.log("price_ratio") - market_log_ratio
    elapsed_days = F.greatest(
        weekdays_between(F.date_add("previous_date", 1), F.col("date")), F.lit(1)
    )
    is_jump = F.abs("own_move") > math.log1p(SHIFT_PERCENT / 100) * F.sqrt(elapsed_days)
    has_neighbours = F.isnotnull(
        F.lag("own_move").over(window) + F.lead("own_move").over(window)
    )

    def match_ratio(ratio: Column) -> Column:
        return F.when(
            F.abs(F.exp("own_move") / ratio - 1) <= TOLERANCE_PERCENT / 100, ratio
        )

    candidate_ratios = (
        F.lit(float(ratio**power)) for ratio in PLAUSIBLE_SPLITS for power in (1, -1)
    )
    inferred_ratio = F.when(
        is_jump & has_neighbours, F.coalesce(*map(match_ratio, candidate_ratios))
    )
    classified_df = (
        sizing.by(ratios_df, "symbol")
        .join(F.broadcast(_compute_market_levels(ratios_df)), "date", "left")
        .withColumn("own_move", excess_log_ratio)
        .withColumn(
            "split_ratio",
            1 / F.coalesce(match_ratio(F.col("announced_ratio")), inferred_ratio),
        )
        .withColumn(
            "event", F.when(F.isnotnull("split_ratio"), SPLIT).when(is_jump, JUMP)
        )
    )
    misprints_df = flagged_df.filter("is_misprint").withColumn("event", F.lit(MISPRINT))
    later_sessions_window = preceding_window(
        Window.partitionBy("symbol").orderBy(F.desc("date"))
    )
    return (
        sizing.by(
            classified_df.unionByName(misprints_df, allowMissingColumns=True), "symbol"
        )
        .withColumn(
            "factor",
            F.coalesce(
                F.product("split_ratio").over(later_sessions_window), F.lit(1.0)
            ),
        )
        .withColumn("adjusted_close", F.expr("if(is_misprint, NULL, close * factor)"))
        .select(*QUOTE_KEY, "close", "event", "split_ratio", "factor", "adjusted_close")
    )


def _with_price_ratio(sessions_df: DataFrame) -> DataFrame:
    lagged_df = sessions_df.withColumn(
        "previous_close", F.lag("close").over(symbol_window())
    )
    return lagged_df.withColumn("price_ratio", F.col("previous_close") / F.col("close"))


def _group_median_steps(ratios_df: DataFrame) -> GroupedData:
    """Group the one or two median-ratio rows by date. The number of dates bounds the row count."""
    non_null_df = ratios_df.select(
        *QUOTE_KEY, "previous_close", "close", "price_ratio"
    ).dropna()
    return get_median_rows(non_null_df, ["date"], ["price_ratio", "symbol"]).groupBy(
        "date"
    )


def _compute_market_levels(ratios_df: DataFrame) -> DataFrame:
    """Return the cumulative sum of the market's log price ratios for each date."""
    has_enough_symbols = F.max("group_size") >= _MARKET_SYMBOLS
    market_moves_df = _group_median_steps(ratios_df).agg(
        F.when(has_enough_symbols, F.log(F.avg("price_ratio"))).alias("move")
    )
    dates_df = ratios_df.select("date").distinct().join(market_moves_df, "date", "left")
    market_level = F.sum(F.zeroifnull("move")).over(
        cumulative_window(Window.orderBy("date"))
    )
    return dates_df.select("date", market_level.alias("market"))


def _persistent_shift_direction() -> Column:
    """Return 1 for a persistent price drop, -1 for a persistent rise and 0 otherwise.

    Both previous closes must differ from the current and next closes by more than the threshold.
    """
    close_pairs = [
        (F.col(earlier), F.col(later))
        for earlier in ("second_last", "previous_close")
        for later in ("close", "next_close")
    ]
    is_drop = reduce(
        and_, (margin_over(*pair, 100 + SHIFT_PERCENT) > 0 for pair in close_pairs)
    )
    is_rise = reduce(
        and_, (margin_over(*pair, 100 - SHIFT_PERCENT) < 0 for pair in close_pairs)
    )
    return F.when(is_drop, 1).when(is_rise, -1).otherwise(0)


def _classify_split(step: dict) -> str | None:
    """Classify a split candidate using exact fractions, as the products exceed decimal precision."""
    market_ratio = mean(Fraction(*closes) for closes in step["middle"])
    excess_ratio = Fraction(step["previous_close"], step["close"]) / market_ratio
    if splits := step["splits"]:
        announced_ratio = math.prod(
            Fraction(split["new_shares"], split["old_shares"]) for split in splits
        )
        is_within_tolerance = (
            100 * abs(excess_ratio / announced_ratio - 1) <= TOLERANCE_PERCENT
        )
        return "confirmed" if is_within_tolerance else "contradicted"
    return (
        "unannounced"
        if 100 * (excess_ratio - 1) * step["shift"] > SHIFT_PERCENT
        else None
    )


def _is_misprint() -> Column:
    """Flag closes that are more than the threshold above or below both adjacent closes.

    A valid close between a split and a misprint also looks like an outlier, so it is exempt if it
    is consistent with a close two sessions away.
    """
    threshold = math.log1p(SHIFT_PERCENT / 100)
    log_close = F.log("close")
    lag2_diff, lag1_diff, lead1_diff, lead2_diff = (
        log_close - F.lag(log_close, offset).over(symbol_window())
        for offset in (2, 1, -1, -2)
    )
    is_outlier = (lag1_diff > threshold) & (lead1_diff > threshold) | (
        lag1_diff < -threshold
    ) & (lead1_diff < -threshold)
    matches_second_neighbour = F.least(F.abs(lag2_diff), F.abs(lead2_diff)) <= threshold
    is_exempt = F.coalesce(
        matches_second_neighbour & (F.abs(lag1_diff - lead1_diff) > threshold),
        F.lit(False),
    )
    return F.coalesce(is_outlier & ~is_exempt, F.lit(False))


def reconcile_splits_with_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate announced splits against closing prices and detect unexplained persistent shifts."""
    return check_splits(load_sessions(spark, data_dir), ACTIONS.read(spark, data_dir))


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust closes for splits so that long-term averages and returns use comparable prices."""
    return adjust_for_splits(
        load_sessions(spark, data_dir), ACTIONS.read(spark, data_dir)
    )
