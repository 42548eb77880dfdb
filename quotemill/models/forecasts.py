"""Forecasts of price direction, volume and breadth.

To avoid look-ahead bias, features use no data dated after their row, and models are trained only
on examples whose outcome was known before the holdout period began.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.dates import date_literal
from quotemill.functions.prices import clip, clamp_non_negative
from quotemill.market.watchlists import compute_watchlist_breadth, watchlist_window
from quotemill.models.fitting import fit_linear, fit_logistic, with_rolling_means
from quotemill.operators.averages import with_moving_averages
from quotemill.operators.history import (
    symbol_window,
    distinct_dates,
    get_latest_date,
    load_sessions,
    deduplicate_quotes,
    find_trading_window_start,
    trading_rows,
    with_daily_return,
)
from quotemill.schemas import MA_LENGTHS, QUOTE_KEY
from quotemill.sources.inputs import HISTORY, WATCHLISTS
from quotemill.sources.scratch import materialize

HOLDOUT_DAYS = 90
MIN_PRIOR_VOLUMES = 5
BREADTH_STEPS_AHEAD = 5
HOLDOUT_DATES = 60

# Larger returns are mostly bad ticks and stock splits, and would dominate a linear model.
_RETURN_LIMIT = 0.1


def chance_of_rise(sessions: DataFrame) -> DataFrame:
    """Return the label and predicted probability of a higher next close per holdout session."""
    window = symbol_window()
    close = F.col("close")
    clipped_return = F.col("move")
    log_volume = F.log1p(clamp_non_negative("volume"))
    returns = with_daily_return(with_moving_averages(sessions, MA_LENGTHS)).withColumn(
        "move", clip(F.col("daily_return"), -_RETURN_LIMIT, _RETURN_LIMIT)
    )
    lag_lead_columns = {
        "move_before": F.zeroifnull(F.lag(clipped_return).over(window)),
        "next_date": F.lead("date").over(window),
        "label": (F.lead(close).over(window) > close).cast("int"),
    }
    rolling_specs = {
        "moving_share": ((clipped_return != 0).cast("double"), 20),
        "persistence": (F.signum(clipped_return * F.col("move_before")), 250),
        "usual_log_volume": (log_volume, 20),
    }
    features = {
        "move": clipped_return,
        "move_before": F.col("move_before"),
        "stood_still": (clipped_return == 0).cast("double"),
        "was_idle": (log_volume == 0).cast("double"),
        "moving_share": F.col("moving_share"),
        "expected_follow_on": F.col("persistence") * clipped_return,
        "volume_surprise": clip(log_volume - F.col("usual_log_volume"), -3, 3),
        **{
            f"over_ma{n}": clip(close / F.col(f"ma{n}") - 1, -0.5, 0.5)
            for n in MA_LENGTHS
        },
    }
    rows = with_rolling_means(
        returns.withColumns(lag_lead_columns), window, rolling_specs
    ).withColumns(features)
    train_df, holdout_df = _split_by_date(
        rows.select(*QUOTE_KEY, "next_date", "label", *features),
        is_example=clipped_return.isNotNull(),
    )
    probability = fit_logistic(train_df, list(features), F.col("label"))
    return holdout_df.select(*QUOTE_KEY, "label", probability.alias("probability"))


def next_volumes(sessions: DataFrame) -> DataFrame:
    """Return the actual and forecast next volume per holdout session, skipping those without trades.

    The model is fitted in log space and learns how strongly volume reverts to its rolling means.
    """
    window = symbol_window()
    log_volume = F.log("volume")
    rolling_specs = {
        f"mean{length}": (log_volume, length) for length in (2, 5, 20, 120)
    }
    rows = with_rolling_means(
        sessions.filter(F.col("volume") > 0), window, rolling_specs
    ).select(
        *QUOTE_KEY,
        "volume",
        F.lead("volume").over(window).alias("next_volume"),
        F.lead("date").over(window).alias("next_date"),
        F.row_number().over(window).alias("row_no"),
        *((F.col(name) - log_volume).alias(name) for name in rolling_specs),
    )
    train_df, holdout_df = _split_by_date(
        rows, is_example=F.col("row_no") > MIN_PRIOR_VOLUMES
    )
    # Fit the residual from the five-session mean, which is also the fallback without training data.
    baseline = log_volume + F.col("mean5")
    predicted_residual = fit_linear(
        train_df, list(rolling_specs), F.log("next_volume") - baseline
    )
    forecast = F.exp(baseline + clip(predicted_residual, -10, 10))
    return holdout_df.select(
        *QUOTE_KEY, "volume", "next_volume", forecast.alias("forecast")
    )


def future_breadth(breadth: DataFrame, holdout_start: date) -> DataFrame:
    """Return each watchlist's actual and forecast share at or above MA20, five of its dates ahead.

    ``breadth`` is the output of ``compute_watchlist_breadth``. The model predicts the change in the
    share, so on the training set it can do no worse than a no-change baseline.
    """
    window = watchlist_window()
    share = F.col("share")
    rolling_specs = {f"mean{length}": (share, length) for length in (3, 10, 40)}
    is_holdout = F.lead("date", BREADTH_STEPS_AHEAD).over(window) >= date_literal(
        holdout_start
    )
    share_df = breadth.withColumn("share", F.col("above_ma20") / F.col("quoted"))
    rows = materialize(
        with_rolling_means(share_df, window, rolling_specs)
        .select(
            "list_id",
            "date",
            share,
            F.lead(share, BREADTH_STEPS_AHEAD).over(window).alias("target"),
            F.when(is_holdout, "test").otherwise("train").alias("split"),
            *rolling_specs,
        )
        .filter(F.isnotnull("target"))
    )
    train_df = rows.filter(F.col("split") == "train")
    predicted_change = fit_linear(
        train_df, ["share", *rolling_specs], F.col("target") - share
    )
    return rows.withColumn("forecast", clip(share + predicted_change, 0.0, 1.0)).drop(
        *rolling_specs
    )


def _split_by_date(rows: DataFrame, is_example: Column) -> tuple[DataFrame, DataFrame]:
    """Split examples into a training set and a holdout set covering the last 90 days.

    An example is used for training only if its next session also precedes the holdout period.
    """
    rows = materialize(rows)
    cutoff = F.date_sub(date_literal(get_latest_date(rows) or date.max), HOLDOUT_DAYS)
    examples = rows.filter(is_example & F.isnotnull("next_date"))
    return examples.filter(F.col("next_date") <= cutoff), examples.filter(
        F.col("date") > cutoff
    )


def predict_next_session_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a higher next close from moving averages, returns and volume."""
    return chance_of_rise(load_sessions(spark, data_dir))


def forecast_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's trading volume for its next session."""
    return next_volumes(load_sessions(spark, data_dir))


def forecast_watchlist_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each watchlist's medium-term breadth five sessions ahead."""
    history = HISTORY.read(spark, data_dir)
    start_date = find_trading_window_start(history, HOLDOUT_DATES)
    recent_quotes = trading_rows(
        deduplicate_quotes(history.filter(F.col("date") >= date_literal(start_date)))
    )
    holdout_start = min(
        distinct_dates(recent_quotes)[-HOLDOUT_DATES:], default=date.max
    )
    breadth = compute_watchlist_breadth(
        deduplicate_quotes(history), WATCHLISTS.read(spark, data_dir)
    )
    return future_breadth(breadth, holdout_start)
