"""Anomaly scoring of quotes against a rolling baseline of each symbol's earlier quotes."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import date_literal
from quotemill.functions.prices import clip
from quotemill.models.fitting import with_rolling_means
from quotemill.operators.history import (
    preceding_window,
    symbol_window,
    load_quotes,
    cumulative_window,
    trading_rows,
)
from quotemill.operators.lookup import Lookup
from quotemill.operators.skew import salted_join
from quotemill.plans.current import History, Lookback
from quotemill.plans.processing import tag_drop_rows
from quotemill.schemas import QUOTE_KEY
from quotemill.sources.drops import parse_deliveries, filter_valid_lines
from quotemill.sources.inputs import DELIVERIES, HISTORY
from quotemill.sources.scratch import materialize

# Quotes at least this many standard deviations from the baseline are flagged for review.
REVIEW_THRESHOLD = 6.0
BASELINE_ROWS = 60
_BASELINE_LOOKBACK = Lookback(rows=0, trading_rows=BASELINE_ROWS + 10, days=120)

# Priors for a new symbol, and their weight as an equivalent number of observations.
_PRIOR_MOVE = 0.02
_PRIOR_VOLUME_VARIANCE = 1.0
_PRIOR_ROWS = 5

# Clip absolute log returns in the baseline so that one bad price does not mask the next.
_MOVE_LIMIT = 0.15
_MEAN_ABS_TO_STDDEV = math.sqrt(math.pi / 2)


def score_quotes(quotes: DataFrame) -> DataFrame:
    """Score each trading row in standard deviations from its baseline, and flag anomalies.

    The baseline uses only earlier rows, so scores are point-in-time. The price change is measured
    from whichever of the previous two closes is closer in price, so the reversal of a bad price is
    not flagged and a split is flagged only once. ``reason`` is null for quotes needing no review.
    """
    baselines = _with_baseline_stats(trading_rows(quotes))
    lagged_baselines = baselines.withColumn(
        "habits", F.lag("habits").over(symbol_window())
    )
    return _compute_anomaly_scores(lagged_baselines, [*QUOTE_KEY, "close", "volume"])


def score_lines(history: DataFrame, lines: DataFrame) -> DataFrame:
    """Score valid ``lines`` like ``score_quotes``, including non-trading days and duplicate keys.

    Each line's baseline comes from its symbol's earlier trading rows, in both the history and the
    other lines. Only those symbols and the months needed for their baselines are shuffled.
    """
    min_date = lines.agg(F.min("date")).first()[0] or date.max
    symbol_start_dates = lines.select("symbol", date_literal(min_date).alias("since"))
    symbols = Lookup.of(symbol_start_dates.distinct(), ["symbol"])
    combined = History.of_rows(
        history.unionByName(tag_drop_rows(lines).select(history.columns))
    )
    baselines = _with_baseline_stats(
        trading_rows(combined.quotes_reaching(min_date, _BASELINE_LOOKBACK, symbols))
    )

    keys = lines.select(QUOTE_KEY).distinct()
    unioned = keys.unionByName(
        baselines.select(*QUOTE_KEY, "habits"), allowMissingColumns=True
    )
    asof_window = Window.partitionBy("symbol").orderBy("date", F.desc("is_asked"))
    asof_baselines = (
        unioned.withColumn("is_asked", F.isnull("habits"))
        .withColumn(
            "habits",
            F.last("habits", ignorenulls=True).over(cumulative_window(asof_window)),
        )
        .filter("is_asked")
    )
    columns = ["file_id", "line_no", *QUOTE_KEY, "close", "volume"]
    return _compute_anomaly_scores(
        salted_join(lines.select(columns), asof_baselines, QUOTE_KEY), columns
    )


def _with_baseline_stats(trading_quotes: DataFrame) -> DataFrame:
    """Add a ``habits`` struct of per-symbol baseline statistics up to and including each row."""
    window = symbol_window()
    log_price = F.log("close")
    log_volume = F.log("volume")
    abs_log_return = F.col("move")
    returns = trading_quotes.withColumn(
        "earlier", F.last(log_price, ignorenulls=True).over(preceding_window(window))
    ).withColumn("move", F.abs(log_price - F.col("earlier")))
    mean_specs = {
        "mean_move": (clip(abs_log_return, 0, _MOVE_LIMIT), BASELINE_ROWS),
        "mean_volume": (log_volume, BASELINE_ROWS),
        "mean_square": (log_volume * log_volume, BASELINE_ROWS),
    }
    prev_log_price = F.last(
        F.when(log_price.isNotNull(), F.col("earlier")), ignorenulls=True
    )
    baseline = F.struct(
        *mean_specs,
        F.coalesce(log_price, "earlier").alias("last_price"),
        prev_log_price.over(cumulative_window(window)).alias("price_before"),
        F.least(
            F.count(log_price).over(cumulative_window(window)), F.lit(BASELINE_ROWS)
        ).alias("seen"),
    )
    return with_rolling_means(returns, window, mean_specs).withColumn(
        "habits", baseline
    )


def _compute_anomaly_scores(quotes: DataFrame, columns: list[str]) -> DataFrame:
    """Return ``columns`` with anomaly scores and review flags.

    Expects ``habits`` to hold the baseline computed from the symbol's earlier rows.
    """
    log_price = F.log("close")
    log_volume = F.log("volume")
    sample_weight = F.col("seen") / (F.col("seen") + _PRIOR_ROWS)
    observed_variance = F.col("mean_square") - F.col("mean_volume") ** 2
    expected_move = _PRIOR_MOVE + sample_weight * F.zeroifnull(
        F.col("mean_move") - _PRIOR_MOVE
    )
    variance = _PRIOR_VOLUME_VARIANCE + sample_weight * (
        observed_variance - _PRIOR_VOLUME_VARIANCE
    )
    deviation = F.least(
        *(F.abs(log_price - F.col(name)) for name in ("last_price", "price_before"))
    )
    scores = {
        "price_score": deviation / (expected_move * _MEAN_ABS_TO_STDDEV),
        "volume_score": F.abs(log_volume - F.col("mean_volume")) / F.sqrt(variance),
    }
    reason = (
        F.when(log_price.isNull(), "impossible_close")
        .when(F.isnull("volume") | (F.col("volume") < 0), "impossible_volume")
        .when(F.col("price_score") >= REVIEW_THRESHOLD, "unusual_price")
        .when(F.col("volume_score") >= REVIEW_THRESHOLD, "unusual_volume")
    )
    scored = quotes.select(*columns, "habits.*").withColumns(scores)
    return scored.select(
        *columns,
        *scores,
        F.greatest(*scores, F.lit(0.0)).alias("score"),
        reason.alias("reason"),
        reason.isNotNull().alias("needs_review"),
    )


def score_quote_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score quotes against each symbol's price and volume baseline to flag anomalies for review."""
    return score_quotes(load_quotes(spark, data_dir))


def screen_pending_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid line in pending file drops so that anomalies can be held for review."""
    lines = filter_valid_lines(parse_deliveries(DELIVERIES.read(spark, data_dir)))
    return score_lines(HISTORY.read(spark, data_dir), materialize(lines))
