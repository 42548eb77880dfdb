"""Half-hourly quote snapshots: market breadth and closing price error by crawl time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.prices import percent_change
from quotemill.functions.times import at_minute, start_of_day, seconds_between
from quotemill.operators.averages import compute_trading_averages
from quotemill.operators.history import distinct_dates, get_latest_before, load_quotes
from quotemill.operators.ticks import TICK_ORDER, get_latest_ticks, usable_ticks
from quotemill.schemas import QUOTE_KEY
from quotemill.sources.inputs import TICKS

MA_LENGTH = 20

# Checkpoints are numbered in steps since midnight, and run from 09:30 through 15:00.
CHECKPOINT_INTERVAL_MINUTES = 30
FIRST_STEP, LAST_STEP = 19, 30


def get_prices_at_checkpoints(ticks: DataFrame) -> DataFrame:
    """Return the as-of ``price`` and the day's ``final_price`` per symbol, date and ``step``.

    Only the last tick before each checkpoint is kept, then forward-filled until the next such
    tick. This limits each window partition to thirteen rows per symbol and day.
    """
    after_hours_step = LAST_STEP + 1
    seconds = seconds_between(start_of_day(F.col("date")), F.col("quoted_at"))
    step = F.greatest(
        F.ceil(seconds / (CHECKPOINT_INTERVAL_MINUTES * 60)), F.lit(FIRST_STEP)
    )
    bucketed_ticks = usable_ticks(ticks).select(
        *QUOTE_KEY,
        *TICK_ORDER,
        "price",
        F.least(step, F.lit(after_hours_step)).alias("step"),
    )
    day_window = Window.partitionBy(QUOTE_KEY).orderBy("step")
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lookahead_cols = {
        "until": F.lead("step", 1, after_hours_step).over(day_window) - 1,
        "final_price": F.last("price").over(full_day_window),
    }
    return (
        get_latest_ticks(bucketed_ticks, [*QUOTE_KEY, "step"])
        .withColumns(lookahead_cols)
        .filter(F.col("step") < after_hours_step)
        .withColumn("step", F.explode(F.sequence("step", "until")))
        .select(*QUOTE_KEY, "step", "price", "final_price")
    )


def compute_breadth_at_checkpoints(ticks: DataFrame, quotes: DataFrame) -> DataFrame:
    """Count symbols priced at or above their moving average, and below it, at each checkpoint."""
    averages = compute_trading_averages(quotes, [MA_LENGTH]).select(
        *QUOTE_KEY, F.col(f"ma{MA_LENGTH}").alias("average")
    )
    prior_averages = get_latest_before(averages, distinct_dates(usable_ticks(ticks)))
    is_above = F.col("price") >= F.col("average")
    checkpoint = at_minute(F.col("date"), F.col("step") * CHECKPOINT_INTERVAL_MINUTES)
    return (
        get_prices_at_checkpoints(ticks)
        .join(prior_averages.filter(F.isnotnull("average")), QUOTE_KEY)
        .groupBy("date", "step")
        .agg(F.count_if(is_above).alias("above"), F.count_if(~is_above).alias("below"))
        .select(checkpoint.alias("checkpoint"), "above", "below")
    )


def compute_errors_by_crawl_time(ticks: DataFrame) -> DataFrame:
    """Compute the mean absolute percentage error against the day's final price per crawl time."""
    minute = F.col("step") * CHECKPOINT_INTERVAL_MINUTES
    crawl_time = F.format_string("%02d:%02d", F.floor(minute / 60), minute % 60)
    price = F.col("price")
    final_price = F.col("final_price")
    return (
        get_prices_at_checkpoints(ticks)
        .groupBy("step")
        .agg(
            F.count("*").alias("quotes"),
            F.count_if(price == final_price).alias("already_final"),
            F.avg(F.abs(percent_change(price, final_price))).alias("mean_error"),
        )
        .select(crawl_time.alias("crawl_time"), "quotes", "already_final", "mean_error")
    )


def intraday_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track intraday breadth by comparing live prices with stored medium-term moving averages."""
    return compute_breadth_at_checkpoints(
        TICKS.read(spark, data_dir), load_quotes(spark, data_dir)
    )


def crawl_time_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the error in stored closing prices for each candidate daily crawl time."""
    return compute_errors_by_crawl_time(TICKS.read(spark, data_dir))
