"""Detect and fill missing days. Price changes use row offsets, so gaps shift their base date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import weekdays_between
from quotemill.functions.prices import percent_change
from quotemill.operators.history import (
    symbol_window,
    has_key,
    is_trading,
    load_quotes,
    deduplicate_quotes,
    cumulative_window,
)
from quotemill.schemas import CHANGE_HORIZONS, DAY_OFF, QUOTE, QUOTE_KEY, column_names
from quotemill.sources.inputs import HISTORY
from quotemill.sources.warehouse import create_warehouse

FILLED_QUOTE = f"{QUOTE}, source_date date, filled boolean"


def find_gaps(history: DataFrame) -> DataFrame:
    """Find each symbol's date gaps and count their outage days, on which no symbol has a row."""
    # One row per calendar day: small enough to number in one task and to broadcast.
    crawl_dates = F.broadcast(
        history.filter(has_key())
        .select("date")
        .distinct()
        .withColumn("crawl_no", F.row_number().over(Window.orderBy("date")))
    )
    start = F.date_add("last_seen", 1)
    end = F.date_sub("date", 1)
    missing_days = F.datediff("date", "last_seen") - 1
    crawled_days = F.col("crawl_no") - F.col("last_crawl_no") - 1
    return (
        deduplicate_quotes(history)
        .withColumn("last_seen", F.lag("date").over(symbol_window()))
        .filter(missing_days > 0)
        .join(crawl_dates, "date")
        .join(crawl_dates.toDF("last_seen", "last_crawl_no"), "last_seen")
        .select(
            "symbol",
            start.alias("gap_start"),
            end.alias("gap_end"),
            missing_days.alias("missing_days"),
            weekdays_between(start, end).alias("missing_weekdays"),
            (missing_days - crawled_days).alias("outage_days"),
        )
    )


def fill_days(quotes: DataFrame, longest_fill: int | None = None) -> DataFrame:
    """Forward-fill each symbol to one row per day between its first and last positive close.

    A filled row copies the previous quote and is tagged as a day off, like a weekend.
    If set, ``longest_fill`` limits the number of days filled per gap.
    """
    next_date = F.lead("date").over(symbol_window())
    gap_days = F.coalesce(F.datediff(next_date, "date") - 1, F.lit(0))
    if longest_fill is not None:
        gap_days = F.least(gap_days, F.lit(longest_fill))
    is_filled = F.col("days_on") > 0
    return (
        quotes.filter(F.col("close") > 0)
        .withColumns({"gap": gap_days, "source_date": F.col("date")})
        .withColumn("days_on", F.explode(F.sequence(F.lit(0), "gap")))
        .withColumns(
            {
                "date": F.date_add("source_date", "days_on"),
                "dayoff": F.when(is_filled, DAY_OFF).otherwise(F.col("dayoff")),
                "filled": is_filled,
            }
        )
        .select(column_names(FILLED_QUOTE))
    )


def compute_calendar_changes(quotes: DataFrame) -> DataFrame:
    """Compute each session's five unrounded price changes over calendar-day horizons.

    After forward-filling, a lag of N rows equals N days. No lookback exceeds the longest horizon,
    so capping the fill at that length does not affect the result.
    """
    window = symbol_window()
    base_closes = {
        f"base_{horizon}": F.lag("close", days).over(window)
        for horizon, days in CHANGE_HORIZONS.items()
    }
    changes = (
        percent_change(
            F.col("close"), F.coalesce(f"base_{horizon}", "first_close")
        ).alias(f"price_change_in_{horizon}")
        for horizon in CHANGE_HORIZONS
    )
    return (
        fill_days(quotes, longest_fill=max(CHANGE_HORIZONS.values()))
        .withColumns(
            {
                **base_closes,
                "first_close": F.first("close").over(cumulative_window(window)),
            }
        )
        .filter(is_trading())
        .select(*QUOTE_KEY, "close", *changes)
    )


def measure_base_drift(quotes: DataFrame) -> DataFrame:
    """Summarise fact rows whose base date is older than the nominal horizon, by date and horizon.

    Rows with insufficient history use the symbol's first close and are excluded from ``compared``.
    """
    extra_days = {
        f"extra_{horizon}": F.datediff(
            "date", F.lag("date", offset).over(symbol_window())
        )
        - offset
        for horizon, offset in CHANGE_HORIZONS.items()
    }
    drift_stats = (
        F.struct(
            F.lit(horizon).alias("horizon"),
            F.count(drift_col).alias("compared"),
            F.count_if(F.col(drift_col) > 0).alias("shifted"),
            F.avg(drift_col).alias("mean_extra_days"),
            F.max(drift_col).alias("max_extra_days"),
        )
        for horizon, drift_col in zip(CHANGE_HORIZONS, extra_days, strict=True)
    )
    return (
        quotes.withColumns(extra_days)
        .filter(is_trading())
        .groupBy("date")
        .agg(F.array(*drift_stats).alias("drifts"))
        .select("date", F.inline("drifts"))
        .filter(F.col("compared") > 0)
    )


def missing_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each symbol's missing days, distinguishing crawl outages from symbol-specific gaps."""
    return find_gaps(HISTORY.read(spark, data_dir))


def fill_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the history to one row per symbol and calendar day, then store and return it."""
    history = HISTORY.read(spark, data_dir)
    table = create_warehouse(spark, "month").dated_table("filled_quotes", FILLED_QUOTE)
    table.rebuild(fill_days(deduplicate_quotes(history)))
    return table.read()


def calendar_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price changes whose base date is not shifted by missing days."""
    return compute_calendar_changes(load_quotes(spark, data_dir))


def change_base_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many stored price changes look back past their nominal horizon, and how far."""
    return measure_base_drift(load_quotes(spark, data_dir))
