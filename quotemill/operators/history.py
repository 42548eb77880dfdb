"""Clean the raw quote history into the time series used downstream.

*Deduplicated quotes* have one row per symbol and date. *Trading rows* are the deduplicated quotes
tagged as trading days, and *sessions* are the trading rows with a positive close. A symbol's row
count is bounded by the number of dates, so per-symbol windows and arrays stay small at any scale.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.functions.dates import date_array, date_literal
from quotemill.operators.skew import ShuffleSizing, first_per_key, probe_key_skew
from quotemill.schemas import QUOTE_KEY, TRADING
from quotemill.sources.inputs import HISTORY


def symbol_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by date."""
    return Window.partitionBy("symbol").orderBy("date")


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return the frame from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_window(window: WindowSpec) -> WindowSpec:
    """Return the frame from the start of the partition up to, but excluding, the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def has_key() -> Column:
    """Check whether both symbol and date are non-null."""
    return F.isnotnull("symbol") & F.isnotnull("date")


def is_trading() -> Column:
    """Check whether a row is tagged as a trading day."""
    return F.col("dayoff") == TRADING


def deduplicate_quotes(history: DataFrame) -> DataFrame:
    """Keep one row per symbol and date: highest volume, then highest close, then lowest ``dayoff``.

    Volume accumulates through the day, so the highest marks the latest crawl. The result is
    partitioned by symbol and sorted by date, so ``symbol_window`` adds no shuffle or sort.
    """
    return settle_thinned(*thin_out(history))


def settle_thinned(df: DataFrame, sizing: ShuffleSizing) -> DataFrame:
    """Deduplicate like ``deduplicate_quotes``, but without skew handling.

    The input must come from ``thin_out`` or otherwise be safe to shuffle by symbol.
    """
    window = Window.partitionBy("symbol").orderBy("date", *dedup_order())
    return keep_first_per_day(sizing.by(df, "symbol"), window)


def deduplicate_by_symbol_date(history: DataFrame) -> DataFrame:
    """Return the same rows as ``deduplicate_quotes``, using a shuffle by symbol and date.

    This needs no skew probe, so it is cheaper for a small subset of a large history, or when no
    per-symbol window follows.
    """
    return first_per_key(history.filter(has_key()), QUOTE_KEY, dedup_order())


def dedup_order() -> list[Column]:
    """Return the sort order for duplicates of a symbol and date; the first row is kept."""
    return [F.desc_nulls_last("volume"), F.desc_nulls_last("close"), F.asc("dayoff")]


def thin_out(history: DataFrame) -> tuple[DataFrame, ShuffleSizing]:
    """Drop null keys and reduce skew for a shuffle by symbol; return the rows and shuffle sizing.

    Symbols skewed by duplicates are deduplicated here by date, with map-side partial aggregation.
    """
    bucket_count, sizing = probe_key_skew(history, ["symbol"])
    df = history.filter(has_key())
    if bucket_count is not None:
        df = df.filter(bucket_count == 1).unionByName(
            deduplicate_by_symbol_date(df.filter(bucket_count > 1))
        )
    return df, sizing


def keep_first_per_day(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Keep the first row per symbol and date, in ``window`` order."""
    is_duplicate = F.lag("date").over(window).eqNullSafe(F.col("date"))
    return (
        df.withColumn("is_repeat", is_duplicate)
        .filter(~F.col("is_repeat"))
        .drop("is_repeat")
    )


def to_rejects(dropped_df: DataFrame) -> DataFrame:
    """Format history rows dropped by deduplication as quarantine records with a reject reason."""
    reason = F.when(F.isnull("symbol"), "no_symbol").when(F.isnull("date"), "no_date")
    return dropped_df.select(
        F.lit("history").alias("origin"),
        F.lit(None).alias("delivered_at"),
        reason.otherwise("superseded").alias("reason"),
        F.to_json(F.struct("*")).alias("record"),
    )


def trading_rows(quotes: DataFrame) -> DataFrame:
    """Return the rows tagged as trading days, regardless of their close."""
    return quotes.filter(is_trading())


def is_session() -> Column:
    """Check whether a row is a trading row with a positive close."""
    return is_trading() & (F.col("close") > 0)


def filter_sessions(quotes: DataFrame) -> DataFrame:
    """Return the trading rows with a positive close."""
    return quotes.filter(is_session()).drop("dayoff")


def with_daily_return(sessions: DataFrame) -> DataFrame:
    """Add ``previous_close`` and ``daily_return``, both null on a symbol's first session."""
    return sessions.withColumn(
        "previous_close", F.lag("close").over(symbol_window())
    ).withColumn("daily_return", F.col("close") / F.col("previous_close") - 1)


def compute_daily_returns(sessions: DataFrame) -> DataFrame:
    """Add ``daily_return`` and drop each symbol's first session, which has none."""
    return with_daily_return(sessions).filter(F.isnotnull("previous_close"))


def get_latest_before(df: DataFrame, as_of_dates: Collection[date]) -> DataFrame:
    """Return each symbol's latest row strictly before each as-of date, with ``date`` set to it.

    This turns an as-of lookup into an equi-join on symbol and date.
    """
    next_date = F.coalesce(F.lead("date").over(symbol_window()), date_literal(date.max))
    matching_dates = F.filter(
        date_array(as_of_dates),
        lambda as_of: (F.col("date") < as_of) & (as_of <= F.col("next_date")),
    )
    return (
        df.withColumn("next_date", next_date)
        .filter(F.col("next_date") >= date_literal(min(as_of_dates, default=date.max)))
        .withColumn("date", F.explode(matching_dates))
        .drop("next_date")
    )


def distinct_dates(df: DataFrame, date_col: Column | str = "date") -> list[date]:
    """Return the sorted distinct non-null dates. Their low cardinality makes them safe to collect."""
    return sorted(row[0] for row in df.select(date_col).dropna().distinct().collect())


def get_latest_date(df: DataFrame, date_col: Column | str = "date") -> date | None:
    """Return the latest date in ``df``, or ``None`` if there is none."""
    return df.agg(F.max(date_col)).first()[0]


def find_trading_window_start(history: DataFrame, date_count: int) -> date:
    """Find a start date that covers the deduplicated history's last ``date_count`` trading dates.

    This takes one scan and no shuffle of the raw rows: a date is guaranteed to keep a trading row
    if one has a higher volume than all of that date's non-trading rows.
    """
    volume = F.coalesce(F.col("volume").cast("double"), F.lit(float("-inf")))
    max_trading, max_non_trading = (
        F.max(F.when(cond, volume)) for cond in (is_trading(), ~is_trading())
    )
    keeps_trading_row = max_non_trading.isNull() | (max_trading > max_non_trading)
    dates = (
        history.filter(has_key())
        .groupBy("date")
        .agg(keeps_trading_row.alias("is_sure"))
    )
    latest_dates = dates.filter("is_sure").orderBy(F.desc("date")).take(date_count)
    return latest_dates[-1].date if len(latest_dates) == date_count else date.min


def load_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate the quote history in ``data_dir``."""
    return deduplicate_quotes(HISTORY.read(spark, data_dir))


def load_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sessions from the quote history in ``data_dir``."""
    return filter_sessions(load_quotes(spark, data_dir))
