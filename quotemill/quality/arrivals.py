"""Check that daily drops arrive on time and that stored closes match the price board."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import is_in_dates
from quotemill.functions.prices import percent_change
from quotemill.operators.history import (
    distinct_dates,
    has_key,
    deduplicate_by_symbol_date,
)
from quotemill.operators.ticks import get_latest_ticks, usable_ticks
from quotemill.schemas import QUOTE_KEY
from quotemill.sources.inputs import DELIVERIES, HISTORY, TICKS

_LINE_AFTER_HEADER = r"\n[^\r\n]"


def summarise_drop_arrivals(deliveries: DataFrame) -> DataFrame:
    """Return each watchlist's daily delivery status, from its first drop to the latest drop overall.

    A day is ``missing`` if it has no files and ``empty`` if no file has a line after its header. It
    is ``late`` if the first non-empty file landed on a later day, and ``on_time`` otherwise.
    """
    nonempty_landed_at = F.when(
        F.col("csv_text").rlike(_LINE_AFTER_HEADER), F.col("landed_at")
    )
    end_date_exclusive = F.date_add(deliveries.agg(F.max("folder_date")).scalar(), 1)
    next_drop = F.lead("folder_date").over(
        Window.partitionBy("list_id").orderBy("folder_date")
    )
    has_drop = F.col("date") == F.col("folder_date")
    status = (
        F.when(F.col("files") == 0, "missing")
        .when(F.isnull("landed_at"), "empty")
        .when(F.col("days_late") > 0, "late")
        .otherwise("on_time")
    )
    return (
        deliveries.groupBy("list_id", "folder_date")
        .agg(F.count("*").alias("files"), F.min(nonempty_landed_at).alias("landed_at"))
        .withColumn("next_drop", next_drop)
        .withColumn(
            "days",
            F.datediff(F.coalesce("next_drop", end_date_exclusive), "folder_date"),
        )
        .withColumn("days_on", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
        .withColumn("date", F.date_add("folder_date", "days_on"))
        .select(
            "list_id",
            "date",
            F.when(has_drop, F.col("files")).otherwise(0).alias("files"),
            F.when(has_drop, F.col("landed_at")).alias("landed_at"),
        )
        .withColumn("days_late", F.datediff(F.col("landed_at").cast("date"), "date"))
        .withColumn("status", status)
    )


def compare_closing_ticks(ticks: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each symbol's last tick with its stored close on the dates that both sources cover."""
    valid_ticks = usable_ticks(ticks)
    overlap = history.filter(
        has_key() & is_in_dates("date", distinct_dates(valid_ticks))
    )
    last_ticks = get_latest_ticks(
        valid_ticks.filter(is_in_dates("date", distinct_dates(overlap))), QUOTE_KEY
    )
    tick_close = F.col("tick_close")
    stored_close = F.col("stored_close")
    match_status = (
        F.when(tick_close.isNull(), "history_only")
        .when(F.isnull("dayoff"), "ticks_only")
        .when(tick_close == stored_close, "match")
        .otherwise("differs")
    )
    return (
        last_ticks.withColumnsRenamed(
            {"price": "tick_close", "quoted_at": "last_tick_at"}
        )
        .join(
            deduplicate_by_symbol_date(overlap).withColumnRenamed(
                "close", "stored_close"
            ),
            QUOTE_KEY,
            "full",
        )
        .select(
            *QUOTE_KEY,
            "last_tick_at",
            tick_close,
            stored_close,
            percent_change(stored_close, tick_close).alias("difference"),
            match_status.alias("verdict"),
        )
    )


def drop_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each crawled watchlist's daily drop is missing, empty, late or on time."""
    return summarise_drop_arrivals(DELIVERIES.read(spark, data_dir))


def reconcile_ticks_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored closes with each day's last tick to detect crawls made before market close."""
    return compare_closing_ticks(
        TICKS.read(spark, data_dir), HISTORY.read(spark, data_dir)
    )
