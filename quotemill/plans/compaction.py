"""History compaction to one stored row per symbol and day, and point-in-time snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.dates import month_index
from quotemill.operators.execution import run_concurrently
from quotemill.operators.history import (
    to_rejects,
    symbol_window,
    has_key,
    deduplicate_quotes,
)
from quotemill.operators.lookup import Lookup, is_broadcastable
from quotemill.schemas import QUOTE, QUOTE_KEY, column_names
from quotemill.sources.csv_formats import SNAPSHOT
from quotemill.sources.inputs import HISTORY
from quotemill.sources.warehouse import Warehouse, create_warehouse


def compact(history: DataFrame) -> DataFrame:
    """Deduplicate like ``deduplicate_quotes``, adding a ``copies`` count and ``conflicting`` flag.

    Uses a plain aggregation, so any number of duplicates is combined before the shuffle.
    """
    # Matches the precedence of ``deduplicate_quotes``; bitwise NOT reverses order without overflow.
    sort_key = F.struct(
        F.isnull("volume").alias("no_volume"),
        F.bitwise_not("volume").alias("volume"),
        F.isnull("close").alias("no_close"),
        F.bitwise_not("close").alias("close"),
        "dayoff",
    )
    return (
        history.filter(has_key())
        .select(*QUOTE_KEY, sort_key.alias("standing"))
        .groupBy(QUOTE_KEY)
        .agg(
            F.min("standing").alias("best"),
            F.max("standing").alias("worst"),
            F.count("*").alias("copies"),
        )
        .select(
            *QUOTE_KEY,
            F.bitwise_not("best.close").alias("close"),
            F.bitwise_not("best.volume").alias("volume"),
            "best.dayoff",
            "copies",
            (F.col("best") != F.col("worst")).alias("conflicting"),
        )
    )


def find_dropped_rows(history: DataFrame, compacted: DataFrame) -> DataFrame:
    """Return the distinct rows of ``history`` dropped from ``compacted``, with their counts.

    Few days have duplicates, so usually only those and rows with a missing key are shuffled.
    """
    columns = column_names(QUOTE)
    history_counts = history.select(*columns, F.lit(1).alias("rows"))
    signed_counts = history_counts.union(compacted.select(*columns, F.lit(-1)))
    duplicate_keys = Lookup.of(
        compacted.filter("copies > 1").select(*QUOTE_KEY, "copies"), QUOTE_KEY
    )
    if is_broadcastable(duplicate_keys.count):
        may_be_dropped = F.isnotnull("copies") | ~has_key()
        signed_counts = signed_counts.join(
            duplicate_keys.rows, QUOTE_KEY, "left"
        ).filter(may_be_dropped)
    return (
        signed_counts.groupBy(columns)
        .agg(F.sum("rows").alias("rows"))
        .filter(F.col("rows") > 0)
    )


def store_compacted(warehouse: Warehouse, history: DataFrame) -> None:
    """Overwrite the ``quotes`` table with the compacted ``history``. Corrections still apply."""
    warehouse.quotes.rebuild(compact(history))


def compact_layers(warehouse: Warehouse) -> None:
    """Rewrite the partitions that have layers, so that plain Parquet readers see all changes."""
    tables = warehouse.history, warehouse.corrections, warehouse.data_fact
    run_concurrently(warehouse.spark, *(table.compact for table in tables))


def compact_snapshot(warehouse: Warehouse, snapshot_path: str) -> None:
    """Build the ``quotes`` table from a full-history CSV and quarantine the dropped rows."""
    history = SNAPSHOT.read(warehouse.spark, [snapshot_path])
    store_compacted(warehouse, history)
    dropped_df = find_dropped_rows(history, warehouse.quotes.read())
    warehouse.reject("history", "compaction", to_rejects(dropped_df))


def build_month_end_snapshots(quotes: DataFrame, end_date: Column) -> DataFrame:
    """Return each symbol's latest deduplicated row at every month end, through ``end_date``'s month.

    Each row is forward-filled to the month ends before the next row, so no join is needed.
    """
    month = month_index("date")
    next_month = F.coalesce(month_index("next_date"), month_index(end_date) + 1)
    numbered = quotes.withColumns(
        {
            "history_rows": F.row_number().over(symbol_window()).cast("bigint"),
            "next_date": F.lead("date").over(symbol_window()),
        }
    )
    return (
        numbered.filter(next_month > month)
        .withColumn(
            "months_on", F.explode(F.sequence(F.lit(0), next_month - month - 1))
        )
        .withColumn("as_of", F.last_day(F.add_months("date", "months_on")))
        .select(
            "as_of",
            "symbol",
            F.col("date").alias("last_date"),
            "close",
            "volume",
            "dayoff",
            F.datediff("as_of", "date").alias("age_days"),
            "history_rows",
        )
    )


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history's CSV snapshot into a stored table with one row per symbol and day."""
    history = HISTORY.read(spark, data_dir)
    warehouse = create_warehouse(spark, "month")
    snapshot_path = f"{warehouse.root}/snapshot"
    SNAPSHOT.writer(history).save(snapshot_path)
    compact_snapshot(warehouse, snapshot_path)
    return warehouse.quotes.read()


def month_end_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the history as of each month end, with one row per symbol."""
    history = HISTORY.read(spark, data_dir)
    end_date = history.filter(has_key()).agg(F.max("date")).scalar()
    return build_month_end_snapshots(deduplicate_quotes(history), end_date)
