"""Weekday and weekend jobs that load drops into the history and, on weekdays, enrich them."""

from collections.abc import Collection
from contextlib import ExitStack
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.dates import (
    dayoff_tag,
    is_in_dates,
    is_between,
    is_weekend_day,
)
from quotemill.operators.execution import run_concurrently
from quotemill.operators.history import distinct_dates
from quotemill.plans.current import History
from quotemill.plans.intake import land_deliveries
from quotemill.plans.runs import recount_runs
from quotemill.plans.star import get_loaded_dates, mark_stale, refresh_facts
from quotemill.schemas import QUOTE, column_names
from quotemill.sources import drops
from quotemill.sources.inputs import DELIVERIES, HISTORY
from quotemill.sources.scratch import materialize
from quotemill.sources.warehouse import INITIAL_LOAD_DATE, Warehouse, create_warehouse


def tag_drop_rows(quotes: DataFrame, holidays: Collection[date] = ()) -> DataFrame:
    """Convert quotes to history rows, deriving ``dayoff`` from the folder date, not the quote date."""
    tagged = quotes.withColumn("dayoff", dayoff_tag("folder_date", holidays))
    return tagged.select(*column_names(QUOTE), F.col("folder_date").alias("run_date"))


def store_drops(
    warehouse: Warehouse,
    max_folder_date: date = date.max,
    facts_through: date | None = None,
) -> DataFrame:
    """Load every drop folder through ``max_folder_date`` that has new or changed files.

    Duplicates are kept. Each folder overwrites its previously loaded rows, so reruns are idempotent
    and late-arriving files are always picked up. Affected facts are refreshed through
    ``facts_through`` (default: the last loaded date). Returns the changes from ``refresh_facts``.
    """
    end_date = facts_through or max(get_loaded_dates(warehouse), default=None)
    sources = {
        "extracted": (warehouse.extracted, _read_extracted_quotes),
        warehouse.delivered_source: (warehouse.delivered, _ingest_delivered_quotes),
    }
    with ExitStack() as stack:
        reloaded_days = []
        for source, (folders, read_quotes) in sources.items():
            fingerprints = folders.fingerprints(max_folder_date)
            if days := stack.enter_context(
                warehouse.changed_days(source, fingerprints)
            ):
                rows = tag_drop_rows(
                    read_quotes(warehouse, days), warehouse.known_holidays()
                )
                if end_date:
                    changed = _symmetric_difference(
                        warehouse.history.read_loaded(source, days), rows
                    )
                    mark_stale(
                        warehouse,
                        changed.filter(is_between("date", date.min, end_date)),
                    )
                # The folders are already partitioned by day, so no shuffle is needed.
                warehouse.history.load(source, days, rows, regroup=False)
                reloaded_days += days
        changes = refresh_facts(warehouse, end_date or date.min)
        if reloaded_days:
            recount_runs(warehouse, min(reloaded_days))
    return changes


def write_processed(warehouse: Warehouse, run_dates: Collection[date]) -> None:
    """Write the fact rows for each run date as CSV to that date's processed folder.

    No fact row depends on later dates, so all runs can share a single pass over the history.
    """
    if run_dates:
        facts = History.of(warehouse).facts_since(min(run_dates))
        warehouse.processed.replace(
            run_dates, facts.filter(is_in_dates("date", run_dates))
        )


def process_day(warehouse: Warehouse, run_date: date) -> None:
    """Run the weekday or weekend job for ``run_date`` on all drops through that date."""
    store_drops(warehouse, run_date)
    write_processed(warehouse, warehouse.trading_days([run_date]))


def _read_extracted_quotes(warehouse: Warehouse, days: Collection[date]) -> DataFrame:
    return warehouse.extracted.read(days).withColumn("folder_date", F.col("date"))


def _ingest_delivered_quotes(warehouse: Warehouse, days: Collection[date]) -> DataFrame:
    """Return the valid lines for ``days`` and quarantine invalid lines and repeated headers."""
    spark = warehouse.spark
    folders = warehouse.delivered
    lines = materialize(
        drops.validate_lines(drops.read_lines(spark, folders.existing(days)))
    )
    if days_with_rejects := distinct_dates(
        lines.filter(F.col("status") != drops.OK), "folder_date"
    ):
        numbered = drops.validate_lines(
            drops.read_numbered_lines(spark, folders.existing(days_with_rejects))
        )
        warehouse.reject_by_day(
            "drops",
            days_with_rejects,
            drops.get_rejected_lines(numbered),
            "folder_date",
        )
    return drops.filter_valid_lines(lines)


def _symmetric_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return quotes present in only one input, ignoring duplicate counts, which do not affect facts."""
    columns = column_names(QUOTE)
    combined = before.select(*columns, F.lit(1).alias("side")).union(
        after.select(*columns, F.lit(2))
    )
    return (
        combined.groupBy(columns)
        .agg(F.bit_or("side").alias("sides"))
        .filter("sides != 3")
    )


def build_warehouse_with_drops(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, list[date]]:
    """Return a new warehouse with the history and deliveries from ``data_dir``, plus the run dates."""
    warehouse = create_warehouse(spark)
    deliveries = DELIVERIES.read(spark, data_dir)
    run_concurrently(
        spark,
        lambda: warehouse.open_history(HISTORY.read(spark, data_dir)),
        lambda: land_deliveries(warehouse, deliveries),
    )
    return warehouse, distinct_dates(deliveries, "folder_date")


def process_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekday job for the latest weekday with drops and return its processed rows."""
    warehouse, run_dates = build_warehouse_with_drops(spark, data_dir)
    latest = [day for day in run_dates if not is_weekend_day(day)][-1:]
    for run_date in latest:
        process_day(warehouse, run_date)
    return warehouse.processed.read(latest)


def process_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekend job for the latest weekend day with drops and return the full updated history."""
    warehouse, run_dates = build_warehouse_with_drops(spark, data_dir)
    run_date = max(filter(is_weekend_day, run_dates), default=None)
    if run_date is not None:
        process_day(warehouse, run_date)
    return warehouse.history_as_of(run_date or INITIAL_LOAD_DATE)
