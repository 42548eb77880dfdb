"""Ingest daily quotes from price-board responses or delivered files into drop folders."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from quotemill.functions.dates import is_in_dates
from quotemill.functions.hashing import order_independent_hash
from quotemill.operators.execution import run_concurrently
from quotemill.operators.history import distinct_dates
from quotemill.sources import board, drops
from quotemill.sources.inputs import DELIVERIES, RESPONSES
from quotemill.sources.scratch import materialize
from quotemill.sources.warehouse import Warehouse, create_warehouse


def compute_day_fingerprints(
    feed: DataFrame, date_column: Column | str, *id_columns: str
) -> dict[date, int]:
    """Hash each day's deliveries using only ``id_columns``, without reading their payloads."""
    return dict(
        feed.groupBy(date_column)
        .agg(order_independent_hash(*id_columns))
        .dropna()
        .collect()
    )


def extract_new_responses(warehouse: Warehouse, responses: DataFrame) -> None:
    """Extract quotes for the days whose responses have changed since the last extraction."""
    id_columns = "payload_id", "fetched_at", "http_status"
    fingerprints = compute_day_fingerprints(responses, board.crawl_date(), *id_columns)
    with warehouse.changed_days("responses", fingerprints) as days:
        if days:
            extract_drops(warehouse, board.filter_fetched_on(responses, days), days)


def extract_drops(
    warehouse: Warehouse, responses: DataFrame, days: Collection[date]
) -> DataFrame:
    """Write the valid quotes in ``responses`` as CSV drops and return them.

    Failed responses and invalid entries are quarantined. Both outputs overwrite earlier extracts
    for the same day, so ``responses`` must contain every response for ``days``.
    """
    parsed = materialize(board.parse_responses(responses).drop("price_text"))
    quotes = board.filter_valid_quotes(parsed)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.extracted.replace(days, quotes),
        lambda: warehouse.reject_by_day(
            "board", days, board.get_rejected_entries(parsed), "date"
        ),
    )
    return quotes


def land_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Compact the small files delivered for each day into that day's drop folder.

    Invalid lines are quarantined here, while their file, line number and raw text are available.
    Only days with new files are landed. Their folders are overwritten, so ``deliveries`` must
    contain every file for the days it covers.
    """
    fingerprints = compute_day_fingerprints(
        deliveries, "folder_date", "file_id", "landed_at"
    )
    with warehouse.changed_days("deliveries", fingerprints) as days:
        if days:
            pending_deliveries = deliveries.filter(is_in_dates("folder_date", days))
            lines = materialize(drops.parse_deliveries(pending_deliveries))
            rejects = drops.get_rejected_lines(lines)
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.delivered.replace(
                    days, drops.filter_valid_lines(lines), "folder_date"
                ),
                lambda: warehouse.reject_by_day(
                    "deliveries", days, rejects, "folder_date"
                ),
            )


def extract_board_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert price-board responses to daily CSV drops and return one row per valid entry."""
    responses = RESPONSES.read(spark, data_dir)
    days = distinct_dates(responses, board.crawl_date())
    return extract_drops(create_warehouse(spark), responses, days)


def read_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered CSV files into typed quotes, with a validation status for each line."""
    lines = materialize(drops.parse_deliveries(DELIVERIES.read(spark, data_dir)))
    create_warehouse(spark).reject("deliveries", "all", drops.get_rejected_lines(lines))
    return lines.select(
        "file_id", "line_no", "status", "symbol", "date", "close", "volume"
    )
