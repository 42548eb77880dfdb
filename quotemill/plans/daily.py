"""The daily load from price board responses into the warehouse, and backfill of missed runs."""

import logging
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.dates import date_range, is_weekend_day
from quotemill.operators.history import get_latest_date
from quotemill.plans.intake import extract_new_responses
from quotemill.plans.processing import process_day, store_drops, write_processed
from quotemill.plans.runs import WEEKDAY, WEEKEND, get_finished_runs, record_runs
from quotemill.plans.star import load_processed
from quotemill.sources.board import (
    HTTP_OK,
    crawl_date,
    filter_fetched_between,
    filter_fetched_on,
)
from quotemill.sources.inputs import HISTORY, RESPONSES
from quotemill.sources.warehouse import Warehouse, create_warehouse

log = logging.getLogger(__name__)

# Runs in a backfill batch share one pass over the history; an interruption loses at most this many.
RUNS_PER_STEP = 31


@dataclass(frozen=True)
class RunReport:
    """Summary of a daily run."""

    run_date: date
    branch: str
    board_answered: bool


def run_day(warehouse: Warehouse, responses: DataFrame, run_date: date) -> RunReport:
    """Extract new responses through ``run_date``, process them and load the day.

    Late-arriving responses for earlier days are included, and the affected facts are refreshed. If
    the run date has no successful response, the run reports it and continues with available data.
    """
    successful_responses = filter_fetched_on(responses, [run_date]).filter(
        F.col("http_status") == HTTP_OK
    )
    branch = WEEKEND if is_weekend_day(run_date) else WEEKDAY
    report = RunReport(
        run_date, branch, board_answered=not successful_responses.isEmpty()
    )
    if not report.board_answered:
        log.warning("the price board gave no successful response on %s", run_date)

    extract_new_responses(
        warehouse, filter_fetched_between(responses, date.min, run_date)
    )
    process_day(warehouse, run_date)
    load_processed(warehouse, warehouse.trading_days([run_date]))
    return report


def catch_up(
    warehouse: Warehouse,
    responses: DataFrame,
    start_date: date,
    end_date: date,
    runs_per_step: int = RUNS_PER_STEP,
    stop_at: date | None = None,
) -> None:
    """Backfill the runs from ``start_date`` through ``end_date`` missing from the ``runs`` table.

    A run is recorded only after all its writes complete, and each write overwrites any earlier
    attempt, so the job can be interrupted at any point. ``stop_at`` simulates this: the job exits
    after writing that day's history, before loading its facts. The facts of completed runs dated
    after a backfilled day are refreshed.
    """
    completed_dates = get_finished_runs(warehouse)
    pending_dates = [
        day for day in date_range(start_date, end_date) if day not in completed_dates
    ]
    for batch_dates in batched(pending_dates, runs_per_step):
        extract_new_responses(warehouse, filter_fetched_on(responses, batch_dates))
        store_drops(warehouse, batch_dates[-1])
        if stop_at in batch_dates:
            log.info(
                "stopping before the facts of %s to %s", batch_dates[0], batch_dates[-1]
            )
            return
        trading_days = warehouse.trading_days(batch_dates)
        write_processed(warehouse, trading_days)
        load_processed(warehouse, trading_days)
        record_runs(warehouse, responses, batch_dates)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load for the latest response date and return the loaded facts."""
    warehouse = create_warehouse(spark)
    warehouse.open_history(HISTORY.read(spark, data_dir))
    responses = RESPONSES.read(spark, data_dir)
    run_date = get_latest_date(responses, crawl_date())
    if run_date is not None:
        run_day(warehouse, responses, run_date)
    return warehouse.data_fact.read()


def catch_up_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all runs after the history ends, with one stop and restart; return the run log."""
    warehouse = create_warehouse(spark)
    history = HISTORY.read(spark, data_dir)
    responses = RESPONSES.read(spark, data_dir)
    warehouse.open_history(history)
    last_stored_date = get_latest_date(history)
    end_date = get_latest_date(responses, crawl_date())
    if last_stored_date and end_date and last_stored_date < end_date:
        start_date = last_stored_date + timedelta(days=1)
        catch_up(warehouse, responses, start_date, end_date, stop_at=end_date)
        catch_up(Warehouse(spark, warehouse.root), responses, start_date, end_date)
    return warehouse.runs.read()
