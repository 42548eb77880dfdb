"""Apply the exchange holiday calendar to a warehouse that stored holidays as trading days."""

import logging
from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.dates import dayoff_tag, is_in_dates, is_weekend_day
from quotemill.operators.history import distinct_dates, has_key
from quotemill.plans.current import read_current_quotes
from quotemill.plans.late_quotes import build_warehouse_with_facts
from quotemill.plans.star import (
    build_date_dim,
    differs_in,
    mark_stale,
    rebuild_dates,
    refresh_facts,
)
from quotemill.quality.history_checks import find_holidays
from quotemill.schemas import MA_LENGTHS, QUOTE_KEY
from quotemill.sources.inputs import HOLIDAYS
from quotemill.sources.table import TOMBSTONE_COLUMN
from quotemill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_MA_COLUMNS = [f"ma{length}" for length in MA_LENGTHS]


class CalendarReport(NamedTuple):
    """Detected holidays missing from the calendar, and listed weekdays that show trading activity."""

    unlisted: list[date]
    undetected: list[date]


def compare_calendar(
    warehouse: Warehouse, holidays: Collection[date]
) -> CalendarReport:
    """Log and return mismatches between the calendar and holidays inferred from unchanged quotes."""
    detected = set(distinct_dates(find_holidays(read_current_quotes(warehouse))))
    weekdays = [day for day in holidays if not is_weekend_day(day)]
    quoted_dates = distinct_dates(
        warehouse.history_as_of().filter(has_key() & is_in_dates("date", weekdays))
    )
    report = CalendarReport(
        sorted(detected - set(holidays)), sorted(set(quoted_dates) - detected)
    )
    for mismatch_type, days in report._asdict().items():
        if days:
            log.warning("%s holidays: %s", mismatch_type, ", ".join(map(str, days)))
    return report


def apply_calendar(warehouse: Warehouse, holidays: Collection[date]) -> DataFrame:
    """Tag only weekends and ``holidays`` as non-trading days, and return the changed fact rows.

    The calendar is persisted so that later runs and corrections also use it to tag their rows.
    """
    # Corrections for dates missing from the history get their tag from the calendar.
    reclassified_dates = set(holidays) ^ set(warehouse.known_holidays())
    mark_stale(warehouse, warehouse.corrections.read_days(reclassified_dates))
    warehouse.holidays.rebuild(build_date_dim(warehouse.spark, holidays))
    history = warehouse.history
    expected_tag = F.when(F.isnull("date"), F.col("dayoff")).otherwise(
        dayoff_tag("date", holidays)
    )
    mistagged = history.read().filter(F.col("dayoff") != expected_tag)
    mark_stale(warehouse, mistagged)
    partitions = history.partitions_of(mistagged)
    history.rewrite(
        partitions, lambda df: df.withColumn("dayoff", expected_tag), keeps_order=True
    )
    changes = refresh_facts(warehouse)
    rebuild_dates(warehouse)
    return changes


def apply_holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exchange holidays from the fact table and report the affected moving averages."""
    warehouse = build_warehouse_with_facts(spark, data_dir)
    holidays = distinct_dates(HOLIDAYS.read(spark, data_dir), "holiday_date")
    compare_calendar(warehouse, holidays)
    action = F.when(F.col(TOMBSTONE_COLUMN), "deleted").when(
        F.isnull("before"), "inserted"
    )
    changes = apply_calendar(warehouse, holidays).filter(differs_in(_MA_COLUMNS))
    return changes.select(
        *QUOTE_KEY,
        action.otherwise("restated").alias("action"),
        F.coalesce("close", "before.close").alias("close"),
        *_MA_COLUMNS,
    )
