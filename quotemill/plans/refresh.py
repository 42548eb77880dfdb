"""Incrementally refresh a persistent warehouse with newly arrived data."""

from collections.abc import Mapping
from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.dates import is_in_dates
from quotemill.functions.times import epoch_seconds
from quotemill.operators.execution import run_concurrently
from quotemill.plans.intake import (
    compute_day_fingerprints,
    extract_new_responses,
    land_deliveries,
)
from quotemill.plans.late_quotes import merge_late_quotes, build_warehouse_with_facts
from quotemill.plans.processing import store_drops
from quotemill.plans.star import differs_in, read_stored_facts
from quotemill.schemas import MA_LENGTHS, QUOTE_KEY
from quotemill.sources.inputs import DELIVERIES, LATE_QUOTES, RESPONSES, Input
from quotemill.sources.scratch import materialize
from quotemill.sources.warehouse import Warehouse, create_warehouse

Feeds = Mapping[Input, DataFrame]

_REPORTED_COLUMNS = ["close", "volume", *(f"ma{length}" for length in MA_LENGTHS)]


def merge_new_late_quotes(warehouse: Warehouse, late_quotes: DataFrame) -> None:
    """Merge late quotes for the arrival dates that have new records since the last merge."""
    fingerprints = compute_day_fingerprints(
        late_quotes, F.to_date("arrived_at"), "quote_id"
    )
    with warehouse.changed_days("late_quotes", fingerprints) as days:
        if days:
            merge_late_quotes(
                warehouse, late_quotes.filter(is_in_dates("date(arrived_at)", days))
            )


_FEED_HANDLERS = {
    DELIVERIES: land_deliveries,
    RESPONSES: extract_new_responses,
    LATE_QUOTES: merge_new_late_quotes,
}


def ingest_feeds(
    warehouse: Warehouse, feeds: Feeds, cutoff: datetime = datetime.max
) -> None:
    """Ingest feed data that arrived by ``cutoff`` and has not been processed by an earlier run."""
    cutoff_ts = F.expr(f"TIMESTAMP_NTZ '{cutoff}'")
    run_concurrently(
        warehouse.spark,
        *(
            partial(
                _FEED_HANDLERS[feed],
                warehouse,
                rows.filter(F.col(feed.arrival) <= cutoff_ts),
            )
            for feed, rows in feeds.items()
        ),
    )


def refresh(
    warehouse: Warehouse, feeds: Feeds, cutoff: datetime = datetime.max
) -> DataFrame:
    """Load all new input, including backdated records, and return the changed fact rows.

    Reruns are idempotent, and an interrupted run is completed by the next one.
    """
    ingest_feeds(warehouse, feeds, cutoff)
    return store_drops(warehouse, facts_through=date.max)


def build_quarantine_ledger(warehouse: Warehouse) -> DataFrame:
    """Return the rejected records from the daily feeds, each with its source delivery and position."""
    feed, origin_id, position = (
        F.get(F.split("origin", "/"), index) for index in range(3)
    )
    source = (
        F.when(feed == "file", "line")
        .when(feed == "late_quote", "correction")
        .when(position.isNull(), "response")
        .otherwise("entry")
    )
    return warehouse.rejects("deliveries", "board", "late_quotes").select(
        source.alias("source"),
        origin_id.cast("bigint").alias("origin_id"),
        F.zeroifnull(position.cast("int")).alias("position"),
        "delivered_at",
        F.when(feed == "file", F.col("record")).alias("line_text"),
        "reason",
    )


def _compute_cutoffs(feeds: Feeds, *day_offsets: int) -> list[datetime]:
    """Subtract each of ``day_offsets`` from the latest arrival time across all feeds."""
    arrivals = reduce(
        DataFrame.union, (rows.select(feed.arrival) for feed, rows in feeds.items())
    )
    latest_arrival = arrivals.agg(F.max(arrivals.columns[0]).cast("string")).first()[0]
    end = datetime.fromisoformat(latest_arrival) if latest_arrival else datetime.max
    return [end - timedelta(days) for days in day_offsets]


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three refreshes with cutoffs 15 days apart and return the facts changed by each run."""
    warehouse = build_warehouse_with_facts(spark, data_dir)
    feeds = {feed: feed.read(spark, data_dir) for feed in (DELIVERIES, LATE_QUOTES)}
    reports = []
    for run, cutoff in enumerate(_compute_cutoffs(feeds, 30, 15, 0), start=1):
        changes = refresh(warehouse, feeds, cutoff).filter(
            differs_in(_REPORTED_COLUMNS)
        )
        facts = read_stored_facts(warehouse, changes, just_added=True)
        reports.append(
            materialize(
                facts.select(F.lit(run).alias("run"), *QUOTE_KEY, *_REPORTED_COLUMNS)
            )
        )
    return reduce(DataFrame.union, reports)


def quarantine_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three daily feeds in two runs and return all rejected records."""
    warehouse = create_warehouse(spark, "month")
    feeds = {feed: feed.read(spark, data_dir) for feed in _FEED_HANDLERS}
    for batch in (
        {feed: _filter_first_half(rows, feed.arrival) for feed, rows in feeds.items()},
        feeds,
    ):
        ingest_feeds(warehouse, batch)
        store_drops(warehouse)
    return build_quarantine_ledger(warehouse)


def _filter_first_half(rows: DataFrame, arrival: str) -> DataFrame:
    arrival_seconds = epoch_seconds(F.col(arrival))
    return rows.filter(
        arrival_seconds <= F.lit(rows.agg(F.avg(arrival_seconds)).first()[0])
    )
