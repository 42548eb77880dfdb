"""Merge late-arriving quotes, restate the affected facts and track quote version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.corrections import (
    newest_corrections,
    get_rejected_late_quotes,
    filter_valid_late_quotes,
)
from quotemill.operators.execution import run_concurrently
from quotemill.operators.history import deduplicate_quotes, deduplicate_by_symbol_date
from quotemill.operators.lookup import Lookup
from quotemill.operators.series import SeriesBuilder, apply_over_series
from quotemill.plans.compaction import store_compacted
from quotemill.plans.star import mark_stale, rebuild_star, refresh_facts
from quotemill.schemas import FACT, QUOTE, QUOTE_KEY, column_names
from quotemill.sources.inputs import HISTORY, LATE_QUOTES
from quotemill.sources.scratch import materialize
from quotemill.sources.warehouse import Warehouse, create_warehouse

QUOTE_VERSION = (
    "symbol string, date date, version int, close bigint, volume bigint, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz"
)


def merge_late_quotes(warehouse: Warehouse, late_quotes: DataFrame) -> None:
    """Record late quotes as corrections that override the stored quotes (merge-on-read).

    Only the latest correction per key is written, unless it is already stored, and an older version
    never overrides a newer one. Invalid quotes are quarantined. The next run refreshes the facts
    affected by the valid ones.
    """
    table = warehouse.corrections

    def write_corrections() -> None:
        latest = materialize(newest_corrections(late_quotes))
        if table.partitions():
            existing = table.read(table.partitions_of(latest))
            latest = materialize(
                latest.join(existing, [*QUOTE_KEY, "quote_id"], "anti")
            )
        mark_stale(warehouse, latest)
        table.add(latest)

    run_concurrently(
        warehouse.spark,
        write_corrections,
        lambda: warehouse.reject_once(
            "late_quotes", get_rejected_late_quotes(late_quotes)
        ),
    )


def restate_facts(warehouse: Warehouse, late_quotes: DataFrame) -> DataFrame:
    """Merge late quotes, refresh ``data_fact`` immediately and return the changed rows."""
    merge_late_quotes(warehouse, late_quotes)
    return refresh_facts(warehouse).select(
        *column_names(FACT), F.isnull("before").alias("is_new")
    )


def quote_versions(history: DataFrame, late_quotes: DataFrame) -> DataFrame:
    """Return every version of each corrected quote with its validity interval (SCD Type 2).

    The stored row sorts first because it has no arrival time. A correction that changes no values
    does not create a version.
    """
    corrections = filter_valid_late_quotes(late_quotes)
    keys = Lookup.of(corrections.select(QUOTE_KEY).distinct(), QUOTE_KEY)
    originals = keys.matching(deduplicate_by_symbol_date(keys.narrow(history))).drop(
        "dayoff"
    )
    combined = materialize(
        corrections.distinct().unionByName(originals, allowMissingColumns=True)
    )
    return apply_over_series(
        combined, QUOTE_KEY, ["arrived_at", "quote_id"], 1, _number_versions
    )


def _number_versions(lined_up: DataFrame, arrange: SeriesBuilder) -> DataFrame:
    values = F.struct("close", "volume")
    series = arrange(lined_up)
    changes = (
        series.rows.withColumn("previous", F.lag(values).over(series.window))
        .filter(F.col("is_own") & ~F.col("previous").eqNullSafe(values))
        .select(lined_up.columns)
    )
    versions = arrange(changes)
    return (
        versions.rows.withColumns(
            {
                "version": (F.col("position") + 1).cast("int"),
                "valid_from": F.col("arrived_at"),
                "valid_to": F.lead("arrived_at").over(versions.window),
            }
        )
        .filter("is_own")
        .select(column_names(QUOTE_VERSION))
    )


def build_warehouse_with_quotes(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse whose ``quotes`` table holds the compacted history from ``data_dir``."""
    warehouse = create_warehouse(spark, "month")
    store_compacted(warehouse, HISTORY.read(spark, data_dir))
    return warehouse


def build_warehouse_with_facts(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse with the history from ``data_dir`` and the star schema derived from it."""
    warehouse = create_warehouse(spark, "month")
    history = HISTORY.read(spark, data_dir)
    regroup = warehouse.data_fact.needs_regrouping(history)
    run_concurrently(
        spark,
        lambda: warehouse.open_history(history),
        lambda: rebuild_star(warehouse, deduplicate_quotes(history), regroup),
    )
    return warehouse


def upsert_late_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late quotes into the stored history and return every row with its merge outcome."""
    warehouse = build_warehouse_with_quotes(spark, data_dir)
    merge_late_quotes(warehouse, LATE_QUOTES.read(spark, data_dir))
    return warehouse.merged_quotes().select(*column_names(QUOTE), "outcome")


def restate_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, apply the late quotes and return the changed rows."""
    return restate_facts(
        build_warehouse_with_facts(spark, data_dir), LATE_QUOTES.read(spark, data_dir)
    )


def quote_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of the corrected quotes so that past reports can be audited."""
    history = HISTORY.read(spark, data_dir)
    late_quotes = LATE_QUOTES.read(spark, data_dir)
    warehouse = create_warehouse(spark, "month")
    table = warehouse.dated_table("quote_versions", QUOTE_VERSION)
    table.rebuild(quote_versions(history, late_quotes))
    return table.read()
