"""Jobs that load the star schema: the symbol dimension, date dimension and fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.dates import is_weekend
from quotemill.operators.execution import run_concurrently
from quotemill.operators.history import (
    to_rejects,
    distinct_dates,
    has_key,
    is_session,
    load_quotes,
    deduplicate_quotes,
    trading_rows,
)
from quotemill.operators.repeats import enrich_with_duplicates
from quotemill.plans.processing import (
    store_drops,
    build_warehouse_with_drops,
    write_processed,
)
from quotemill.plans.star import add_dates, load_processed, rebuild_star
from quotemill.sources.inputs import DELIVERIES, HISTORY, WATCHLISTS
from quotemill.sources.scratch import materialize
from quotemill.sources.warehouse import create_warehouse

# A symbol is inactive if its last session is more than this many days before the market's latest.
ACTIVE_DAYS = 14


def build_symbol_dim(quotes: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Build the symbol dimension from every symbol that has quotes or was ever on a watchlist."""
    session_date = F.when(is_session(), F.col("date"))
    session_stats = quotes.groupBy("symbol").agg(
        F.min(session_date).alias("first_session"),
        F.max(session_date).alias("last_session"),
        F.count(session_date).alias("sessions"),
        F.max_by("close", session_date).alias("last_close"),
    )
    current_list_id = F.when(F.isnull("removed_on"), F.col("list_id"))
    list_counts = watchlists.groupBy("symbol").agg(
        F.count_distinct(current_list_id).alias("lists")
    )
    symbols = materialize(
        session_stats.join(list_counts, "symbol", "full").fillna(
            0, ["sessions", "lists"]
        )
    )
    idle_days = F.datediff(symbols.agg(F.max("last_session")).scalar(), "last_session")
    status = (
        F.when(F.isnull("last_session"), "never_traded")
        .when(idle_days <= ACTIVE_DAYS, "active")
        .otherwise("inactive")
    )
    return symbols.withColumn("status", status)


def load_symbol_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the symbol dimension, classifying each symbol as active, inactive or never traded."""
    dimension = create_warehouse(spark).symbol_dim
    watchlists = WATCHLISTS.read(spark, data_dir)
    dimension.rebuild(build_symbol_dim(load_quotes(spark, data_dir), watchlists))
    return dimension.read()


def load_date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the history, then add the date of every weekday run."""
    warehouse = create_warehouse(spark)
    add_dates(warehouse, distinct_dates(trading_rows(HISTORY.read(spark, data_dir))))
    weekday_files = DELIVERIES.read(spark, data_dir).filter(~is_weekend("folder_date"))
    add_dates(warehouse, distinct_dates(weekday_files, "folder_date"))
    return warehouse.date_dim.read()


def load_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all pending weekday runs, load their CSV files and return the fact table."""
    warehouse, run_dates = build_warehouse_with_drops(spark, data_dir)
    trading_days = warehouse.trading_days(run_dates)
    store_drops(warehouse)
    write_processed(warehouse, trading_days)
    load_processed(warehouse, trading_days)
    return warehouse.data_fact.read()


def backfill_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star schema for every trading day in the history and return the fact table."""
    history = HISTORY.read(spark, data_dir)
    warehouse = create_warehouse(spark, "month")
    run_concurrently(
        spark,
        lambda: rebuild_star(warehouse, deduplicate_quotes(history)),
        lambda: warehouse.reject(
            "history", "backfill", to_rejects(history.filter(~has_key()))
        ),
    )
    return warehouse.data_fact.read()


def enrich_with_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the fact row fan-out caused by duplicate quotes, to reconcile legacy loads."""
    return enrich_with_duplicates(HISTORY.read(spark, data_dir))
