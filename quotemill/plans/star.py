"""Keep the star schema in sync with the history: ``date_dim`` first, then the facts.

Any operation that changes historical data first records the affected symbols and their earliest
affected dates in the ``stale`` table. ``refresh_facts`` processes and then clears these markers,
so no update is lost if a run is interrupted between the two steps.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import date_array, is_in_dates, is_between, weekday_name
from quotemill.operators.enrich import enrich
from quotemill.operators.history import distinct_dates, trading_rows
from quotemill.operators.lookup import Lookup
from quotemill.operators.skew import ShuffleSizing, get_shuffle_partitions
from quotemill.plans.current import FACT_LOOKBACK, History
from quotemill.schemas import FACT, QUOTE_KEY, column_names
from quotemill.sources.scratch import materialize
from quotemill.sources.table import TOMBSTONE_COLUMN, empty_dataframe
from quotemill.sources.warehouse import SINGLE_PARTITION, Warehouse

_VALUE_COLUMNS = [name for name in column_names(FACT) if name not in QUOTE_KEY]

# A refresh task holds the quote, its recomputed fact and the stored fact at the same time.
_ROWS_PER_QUOTE = 3


def build_date_dim(spark: SparkSession, days: Collection[date]) -> DataFrame:
    """Build the date dimension rows for ``days``."""
    dates = spark.sql("SELECT 1").select(F.explode(date_array(days)).alias("date"))
    return dates.select(
        "date",
        weekday_name("date").alias("weekday"),
        F.dayofmonth("date").alias("day"),
        F.month("date").alias("month"),
        F.year("date").alias("year"),
    )


def add_dates(warehouse: Warehouse, days: Collection[date]) -> None:
    """Insert any ``days`` that are missing from the date dimension."""
    if days:
        warehouse.date_dim.insert_missing(
            build_date_dim(warehouse.spark, set(days)), ["date"]
        )


def get_loaded_dates(warehouse: Warehouse) -> list[date]:
    """Return the sorted dates whose facts have been loaded."""
    return (
        distinct_dates(warehouse.date_dim.read())
        if warehouse.date_dim.partitions()
        else []
    )


def load_processed(warehouse: Warehouse, run_dates: Collection[date]) -> None:
    """Load the processed CSV files for ``run_dates`` by column position, ignoring header names.

    Existing facts for these dates are overwritten; other dates are unchanged.
    """
    add_dates(warehouse, run_dates)
    warehouse.data_fact.replace_days(
        run_dates, warehouse.processed.read(run_dates), regroup=False
    )


def rebuild_star(warehouse: Warehouse, quotes: DataFrame, regroup: bool = True) -> None:
    """Rebuild ``data_fact`` and ``date_dim`` from deduplicated ``quotes``."""
    warehouse.data_fact.rebuild(enrich(quotes), regroup)
    rebuild_dates(warehouse)


def rebuild_dates(warehouse: Warehouse) -> None:
    """Rebuild ``date_dim`` with exactly the dates that have facts."""
    warehouse.date_dim.rebuild(
        build_date_dim(warehouse.spark, warehouse.data_fact.days())
    )


def mark_stale(warehouse: Warehouse, quotes: DataFrame) -> None:
    """Mark each symbol in ``quotes`` as stale from its earliest date, before changing its data."""
    markers = _earliest_per_symbol(quotes, "date")
    warehouse.stale.insert_missing(
        markers, ["symbol", "since"], partitions=[SINGLE_PARTITION]
    )


def refresh_facts(warehouse: Warehouse, end_date: date = date.max) -> DataFrame:
    """Recompute the facts for stale symbols through ``end_date``.

    Only changed rows are written. They are returned with ``before`` (their previous values, null
    for inserts) and ``is_removed``. A date that is not yet loaded is added only if these rows cover
    it completely; otherwise the entire date is deferred to its daily run or a backfill.
    """
    empty_facts = empty_dataframe(warehouse.spark, FACT)
    markers = warehouse.stale.read()
    start_date = (
        markers.agg(F.min("since")).first()[0] if warehouse.stale.partitions() else None
    )
    if start_date is None:
        return _diff_facts(empty_facts, empty_facts)
    stale_symbols = Lookup.of(_earliest_per_symbol(markers, "since"), ["symbol"])

    def filter_stale(facts: DataFrame) -> DataFrame:
        in_range = (F.col("date") >= F.col("since")) & is_between(
            "date", start_date, end_date
        )
        return facts.join(stale_symbols.rows, "symbol").filter(in_range)

    table = warehouse.data_fact
    history = History.of(warehouse)
    quotes, sizing = history.spread_quotes(
        start_date, FACT_LOOKBACK, stale_symbols, _ROWS_PER_QUOTE
    )
    stored = table.read_chosen(
        table.partitions_between(start_date, end_date),
        lambda rows: sizing.by(filter_stale(rows), "symbol"),
    )
    changes = materialize(_diff_facts(stored, filter_stale(enrich(quotes))))
    if unloaded_dates := set(distinct_dates(changes)) - set(
        get_loaded_dates(warehouse)
    ):
        expected_quotes = trading_rows(history.quotes_on(unloaded_dates))
        deferred_dates = distinct_dates(
            expected_quotes.join(changes, QUOTE_KEY, "anti")
        )
        changes = changes.filter(~is_in_dates("date", deferred_dates))
        add_dates(warehouse, unloaded_dates - set(deferred_dates))
    regroup = table.needs_regrouping(changes, drawn_from=sizing.size)
    # The write holds at most one row per quote, and each extra task adds a file per partition.
    num_write_tasks = ShuffleSizing.of(
        changes, sizing.size
    ).tasks or get_shuffle_partitions(changes)
    table.add(changes if regroup else changes.coalesce(num_write_tasks), None, regroup)
    warehouse.stale.rebuild(markers.limit(0))
    return changes


def read_stored_facts(
    warehouse: Warehouse, requested_keys: DataFrame, just_added: bool = False
) -> DataFrame:
    """Read the ``data_fact`` rows for ``requested_keys``, which must be unique by symbol and date.

    Set ``just_added`` if the latest refresh changed all of these rows, to read only the files it wrote.
    """
    table = warehouse.data_fact
    keys = Lookup.of(requested_keys.select(QUOTE_KEY), QUOTE_KEY)
    date_bounds = F.min("date").alias("since"), F.max("date").alias("until")
    date_ranges = Lookup.of(keys.rows.groupBy("symbol").agg(*date_bounds), ["symbol"])

    def filter_by_keys(facts: DataFrame) -> DataFrame:
        # One date range per symbol can still be broadcast when the full key set is far too large.
        candidates = facts.join(date_ranges.rows, "symbol").filter(
            "date BETWEEN since AND until"
        )
        return keys.matching(
            ShuffleSizing.of(facts, keys.count).by(candidates, *QUOTE_KEY)
        )

    return table.read_chosen(table.partitions_of(keys.rows), filter_by_keys, just_added)


def differs_in(columns: Collection[str]) -> Column:
    """Return a predicate matching ``refresh_facts`` inserts, deletes and updates to ``columns``."""
    after, before = (
        F.struct(*(f"{prefix}{name}" for name in columns)) for prefix in ("", "before.")
    )
    return F.isnull("before") | F.col(TOMBSTONE_COLUMN) | (after != before)


def _earliest_per_symbol(rows: DataFrame, day: str) -> DataFrame:
    return rows.groupBy("symbol").agg(F.min(day).alias("since")).dropna()


def _diff_facts(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the rows that differ between the stored and expected facts.

    A window emulates a full outer join on the key, which avoids a shuffle when both inputs are
    co-partitioned by symbol.
    """
    before, after = (
        facts.select(*QUOTE_KEY, F.struct(*_VALUE_COLUMNS).alias(name))
        for facts, name in ((stored, "before"), (expected, "after"))
    )
    key_window = Window.partitionBy(*QUOTE_KEY)
    pair_columns = {
        "after": F.first("after", ignorenulls=True).over(key_window),
        "is_pair": F.isnotnull("before") | (F.count("before").over(key_window) == 0),
    }
    return (
        after.unionByName(before, allowMissingColumns=True)
        .withColumns(pair_columns)
        .filter(F.col("is_pair") & ~F.col("before").eqNullSafe(F.col("after")))
        .select(
            *QUOTE_KEY, "after.*", "before", F.isnull("after").alias(TOMBSTONE_COLUMN)
        )
    )
