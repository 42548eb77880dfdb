"""Streaming jobs that maintain daily tables from board responses, CSV drops and late quotes."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.dates import dayoff_tag
from quotemill.operators.history import get_latest_date
from quotemill.plans.late_quotes import merge_late_quotes, build_warehouse_with_quotes
from quotemill.plans.processing import tag_drop_rows
from quotemill.plans.star import mark_stale, refresh_facts
from quotemill.schemas import QUOTE, QUOTE_KEY, column_names
from quotemill.sources import board, drops
from quotemill.sources.inputs import DELIVERIES, HISTORY, LATE_QUOTES, RESPONSES
from quotemill.sources.scratch import materialize
from quotemill.sources.warehouse import INITIAL_LOAD_DATE, Warehouse, create_warehouse
from quotemill.streaming.job import StreamJob

BOARD_QUOTE_SCHEMA = f"{QUOTE}, sightings bigint"


class BoardIngest(StreamJob):
    """Ingests board responses, keeping the highest-volume quote per symbol and day."""

    name = "board_quotes"
    feed = RESPONSES

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.table = warehouse.folded_table(
            self.name, BOARD_QUOTE_SCHEMA, merge_sightings
        )

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        parsed_df = materialize(board.parse_responses(batch_df).drop("price_text"))
        self.warehouse.reject("board", batch_id, board.get_rejected_entries(parsed_df))
        valid_quotes = board.filter_valid_quotes(parsed_df).withColumns(
            {"dayoff": dayoff_tag("date"), "sightings": F.lit(1)}
        )
        self.table.add(merge_sightings(valid_quotes), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class DailyFacts(StreamJob):
    """Appends delivered CSV files to the history and maintains the facts after the initial load.

    A late file changes its symbols' moving averages and base prices on all later days, so facts
    are recomputed for each symbol in a batch, starting from its earliest new quote.
    """

    name = "daily_facts"
    feed = DELIVERIES

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        warehouse = self.warehouse
        lines = materialize(drops.parse_deliveries(batch_df))
        warehouse.reject("drops", batch_id, drops.get_rejected_lines(lines))
        new_quotes = tag_drop_rows(
            drops.filter_valid_lines(lines), warehouse.known_holidays()
        )
        mark_stale(warehouse, new_quotes)
        warehouse.history.add(
            new_quotes.withColumn("source", F.lit("streamed")), batch_id
        )
        refresh_facts(warehouse)

    def result(self) -> DataFrame:
        initial_load_end = get_latest_date(
            self.warehouse.history_as_of(INITIAL_LOAD_DATE)
        )
        start = initial_load_end + timedelta(days=1) if initial_load_end else date.min
        return self.warehouse.data_fact.read_between(start)


class LateQuoteMerge(StreamJob):
    """Upserts late quotes into the stored history. Older versions never overwrite newer ones."""

    name = "late_quote_merge"
    feed = LATE_QUOTES

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        merge_late_quotes(self.warehouse, batch_df)

    def result(self) -> DataFrame:
        corrected_df = self.warehouse.merged_quotes().filter(F.isnotnull("quote_id"))
        return corrected_df.select(*column_names(QUOTE), "quote_id")


def merge_sightings(parts: DataFrame) -> DataFrame:
    """Keep the top quote by volume, then close, per symbol and day, and sum ``sightings``."""
    return (
        parts.groupBy(*QUOTE_KEY, "dayoff")
        .agg(
            F.max(F.struct("volume", "close")).alias("best"),
            F.sum("sightings").alias("sightings"),
        )
        .select("*", "best.*")
    )


def stream_board_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream price board responses into a table of daily quotes."""
    return BoardIngest(create_warehouse(spark)).replay(data_dir)


def stream_daily_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV drops into the fact table, recomputing facts affected by late files."""
    warehouse = create_warehouse(spark)
    warehouse.open_history(HISTORY.read(spark, data_dir))
    return DailyFacts(warehouse).replay(data_dir)


def stream_late_quote_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream late quotes into the stored history and return the upserted rows."""
    return LateQuoteMerge(build_warehouse_with_quotes(spark, data_dir)).replay(data_dir)
