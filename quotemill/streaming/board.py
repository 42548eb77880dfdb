"""Streaming jobs that use only live ticks: latest quotes, five-minute bars, activity sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.times import span_start
from quotemill.operators.execution import run_concurrently
from quotemill.operators.history import preceding_window
from quotemill.operators.ticks import (
    TICK_ORDER,
    get_latest_ticks,
    get_rejected_ticks,
    usable_ticks,
)
from quotemill.schemas import QUOTE_KEY, column_names
from quotemill.sources.inputs import TICKS
from quotemill.sources.warehouse import Warehouse, create_warehouse
from quotemill.streaming.job import StreamJob
from quotemill.streaming.state import TickLog, arrival_second

BAR_MINUTES = 5
LATENESS_THRESHOLD = timedelta(seconds=60)
SESSION_GAP_MINUTES = 15

LATEST_QUOTE_SCHEMA = "symbol string, tick_id bigint, quoted_at timestamp_ntz, last_price double, lot bigint"
BAR_SCHEMA = (
    "symbol string, bar_start timestamp_ntz, open double, high double, low double, close double, "
    "ticks bigint, late_ticks bigint"
)
ACTIVITY_SESSION_SCHEMA = (
    "symbol string, started_at timestamp_ntz, ended_at timestamp_ntz, ticks bigint"
)

# Store each bar's first and last tick so that a late tick can update its open or close.
_STORED_BAR_SCHEMA = f"{BAR_SCHEMA}, first_at timestamp_ntz, first_id bigint, last_at timestamp_ntz, last_id bigint"


class LatestQuotes(StreamJob):
    """Maintains the live price board (latest tick per symbol) and quarantines invalid ticks."""

    name = "latest_quotes"
    feed = TICKS

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        # Most symbols update in every batch, so use a constant date to keep a single partition.
        self.table = warehouse.folded_table(
            self.name, LATEST_QUOTE_SCHEMA, _get_latest_ticks, "DATE '1970-01-01'"
        )

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        run_concurrently(
            self.warehouse.spark,
            lambda: self.warehouse.reject(
                "ticks", batch_id, get_rejected_ticks(batch_df)
            ),
            lambda: self.table.add(
                _get_latest_ticks(usable_ticks(batch_df).select(self.table.columns))
            ),
        )

    def result(self) -> DataFrame:
        return self.table.read()


class TickBars(StreamJob):
    """Builds five-minute OHLC bars per symbol. Late ticks update the bar for their event time."""

    name = "tick_bars"
    feed = TICKS

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.table = warehouse.folded_table(
            self.name, _STORED_BAR_SCHEMA, merge_bars, "bar_start"
        )
        self._log = TickLog(warehouse, self.name)

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        is_late = F.col("received_at") - F.col("quoted_at") > F.lit(LATENESS_THRESHOLD)
        ticks = usable_ticks(batch_df).select(
            *QUOTE_KEY,
            *TICK_ORDER,
            arrival_second(),
            "last_price",
            is_late.alias("is_late"),
        )
        new_ticks = self._log.first_deliveries(ticks, batch_id)
        single_tick_bars = new_ticks.select(
            "symbol",
            span_start(F.col("quoted_at"), BAR_MINUTES).alias("bar_start"),
            *(
                F.col("last_price").alias(name)
                for name in ("open", "high", "low", "close")
            ),
            F.lit(1).alias("ticks"),
            F.col("is_late").cast("int").alias("late_ticks"),
            *(F.col("quoted_at").alias(name) for name in ("first_at", "last_at")),
            *(F.col("tick_id").alias(name) for name in ("first_id", "last_id")),
        )
        self.table.add(merge_bars(single_tick_bars), batch_id)

    def result(self) -> DataFrame:
        return self.table.read().select(column_names(BAR_SCHEMA))


class FeedActivity(StreamJob):
    """Sessionizes each symbol's ticks by inactivity gap. A late tick may merge two sessions."""

    name = "feed_activity"
    feed = TICKS

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.table = warehouse.folded_table(
            self.name, ACTIVITY_SESSION_SCHEMA, merge_spells, "ended_at"
        )
        self._log = TickLog(warehouse, self.name)

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        ticks = usable_ticks(batch_df).select(*QUOTE_KEY, *TICK_ORDER, arrival_second())
        new_ticks = self._log.first_deliveries(ticks, batch_id)
        # Ticks in the same gap-sized window always share a session, so pre-aggregate them.
        partial_sessions = (
            new_ticks.groupBy(
                "symbol", span_start(F.col("quoted_at"), SESSION_GAP_MINUTES)
            )
            .agg(
                F.min("quoted_at").alias("started_at"),
                F.max("quoted_at").alias("ended_at"),
                F.count("*").alias("ticks"),
            )
            .select(self.table.columns)
        )
        self.table.add(merge_spells(partial_sessions), batch_id)

    def result(self) -> DataFrame:
        """Merge sessions again on read, as one that crosses midnight may span two partitions."""
        return merge_spells(self.table.read())


def _get_latest_ticks(ticks: DataFrame) -> DataFrame:
    return get_latest_ticks(ticks, ["symbol"])


def merge_bars(parts: DataFrame) -> DataFrame:
    """Merge partial bars into one bar per symbol and start time."""
    return (
        parts.groupBy("symbol", "bar_start")
        .agg(
            F.min(F.struct("first_at", "first_id", "open")).alias("first"),
            F.max(F.struct("last_at", "last_id", "close")).alias("last"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.sum("ticks").alias("ticks"),
            F.sum("late_ticks").alias("late_ticks"),
        )
        .select("*", "first.*", "last.*")
    )


def merge_spells(parts: DataFrame) -> DataFrame:
    """Merge each symbol's activity sessions that overlap or are at most one session gap apart.

    The input has at most two rows per symbol and 15-minute window, regardless of tick volume.
    """
    window = Window.partitionBy("symbol").orderBy("started_at", "ended_at")
    gap = F.col("started_at") - F.max("ended_at").over(preceding_window(window))
    is_new_session = F.coalesce(
        gap > F.lit(timedelta(minutes=SESSION_GAP_MINUTES)), F.lit(True)
    )
    return (
        parts.withColumn("opening", F.when(is_new_session, F.col("started_at")))
        .withColumn("started_at", F.max("opening").over(window))
        .groupBy("symbol", "started_at")
        .agg(F.max("ended_at").alias("ended_at"), F.sum("ticks").alias("ticks"))
    )


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ticks into the live price board, keeping the latest update for each symbol."""
    return LatestQuotes(create_warehouse(spark)).replay(data_dir)


def stream_tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ticks into five-minute bars, handling duplicate and late ticks."""
    return TickBars(create_warehouse(spark)).replay(data_dir)


def stream_feed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ticks into activity sessions to detect trading halts and gaps in the feed."""
    return FeedActivity(create_warehouse(spark)).replay(data_dir)
