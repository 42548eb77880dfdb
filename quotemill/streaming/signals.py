"""Streaming jobs that compare live ticks with stored history: market breadth and price alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.prices import margin_over
from quotemill.operators.averages import compute_trading_averages
from quotemill.operators.breadth import count_above_below_ma, with_above_ma_flags
from quotemill.operators.history import distinct_dates, load_quotes, filter_sessions
from quotemill.operators.skew import salted_join
from quotemill.operators.ticks import TICK_ORDER, get_latest_ticks, usable_ticks
from quotemill.plans.current import read_current_quotes
from quotemill.schemas import MA_LENGTHS, QUOTE_KEY, column_names
from quotemill.sources.inputs import TICKS
from quotemill.sources.scratch import materialize
from quotemill.sources.warehouse import Warehouse, create_warehouse
from quotemill.streaming.job import StreamJob
from quotemill.streaming.state import DailyBaselines, TickLog, arrival_second

ALERT_PERCENT = 5

BREADTH_SCHEMA = (
    "date date, ma_length int, above bigint, below bigint, direction string"
)
ALERT_SCHEMA = (
    "symbol string, date date, side string, base bigint, first_at timestamp_ntz, "
    "price bigint, breaches bigint"
)

_MOVING_AVERAGES_SCHEMA = (
    "symbol string, date date, ma10 double, ma20 double, ma50 double"
)
_BASE_PRICE_SCHEMA = "symbol string, date date, base bigint"
_DAILY_PRICE_SCHEMA = (
    "symbol string, date date, quoted_at timestamp_ntz, tick_id bigint, price bigint"
)


class SignalJob(StreamJob):
    """Base class for tick jobs that use historical ``quotes``, defaulting to the warehouse's."""

    feed = TICKS

    def __init__(self, warehouse: Warehouse, quotes: DataFrame | None = None):
        super().__init__(warehouse)
        self._quotes = quotes

    def quotes(self) -> DataFrame:
        """Return the current quote history. Called whenever ticks arrive for a new date."""
        return (
            read_current_quotes(self.warehouse)
            if self._quotes is None
            else self._quotes
        )


class LiveBreadth(SignalJob):
    """Computes daily breadth and direction from the latest prices and prior moving averages."""

    name = "live_breadth"

    def __init__(self, warehouse: Warehouse, quotes: DataFrame | None = None):
        super().__init__(warehouse, quotes)
        self.table = warehouse.dated_table(self.name, BREADTH_SCHEMA)
        self._prices = warehouse.folded_table(
            "day_prices", _DAILY_PRICE_SCHEMA, _get_latest_daily_ticks
        )
        self._averages = DailyBaselines(
            warehouse,
            self.name,
            _MOVING_AVERAGES_SCHEMA,
            lambda: compute_trading_averages(self.quotes()),
        )

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        ticks = usable_ticks(batch_df).select(self._prices.columns)
        days = distinct_dates(ticks)
        self._prices.add(_get_latest_daily_ticks(ticks))
        joined_df = self._prices.read_days(days).join(
            self._averages.on(days), QUOTE_KEY
        )
        flagged_df = with_above_ma_flags(joined_df, "price", MA_LENGTHS)
        self.table.replace_days(days, count_above_below_ma(flagged_df, MA_LENGTHS))

    def result(self) -> DataFrame:
        return self.table.read()


class PriceAlerts(SignalJob):
    """Emits one alert per symbol, day and side for moves of at least 5% from the previous close."""

    name = "price_alerts"

    def __init__(self, warehouse: Warehouse, quotes: DataFrame | None = None):
        super().__init__(warehouse, quotes)
        self.table = warehouse.folded_table(
            self.name, f"{ALERT_SCHEMA}, first_id bigint", merge_alerts
        )
        self._log = TickLog(warehouse, self.name)
        self._bases = DailyBaselines(
            warehouse,
            self.name,
            _BASE_PRICE_SCHEMA,
            lambda: filter_sessions(self.quotes()).withColumnRenamed("close", "base"),
        )

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        ticks = usable_ticks(batch_df).select(
            *QUOTE_KEY, *TICK_ORDER, arrival_second(), "price"
        )
        base_prices = self._bases.on(distinct_dates(ticks))
        price, base = F.col("price"), F.col("base")
        side = F.when(margin_over(price, base, 100 + ALERT_PERCENT) >= 0, "up").when(
            margin_over(price, base, 100 - ALERT_PERCENT) <= 0, "down"
        )
        joined_df = salted_join(ticks, base_prices, QUOTE_KEY).withColumn("side", side)
        breaches = materialize(joined_df.filter(F.isnotnull("side")))
        new_breaches = self._log.first_deliveries(breaches, batch_id)
        single_tick_alerts = (
            new_breaches.withColumnsRenamed(
                {"quoted_at": "first_at", "tick_id": "first_id"}
            )
            .withColumn("breaches", F.lit(1))
            .drop("arrival_second")
        )
        self.table.add(merge_alerts(single_tick_alerts), batch_id)

    def result(self) -> DataFrame:
        return self.table.read().select(column_names(ALERT_SCHEMA))


def _get_latest_daily_ticks(ticks: DataFrame) -> DataFrame:
    return get_latest_ticks(ticks, QUOTE_KEY)


def merge_alerts(parts: DataFrame) -> DataFrame:
    """Merge partial alerts, keeping the earliest breach and summing the breach counts."""
    return (
        parts.groupBy(*QUOTE_KEY, "side")
        .agg(
            F.min(F.struct("first_at", "first_id", "price", "base")).alias("first"),
            F.sum("breaches").alias("breaches"),
        )
        .select("*", "first.*")
    )


def stream_live_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ticks into daily breadth counts and market direction."""
    return LiveBreadth(create_warehouse(spark), load_quotes(spark, data_dir)).replay(
        data_dir
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ticks into alerts for moves of at least 5% from the last stored close."""
    return PriceAlerts(create_warehouse(spark), load_quotes(spark, data_dir)).replay(
        data_dir
    )
