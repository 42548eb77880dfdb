"""Tick feed monitoring to detect stalls, backlogs and malformed updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.times import seconds_between, span_start
from quotemill.operators.ticks import is_valid_tick
from quotemill.sources.inputs import TICKS
from quotemill.sources.layers import KeyedTable
from quotemill.sources.warehouse import Warehouse, create_warehouse
from quotemill.streaming.job import StreamJob

WINDOW_MINUTES = 15

# 2**12 HyperLogLog registers give distinct counts a standard error of about 1.6%.
SKETCH_BITS = 12

HEALTH_SCHEMA = (
    "span_start timestamp_ntz, ticks bigint, unusable_ticks bigint, symbols bigint, "
    "max_delay double"
)


class FeedHealth(StreamJob):
    """Tracks maximum delay and approximate tick and symbol counts per 15-minute arrival window.

    Duplicates do not affect a maximum or an HLL sketch, so no deduplication is needed. State is one
    row per window, small enough for Spark to retain without a watermark that would drop late rows.
    """

    name = "feed_health"
    feed = TICKS
    output_mode = "update"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        path = f"{warehouse.root}/{self.name}"
        self.table = KeyedTable(
            warehouse.spark,
            path,
            HEALTH_SCHEMA,
            "span_start",
            "month",
            key=["span_start"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        distinct_columns = {
            "ticks": F.col("tick_id"),
            "unusable_ticks": F.when(~is_valid_tick(), F.col("tick_id")),
            "symbols": F.when(F.isnotnull("symbol"), F.xxhash64("symbol")),
        }
        approx_counts = (
            F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_BITS)).alias(name)
            for name, column in distinct_columns.items()
        )
        delay = seconds_between(F.col("quoted_at"), F.col("received_at"))
        window_start = span_start(F.col("received_at"), WINDOW_MINUTES).alias(
            "span_start"
        )
        return stream_df.groupBy(window_start).agg(
            *approx_counts, F.max(delay).alias("max_delay")
        )

    def absorb(self, batch_df: DataFrame, batch_id: str) -> None:
        self.table.add(batch_df)

    def result(self) -> DataFrame:
        return self.table.read()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ticks into 15-minute metrics for feed volume, invalid ticks and delay."""
    return FeedHealth(create_warehouse(spark)).replay(data_dir)
