"""Daily OHLCV quotes aggregated from intraday ticks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.operators.history import preceding_window
from quotemill.operators.ranking import preceding_partitions_window, range_partition
from quotemill.operators.skew import split_skewed_keys
from quotemill.operators.ticks import TICK_ORDER, usable_ticks
from quotemill.schemas import QUOTE_KEY
from quotemill.sources.inputs import TICKS


def aggregate_daily_ohlcv(ticks: DataFrame) -> DataFrame:
    """Compute open, high, low, close, volume and VWAP per symbol and day.

    ``lot`` is cumulative, so each tick is weighted by its increase over the prior running maximum.
    """
    valid_ticks = usable_ticks(ticks).select(*QUOTE_KEY, *TICK_ORDER, "price", "lot")
    regular_ticks, skewed_ticks = split_skewed_keys(valid_ticks, QUOTE_KEY)
    daily_quotes = _aggregate_ticks(
        regular_ticks.withColumn("carried_lot", F.lit(0)), QUOTE_KEY
    )
    if skewed_ticks is not None:
        daily_quotes = daily_quotes.unionByName(
            _aggregate_ticks_in_slices(skewed_ticks)
        )
    # The weights sum to the maximum lot, which is the day's volume.
    vwap = F.when(F.col("volume") > 0, F.col("turnover") / F.col("volume"))
    return daily_quotes.withColumn("vwap", vwap).drop("turnover")


def _aggregate_ticks(ticks: DataFrame, group_key: Sequence[str]) -> DataFrame:
    """Aggregate ticks per group, where ``carried_lot`` is the cumulative volume before it."""
    tick_window = Window.partitionBy(*group_key).orderBy(*TICK_ORDER)
    price, lot = F.col("price"), F.col("lot")
    prior_max_lot = F.greatest("earlier_lot", "carried_lot", F.lit(0))
    volume_delta = F.when(lot > prior_max_lot, lot - prior_max_lot).otherwise(0)
    return (
        ticks.withColumns(
            {
                "turn": F.row_number().over(tick_window),
                "previous_id": F.lag("tick_id").over(tick_window),
                "earlier_lot": F.max(lot).over(preceding_window(tick_window)),
            }
        )
        .filter(~F.col("previous_id").eqNullSafe(F.col("tick_id")))
        .groupBy(*group_key)
        .agg(
            F.min_by(price, "turn").alias("open"),
            F.max(price).alias("high"),
            F.min(price).alias("low"),
            F.max_by(price, "turn").alias("close"),
            F.max(lot).alias("volume"),
            F.count("*").alias("ticks"),
            F.sum(price.cast("double") * volume_delta).alias("turnover"),
        )
    )


def _aggregate_ticks_in_slices(ticks: DataFrame) -> DataFrame:
    """Aggregate skewed keys in range-partitioned slices, each needing only the prior maximum lot.

    There are at most three slices per shuffle partition, which bounds the broadcast size.
    """
    slice_key = [*QUOTE_KEY, "slice"]
    sliced = range_partition(ticks.distinct(), QUOTE_KEY, TICK_ORDER)
    carried_lots = (
        sliced.groupBy(slice_key)
        .agg(F.max("lot").alias("lot"))
        .select(
            *slice_key,
            F.max("lot")
            .over(preceding_partitions_window(QUOTE_KEY))
            .alias("carried_lot")
        )
    )
    return (
        _aggregate_ticks(sliced.join(F.broadcast(carried_lots), slice_key), slice_key)
        .groupBy(QUOTE_KEY)
        .agg(
            F.min_by("open", "slice").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "slice").alias("close"),
            F.max("volume").alias("volume"),
            F.sum("ticks").alias("ticks"),
            F.sum("turnover").alias("turnover"),
        )
    )


def ticks_to_daily_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate intraday ticks into daily OHLCV quotes with VWAP."""
    return aggregate_daily_ohlcv(TICKS.read(spark, data_dir))
