"""Validation and ordering of intraday ticks from the price board."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.prices import scale_price
from quotemill.operators.skew import first_per_key

PRICE_CEILING = 1e9

# Ticks are ordered by event time, never by arrival time.
TICK_ORDER = ["quoted_at", "tick_id"]


def is_valid_tick() -> Column:
    """Return whether a tick has a symbol, a timestamp and a valid price."""
    return F.isnotnull("symbol") & F.isnotnull("quoted_at") & _has_valid_price()


def usable_ticks(ticks: DataFrame) -> DataFrame:
    """Return the valid ticks, with their ``date`` and scaled ``price``.

    Redelivered ticks are kept: many consumers tolerate them, and deduplication costs a shuffle.
    """
    return ticks.filter(is_valid_tick()).withColumns(
        {
            "date": F.col("quoted_at").cast("date"),
            "price": scale_price(F.col("last_price")),
        }
    )


def get_rejected_ticks(ticks: DataFrame) -> DataFrame:
    """Return the invalid ticks, each with its rejection reason."""
    reason = (
        F.when(F.isnull("symbol"), "no_symbol")
        .when(F.isnull("quoted_at"), "no_time")
        .otherwise("impossible_price")
    )
    return ticks.filter(~is_valid_tick()).select(
        F.concat_ws("/", F.lit("tick"), "tick_id").alias("origin"),
        F.col("received_at").alias("delivered_at"),
        reason.alias("reason"),
        F.to_json(F.struct("*")).alias("record"),
    )


def get_latest_ticks(ticks: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest tick per key by event time; reduced before the shuffle, so skew-safe."""
    return first_per_key(ticks, key, [F.desc(column) for column in TICK_ORDER])


def _has_valid_price() -> Column:
    price = F.col("last_price")
    return price.isNotNull() & (price > 0) & (price < PRICE_CEILING)
