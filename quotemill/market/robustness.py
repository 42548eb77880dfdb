"""Sensitivity of market direction to data quality issues: stale quotes and late corrections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.trend import direction_label
from quotemill.market.direction import compute_daily_direction
from quotemill.operators.averages import compute_trading_averages
from quotemill.operators.breadth import count_above_below_ma
from quotemill.operators.corrections import (
    newest_corrections,
    deduplicate_with_corrections,
)
from quotemill.operators.history import (
    symbol_window,
    load_quotes,
    settle_thinned,
    thin_out,
)
from quotemill.schemas import MA_LENGTHS
from quotemill.sources.inputs import HISTORY, LATE_QUOTES

_DIRECTION_KEY = ["date", "ma_length"]
_DIRECTION_COLUMNS = ("above", "below", "direction")


def compare_traded_direction(quotes: DataFrame) -> DataFrame:
    """Compare each date's direction with the direction computed from traded symbols only.

    A symbol traded if its volume is positive and its quote differs from the previous trading row.
    ``traded_direction`` is null when no symbol traded, such as on a holiday.
    """
    quote = F.struct("close", "volume")
    is_traded = (F.col("volume") > 0) & ~quote.eqNullSafe(
        F.lag(quote).over(symbol_window())
    )

    def count_traded_breadth(ma_length: int) -> Column:
        is_above = F.when(F.col("traded"), F.col(f"above{ma_length}"))
        return F.struct(
            F.count_if(is_above).alias("above"), F.count_if(~is_above).alias("below")
        )

    counts = F.map_from_arrays(
        F.lit(list(MA_LENGTHS)), F.array(*map(count_traded_breadth, MA_LENGTHS))
    )
    quotes_with_ma = compute_trading_averages(quotes).withColumn("traded", is_traded)
    above, below = (
        F.col("traded")[F.col("ma_length")][field] for field in ("above", "below")
    )
    return count_above_below_ma(
        quotes_with_ma, MA_LENGTHS, counts.alias("traded")
    ).select(
        *_DIRECTION_KEY,
        *_DIRECTION_COLUMNS,
        above.alias("traded_above"),
        below.alias("traded_below"),
        F.when(above + below > 0, direction_label(above, below)).alias(
            "traded_direction"
        ),
    )


def find_revised_directions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two ``compute_daily_direction`` results and return the rows whose counts changed."""
    old_df, new_df = (
        df.select(*_DIRECTION_KEY, F.struct(*_DIRECTION_COLUMNS).alias(version))
        for version, df in {"before": before, "after": after}.items()
    )
    value_cols = (
        F.col(f"{version}.{name}").alias(f"{name}_{version}")
        for version in ("before", "after")
        for name in _DIRECTION_COLUMNS
    )
    direction_changed = ~F.col("before.direction").eqNullSafe(F.col("after.direction"))
    return (
        old_df.join(new_df, _DIRECTION_KEY, "full")
        .filter(~F.col("before").eqNullSafe(F.col("after")))
        .select(*_DIRECTION_KEY, *value_cols, direction_changed.alias("flipped"))
    )


def traded_market_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute market direction excluding holidays and stale quotes, which bias it upward."""
    return compare_traded_direction(load_quotes(spark, data_dir))


def direction_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates whose breadth is revised by late quotes, and flag direction changes."""
    history = thin_out(HISTORY.read(spark, data_dir))
    corrections = newest_corrections(LATE_QUOTES.read(spark, data_dir))
    corrected = deduplicate_with_corrections(*history, corrections)
    return find_revised_directions(
        compute_daily_direction(settle_thinned(*history)),
        compute_daily_direction(corrected),
    )
