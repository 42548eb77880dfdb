"""Market breadth: counts of symbols at or above their moving average versus below it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.trend import direction_label


def with_above_ma_flags(
    df: DataFrame, price_col: str, lengths: Sequence[int]
) -> DataFrame:
    """Add ``above<length>`` flags, true where ``price_col`` is at or above ``ma<length>``."""
    return df.withColumns(
        {f"above{n}": F.col(price_col) >= F.col(f"ma{n}") for n in lengths}
    )


def count_above_below_ma(
    df: DataFrame, lengths: Sequence[int], *daily_aggs: Column
) -> DataFrame:
    """Count the rows ``above`` and ``below`` per date and ``ma_length``, and label the ``direction``.

    A null ``above<length>`` is not counted, and results where both counts are zero are dropped.
    The extra ``daily_aggs`` are computed in the same pass and repeated for each length.
    """
    counts_by_length = (
        F.struct(
            F.lit(length).alias("ma_length"),
            F.count_if(F.col(f"above{length}")).alias("above"),
            F.count_if(~F.col(f"above{length}")).alias("below"),
        )
        for length in lengths
    )
    above, below = F.col("above"), F.col("below")
    return (
        df.groupBy("date")
        .agg(F.array(*counts_by_length).alias("sides"), *daily_aggs)
        .select("*", F.inline("sides"))
        .drop("sides")
        .filter(above + below > 0)
        .withColumn("direction", direction_label(above, below))
    )
