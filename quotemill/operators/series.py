"""Window functions over series of unbounded size, such as raw rows with duplicates.

A window function that reads at most ``reach`` rows in either direction gives the same result on
overlapping blocks as on the full series. Skewed keys are split into such blocks.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.operators.ranking import with_position
from quotemill.operators.skew import split_skewed_keys

BLOCK_ROWS = 8192


class Series(NamedTuple):
    """Rows with their ``position`` in the series, and the window to compute over.

    After computing, filter on ``is_own`` to drop the overlap rows from adjacent blocks.
    """

    rows: DataFrame
    window: WindowSpec


SeriesBuilder = Callable[[DataFrame], Series]


def unsplit_series_builder(
    key: Sequence[str], order: Sequence[Column | str]
) -> SeriesBuilder:
    """Return a builder for non-skewed keys that keeps each series in one window partition."""

    def build_series(df: DataFrame) -> Series:
        window = Window.partitionBy(*key).orderBy(*order)
        series_cols = {
            "position": F.row_number().over(window) - 1,
            "is_own": F.lit(True),
        }
        return Series(df.withColumns(series_cols), window)

    return build_series


def apply_over_series(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    reach: int,
    compute: Callable[[DataFrame, SeriesBuilder], DataFrame],
) -> DataFrame:
    """Call ``compute(rows, build_series)`` for non-skewed and skewed keys, and union the results."""

    def build_block_series(df: DataFrame) -> Series:
        first_block, owner_block, last_block = (
            F.floor((F.col("position") + offset) / BLOCK_ROWS)
            for offset in (-reach, 0, reach)
        )
        blocks = (
            with_position(df, key, order)
            .withColumn("block", F.explode(F.sequence(first_block, last_block)))
            .withColumn("is_own", F.col("block") == owner_block)
        )
        window = Window.partitionBy(*key, "block").orderBy("position")
        return Series(blocks, window)

    non_skewed_df, skewed_df = split_skewed_keys(rows, key)
    result = compute(non_skewed_df, unsplit_series_builder(key, order))
    return (
        result
        if skewed_df is None
        else result.unionByName(compute(skewed_df, build_block_series))
    )
