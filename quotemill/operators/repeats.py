"""Fact rows computed from the stored history without deduplicating it first.

Averages and changes are computed separately and joined on symbol and date, so a day stored twice
yields four rows. This fan-out is intentional: it reproduces the contents of legacy warehouses.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.averages import with_trailing_totals
from quotemill.operators.enrich import average_columns, change_columns, lookback_columns
from quotemill.operators.history import has_key, trading_rows
from quotemill.operators.lookup import Lookup
from quotemill.operators.series import (
    SeriesBuilder,
    apply_over_series,
    unsplit_series_builder,
)
from quotemill.operators.skew import get_shuffle_partitions
from quotemill.schemas import CHANGE_HORIZONS, MA_LENGTHS, QUOTE_KEY

# Maximum rows per side of a tile when joining a day's duplicates: up to a million pairs per tile.
TILE_ROWS = 1_000

_ORDER = ["date", "volume", "close", "dayoff", "copy_id"]
_LOOKBACK_ROWS = max(*CHANGE_HORIZONS.values(), *MA_LENGTHS)
_TILE_KEY = [*QUOTE_KEY, "tile_row", "tile_column"]

Combine = Callable[[DataFrame, DataFrame], DataFrame]


def enrich_with_duplicates(history: DataFrame) -> DataFrame:
    """Pair all of a day's averages and changes, using a tiled join for heavily duplicated symbols."""
    rows = history.filter(has_key())
    duplicate_count = F.count("*") - F.approx_count_distinct("date", rsd=0.2)
    skewed_symbols = (
        rows.groupBy("symbol")
        .agg(duplicate_count.alias("repeats"))
        .filter(f"repeats > {TILE_ROWS}")
    )
    if skewed_symbols.isEmpty():
        return _join_copartitioned(rows)

    skewed_symbols = Lookup.of(skewed_symbols.select("symbol"), ["symbol"])
    skewed_df = skewed_symbols.attach_to(rows, "left_semi")
    tile_counts = skewed_df.groupBy(QUOTE_KEY).agg(
        F.ceil(F.count("*") / TILE_ROWS).alias("tiles")
    )
    tiled = combine_join_sides(
        skewed_df, partial(_join_tiled, Lookup.of(tile_counts, QUOTE_KEY))
    )
    return _join_copartitioned(skewed_symbols.attach_to(rows, "left_anti")).unionByName(
        tiled
    )


def combine_join_sides(history: DataFrame, combine: Combine) -> DataFrame:
    """Call ``combine(averages, changes)`` separately for non-skewed and skewed symbols.

    ``averages`` holds the close, volume and averages of each trading row; ``changes`` holds the
    changes of every row. Both number a symbol's rows by ``position``.
    """
    rows = _with_copy_id(history.filter(has_key()))
    return apply_over_series(
        rows,
        ["symbol"],
        _ORDER,
        _LOOKBACK_ROWS,
        lambda df, build_series: combine(*_build_join_sides(df, build_series)),
    )


def _with_copy_id(rows: DataFrame) -> DataFrame:
    return rows.withColumn("copy_id", F.monotonically_increasing_id())


def _build_join_sides(
    rows: DataFrame, build_series: SeriesBuilder
) -> tuple[DataFrame, DataFrame]:
    trading_series = build_series(trading_rows(rows))
    full_series = build_series(rows)
    averages = with_trailing_totals(
        trading_series.rows, MA_LENGTHS, trading_series.window
    ).filter("is_own")
    changes = full_series.rows.withColumns(lookback_columns(full_series.window)).filter(
        "is_own"
    )
    return (
        averages.select(*QUOTE_KEY, "close", "volume", *average_columns(), "position"),
        changes.select(*QUOTE_KEY, *change_columns(), "position"),
    )


def _join_copartitioned(rows: DataFrame) -> DataFrame:
    averages, changes = _build_join_sides(
        rows, unsplit_series_builder(["symbol"], _ORDER[:-1])
    )
    return averages.drop("position").join(
        changes.drop("position").hint("merge"), QUOTE_KEY
    )


def _join_tiled(tiles: Lookup, averages: DataFrame, changes: DataFrame) -> DataFrame:
    def assign_tiles(df: DataFrame, split_col: str, replicate_col: str) -> DataFrame:
        return (
            tiles.attach_to(df, "inner")
            .withColumn(split_col, F.col("position") % F.col("tiles"))
            .withColumn(
                replicate_col, F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
            )
            .drop("position", "tiles")
            # An explicit partition count stops AQE from coalescing tiles by input size.
            .repartition(get_shuffle_partitions(df), *_TILE_KEY)
        )

    left = assign_tiles(averages, *_TILE_KEY[-2:])
    right = assign_tiles(changes, *reversed(_TILE_KEY[-2:]))
    return left.join(right.hint("merge"), _TILE_KEY).drop(*_TILE_KEY[-2:])
