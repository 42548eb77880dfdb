"""Pairwise return correlations and co-movement groups for symbols that share a watchlist.

Every pair in a watchlist is part of the output, so the pair count cannot be reduced, but pairs are
never generated by a self-join. Each list is partitioned into blocks of symbols, and each pair of
blocks forms a tile that one task correlates with a few matrix multiplications. This distributes a
list of any size across the cluster.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.components import connected_components
from quotemill.operators.history import load_sessions
from quotemill.operators.membership import get_current_members
from quotemill.operators.return_vectors import pack_returns, unpack_returns
from quotemill.operators.skew import get_shuffle_partitions, salted_join
from quotemill.sources.inputs import WATCHLISTS
from quotemill.sources.scratch import materialize

MIN_COMMON_DATES = 60
MIN_EDGE_CORRELATION = 0.7
SYMBOLS_PER_BLOCK = 256

_TILE_KEY = ["list_id", "low_block", "high_block"]
_PAIR_SCHEMA = "one string, other string, common_dates bigint, correlation double"

# Below this fraction of the sum of squares, cancellation makes a one-pass variance unreliable.
_CANCELLATION_TOLERANCE = 1e-4


def correlate_members(
    sessions_df: DataFrame,
    members_df: DataFrame,
    at_least: float | None = None,
    block_symbols: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Compute the Pearson correlation over common dates for each symbol pair sharing a watchlist.

    If ``at_least`` is set, pairs below it are filtered out within each tile, before the shuffle.
    """

    def correlate_group(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        _, low_block, high_block = (part.as_py() for part in key)
        return _correlate_tile(tile, low_block, high_block, at_least)

    returns_df = pack_returns(sessions_df).where(F.size("dates") >= MIN_COMMON_DATES)
    tiled_df = materialize(_assign_tiles(members_df, block_symbols))
    pairs_df = (
        salted_join(tiled_df, returns_df, ["symbol"], weight=block_symbols)
        .repartition(get_shuffle_partitions(members_df), *_TILE_KEY)
        .groupBy(_TILE_KEY)
        .applyInArrow(correlate_group, _PAIR_SCHEMA)
    )
    return pairs_df.groupBy(
        F.least("one", "other").alias("symbol_a"),
        F.greatest("one", "other").alias("symbol_b"),
    ).agg(
        F.count("*").alias("shared_lists"),
        F.max("common_dates").alias("common_dates"),
        F.max("correlation").alias("correlation"),
    )


def assign_connected_components(
    members_df: DataFrame, pairs_df: DataFrame
) -> DataFrame:
    """Return each member symbol's connected component and degree in the ``pairs_df`` graph."""
    edges_df = materialize(
        pairs_df.select(F.col("symbol_a").alias("a"), F.col("symbol_b").alias("b"))
    )
    endpoints_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("symbol"), F.lit(1).alias("links")
    )
    symbols_df = materialize(
        endpoints_df.union(members_df.select("symbol", F.lit(0)))
        .groupBy("symbol")
        .agg(F.sum("links").alias("links"))
        .join(
            connected_components(edges_df).toDF("symbol", "component"), "symbol", "left"
        )
        .withColumn("component", F.coalesce("component", "symbol"))
    )
    components_df = symbols_df.groupBy("component").agg(
        F.min("symbol").alias("group_symbol"), F.count("*").alias("group_size")
    )
    return salted_join(symbols_df, components_df, ["component"]).select(
        "symbol", "group_symbol", "group_size", "links"
    )


def _assign_tiles(members_df: DataFrame, block_symbols: int) -> DataFrame:
    """Assign each member to a ``block`` and replicate it to every tile containing that block."""
    large_lists_df = (
        members_df.groupBy("list_id")
        .agg(F.ceil(F.count("*") / block_symbols).alias("blocks"))
        .where(F.col("blocks") > 1)
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    return (
        members_df.join(large_lists_df, "list_id", "left")
        .withColumn("block", F.pmod(F.xxhash64("symbol"), num_blocks))
        .repartition("list_id", "block")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .select(
            "list_id",
            "symbol",
            "block",
            F.least("block", "partner").alias("low_block"),
            F.greatest("block", "partner").alias("high_block"),
        )
    )


def _correlate_tile(
    tile: pa.Table, low_block: int, high_block: int, at_least: float | None
) -> pa.Table:
    returns = unpack_returns(tile)
    block_ids = tile["block"].to_numpy()
    low_indices = np.flatnonzero(block_ids == low_block)
    high_indices = np.flatnonzero(block_ids == high_block)
    common_counts, correlation = _correlate_rows(
        returns[low_indices], returns[high_indices]
    )
    pair_mask = common_counts >= MIN_COMMON_DATES
    if low_block == high_block:
        pair_mask = np.triu(pair_mask, 1)
    if at_least is not None:
        pair_mask &= correlation >= at_least
    rows, columns = np.nonzero(pair_mask)
    return pa.table(
        {
            "one": tile["symbol"].take(low_indices[rows]),
            "other": tile["symbol"].take(high_indices[columns]),
            "common_dates": common_counts[pair_mask].astype(np.int64),
            "correlation": pa.array(correlation[pair_mask], from_pandas=True),
        }
    )


def _correlate_rows(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each pair of left and right rows, the number of columns where neither is NaN and
    the correlation over those columns. The correlation is NaN if either row is constant.
    """
    x, y = np.nan_to_num(left), np.nan_to_num(right).T
    has_x = np.isfinite(left).astype(float)
    has_y = np.isfinite(right).astype(float).T
    common_counts = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    sum_sq_x = x**2 @ has_y
    sum_sq_y = has_x @ y**2
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / common_counts
        sq_dev_y = sum_sq_y - sum_y**2 / common_counts
        correlation = (x @ y - sum_x * sum_y / common_counts) / np.sqrt(
            sq_dev_x * sq_dev_y
        )
    is_unstable = (sq_dev_x < _CANCELLATION_TOLERANCE * sum_sq_x) | (
        sq_dev_y < _CANCELLATION_TOLERANCE * sum_sq_y
    )
    for row, column in np.argwhere(is_unstable & (common_counts >= MIN_COMMON_DATES)):
        pair = np.stack([left[row], right[column]])
        pair = pair[:, np.isfinite(pair).all(axis=0)]
        correlation[row, column] = (
            np.corrcoef(pair)[0, 1] if np.ptp(pair, axis=1).all() else np.nan
        )
    return common_counts, np.clip(correlation, -1, 1)


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the daily returns of every pair of symbols that share a watchlist."""
    members_df = get_current_members(WATCHLISTS.read(spark, data_dir))
    return correlate_members(load_sessions(spark, data_dir), members_df)


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group watchlist symbols into connected components linked by strongly correlated returns."""
    members_df = get_current_members(WATCHLISTS.read(spark, data_dir))
    pairs_df = correlate_members(
        load_sessions(spark, data_dir), members_df, at_least=MIN_EDGE_CORRELATION
    )
    return assign_connected_components(members_df, pairs_df)
