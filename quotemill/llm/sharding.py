"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no hash ring is stored. Adding shards
moves only the rows assigned to the new shards; no rows move between existing shards.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.llm.blocks import make_arrow_udf
from quotemill.llm.tables import read_table
from quotemill.operators.lookup import broadcast_if_small
from quotemill.operators.skew import get_shuffle_partitions

DEFAULT_NUM_SHARDS = 40
ROW_OVERHEAD_BYTES = 16

# Multiplier of the linear congruential generator used in the paper.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)
_STRIPES_PER_PARTITION = 16


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 shards, and report its shard after scaling to 41."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    doc_stats_df = read_table(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(doc_stats_df, DEFAULT_NUM_SHARDS).select(
        "row.*",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key(F.col("row.doc_id"), DEFAULT_NUM_SHARDS + 1).alias("grown_shard"),
    )


def assign_shards(
    df: DataFrame, num_shards: int, key_col: str = "doc_id", id_col: str = "doc_id"
) -> DataFrame:
    """Return each ``row`` as a struct, with its ``shard`` and a contiguous, zero-based ``slot``.

    Slots are ordered by the hash of ``id_col``, giving each shard a deterministic shuffled order.
    Each shard is split into hash ranges (stripes) whose row counts are computed first. This lets
    many tasks number one shard in parallel, even if a hot key, such as a source, dominates it.

    Null is treated as a regular key. Rows with the same id are ordered by a hash of the full row,
    and duplicate rows each get their own slot. Empty input returns no rows.
    """
    shard = shard_for_key(F.col(key_col), num_shards)
    stripe_bits = math.ceil(
        _STRIPES_PER_PARTITION * get_shuffle_partitions(df) / num_shards
    ).bit_length()
    sharded_df = df.select(
        F.struct("*").alias("row"),
        shard.alias("shard"),
        F.xxhash64(id_col, F.lit(1)).alias("lot"),
    ).withColumn("stripe", F.shiftright("lot", 64 - stripe_bits))
    stripe_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("stripe")
    ) - F.col("count")
    offsets_df = (
        sharded_df.groupBy("shard", "stripe")
        .count()
        .withColumn("first_slot", stripe_offset)
    )
    stripe_window = Window.partitionBy("shard", "stripe").orderBy(
        "lot", F.xxhash64(F.col("row").cast("string"))
    )
    slot = F.col("first_slot") + F.row_number().over(stripe_window) - 1
    joined_df = sharded_df.join(
        broadcast_if_small(offsets_df, num_shards << stripe_bits), ["shard", "stripe"]
    )
    return joined_df.select("row", "shard", slot.alias("slot"))


def write_shards(
    df: DataFrame, output_dir: str, num_shards: int, key_col: str = "doc_id"
) -> None:
    """Write ``df`` to a new ``output_dir`` as Parquet, partitioned by shard and sorted by slot."""
    sharded_df = assign_shards(df, num_shards, key_col).repartitionByRange(
        "shard", "slot"
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def find_moved_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key_col: str = "doc_id"
) -> DataFrame:
    """Return each ``row`` that moves from ``shard`` to ``grown_shard`` when shards are added."""
    return df.select(
        F.struct("*").alias("row"),
        shard_for_key(F.col(key_col), num_shards).alias("shard"),
        shard_for_key(F.col(key_col), new_num_shards).alias("grown_shard"),
    ).filter(F.col("shard") != F.col("grown_shard"))


def shard_for_key(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard id for a key of any type."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")

    def compute_shard_ids(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    return make_arrow_udf(compute_shard_ids, "int")(F.xxhash64(key))


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Compute a vectorised jump hash, advancing each key until its next jump is out of range."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        keys = keys * _LCG_MULTIPLIER + np.uint64(1)
        targets = (shard_ids[active_indices] + 1) * (2.0**31 / ((keys >> 33) + 1))
        in_range = targets < num_shards
        active_indices = active_indices[in_range]
        keys = keys[in_range]
        shard_ids[active_indices] = targets[in_range]
    return shard_ids
