"""Detection and salting of skewed keys, which have too many rows for one task.

Most inputs have no skewed keys, and the skew-safe form of an operator costs an extra shuffle.
Operators therefore call ``compute_salt_counts`` first, which scans only the key columns, and apply
the skew-safe form to the skewed keys only.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from statistics import median
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A key with fewer rows than this is never worth splitting.
MIN_CROWD = 20_000
# Sorting or grouping this many narrow rows takes a few hundred megabytes.
ROWS_PER_TASK = 1_000_000
_PROBE_BUCKETS = 1024


class ShuffleSizing(NamedTuple):
    """The number of ``tasks`` for a shuffle of ``size`` rows; None lets Spark size a small shuffle.

    Spark never exceeds the session's shuffle partition count, and coalesces partitions by compressed
    size. Without an explicit count, the rows that each task must sort grow with the input.
    """

    size: int = 0
    tasks: int | None = None

    @classmethod
    def of(cls, rows: DataFrame, size: int) -> Self:
        """Compute the shuffle sizing for ``size`` rows in the session of ``rows``."""
        shuffle_partitions = get_shuffle_partitions(rows)
        cores = min(
            shuffle_partitions, rows.sparkSession.sparkContext.defaultParallelism
        )
        waves = math.ceil(size / ROWS_PER_TASK / cores)
        # Below the session's partition count, a join would reshuffle to match its other side.
        return cls(size, max(waves * cores, shuffle_partitions) if waves > 1 else None)

    def by(self, rows: DataFrame, *key: str) -> DataFrame:
        """Repartition by ``key`` if ``tasks`` is set; windows, groups and joins reuse the shuffle."""
        return rows.repartition(self.tasks, *key) if self.tasks else rows


def compute_salt_counts(
    rows: DataFrame, key: Sequence[str], weight: int = 1
) -> Column | None:
    """Return the number of salt values for each row's key, or None if no key is skewed.

    A key is skewed when it exceeds half of an average shuffle partition, so at most two keys per
    partition are ever collected. ``weight`` is the fan-out: output rows per input row.
    """
    return probe_key_skew(rows, key, weight)[0]


def probe_key_skew(
    rows: DataFrame, key: Sequence[str], weight: int = 1
) -> tuple[Column | None, ShuffleSizing]:
    """Return the ``compute_salt_counts`` result and the overall shuffle sizing from the same scan."""
    key_hash = F.xxhash64(*key)
    bucket = F.pmod(key_hash, F.lit(_PROBE_BUCKETS))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    sizing = ShuffleSizing.of(rows, total_rows * weight)
    threshold = max(
        MIN_CROWD / weight,
        total_rows / (sizing.tasks or get_shuffle_partitions(rows)) / 2,
    )
    # Use the median: one very large key would inflate the mean and mask smaller skewed keys.
    median_size = median(
        bucket_sizes.get(bucket_id, 0) for bucket_id in range(_PROBE_BUCKETS)
    )
    skewed_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size - median_size > threshold
    ]
    if not skewed_buckets:
        return None, sizing

    key_sizes = rows.filter(bucket.isin(skewed_buckets)).groupBy(key_hash).count()
    hashes_by_salt_count = defaultdict(list)
    for skewed_hash, size in key_sizes.filter(F.col("count") > threshold).collect():
        hashes_by_salt_count[2 ** math.ceil(math.log2(2 * size / threshold))].append(
            skewed_hash
        )
    if not hashes_by_salt_count:
        return None, sizing
    cases = (
        F.when(key_hash.isin(hashes), salt_count)
        for salt_count, hashes in hashes_by_salt_count.items()
    )
    return F.coalesce(*cases, F.lit(1)), sizing


def split_skewed_keys(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into non-skewed and skewed keys; the latter is None if there is no skew."""
    salt_count = compute_salt_counts(rows, key)
    if salt_count is None:
        return rows, None
    return rows.filter(salt_count == 1), rows.filter(salt_count > 1)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: list[str],
    weight: int = 1,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join on a key that may be skewed in ``left`` but is bounded in ``right``.

    Skewed keys are salted, and only their rows in ``right`` are replicated. The salt hashes the row
    and its input partition, so duplicates are distributed too and task retries get the same salts.
    """
    salt_count, sizing = probe_key_skew(left, key, weight)
    if salt_count is None:
        return left.join(right, key, how)
    salted = left.withColumn(
        "salt", F.pmod(F.hash(*left.columns, F.spark_partition_id()), salt_count)
    )
    replicated = right.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return (
        sizing.by(salted, *key, "salt")
        .join(replicated, [*key, "salt"], how)
        .drop("salt")
    )


def top_n_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with their one-based rank in ``place``.

    Spark also applies this limit before the shuffle, so it is safe for skewed keys.
    """
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("place", rank).filter(F.col("place") <= n)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row per key. Safe for skewed keys."""
    return top_n_per_key(rows, key, order, 1).drop("place")


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions in the session of ``rows``."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
