"""Distributed ranking within groups too large for one task, such as all symbols on a date.

A window would sort each group in a single task. These operators range-partition the rows instead
and combine only one summary row per partition and group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.operators.skew import ShuffleSizing
from quotemill.sources.scratch import materialize


def range_partition(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    sizing: ShuffleSizing = ShuffleSizing(),
) -> DataFrame:
    """Sort globally; add partition ID ``slice`` and row ID ``serial``, consecutive per partition.

    ``order`` should be unique, because tied rows cannot be split across partitions. The result is
    materialized: range bounds are sampled, and all consumers must see the same bounds.
    """
    partition_args = [sizing.tasks] if sizing.tasks else []
    sorted_df = df.repartitionByRange(
        *partition_args, *group_cols, *order
    ).sortWithinPartitions(*group_cols, *order)
    return materialize(
        sorted_df.withColumns(
            {"slice": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )


def preceding_partitions_window(group_cols: Sequence[str]) -> WindowSpec:
    """Return a window over a group's earlier partitions, given one row per partition and group."""
    return (
        Window.partitionBy(*group_cols)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    sizing: ShuffleSizing = ShuffleSizing(),
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``.

    Groups may be any size, but keys must be non-null and low-cardinality, such as dates or horizons.
    Ranges are contiguous, so the broadcast offsets number at most groups plus shuffle partitions.
    """
    partitioned = range_partition(df, group_cols, order, sizing)
    preceding_count = F.coalesce(
        F.sum("size").over(preceding_partitions_window(group_cols)), F.lit(0)
    )
    offsets = (
        partitioned.groupBy(*group_cols, "slice")
        .agg(F.count("*").alias("size"), F.min("serial").alias("first_serial"))
        .select(
            *group_cols,
            "slice",
            (preceding_count - F.col("first_serial")).alias("offset"),
            F.sum("size").over(Window.partitionBy(*group_cols)).alias("group_size"),
        )
    )
    return (
        partitioned.join(F.broadcast(offsets), [*group_cols, "slice"])
        .withColumn("position", F.col("serial") + F.col("offset"))
        .drop("slice", "serial", "offset")
    )


def get_median_rows(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the middle row of each of a few large groups, or the middle two for even sizes.

    The input is scanned several times, so it should be materialized.
    """
    is_middle = F.abs(2 * F.col("position") + 1 - F.col("group_size")) <= 1
    return with_position(
        df, group_cols, order, ShuffleSizing.of(df, df.count())
    ).filter(is_middle)


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, tie_break: str
) -> DataFrame:
    """Compute the ``median`` of each of a few large groups; even sizes average the middle two."""
    median_rows = get_median_rows(
        df.select(*group_cols, value_col, tie_break), group_cols, [value_col, tie_break]
    )
    return median_rows.groupBy(*group_cols).agg(F.avg(value_col).alias("median"))
