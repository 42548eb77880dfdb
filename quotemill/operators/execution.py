"""Helpers for tuning Spark query execution. None of them affects results."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MAX_CONCURRENT_JOBS = 8


def prevent_inlining(expr: Column) -> Column:
    """Wrap ``expr`` so that downstream filters reuse its result instead of re-evaluating it.

    Predicate pushdown inlines a projection's expressions into the filter, which can make a parser
    run many times per row. Filters on a generator's output are not pushed down.
    """
    return F.explode(F.array(expr))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that is expensive to parse if it has too few partitions for the cluster."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> None:
    """Run independent jobs concurrently, wait for all to finish, then propagate any failure."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    for future in futures:
        future.result()
