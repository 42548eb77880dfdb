"""Date-partitioned state tables for the tick streaming jobs."""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quotemill.functions.times import epoch_seconds
from quotemill.operators.history import get_latest_before
from quotemill.operators.lookup import Lookup
from quotemill.sources.files import FileSystem
from quotemill.sources.table import DatePartitionedTable
from quotemill.sources.warehouse import Warehouse


def arrival_second() -> Column:
    """Return a tick's original arrival time in epoch seconds, to enable Parquet data skipping."""
    return epoch_seconds(F.col("received_at")).cast("bigint").alias("arrival_second")


class TickLog:
    """Deduplication log of the ticks a job has received, partitioned by date and batch.

    A redelivered tick is an exact duplicate, including its date and original arrival time. Each
    batch therefore reads only its own dates and skips files that end before its earliest arrival.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self._spark = warehouse.spark
        self._path = f"{warehouse.root}/tick_logs/{name}"
        self._files = FileSystem(self._spark, self._path)

    def first_deliveries(self, ticks: DataFrame, batch_id: str) -> DataFrame:
        """Log ``ticks`` and return the distinct ones not seen in any other batch.

        The input is evaluated only to write the log and must include the ``arrival_second()``
        column. Retrying the latest batch returns the same result.
        """
        metrics = Observation()
        distinct_df = ticks.distinct().observe(
            metrics,
            F.collect_set("date").alias("days"),
            F.min("arrival_second").alias("earliest"),
        )
        writer = distinct_df.withColumn("batch", F.lit(batch_id)).write.partitionBy(
            "date", "batch"
        )
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self._path
        )
        log_df = self._read(ticks, metrics.get["days"])
        is_current = F.col("batch") == batch_id
        batch_df = log_df.filter(is_current).drop("batch")
        is_candidate = ~is_current & (
            F.col("arrival_second") >= metrics.get["earliest"]
        )
        seen_ids = log_df.filter(is_candidate).select("tick_id")
        if seen_ids.isEmpty():
            return batch_df
        duplicate_ids = seen_ids.join(
            batch_df.select("tick_id").distinct(), "tick_id"
        ).distinct()
        new_ticks = batch_df.join(
            Lookup.of(duplicate_ids, ["tick_id"]).rows, "tick_id", "anti"
        )
        return new_ticks.select(batch_df.columns)

    def _read(self, template_df: DataFrame, days: Collection[date]) -> DataFrame:
        schema_df = template_df.withColumn("batch", F.lit(""))
        partitions = set(self._files.children(self._path)) & {
            f"date={day}" for day in days
        }
        if not partitions:
            return schema_df.limit(0)
        reader = self._spark.read.schema(schema_df.schema).option(
            "basePath", self._path
        )
        return reader.parquet(
            *(f"{self._path}/{partition}" for partition in sorted(partitions))
        )


class DailyBaselines:
    """Baseline values per day and symbol, taken from the latest stored row before that day.

    A day's baselines are snapshotted from the history when its first tick arrives, so all of that
    day's ticks use the same values and later batches do not need to read the history.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        rows: Callable[[], DataFrame],
    ):
        self._table = DatePartitionedTable(
            warehouse.spark, f"{warehouse.root}/baselines/{name}", schema
        )
        self._rows = rows

    def on(self, days: Collection[date]) -> DataFrame:
        """Return the baselines for ``days``, keyed by symbol and date, creating missing ones."""
        existing_partitions = set(self._table.partitions())
        new_days = [day for day in days if str(day) not in existing_partitions]
        if new_days:
            history_df = self._rows().select(self._table.columns)
            self._table.replace_days(new_days, get_latest_before(history_df, new_days))
        return self._table.read_days(days)
