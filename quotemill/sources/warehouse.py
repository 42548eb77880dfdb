"""Storage layout and table definitions for a warehouse."""

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.functions.dates import date_literal, is_weekend_day
from quotemill.operators.corrections import apply_corrections, newest_corrections
from quotemill.operators.history import distinct_dates
from quotemill.sources import csv_formats
from quotemill.sources.day_folders import DayFolders
from quotemill.sources.history_table import HistoryTable
from quotemill.sources.layers import AggregateTable, KeyedTable
from quotemill.sources.scratch import new_scratch_path
from quotemill.sources.table import Change, DatePartitionedTable, Table

# Sentinel run date for the initial history load.
INITIAL_LOAD_DATE = date.min

# Partition value for small, single-partition tables.
SINGLE_PARTITION = "all"

# Input sources whose rejected records can be quarantined.
REJECT_SOURCES = ("board", "deliveries", "drops", "history", "late_quotes", "ticks")


class Warehouse:
    """All datasets under ``root``. ``period`` is the partition granularity of new quote tables.

    ``drops`` overrides the location of the daily folders where a crawler delivers CSV files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        period: str = "day",
        drops: str | None = None,
    ):
        self.spark = spark
        self.root = root = root.rstrip("/")
        self.period = period
        self.extracted = DayFolders(
            spark, f"{root}/drops/extracted", csv_formats.EXTRACTED_DROP
        )
        self.delivered = DayFolders(
            spark, drops or f"{root}/drops/delivered", csv_formats.DELIVERED_DROP
        )
        # Each source overwrites only its own history rows, so each location needs a distinct name.
        self.delivered_source = "crawled" if drops else "delivered"
        self.processed = DayFolders(spark, f"{root}/processed", csv_formats.PROCESSED)
        self.history = HistoryTable(spark, f"{root}/history")
        self.quotes = self.dated_table("quotes", schemas.COMPACT_QUOTE)
        self.corrections = self.folded_table(
            "corrections", schemas.CORRECTION, newest_corrections
        )
        self.data_fact = KeyedTable(
            spark,
            f"{root}/data_fact",
            schemas.FACT,
            "date",
            period,
            key=schemas.QUOTE_KEY,
        )
        self.date_dim = Table(
            spark, f"{root}/date_dim", schemas.DATE_DIM, "of_year", "year(date)"
        )
        self.symbol_dim = Table(
            spark, f"{root}/symbol_dim", schemas.SYMBOL_DIM, "part", "status"
        )
        self.holidays = self._small_table("holidays", "date date")
        self.runs = DatePartitionedTable(
            spark, f"{root}/runs", schemas.RUN, "run_date", "month"
        )
        self.stale = self._small_table("stale", schemas.STALE_SYMBOL)

    def dated_table(
        self, name: str, schema: str, date_column: str = "date"
    ) -> DatePartitionedTable:
        """Return a date-partitioned table in this warehouse."""
        return DatePartitionedTable(
            self.spark, f"{self.root}/{name}", schema, date_column, self.period
        )

    def folded_table(
        self, name: str, schema: str, merge_fn: Change, date_column: str = "date"
    ) -> AggregateTable:
        """Return a date-partitioned table of partial aggregates, combined by ``merge_fn``."""
        path = f"{self.root}/{name}"
        return AggregateTable(
            self.spark, path, schema, date_column, self.period, fold=merge_fn
        )

    def open_history(self, snapshot: DataFrame) -> None:
        """Load the initial history snapshot, which precedes the first daily run, unchanged."""
        initial_df = snapshot.withColumn("run_date", date_literal(INITIAL_LOAD_DATE))
        regroup = self.history.needs_regrouping(
            initial_df.withColumn("source", F.lit("opening"))
        )
        self.history.load("opening", [INITIAL_LOAD_DATE], initial_df, regroup)

    def history_as_of(self, run_date: date = date.max) -> DataFrame:
        """Return the full history loaded through ``run_date``, including duplicates.

        Each run stores only its incremental rows, so daily snapshots are not needed.
        """
        return self.history.read_runs(last=run_date).select(
            schemas.column_names(schemas.QUOTE)
        )

    def merged_quotes(self, start: date = date.min, end: date = date.max) -> DataFrame:
        """Return ``quotes`` with corrections applied, including ``quote_id`` and ``outcome``."""
        stored, late = (
            table.read_between(start, end) for table in (self.quotes, self.corrections)
        )
        return apply_corrections(stored, late, self.known_holidays())

    def known_holidays(self) -> list[date]:
        """Return the holidays from the last applied calendar, or an empty list if there is none."""
        return (
            distinct_dates(self.holidays.read()) if self.holidays.partitions() else []
        )

    def trading_days(self, days: Collection[date]) -> list[date]:
        """Return ``days`` excluding weekends and known holidays."""
        holidays = set(self.known_holidays())
        return [day for day in days if not is_weekend_day(day) and day not in holidays]

    @contextmanager
    def changed_days(
        self, feed: str, fingerprints: Mapping[date, int]
    ) -> Iterator[list[date]]:
        """Yield the days, of any age, whose input fingerprint differs from the last load.

        The fingerprints are committed under ``loads/`` only if the ``with`` block succeeds.
        """
        load_log = self._small_table(f"loads/{feed}", schemas.LOAD)
        loaded = dict(load_log.read().collect()) if load_log.partitions() else {}
        days = sorted(
            day for day, value in fingerprints.items() if loaded.get(day) != value
        )
        yield days
        if days:
            rows = ", ".join(
                f"('{day}', {value}L)"
                for day, value in {**loaded, **fingerprints}.items()
            )
            load_log.replace(
                [SINGLE_PARTITION],
                self.spark.sql(f"VALUES {rows}").toDF(*load_log.columns),
            )

    def create_views(self) -> None:
        """Register the current contents of the tables as temporary views for ``spark.sql``."""
        for name in "data_fact date_dim symbol_dim corrections holidays runs".split():
            getattr(self, name).read().createOrReplaceTempView(name)
        self.merged_quotes().createOrReplaceTempView("quotes")
        self.history_as_of().createOrReplaceTempView("history")
        self.rejects(*REJECT_SOURCES).createOrReplaceTempView("quarantine")

    def rejects(self, *kinds: str) -> DataFrame:
        """Return the quarantined records of the given kinds, with a ``kind`` column."""
        dfs = (
            self.quarantine(kind).read().withColumn("kind", F.lit(kind))
            for kind in kinds
        )
        return reduce(DataFrame.union, dfs)

    def quarantine(self, kind: str) -> Table:
        """Return the quarantine table for ``kind``, partitioned by rejecting day, batch or job."""
        path = f"{self.root}/quarantine/{kind}"
        return Table(self.spark, path, schemas.REJECT, "rejected_by", "scope")

    def reject(self, kind: str, scope: str, rejected_df: DataFrame) -> None:
        """Overwrite the quarantined records for the input identified by ``scope``."""
        self.quarantine(kind).replace(
            [scope], rejected_df.withColumn("scope", F.lit(scope))
        )

    def reject_by_day(
        self, kind: str, days: Collection[date], rejected_df: DataFrame, day_column: str
    ) -> None:
        """Overwrite the quarantined records for ``days``, with one scope per full day of input."""
        scoped_df = rejected_df.withColumn("scope", F.col(day_column).cast("string"))
        self.quarantine(kind).replace([str(day) for day in days], scoped_df)

    def reject_once(self, kind: str, rejected_df: DataFrame) -> None:
        """Quarantine only records with a new ``origin``, leaving existing records unchanged."""
        scoped_df = rejected_df.withColumn(
            "scope", F.date_format("delivered_at", "yyyy-MM")
        )
        self.quarantine(kind).insert_missing(scoped_df, ["origin"])

    def _small_table(self, name: str, schema: str) -> Table:
        return Table(
            self.spark, f"{self.root}/{name}", schema, "part", f"'{SINGLE_PARTITION}'"
        )


def create_warehouse(spark: SparkSession, period: str = "day") -> Warehouse:
    """Create an empty warehouse in the cluster's shared scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), period)
