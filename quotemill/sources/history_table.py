"""The quote history table, partitioned to allow pruning by either run date or quote date."""

from collections.abc import Callable, Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.functions.dates import is_between
from quotemill.sources.layers import LayeredTable

_PARTITION_EXPR = (
    "concat_ws('_', run_date, source, nvl(string(trunc(date, 'month')), 'undated'))"
)


class _Partition(NamedTuple):
    run_date: str
    source: str
    month: str


class HistoryTable(LayeredTable):
    """Raw quotes, partitioned by run date, ``source`` and quote month."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, schemas.HISTORY, "part", _PARTITION_EXPR, sort_by=["date"]
        )

    def read_runs(self, first: date = date.min, last: date = date.max) -> DataFrame:
        """Read the rows with a run date from ``first`` through ``last``."""
        return self.read(
            self._where(lambda part: str(first) <= part.run_date <= str(last))
        )

    def read_quotes(self, first: date = date.min, last: date = date.max) -> DataFrame:
        """Read quotes dated ``first`` through ``last``, without listing files in other months."""
        partitions = self._where(
            lambda part: str(first.replace(day=1)) <= part.month <= str(last)
        )
        df = self.read(partitions).filter(is_between("date", first, last))
        return df.select(schemas.column_names(schemas.QUOTE))

    def read_loaded(self, source: str, run_dates: Collection[date]) -> DataFrame:
        """Read the rows loaded from ``source`` on ``run_dates``."""
        return self.read(self._loaded(source, run_dates))

    def load(
        self, source: str, run_dates: Collection[date], df: DataFrame, regroup: bool
    ) -> None:
        """Overwrite the partitions for ``source`` and ``run_dates`` with ``df``.

        Set ``regroup`` to rebalance before writing when tasks hold rows from many months.
        """
        df = df.withColumn("source", F.lit(source))
        self._commit(
            self._regrouped(df) if regroup else df, self._loaded(source, run_dates)
        )

    def _loaded(self, source: str, run_dates: Collection[date]) -> list[str]:
        date_strings = set(map(str, run_dates))
        return self._where(
            lambda part: part.source == source and part.run_date in date_strings
        )

    def _where(self, predicate: Callable[[_Partition], bool]) -> list[str]:
        return [
            name
            for name in self.partitions()
            if predicate(_Partition(*name.split("_")))
        ]
