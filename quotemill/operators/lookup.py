"""Size-checked broadcast joins for lookup tables that are usually small but grow with the data."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.skew import salted_join
from quotemill.sources.scratch import materialize

# Maximum row count for broadcasting a narrow table.
BROADCAST_ROWS = 1_000_000


def is_broadcastable(row_count: int) -> bool:
    """Check whether a narrow table with this many rows is small enough to broadcast."""
    return row_count <= BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the limit; otherwise joins shuffle as usual."""
    return F.broadcast(rows) if is_broadcastable(row_count) else rows


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table, unique by ``key`` and broadcast if ``count`` is within the limit."""

    rows: DataFrame
    key: list[str]
    count: int

    @classmethod
    def of(cls, rows: DataFrame, key: list[str]) -> Self:
        """Create a lookup by materializing and counting ``rows``."""
        rows = materialize(rows)
        row_count = rows.count()
        return cls(broadcast_if_small(rows, row_count), key, row_count)

    def attach_to(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join to possibly skewed ``rows``, using a broadcast join or, if too large, a salted join."""
        if is_broadcastable(self.count):
            return rows.join(self.rows, self.key, how)
        return salted_join(rows, self.rows, self.key, how=how)

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose join key is in the lookup. The input must have no skewed keys.

        Uses an inner join, because Spark would push a semi join down to the raw rows.
        """
        return rows.join(self.rows.select(self.key), self.key).select(rows.columns)

    def narrow(self, raw_df: DataFrame) -> DataFrame:
        """Apply ``matching`` if the lookup can be broadcast; otherwise return ``raw_df`` unchanged.

        This prefilters possibly skewed data without a shuffle, reducing downstream work.
        """
        return self.matching(raw_df) if is_broadcastable(self.count) else raw_df
