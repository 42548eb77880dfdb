"""Hash expressions for comparing rows. Aggregating hashes is much faster than full rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(*columns: str) -> Column:
    """Return a 64-bit hash of the columns and their null flags, since Spark's hash skips nulls."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def order_independent_hash(*columns: Column | str) -> Column:
    """Aggregate a group's rows into a 64-bit hash that is independent of row order."""
    return F.xxhash64(F.sum(F.xxhash64(*columns).cast("decimal(20)")))


def has_multiple_values(column: Column | str) -> Column:
    """Return an aggregate that checks whether a group has more than one distinct non-null value."""
    return F.min(column) != F.max(column)
