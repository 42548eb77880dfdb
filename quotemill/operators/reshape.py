"""Reshaping rows from wide to long format."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_variants(variants: Iterable[Mapping[str, Column | int | str]]) -> Column:
    """Return a generator column with one row per variant, each mapping column names to values."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in variant.items()))
        for variant in variants
    )
    return F.inline(F.array(*structs))
