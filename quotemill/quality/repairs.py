"""Detect misspelt symbols, which deduplication treats as distinct from their canonical form."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.history import deduplicate_by_symbol_date
from quotemill.operators.lookup import Lookup
from quotemill.schemas import QUOTE_KEY
from quotemill.sources.inputs import HISTORY
from quotemill.sources.scratch import materialize

_WHITESPACE_PATTERN = r"[\s\p{Z}]"


def normalise_symbol(symbol: Column | str) -> Column:
    """Remove all whitespace from a symbol and convert its ASCII letters to upper case."""
    return F.translate(
        F.regexp_replace(symbol, _WHITESPACE_PATTERN, ""),
        ascii_lowercase,
        ascii_uppercase,
    )


def find_misspellings(history: DataFrame) -> DataFrame:
    """Summarise the effect of merging each misspelt symbol's rows into the canonical symbol.

    Each row ``fills`` a gap, ``agrees`` with the canonical quote or ``conflicts`` with it.
    """
    values = F.struct("close", "volume")
    misspelt = materialize(
        deduplicate_by_symbol_date(
            history.filter(F.col("symbol") != normalise_symbol("symbol"))
        ).select(
            F.col("symbol").alias("spelling"),
            normalise_symbol("symbol").alias("symbol"),
            "date",
            values.alias("stray"),
        )
    )
    key_lookup = Lookup.of(misspelt.select(QUOTE_KEY).distinct(), QUOTE_KEY)
    canonical = deduplicate_by_symbol_date(key_lookup.narrow(history)).select(
        *QUOTE_KEY, values.alias("proper")
    )
    return (
        misspelt.join(canonical, QUOTE_KEY, "left")
        .groupBy("spelling", "symbol")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_if(F.isnull("proper")).alias("fills"),
            F.count_if(F.col("stray") == F.col("proper")).alias("agrees"),
            F.count_if(F.col("stray") != F.col("proper")).alias("conflicts"),
        )
    )


def misspelt_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match padded and lower-case symbols to canonical ones and report whether merging is safe."""
    return find_misspellings(HISTORY.read(spark, data_dir))
