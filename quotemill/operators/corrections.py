"""Validate late-arriving quotes and upsert them into the deduplicated history."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import dayoff_tag
from quotemill.operators.history import keep_first_per_day, dedup_order
from quotemill.operators.lookup import Lookup
from quotemill.operators.skew import ShuffleSizing, first_per_key
from quotemill.schemas import CORRECTION, QUOTE_KEY, column_names

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

_VALUE_COLUMNS = ("close", "volume")
_VERSION_COLUMNS = ("arrived_at", "quote_id")


def filter_valid_late_quotes(late_quotes: DataFrame) -> DataFrame:
    """Return the late quotes that have a symbol, a date and a positive close."""
    return late_quotes.filter(_reject_reason().isNull())


def get_rejected_late_quotes(late_quotes: DataFrame) -> DataFrame:
    """Return the invalid late quotes with a reject reason, deduplicating repeated deliveries."""
    invalid_df = late_quotes.filter(_reject_reason().isNotNull()).distinct()
    return invalid_df.select(
        F.concat_ws("/", F.lit("late_quote"), "quote_id").alias("origin"),
        F.col("arrived_at").alias("delivered_at"),
        _reject_reason().alias("reason"),
        F.to_json(F.struct("*")).alias("record"),
    )


def newest_corrections(late_quotes: DataFrame) -> DataFrame:
    """Return the last valid late quote to arrive per symbol and date, breaking ties by highest id."""
    newest_first = [F.desc(column) for column in _VERSION_COLUMNS]
    latest_df = first_per_key(
        filter_valid_late_quotes(late_quotes), QUOTE_KEY, newest_first
    )
    return latest_df.select(column_names(CORRECTION))


def deduplicate_with_corrections(
    quotes: DataFrame,
    sizing: ShuffleSizing,
    corrections: DataFrame,
    holidays: Collection[date] = (),
) -> DataFrame:
    """Deduplicate like ``settle_thinned``, taking close and volume from a correction if one exists.

    Corrections sort ahead of the stored rows, so a single shuffle by symbol handles both.
    A correction inherits the ``dayoff`` tag of the row it replaces.
    """
    late_df = corrections.select(*QUOTE_KEY, *_VALUE_COLUMNS).withColumns(
        {"dayoff": dayoff_tag("date", holidays), "is_late": F.lit(True)}
    )
    window = Window.partitionBy("symbol").orderBy(
        "date", F.desc("is_late"), *dedup_order()
    )
    replaces_existing = F.col("is_late") & (
        F.lead("date").over(window) == F.col("date")
    )
    tag = F.when(replaces_existing, F.lead("dayoff").over(window)).otherwise(
        F.col("dayoff")
    )
    combined_df = sizing.by(
        quotes.unionByName(late_df, allowMissingColumns=True), "symbol"
    )
    return keep_first_per_day(combined_df.withColumn("tag", tag), window).select(
        *QUOTE_KEY, *_VALUE_COLUMNS, F.col("tag").alias("dayoff")
    )


def apply_corrections(
    existing_df: DataFrame, corrections: DataFrame, holidays: Collection[date] = ()
) -> DataFrame:
    """Upsert ``corrections`` into ``existing_df``: update close and volume, and insert missing rows.

    Both inputs must be unique by symbol and date. Each output row has the ``quote_id`` of its
    correction, if any, and an ``outcome``. Existing rows are not shuffled as long as the
    corrections can be broadcast.
    """
    updates = corrections.select(
        *QUOTE_KEY, "quote_id", F.struct(*_VALUE_COLUMNS).alias("late")
    )
    updates = Lookup.of(updates, QUOTE_KEY)
    is_corrected = F.isnotnull("quote_id")
    values = {
        n: F.when(is_corrected, F.col(f"late.{n}")).otherwise(F.col(n))
        for n in _VALUE_COLUMNS
    }
    outcome = F.when(F.col("late") != F.struct(*_VALUE_COLUMNS), UPDATED).otherwise(
        UNCHANGED
    )
    updated_df = existing_df.join(updates.rows, QUOTE_KEY, "left").withColumns(
        {**values, "outcome": outcome}
    )
    inserted_df = updates.rows.join(
        updates.matching(existing_df.select(QUOTE_KEY)), QUOTE_KEY, "anti"
    ).select(
        *QUOTE_KEY,
        "late.*",
        "quote_id",
        dayoff_tag("date", holidays).alias("dayoff"),
        F.lit(INSERTED).alias("outcome"),
    )
    return updated_df.drop("late").unionByName(inserted_df, allowMissingColumns=True)


def _reject_reason() -> Column:
    return (
        F.when(F.isnull("symbol"), "no_symbol")
        .when(F.isnull("date"), "no_date")
        .when(F.isnull("close") | (F.col("close") <= 0), "no_positive_close")
    )
