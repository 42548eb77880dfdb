"""Watchlist membership over the half-open interval [``added_on``, ``removed_on``)."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import date_literal
from quotemill.operators.history import preceding_window, cumulative_window
from quotemill.operators.skew import ShuffleSizing, salted_join
from quotemill.sources.scratch import materialize

MEMBER_KEY = ["list_id", "symbol"]

# Estimated daily rows joined to each membership interval; only affects partitioning.
_DAYS_PER_INTERVAL = 250


def merge_membership_intervals(watchlists: DataFrame) -> DataFrame:
    """Merge overlapping intervals per list and symbol; open intervals get a sentinel end date."""
    sentinel_end = F.date_add(date_literal(date.max), 1)
    window = Window.partitionBy(*MEMBER_KEY).orderBy("added_on")
    previous_max_end = F.max("removed_on").over(preceding_window(window))
    return (
        watchlists.groupBy(*MEMBER_KEY, "added_on")
        .agg(F.max(F.coalesce("removed_on", sentinel_end)).alias("removed_on"))
        .filter(F.col("added_on") < F.col("removed_on"))
        .withColumn("after_break", F.col("added_on") > previous_max_end)
        .withColumn("spell", F.count_if("after_break").over(cumulative_window(window)))
        .groupBy(*MEMBER_KEY, "spell")
        .agg(
            F.min("added_on").alias("added_on"), F.max("removed_on").alias("removed_on")
        )
        .drop("spell")
    )


def in_membership_interval() -> Column:
    """Return whether a row's ``date`` falls within its joined, merged membership interval."""
    return (F.col("added_on") <= F.col("date")) & (F.col("date") < F.col("removed_on"))


def join_watchlists(daily_df: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Join each daily row to every watchlist that contained its symbol on that date.

    The join is salted to handle skew from symbols that appear on many lists.
    """
    intervals = materialize(merge_membership_intervals(watchlists))
    joined = salted_join(intervals, daily_df, ["symbol"], weight=_DAYS_PER_INTERVAL)
    return joined.filter(in_membership_interval()).drop("added_on", "removed_on")


def aggregate_by_list_and_date(
    daily_df: DataFrame, watchlists: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Compute ``agg_exprs`` over the members of each list and date, ready for per-list windows.

    Aggregating by list and date first avoids skew from a list that covers the whole market.
    """
    sizing = ShuffleSizing.of(watchlists, watchlists.count() * _DAYS_PER_INTERVAL)
    members = sizing.by(join_watchlists(daily_df, watchlists), "list_id", "date")
    return sizing.by(members.groupBy("list_id", "date").agg(*agg_exprs), "list_id")


def get_current_members(watchlists: DataFrame) -> DataFrame:
    """Return the distinct list and symbol pairs with an open-ended membership interval."""
    return watchlists.filter(F.isnull("removed_on")).select(MEMBER_KEY).distinct()
