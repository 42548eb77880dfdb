"""Corporate actions: deduplicate notices and assign each to the session it takes effect on."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.operators.history import symbol_window
from quotemill.operators.skew import first_per_key


def with_corporate_actions(sessions: DataFrame, notices: DataFrame) -> DataFrame:
    """Add the actions with an ex-date after a symbol's previous session, up to and including this one.

    Adds ``splits``, as pairs of ``new_shares`` and ``old_shares``; their combined
    ``announced_ratio``, null if there are none; and the total dividend as ``payout``. Only the
    latest notice per symbol and ex-date is kept, so each symbol's array is bounded by the number
    of dates.

    Apply ``symbol_window`` functions before this step; afterwards they require another sort.
    """
    dedup_key = ["symbol", "ex_date"]
    latest_notices = first_per_key(
        notices.dropna(subset=dedup_key), dedup_key, [F.desc("notice_id")]
    )
    notice = F.struct("ex_date", "new_shares", "old_shares", "dividend")
    notices_by_symbol = latest_notices.groupBy("symbol").agg(
        F.sort_array(F.collect_list(notice)).alias("notices")
    )

    def is_effective(action: Column) -> Column:
        return (action.ex_date > F.col("previous_date")) & (
            action.ex_date <= F.col("date")
        )

    def add_dividend(total: Column, action: Column) -> Column:
        return total + F.greatest(action.dividend, F.lit(0))

    effective_actions = F.filter(F.coalesce("notices", F.array()), is_effective)
    splits = F.filter(
        effective_actions,
        lambda action: (action.new_shares > 0) & (action.old_shares > 0),
    )
    split_ratio = F.aggregate(
        "splits",
        F.lit(1.0),
        lambda acc, split: acc * split.new_shares / split.old_shares,
    )
    return (
        sessions.withColumn("previous_date", F.lag("date").over(symbol_window()))
        .join(notices_by_symbol, "symbol", "left")
        .withColumns(
            {
                "splits": splits,
                "payout": F.aggregate(effective_actions, F.lit(0.0), add_dividend),
            }
        )
        .withColumn("announced_ratio", F.when(F.size("splits") > 0, split_ratio))
        .drop("notices")
    )
