"""Labels for price changes and market trends."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UPTREND = "uptrend"
DOWNTREND = "downtrend"
SIDEWAYS = "sideways"

# Minimum percentage of symbols on the same side of their moving average to count as a trend.
TREND_THRESHOLD_PERCENT = 75


def direction_label(above_count: Column, below_count: Column) -> Column:
    """Label the market trend from the counts of symbols above and below their moving average."""
    threshold = (above_count + below_count) * TREND_THRESHOLD_PERCENT
    return (
        F.when(above_count * 100 >= threshold, UPTREND)
        .when(below_count * 100 >= threshold, DOWNTREND)
        .otherwise(SIDEWAYS)
    )


def change_color(change: Column) -> Column:
    """Return the bar color for the price-change chart. Zero and null changes are green."""
    return F.when(change < 0, "red").otherwise("green")
