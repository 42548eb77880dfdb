"""Fact rows: trading rows enriched with three moving averages and five price changes.

Both use row offsets, not date ranges. Averages exclude non-trading days. Price changes include
them, so offsets equal calendar days as long as there are no gaps; each missing day shifts the base
date of the longer horizons back by one.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from quotemill.functions.prices import stored_percent_change
from quotemill.operators.averages import (
    Mean,
    running_total_columns,
    trailing_total_columns,
)
from quotemill.operators.history import (
    symbol_window,
    is_trading,
    cumulative_window,
    trading_rows,
)
from quotemill.schemas import CHANGE_HORIZONS, MA_LENGTHS, QUOTE_KEY


def enrich(quotes: DataFrame) -> DataFrame:
    """Build fact rows from deduplicated quotes, using one sort per symbol and no joins."""
    window = symbol_window()
    totals = running_total_columns(F.when(is_trading(), F.col("close")), window)
    df = trading_rows(quotes.withColumns({**lookback_columns(window), **totals}))
    df = df.withColumns(trailing_total_columns(MA_LENGTHS, window))
    return df.select(
        *QUOTE_KEY, "close", "volume", *average_columns(), *change_columns()
    )


def lookback_columns(window: WindowSpec) -> dict[str, Column]:
    """Build the columns from which ``change_columns`` selects its base prices."""
    return {
        "rows_before": F.row_number().over(window) - 1,
        "first_close": F.first("close").over(cumulative_window(window)),
        **{
            f"back{offset}": F.lag("close", offset).over(window)
            for offset in CHANGE_HORIZONS.values()
        },
    }


def average_columns() -> list[Column]:
    """Build the three moving averages from ``trailing_total_columns``, rounded for storage."""
    return [
        Mean.trailing(length).rounded().alias(f"ma{length}") for length in MA_LENGTHS
    ]


def change_columns() -> list[Column]:
    """Build each horizon's percent change from its lagged close, or the first close if too few rows."""
    changes = []
    for horizon, offset in CHANGE_HORIZONS.items():
        base_close = F.expr(f"if(rows_before >= {offset}, back{offset}, first_close)")
        change = stored_percent_change(F.col("close"), base_close)
        changes.append(change.alias(f"price_change_in_{horizon}"))
    return changes
