"""Moving averages at a constant cost per row, and exact comparisons between them.

Spark recomputes a sliding window sum for every row. The difference of two running totals costs the
same for any window length, and exact totals keep an extreme bad tick from corrupting the rows
after its frame.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from quotemill.functions.prices import SplitBigint, from_hundredths
from quotemill.operators.history import symbol_window, cumulative_window, trading_rows
from quotemill.schemas import MA_LENGTHS

_PARTS = ("high", "low", "terms")


class Mean(NamedTuple):
    """The mean of ``terms`` closes as an exact fraction. ``terms`` is null if there are none."""

    total: SplitBigint
    terms: Column

    @classmethod
    def of_close(cls) -> Self:
        """Return the current row's close as a single-term mean."""
        return cls(SplitBigint.of(F.col("close")), F.lit(1))

    @classmethod
    def trailing(cls, length: int) -> Self:
        """Return the moving average for ``length``. Requires the ``with_trailing_totals`` columns."""
        high, low, terms = (F.col(f"{part}{length}") for part in _PARTS)
        return cls(SplitBigint(high, low), F.nullifzero(terms))

    def value(self) -> Column:
        """Return the mean as a double."""
        return self.total.as_double() / self.terms

    def rounded(self) -> Column:
        """Return the mean rounded to two decimals, half away from zero."""
        return from_hundredths(self.total.as_double() * 100 / self.terms)

    def at_least(self, other: Self) -> Column:
        """Check exactly whether this mean is at or above ``other``; null if either is missing."""
        return (
            self.total.times(other.terms)
            .minus(other.total.times(self.terms))
            .as_double()
            >= 0
        )


def running_total_columns(close: Column, window: WindowSpec) -> dict[str, Column]:
    """Build the running sum and count columns for the non-null values of ``close``."""
    high, low = SplitBigint.of(F.zeroifnull(close))
    totals = (F.sum(high), F.sum(low), F.count(close))
    return {
        part: total.over(cumulative_window(window))
        for part, total in zip(_PARTS, totals, strict=True)
    }


def trailing_total_columns(
    lengths: Sequence[int], window: WindowSpec
) -> dict[str, Column]:
    """Derive totals over the current and ``length`` preceding rows from ``running_total_columns``."""
    return {
        f"{part}{length}": F.col(part) - F.lag(part, length + 1, 0).over(window)
        for part in _PARTS
        for length in lengths
    }


def with_trailing_totals(
    df: DataFrame, lengths: Sequence[int], window: WindowSpec | None = None
) -> DataFrame:
    """Add the columns required by ``Mean.trailing``, by default per symbol in date order."""
    window = window or symbol_window()
    totals_df = df.withColumns(running_total_columns(F.col("close"), window))
    return totals_df.withColumns(trailing_total_columns(lengths, window))


def with_moving_averages(df: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Add the unrounded ``ma<length>`` and an ``above<length>`` flag for a close at or above it.

    The flag is null for a null close, which counts as neither above nor below.
    """
    close = Mean.of_close()
    ma_columns = []
    for length in lengths:
        mean = Mean.trailing(length)
        ma_columns += [
            mean.value().alias(f"ma{length}"),
            close.at_least(mean).alias(f"above{length}"),
        ]
    return with_trailing_totals(df, lengths).select(*df.columns, *ma_columns)


def compute_trading_averages(
    quotes: DataFrame, lengths: Sequence[int] = MA_LENGTHS
) -> DataFrame:
    """Apply ``with_moving_averages`` to deduplicated quotes, excluding non-trading days."""
    return with_moving_averages(trading_rows(quotes), lengths)
