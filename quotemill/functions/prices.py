"""Price arithmetic that is safe for any bigint close, including erroneous outliers."""

from typing import NamedTuple, Self

from pyspark.sql import Column
from pyspark.sql import functions as F

# The price board quotes prices in thousands.
BOARD_PRICE_DIGITS = 3
BOARD_PRICE_UNIT = 10**BOARD_PRICE_DIGITS

_BIGINT_LIMIT = float(2**63)
_FRACTION_LIMIT = float(2**52)
_LOW_BITS = 32


class SplitBigint(NamedTuple):
    """An integer represented as ``high * 2**32 + low``.

    This avoids overflow and precision loss in sums and small multiples of bigints, and is
    several times faster than Spark's high-precision decimals.
    """

    high: Column
    low: Column

    @classmethod
    def of(cls, value: Column) -> Self:
        """Split a bigint into its high and low 32 bits."""
        return cls(F.shiftright(value, _LOW_BITS), value.bitwiseAND(2**_LOW_BITS - 1))

    def times(self, factor: Column | int) -> Self:
        """Multiply by a small integer."""
        return type(self)(self.high * factor, self.low * factor)

    def minus(self, other: Self) -> Self:
        """Subtract another ``SplitBigint``."""
        return type(self)(self.high - other.high, self.low - other.low)

    def as_double(self) -> Column:
        """Convert to the nearest double. The sign is always preserved."""
        return self.high * float(2**_LOW_BITS) + self.low


def scale_price(board_price: Column) -> Column:
    """Scale a board price to a stored close, returning null on bigint overflow.

    The product is computed in binary floating point and truncated, so 2.03 becomes 2029. All
    historical data was scaled this way, and new closes must compare equal to existing ones.
    """
    scaled = board_price * BOARD_PRICE_UNIT
    return F.when(F.abs(scaled) < _BIGINT_LIMIT, scaled.try_cast("bigint"))


def scale_price_exactly(price_text: Column) -> Column:
    """Scale an unsigned board price string by shifting its decimal point: 2.03 becomes 2030."""
    integer, fraction = (
        F.split_part(price_text, F.lit("."), F.lit(part)) for part in (1, 2)
    )
    return F.concat(integer, F.rpad(fraction, BOARD_PRICE_DIGITS, "0")).try_cast(
        "bigint"
    )


def from_hundredths(hundredths: Column) -> Column:
    """Convert hundredths to a value with two decimal places, rounding half away from zero.

    Spark's ``round`` allocates a BigDecimal per value, which is slow at eight values per fact row.
    """
    rounded = (hundredths + F.signum(hundredths) / 2).try_cast("bigint")
    return (
        F.when(F.abs(hundredths) < _FRACTION_LIMIT, rounded).otherwise(hundredths) / 100
    )


def percent_change(close: Column, base: Column) -> Column:
    """Return the unrounded percent change from ``base``; null for a null operand or zero base."""
    return F.try_divide(close.cast("double") - base, base) * 100


def stored_percent_change(close: Column, base: Column) -> Column:
    """Return the percent change at fact table precision: float32, then rounded to two decimals."""
    float32_change = percent_change(close, base).cast("float").cast("double")
    return from_hundredths(float32_change * 100).cast("float")


def margin_over(price: Column, base: Column, percent: int) -> Column:
    """Return ``price * 100 - base * percent`` with an exact sign: positive, zero or negative when
    ``price`` is above, at or below ``percent`` percent of ``base``."""
    return (
        SplitBigint.of(price)
        .times(100)
        .minus(SplitBigint.of(base).times(percent))
        .as_double()
    )


def clamp_non_negative(volume: Column | str) -> Column:
    """Replace null and negative volumes with 0 for summing."""
    return F.greatest(volume, F.lit(0))


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip ``value`` to ``[lower, upper]``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)
