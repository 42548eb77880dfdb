"""Trading calendar helpers. The market trades Monday to Friday, except on the supplied holidays."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.schemas import DAY_OFF, TRADING

# Day names as stored in the date dimension, starting with Monday.
WEEKDAY_NAMES = [
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
]
WORKING_DAYS_PER_WEEK = 5


def is_weekend_day(day: date) -> bool:
    """Return whether a Python date is a Saturday or Sunday."""
    return day.weekday() >= WORKING_DAYS_PER_WEEK


def date_range(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


def date_literal(day: date) -> Column:
    """Build a date literal that is unaffected by time zone or calendar conversion."""
    return F.expr(f"DATE '{day}'")


def date_array(dates: Iterable[date]) -> Column:
    """Build a constant ``array<date>`` column."""
    return F.array_remove(F.split(F.lit(" ".join(map(str, dates))), " "), "").cast(
        "array<date>"
    )


def is_between(day: Column | str, start: date, end: date) -> Column:
    """Check whether ``day`` is between ``start`` and ``end``, inclusive."""
    date_col = F.expr(day) if isinstance(day, str) else day
    return date_col.between(date_literal(start), date_literal(end))


def is_in_dates(day: str, dates: Iterable[date]) -> Column:
    """Check whether the SQL expression ``day`` is in ``dates``, allowing predicate pushdown."""
    literals = ", ".join(f"DATE '{value}'" for value in dates)
    return F.expr(f"{day} IN ({literals})") if literals else F.lit(False)


def is_weekend(day: Column | str) -> Column:
    """Check whether a date column falls on a Saturday or Sunday."""
    return F.weekday(day) >= WORKING_DAYS_PER_WEEK


def dayoff_tag(day: str, holidays: Iterable[date] = ()) -> Column:
    """Return the ``dayoff`` value: ``DAY_OFF`` on weekends and holidays, otherwise ``TRADING``."""
    return F.when(is_weekend(day) | is_in_dates(day, holidays), DAY_OFF).otherwise(
        TRADING
    )


def weekday_name(day: Column | str) -> Column:
    """Return the lowercase English weekday name, regardless of locale."""
    return F.get(F.lit(WEEKDAY_NAMES), F.weekday(day))


def month_index(day: Column | str) -> Column:
    """Return an index that increases by one each calendar month."""
    return F.year(day) * 12 + F.month(day)


def weekdays_between(start: Column, end: Column) -> Column:
    """Count the weekdays (Monday to Friday) from ``start`` to ``end``, inclusive."""
    days_since_monday = F.datediff(end, start) + F.weekday(start) + 1
    weekdays_since_monday = F.floor(
        days_since_monday / 7
    ) * WORKING_DAYS_PER_WEEK + _cap_at_working_days(days_since_monday % 7)
    return (weekdays_since_monday - _cap_at_working_days(F.weekday(start))).cast("int")


def _cap_at_working_days(days_into_week: Column) -> Column:
    return F.least(days_into_week, F.lit(WORKING_DAYS_PER_WEEK))
