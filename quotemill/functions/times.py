"""Arithmetic on market wall-clock times.

``date_trunc`` and ``timestampdiff`` convert ``timestamp_ntz`` values through the session time zone,
so a daylight-saving transition can shift them. These expressions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def start_of_day(timestamp: Column) -> Column:
    """Truncate a date or timestamp to midnight, as ``timestamp_ntz``."""
    return timestamp.cast("date").cast("timestamp_ntz")


def at_minute(day: Column, minute_of_day: Column) -> Column:
    """Return the timestamp ``minute_of_day`` minutes after midnight on ``day``."""
    return start_of_day(day) + F.make_dt_interval(mins=minute_of_day.cast("int"))


def span_start(timestamp: Column, minutes: int) -> Column:
    """Return the start of the tumbling window of length ``minutes`` that contains ``timestamp``.

    As with any time window, Spark drops rows where ``timestamp`` is null.
    """
    return F.window(timestamp, f"{minutes} minutes")["start"]


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional seconds, negative if ``end`` precedes ``start``."""
    return (end - start).cast("decimal(18,6)").cast("double")


def epoch_seconds(timestamp: Column) -> Column:
    """Return wall-clock seconds since 1970-01-01."""
    return seconds_between(F.expr("TIMESTAMP_NTZ '1970-01-01'"), timestamp)
