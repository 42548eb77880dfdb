"""Check the stored history for invalid values, wrong tags and holidays stored as trading days."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.dates import dayoff_tag, is_weekend
from quotemill.functions.hashing import fingerprint, has_multiple_values
from quotemill.operators.history import symbol_window, is_trading, load_quotes
from quotemill.operators.reshape import explode_variants
from quotemill.schemas import DAY_OFF, QUOTE_KEY
from quotemill.sources.inputs import HISTORY

# A weekday is a holiday if at least this percentage of symbols repeat the previous day's quote.
HOLIDAY_REPEAT_PERCENT = 90

_PLAIN_SYMBOL_PATTERN = r"\A[A-Z0-9]+\z"


def profile_history(history: DataFrame) -> DataFrame:
    """Count the raw history's rows and symbols with each data quality issue, per date."""
    conditions = {
        "row_count": F.lit(True),
        "null_symbols": F.isnull("symbol"),
        "null_closes": F.isnull("close"),
        "null_volumes": F.isnull("volume"),
        "bad_closes": F.col("close") <= 0,
        "bad_volumes": F.col("volume") < 0,
        "odd_symbols": ~F.col("symbol").rlike(_PLAIN_SYMBOL_PATTERN),
        "mistagged": F.isnotnull("date") & (F.col("dayoff") != dayoff_tag("date")),
    }
    row_counts = history.groupBy("date").agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    symbol_counts = (
        history.filter(F.isnotnull("symbol"))
        .withColumn("values", fingerprint("close", "volume", "dayoff"))
        .groupBy(QUOTE_KEY)
        .agg(
            F.count("*").alias("copies"),
            has_multiple_values("values").alias("conflicting"),
        )
        .groupBy("date")
        .agg(
            F.count("*").alias("symbols"),
            F.count_if(F.col("copies") > 1).alias("repeated_symbols"),
            F.count_if("conflicting").alias("conflicting_symbols"),
        )
    )
    counts = row_counts.unionByName(symbol_counts, allowMissingColumns=True)
    totals = (
        F.zeroifnull(F.sum(name)).alias(name) for name in counts.drop("date").columns
    )
    return counts.groupBy("date").agg(*totals)


def find_tag_problems(quotes: DataFrame) -> DataFrame:
    """Find deduplicated quotes with a tag/calendar mismatch or a price change on a day off."""
    is_day_off = F.col("dayoff") == DAY_OFF
    rules = {
        "weekend_tagged_trading": is_trading() & is_weekend("date"),
        "weekday_tagged_off": is_day_off & ~is_weekend("date"),
        "moved_on_day_off": is_day_off & (F.col("close") != F.col("previous_close")),
    }
    checks = explode_variants(
        {"problem": name, "found": rule} for name, rule in rules.items()
    )
    return (
        quotes.withColumn("previous_close", _previous_day_value("close"))
        .filter(F.greatest(*rules.values()))
        .select(*QUOTE_KEY, checks, "close", "previous_close")
        .filter("found")
        .drop("found")
    )


def find_holidays(quotes: DataFrame) -> DataFrame:
    """Find weekdays on which nearly all symbols repeat the previous day's close and volume."""
    same_close, same_volume = (
        F.col(name) == _previous_day_value(name) for name in ("close", "volume")
    )
    return (
        quotes.select(
            "date", same_close.alias("same_close"), same_volume.alias("same_volume")
        )
        .dropna()
        .filter(~is_weekend("date"))
        .groupBy("date")
        .agg(
            F.count("*").alias("compared"),
            F.count_if(F.col("same_close") & F.col("same_volume")).alias("repeats"),
        )
        .filter(F.col("repeats") * 100 >= F.col("compared") * HOLIDAY_REPEAT_PERCENT)
        .withColumn("repeat_share", F.col("repeats") / F.col("compared"))
    )


def _previous_day_value(column: str) -> Column:
    """Return the symbol's value on the previous calendar day, or null if that day is missing."""
    is_adjacent = F.datediff("date", F.lag("date").over(symbol_window())) == 1
    return F.when(is_adjacent, F.lag(column).over(symbol_window()))


def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, invalid, duplicate and mistagged values in the raw history, per date."""
    return profile_history(HISTORY.read(spark, data_dir))


def dayoff_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List quotes with an inconsistent day-off tag, one row per quote and problem."""
    return find_tag_problems(load_quotes(spark, data_dir))


def detect_market_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weekdays on which the market was closed but stale quotes were stored as trading rows."""
    return find_holidays(load_quotes(spark, data_dir))
