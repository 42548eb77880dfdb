"""Latency, cardinality and skew metrics for the live feed, all using map-side aggregation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.times import start_of_day, seconds_between, span_start
from quotemill.operators.reshape import explode_variants
from quotemill.operators.ticks import usable_ticks
from quotemill.sources.inputs import TICKS

DELAY_QUANTILES = {"p50": 0.5, "p99": 0.99, "p999": 0.999}

# The relative rank error of a quantile is at most 1 / DELAY_ACCURACY.
DELAY_ACCURACY = 5_000

# 2**14 registers give distinct counts a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14

# A symbol is a heavy hitter if it has at least 1 / HEAVY_HITTER_DIVISOR of a day's rows.
HEAVY_HITTER_DIVISOR = 500


def compute_hourly_delay(ticks: DataFrame) -> DataFrame:
    """Compute the exact count, maximum delay (seconds) and approximate delay quantiles per hour."""
    quoted_at = F.col("quoted_at")
    delay = seconds_between(quoted_at, F.col("received_at"))
    quantiles = F.percentile_approx(
        "delay", list(DELAY_QUANTILES.values()), DELAY_ACCURACY
    )
    return (
        ticks.filter(quoted_at.isNotNull())
        .select("tick_id", quoted_at, "received_at")
        .distinct()
        .select(span_start(quoted_at, 60).alias("hour_start"), delay.alias("delay"))
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("ticks"),
            F.max("delay").alias("max_delay"),
            quantiles.alias("all"),
        )
        .withColumns(
            {name: F.get("all", index) for index, name in enumerate(DELAY_QUANTILES)}
        )
        .drop("all")
    )


def estimate_distinct_by_period(ticks: DataFrame) -> DataFrame:
    """Estimate the number of distinct symbols and price levels per hour, day and week.

    HyperLogLog sketches are built once at hourly grain, then merged for days and weeks.
    """
    hash_cols = {
        "symbols": F.xxhash64("symbol"),
        "price_levels": F.xxhash64("symbol", "last_price"),
    }
    hour = F.col("hour")
    week_start = F.trunc(hour.cast("date"), "week")
    starts = {"hour": hour, "day": start_of_day(hour), "week": start_of_day(week_start)}

    def estimate_cardinality(sketch_col: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_col)).alias(sketch_col)

    periods = explode_variants(
        {"grain": grain, "period_start": ts} for grain, ts in starts.items()
    )
    return (
        usable_ticks(ticks)
        .select(
            span_start(F.col("quoted_at"), 60).alias("hour"),
            *(hash_col.alias(name) for name, hash_col in hash_cols.items()),
        )
        .groupBy(hour)
        .agg(
            *(F.hll_sketch_agg(name, HLL_LG_CONFIG_K).alias(name) for name in hash_cols)
        )
        .select(periods, *hash_cols)
        .groupBy("grain", "period_start")
        .agg(*map(estimate_cardinality, hash_cols))
    )


def find_daily_heavy_hitters(ticks: DataFrame) -> DataFrame:
    """Return the symbols that account for at least 0.2% of the rows received on a day.

    Partial aggregation reduces the ticks to one row per symbol and task, so the counts can be
    exact. The daily totals have one row per date and are broadcast.
    """
    counts = (
        ticks.filter(F.isnotnull("symbol"))
        .groupBy(F.col("received_at").cast("date").alias("date"), "symbol")
        .agg(F.count("*").alias("estimated_rows"))
    )
    daily_totals = counts.groupBy("date").agg(F.sum("estimated_rows").alias("day_rows"))
    is_heavy_hitter = F.col("estimated_rows") * HEAVY_HITTER_DIVISOR >= F.col(
        "day_rows"
    )
    return counts.join(F.broadcast(daily_totals), "date").filter(is_heavy_hitter)


def approx_feed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tick arrival latency, to decide how long live jobs should wait for late data."""
    return compute_hourly_delay(TICKS.read(spark, data_dir))


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's distinct symbol and price level counts per hour, day and week."""
    return estimate_distinct_by_period(TICKS.read(spark, data_dir))


def approx_busiest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the symbols that put the most load on the live feed each day."""
    return find_daily_heavy_hitters(TICKS.read(spark, data_dir))
