"""Cross-sectional and calendar-based analyses of returns across all symbols."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import month_index
from quotemill.functions.prices import clamp_non_negative
from quotemill.operators.history import (
    symbol_window,
    distinct_dates,
    load_sessions,
    compute_daily_returns,
    filter_sessions,
    deduplicate_quotes,
    trading_rows,
    with_daily_return,
)
from quotemill.operators.ranking import exact_median, with_position
from quotemill.plans.star import add_dates
from quotemill.schemas import QUOTE_KEY
from quotemill.sources.inputs import HISTORY
from quotemill.sources.scratch import materialize
from quotemill.sources.warehouse import create_warehouse

ALL = "all"
MIN_BETA_RETURNS = 30
MOMENTUM_MONTHS = 6
QUINTILES = 5
RETURN_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# Accuracy for percentile_approx: the relative rank error is at most 1 / RETURN_ACCURACY.
RETURN_ACCURACY = 2_000


def rollup_by_calendar(sessions: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Aggregate sessions by month, year and overall, per weekday and across all weekdays.

    Pre-aggregating by symbol needs no shuffle and replaces a distinct count of symbols with a
    plain count. The date dimension has one row per day, so it is broadcast.
    """
    measures = {
        "sessions": F.count("*"),
        "up_sessions": F.count_if(F.col("daily_return") > 0),
        "total_volume": F.sum(clamp_non_negative("volume")),
        "returns": F.count("daily_return"),
        "return_sum": F.sum("daily_return"),
    }
    totals = [F.sum(name).alias(name) for name in measures]
    periods = F.array(
        F.format_string("%04d-%02d", "year", "month"),
        F.format_string("%04d", "year"),
        F.lit(ALL),
    )
    return (
        with_daily_return(sessions)
        .join(F.broadcast(date_dim.withColumn("periods", periods)), "date")
        .groupBy("symbol", "periods", "weekday")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .withColumn("period", F.explode("periods"))
        .withColumn("weekday", F.explode(F.array("weekday", F.lit(ALL))))
        .groupBy("symbol", "period", "weekday")
        .agg(*totals)
        .groupBy("period", "weekday")
        .agg(*totals, F.count("*").alias("symbols"))
        .select(
            "period",
            "weekday",
            "sessions",
            "symbols",
            "up_sessions",
            "total_volume",
            F.try_divide("return_sum", "returns").alias("mean_return"),
        )
    )


def estimate_return_quantiles(sessions: DataFrame) -> DataFrame:
    """Compute approximate return quantiles per month and overall, using mergeable sketches."""
    quantiles = list(RETURN_QUANTILES.values())
    estimates = F.percentile_approx("daily_return", quantiles, RETURN_ACCURACY)
    period = F.coalesce(F.date_format("month", "yyyy-MM"), F.lit(ALL))
    return (
        compute_daily_returns(sessions)
        .withColumn("month", F.trunc("date", "month"))
        .rollup("month")
        .agg(F.count("*").alias("observations"), estimates.alias("estimates"))
        .select(
            period.alias("period"),
            "observations",
            *(
                F.get("estimates", index).alias(name)
                for index, name in enumerate(RETURN_QUANTILES)
            ),
        )
    )


def regress_on_market(sessions: DataFrame) -> DataFrame:
    """Compute each symbol's OLS alpha, beta and correlation against the median market return."""
    returns = materialize(
        compute_daily_returns(sessions).select(*QUOTE_KEY, "daily_return")
    )
    # One row per date, so the medians can be broadcast.
    medians = F.broadcast(
        exact_median(returns, ["date"], "daily_return", tie_break="symbol")
    )
    symbol_ret = F.col("daily_return")
    market_ret = F.col("median")
    covariance = F.covar_pop(symbol_ret, market_ret)
    beta = F.try_divide(covariance, _variance(market_ret))
    return (
        returns.join(medians, "date")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("observations"),
            beta.alias("beta"),
            (F.avg(symbol_ret) - beta * F.avg(market_ret)).alias("alpha"),
            F.try_divide(
                covariance, F.sqrt(_variance(symbol_ret) * _variance(market_ret))
            ).alias("correlation"),
        )
        .filter(F.col("observations") >= MIN_BETA_RETURNS)
    )


def _variance(values: Column) -> Column:
    """Return the population variance, or null for a constant series.

    Compares min and max because floating-point error can leave the computed variance nonzero.
    """
    return F.when(F.min(values) < F.max(values), F.var_pop(values))


def compute_growth_by_momentum(sessions: DataFrame) -> DataFrame:
    """Bucket symbols into monthly quintiles by six-month growth and average next-month growth."""
    month, close = F.col("month"), F.col("close")

    def month_end_close(month_offset: int) -> Column:
        month_window = Window.partitionBy("symbol").orderBy(month)
        return F.max(close).over(month_window.rangeBetween(month_offset, month_offset))

    growth = materialize(
        sessions.withColumn("month", month_index("date"))
        .withColumn("next_month", F.lead(month).over(symbol_window()))
        .filter(~month.eqNullSafe(F.col("next_month")))
        .select(
            "symbol",
            F.trunc("date", "month").alias("month_start"),
            (close / month_end_close(-MOMENTUM_MONTHS)).alias("past"),
            (month_end_close(1) / close).alias("next"),
        )
        .filter(F.isnotnull("past"))
    )
    quintile = (
        F.floor(QUINTILES * F.col("position") / F.col("group_size")).cast("int") + 1
    )
    return (
        with_position(growth, ["month_start"], ["past", "symbol"])
        .groupBy("month_start", quintile.alias("quintile"))
        .agg(
            F.count("*").alias("symbols"),
            F.avg("past").alias("past_growth"),
            F.count("next").alias("followed"),
            F.avg("next").alias("next_growth"),
        )
    )


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise trading by year, month and day of the week, to show seasonal patterns."""
    history = HISTORY.read(spark, data_dir)
    warehouse = create_warehouse(spark)
    add_dates(warehouse, distinct_dates(trading_rows(history)))
    return rollup_by_calendar(
        filter_sessions(deduplicate_quotes(history)), warehouse.date_dim.read()
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily returns across the market, by month and overall."""
    return estimate_return_quantiles(load_sessions(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's market beta from daily returns."""
    return regress_on_market(load_sessions(spark, data_dir))


def momentum_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether symbols with the highest six-month momentum outperform in the next month."""
    return compute_growth_by_momentum(load_sessions(spark, data_dir))
