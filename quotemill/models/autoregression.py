"""Per-symbol AR(2) models of daily returns, solved in closed form from covariances."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.operators.history import (
    symbol_window,
    load_sessions,
    compute_daily_returns,
)

MIN_OBSERVATIONS = 60

# Floating-point tolerance: lags are collinear if their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_return_models(sessions: DataFrame) -> DataFrame:
    """Fit ``r[t] = intercept + lag1 * r[t-1] + lag2 * r[t-2]`` per symbol by least squares.

    All fitted values are null when the solution is not unique, such as for a constant price.
    """
    window = symbol_window()
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    y = F.col("daily_return")
    x1 = F.col("x1")
    x2 = F.col("x2")
    moments = {
        "mean_y": F.avg(y),
        "mean_1": F.avg(x1),
        "mean_2": F.avg(x2),
        "var_1": F.var_pop(x1),
        "var_2": F.var_pop(x2),
        "cov_12": F.covar_pop(x1, x2),
        "cov_1y": F.covar_pop(x1, y),
        "cov_2y": F.covar_pop(x2, y),
    }
    mean_y, mean_1, mean_2, var_1, var_2, cov_12, cov_1y, cov_2y = map(F.col, moments)
    determinant = var_1 * var_2 - cov_12 * cov_12
    divisor = F.when(determinant > _COLLINEARITY_TOLERANCE * var_1 * var_2, determinant)
    slopes = {
        "lag1": (cov_1y * var_2 - cov_2y * cov_12) / divisor,
        "lag2": (cov_2y * var_1 - cov_1y * cov_12) / divisor,
    }
    intercept = F.col("intercept")
    lag1 = F.col("lag1")
    lag2 = F.col("lag2")
    residual = y - intercept - lag1 * x1 - lag2 * x2
    return (
        compute_daily_returns(sessions)
        .withColumns({"x1": F.lag(y, 1).over(window), "x2": F.lag(y, 2).over(window)})
        .filter(x2.isNotNull())
        .withColumns(
            {name: moment.over(full_window) for name, moment in moments.items()}
        )
        .withColumns(slopes)
        .withColumn("intercept", mean_y - lag1 * mean_1 - lag2 * mean_2)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("observations"),
            *(F.max(name).alias(name) for name in ("intercept", *slopes)),
            F.sqrt(F.avg(residual * residual)).alias("rmse"),
            F.max_by(intercept + lag1 * y + lag2 * x1, "date").alias("next_return"),
        )
        .filter(F.col("observations") >= MIN_OBSERVATIONS)
    )


def symbol_return_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an AR(2) model per symbol to measure return persistence and forecast the next return."""
    return fit_return_models(load_sessions(spark, data_dir))
