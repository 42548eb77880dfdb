"""Trailing-window features, and linear models fitted with MLlib and applied as SQL expressions."""

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from quotemill.operators.history import cumulative_window

# A small L2 penalty keeps the solution unique when features are collinear.
_RIDGE = 1e-4


def with_rolling_means(
    df: DataFrame, window: WindowSpec, mean_specs: Mapping[str, tuple[Column, int]]
) -> DataFrame:
    """Add a rolling mean for each ``name: (value, span)`` over the last ``span`` rows, including
    the current row and ignoring nulls. The cost per row is independent of the span."""
    cumulative_cols, mean_cols = {}, {}
    for name, (value, span) in mean_specs.items():
        sum_col, count_col = f"{name}_total", f"{name}_terms"
        cumulative_cols[sum_col] = F.sum(F.coalesce(value, F.lit(0.0))).over(
            cumulative_window(window)
        )
        cumulative_cols[count_col] = F.count(value).over(cumulative_window(window))
        mean_cols[name] = F.try_divide(
            *(
                F.col(col) - F.lag(col, span, 0).over(window)
                for col in (sum_col, count_col)
            )
        )
    return df.withColumns(cumulative_cols).withColumns(mean_cols).drop(*cumulative_cols)


def fit_linear(examples: DataFrame, features: Sequence[str], target: Column) -> Column:
    """Fit a linear regression and return the predicted ``target``, or 0 with no training data."""
    train_df = _to_training_data(examples, features, target)
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return F.lit(min_label or 0.0)
    model = LinearRegression(solver="normal", regParam=_RIDGE).fit(train_df)
    return _weighted_sum(features, model.coefficients, model.intercept)


def fit_logistic(examples: DataFrame, features: Sequence[str], label: Column) -> Column:
    """Fit a logistic regression and return the predicted probability that ``label`` is 1.

    Falls back to the Laplace-smoothed base rate if the training data has fewer than two classes.
    """
    train_df = _to_training_data(examples, features, label)
    positives, total = train_df.agg(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()
    if positives in (0, total):
        return F.lit((positives + 1) / (total + 2))
    model = LogisticRegression(regParam=_RIDGE, maxIter=30, tol=1e-5).fit(train_df)
    return 1 / (
        1 + F.exp(-_weighted_sum(features, model.coefficients, model.intercept))
    )


def _to_training_data(
    examples: DataFrame, features: Sequence[str], label: Column
) -> DataFrame:
    vector = array_to_vector(F.array(*features).cast("array<double>"))
    return examples.select(
        vector.alias("features"), label.cast("double").alias("label")
    )


def _weighted_sum(
    features: Sequence[str], weights: Sequence[float], intercept: float
) -> Column:
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(features, weights, strict=True)
    )
    return sum(terms, F.lit(float(intercept)))
