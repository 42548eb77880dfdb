"""Total returns per symbol, adjusted for splits and with dividends reinvested."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.actions import with_corporate_actions
from quotemill.operators.history import load_sessions, with_daily_return
from quotemill.sources.inputs import ACTIONS


def compute_yearly_growth(
    sessions: DataFrame, corporate_actions: DataFrame
) -> DataFrame:
    """Compute unadjusted, split-adjusted and total-return growth factors per symbol and year."""
    adjusted_close = F.col("close") * F.coalesce("announced_ratio", F.lit(1.0))
    prices = {
        "quoted_growth": F.col("close"),
        "price_growth": adjusted_close,
        "total_growth": adjusted_close + F.col("payout"),
    }
    return (
        with_corporate_actions(with_daily_return(sessions), corporate_actions)
        .filter(F.isnotnull("previous_close"))
        .groupBy("symbol", F.year("date").alias("year"))
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(F.col("payout") > 0).alias("payouts"),
            *(
                F.product(col / F.col("previous_close")).alias(name)
                for name, col in prices.items()
            ),
        )
    )


def total_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's yearly total return, adjusted for splits and dividends."""
    return compute_yearly_growth(
        load_sessions(spark, data_dir), ACTIONS.read(spark, data_dir)
    )
