"""Price change and market breadth reports built from the fact table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.trend import change_color
from quotemill.operators.breadth import count_above_below_ma, with_above_ma_flags
from quotemill.operators.history import distinct_dates, find_trading_window_start
from quotemill.operators.membership import join_watchlists
from quotemill.operators.ranking import with_position
from quotemill.operators.reshape import explode_variants
from quotemill.operators.series import SeriesBuilder, apply_over_series
from quotemill.plans.current import History
from quotemill.schemas import MA_LENGTHS, MA_TERMS, QUOTE_KEY
from quotemill.sources.inputs import HISTORY, WATCHLISTS
from quotemill.sources.scratch import materialize
from quotemill.sources.table import DatePartitionedTable
from quotemill.sources.warehouse import create_warehouse

REPORT_HORIZONS = ("day", "week", "month", "year")
BREADTH_SESSIONS = 10


def read_latest_sessions(
    data_fact: DatePartitionedTable, num_sessions: int
) -> DataFrame:
    """Read all fact rows for the latest ``num_sessions`` dates, regardless of symbols per date.

    Reads the latest partitions first and scans older ones only if more dates are needed.
    """
    partitions, dates = data_fact.partitions(), []
    while partitions and len(dates) < num_sessions:
        remaining = num_sessions - len(dates)
        dates = distinct_dates(data_fact.read(partitions[-remaining:])) + dates
        partitions = partitions[:-remaining]
    return data_fact.read_days(dates[-num_sessions:])


def rank_changes(facts: DataFrame) -> DataFrame:
    """Rank one session's symbols by ascending price change per horizon, formatted for charting."""
    changes = facts.select(*QUOTE_KEY, _unpivot_horizon_changes())
    return with_position(changes, ["horizon"], _chart_order()).select(_chart_columns())


def rank_changes_per_watchlist(facts: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Rank like ``rank_changes`` within each watchlist, using membership as of that session."""

    def rank(changes: DataFrame, build_series: SeriesBuilder) -> DataFrame:
        return build_series(changes).rows.select("list_id", *_chart_columns())

    changes = join_watchlists(facts, watchlists).select(
        "list_id", *QUOTE_KEY, _unpivot_horizon_changes()
    )
    return apply_over_series(
        materialize(changes), ["list_id", "horizon"], _chart_order(), 0, rank
    )


def _unpivot_horizon_changes() -> Column:
    return explode_variants(
        {"horizon": horizon, "price_change": F.col(f"price_change_in_{horizon}")}
        for horizon in REPORT_HORIZONS
    )


def _chart_order() -> list[Column]:
    return [F.asc_nulls_last("price_change"), F.asc("symbol")]


def _chart_columns() -> list[Column | str]:
    color = change_color(F.col("price_change")).alias("color")
    return ["horizon", *QUOTE_KEY, "price_change", F.col("position").cast("int"), color]


def count_breadth(facts: DataFrame) -> DataFrame:
    """Count symbols below, and at or above, each moving average per date.

    The below count is negated for a diverging bar chart. Rows with no symbols below are dropped,
    and a zero above count becomes null. A mean of at most 51 integer closes is never within 0.005
    of an integer unless equal to it, so storing it to two decimals does not affect the comparison.
    """
    term_by_length = F.map_from_arrays(
        F.lit(list(MA_TERMS)), F.lit(list(MA_TERMS.values()))
    )
    return (
        count_above_below_ma(
            with_above_ma_flags(facts, "close", MA_LENGTHS), MA_LENGTHS
        )
        .filter(F.col("below") > 0)
        .select(
            "date",
            "ma_length",
            term_by_length[F.col("ma_length")].alias("term"),
            (-F.col("below")).alias("lesser"),
            F.nullifzero("above").alias("greater"),
        )
    )


def build_recent_fact_table(
    history: DataFrame, num_sessions: int
) -> DatePartitionedTable:
    """Build a new ``data_fact`` table covering at least the latest ``num_sessions`` dates."""
    start_date = find_trading_window_start(history, num_sessions)
    data_fact = create_warehouse(history.sparkSession).data_fact
    data_fact.rebuild(History.of_rows(history).facts_since(start_date))
    return data_fact


def price_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the latest session's symbols by their change over a day, a week, a month and a year."""
    data_fact = build_recent_fact_table(HISTORY.read(spark, data_dir), 1)
    return rank_changes(read_latest_sessions(data_fact, 1))


def watchlist_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the members of every watchlist by their price changes on the latest session."""
    data_fact = build_recent_fact_table(HISTORY.read(spark, data_dir), 1)
    return rank_changes_per_watchlist(
        read_latest_sessions(data_fact, 1), WATCHLISTS.read(spark, data_dir)
    )


def market_breadth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the symbols above and below their moving averages for the last ten sessions."""
    data_fact = build_recent_fact_table(HISTORY.read(spark, data_dir), BREADTH_SESSIONS)
    return count_breadth(read_latest_sessions(data_fact, BREADTH_SESSIONS))
