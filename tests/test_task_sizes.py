"""Tests that large inputs increase the task count, not the task size, without changing results.

ROWS_PER_TASK is lowered so that the "odd" dataset is treated as a large input.
"""

import re
from concurrent.futures import ThreadPoolExecutor
from threading import local

import pytest

from quotemill.catalog import all_queries, load_sql
from quotemill.models import forecasts
from quotemill.operators import skew
from quotemill.operators.history import load_sessions
from quotemill.operators.skew import ShuffleSizing
from quotemill.sources.inputs import WATCHLISTS
from tests.compare import assert_same_rows, run_sql, get_selected_cases

QUERIES_WITH_SQL = [
    "reconcile_splits_with_prices",
    "total_returns",
    "split_adjusted_closes",
    "new_highs_lows",
    "watchlist_trend_spells",
    "watchlist_index",
    "watchlist_breadth",
    "stale_price_runs",
]
QUERIES = [
    *QUERIES_WITH_SQL,
    "ema_macd",
    "forecast_watchlist_breadth",
]

# Match columns that distinguish daily rows from notices, trend spells and per-date aggregates.
_DAILY_COLUMNS_PATTERN = re.compile(
    r"\b(close|daily_return)#|list_id#.*\bdate#|\bdate#.*list_id#"
)
_SHUFFLE_PATTERN = re.compile(r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)")


@pytest.fixture(scope="module")
def runs(request, spark, datasets):
    """Return each selected query's result and physical plans, including checkpointed steps."""
    data_dir, thread_state = datasets["odd"], local()
    sessions_df = load_sessions(spark, data_dir)
    watchlists_df = WATCHLISTS.read(spark, data_dir)
    original_checkpoint = type(sessions_df).checkpoint

    def record_plan(df):
        execution = df._jdf.queryExecution()
        thread_state.plans += spark._jvm.PythonSQLUtils.explainString(
            execution, "formatted"
        )
        return df

    def run_query(name):
        thread_state.plans = ""
        return (
            record_plan(all_queries()[name](spark, data_dir)).toArrow(),
            thread_state.plans,
        )

    query_names = sorted({case["name"] for case in get_selected_cases(request)})
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(
            skew,
            "ROWS_PER_TASK",
            min(sessions_df.count(), 250 * watchlists_df.count()) // 10,
        )
        patch.setattr(
            type(sessions_df),
            "checkpoint",
            lambda df: original_checkpoint(record_plan(df)),
        )
        return dict(zip(query_names, pool.map(run_query, query_names), strict=True))


def test_task_count_scales_with_row_count(spark):
    assert ShuffleSizing.of(spark.range(0), 1_000).tasks is None
    for row_count in (10**8, 10**10):
        task_count = ShuffleSizing.of(spark.range(0), row_count).tasks
        assert skew.ROWS_PER_TASK / 2 < row_count / task_count <= skew.ROWS_PER_TASK


@pytest.mark.parametrize("name", QUERIES)
def test_daily_row_shuffles_use_explicit_partition_count(runs, name):
    shuffle_args = [
        args
        for columns, args in _SHUFFLE_PATTERN.findall(runs[name][1])
        if _DAILY_COLUMNS_PATTERN.search(columns)
    ]
    assert shuffle_args
    assert [args for args in shuffle_args if "REPARTITION_BY_NUM" not in args] == []


def test_holdout_date_lookup_uses_explicit_partition_count(
    spark, datasets, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 5)
    monkeypatch.setattr(
        forecasts, "distinct_dates", lambda df: captured_dfs.append(df) or []
    )
    monkeypatch.setattr(forecasts, "future_breadth", lambda *_: None)
    forecasts.forecast_watchlist_breadth(spark, datasets["odd"])
    (recent_df,) = captured_dfs
    plan = spark._jvm.PythonSQLUtils.explainString(
        recent_df._jdf.queryExecution(), "formatted"
    )
    shuffle_args = [args for _, args in _SHUFFLE_PATTERN.findall(plan)]
    assert shuffle_args
    assert [args for args in shuffle_args if "REPARTITION_BY_NUM" not in args] == []


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(runs, datasets, name):
    assert_same_rows(runs[name][0], run_sql(load_sql(name), datasets["odd"]))
