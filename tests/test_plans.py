"""Test the physical plan properties that determine how queries scale."""

import re

import pytest

from quotemill.catalog import all_queries
from quotemill.operators.enrich import enrich
from quotemill.operators.history import load_quotes
from quotemill.sources.board import filter_fetched_on
from quotemill.sources.inputs import RESPONSES
from tests.builders import day

# The history is shuffled only for deduplication; any further shuffle moves only partial aggregates.
EXPECTED_SHUFFLE_COUNTS = {
    "audit_daily_files": 0,
    "calendar_price_changes": 1,
    "dayoff_mismatches": 1,
    "ema_macd": 1,
    "ma_crossovers": 1,
    "ma_length_backtest": 1,
    "max_drawdown": 1,
    "period_bars": 1,
    "price_jump_alerts": 1,
    "score_quote_anomalies": 1,
    "stale_price_runs": 1,
    "symbol_return_models": 1,
    "ticks_to_daily_quotes": 1,
    "trailing_stop_trades": 1,
    "volatility_bands": 1,
    "volume_spikes": 1,
    "change_base_drift": 2,
    "market_direction": 2,
    "new_highs_lows": 2,
    "top_movers_by_session": 2,
    "traded_market_direction": 2,
    # Two of these shuffles are on the notices.
    "total_returns": 3,
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_query_has_expected_shuffle_count(spark, datasets, plan_of, name):
    plan = plan_of(all_queries()[name](spark, datasets["odd"]))
    assert plan.count(" Exchange ") == EXPECTED_SHUFFLE_COUNTS[name]
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|BatchEvalPython", plan
    )


def test_enrich_uses_one_shuffle_one_sort_and_no_python_udfs(spark, datasets, plan_of):
    plan = plan_of(enrich(load_quotes(spark, datasets["odd"])))
    assert (plan.count(" Exchange "), plan.count(" Sort ")) == (1, 1)
    assert not re.search("Join|Python|Arrow", plan)


def test_scan_prunes_unused_columns(spark, datasets, plan_of):
    plan = plan_of(all_queries()["approx_busiest_symbols"](spark, datasets["odd"]))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "sym:string,received_at:timestamp_ntz"
    }


def test_run_date_filter_is_pushed_down(spark, datasets, plan_of):
    plan = plan_of(
        filter_fetched_on(RESPONSES.read(spark, datasets["odd"]), [day(0), day(1)])
    )
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(fetched_at", plan)
