"""Check that the code paths for large or skewed data give the same results as the default paths.

Thresholds are lowered so that the small "odd" dataset triggers these paths.
"""

import pytest

from quotemill.catalog import load_sql
from quotemill.operators import components, lookup, repeats, series, skew
from quotemill.sources.inputs import HISTORY, LATE_QUOTES, TICKS, WATCHLISTS
from tests.compare import assert_same_rows, run_sql, get_selected_cases, started_queries
from tests.odd_market import SKEWED_SYMBOL

QUERIES = [
    "market_breadth_report",
    "market_direction",
    "enrich_with_repeats",
    "compact_history",
    "history_quality_report",
    "misspelt_symbols",
    "process_weekday",
    "daily_run",
    "upsert_late_quotes",
    "restate_fact_rows",
    "refresh_warehouse",
    "audit_unsettled_facts",
    "direction_revisions",
    "quote_version_history",
    "check_board_responses",
    "watchlist_breadth",
    "watchlist_change_report",
    "comovement_groups",
    "ticks_to_daily_quotes",
    "stream_daily_facts",
    "stream_price_alerts",
]


@pytest.fixture(scope="module", autouse=True)
def low_thresholds():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "MIN_CROWD", 2)
        patch.setattr(series, "BLOCK_ROWS", 7)
        patch.setattr(lookup, "BROADCAST_ROWS", 0)
        patch.setattr(repeats, "TILE_ROWS", 3)
        patch.setattr(components, "EDGES_PER_TASK", 1)
        yield


@pytest.fixture(scope="module")
def results(request, spark, datasets, low_thresholds):
    names = (case["name"] for case in get_selected_cases(request) if "name" in case)
    with started_queries(spark, ((name, datasets["odd"]) for name in names)) as futures:
        yield futures


@pytest.mark.parametrize(
    "table", [HISTORY, TICKS, LATE_QUOTES, WATCHLISTS], ids=lambda t: t.name
)
def test_detects_skewed_symbol(spark, datasets, table):
    _, skewed_df = skew.split_skewed_keys(
        table.read(spark, datasets["odd"]), ["symbol"]
    )
    assert not skewed_df.filter(skewed_df.symbol == SKEWED_SYMBOL).isEmpty()


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, datasets, name):
    data_dir = datasets["odd"]
    assert_same_rows(
        results[name, data_dir].result(), run_sql(load_sql(name), data_dir)
    )
