"""Tests that loading and refreshing a large warehouse avoids unnecessary shuffles and reads."""

import pytest

from quotemill import schemas
from quotemill.operators import lookup, skew
from quotemill.operators.enrich import enrich
from quotemill.plans import current, star
from quotemill.plans.holidays import apply_calendar
from quotemill.plans.late_quotes import restate_facts, build_warehouse_with_facts
from quotemill.sources.layers import KeyedTable, LayeredTable
from tests.builders import (
    make_daily_rows,
    day,
    make_dataframe,
    make_timestamp,
    write_inputs,
)
from tests.compare import assert_same_rows

HISTORY = [
    row
    for symbol in "ABCDEF"
    for row in make_daily_rows(symbol, range(1_000, 1_280, 7))
]


@pytest.fixture(autouse=True)
def low_thresholds(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20)
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 10)


@pytest.fixture
def inputs(tmp_path):
    return write_inputs(tmp_path, {"quote_history": HISTORY})


@pytest.fixture
def calls_of(monkeypatch):
    def spy_on(target, name):
        calls, original = [], getattr(target, name)
        monkeypatch.setattr(
            target, name, lambda *args: calls.append(args) or original(*args)
        )
        return calls

    return spy_on


def test_corrections_do_not_shuffle_full_table_or_new_facts(
    spark, inputs, calls_of, capsys
):
    regroup_calls = calls_of(LayeredTable, "_regrouped")
    warehouse = build_warehouse_with_facts(spark, inputs)
    assert not regroup_calls

    resolve_calls = calls_of(KeyedTable, "_resolve")
    materialize_calls = calls_of(star, "materialize")
    for run in (1, 2):
        late_rows = [
            (10 * run + n, s, day(20), run, 1, make_timestamp(40 + run))
            for n, s in enumerate("ABCDE")
        ]
        columns = "quote_id", "symbol", "date", "close", "volume", "arrived_at"
        changed_df = restate_facts(
            warehouse,
            make_dataframe(spark, schemas.LATE_QUOTES, late_rows).toDF(*columns),
        )
        assert changed_df.count() == 100
        assert_same_rows(
            star.read_stored_facts(warehouse, changed_df), changed_df.drop("is_new")
        )
    assert not resolve_calls
    for [diff_df] in materialize_calls:
        diff_df.select("*").explain()
        assert capsys.readouterr().out.split("Union")[0].count("Exchange") == 0
    assert_same_rows(
        warehouse.data_fact.read(), enrich(current.read_current_quotes(warehouse))
    )


def test_apply_calendar_reads_only_days_with_deleted_facts(spark, inputs, calls_of):
    warehouse = build_warehouse_with_facts(spark, inputs)
    read_calls = calls_of(KeyedTable, "read_days")
    apply_calendar(warehouse, [day(2)])
    non_trading_days = {day(n) for n in range(40) if n == 2 or n % 7 > 4}
    assert [days for _, days in read_calls] == [non_trading_days]
    assert star.get_loaded_dates(warehouse) == sorted(
        set(map(day, range(40))) - non_trading_days
    )
    assert_same_rows(
        warehouse.data_fact.read(), enrich(current.read_current_quotes(warehouse))
    )


def test_extending_lookback_does_not_reread_rows(spark, calls_of):
    rows = make_daily_rows("EARLY", range(1, 600)) + make_daily_rows(
        "LATE", range(1, 20), start=580
    )
    stale_symbols_df = make_dataframe(
        spark, schemas.STALE_SYMBOL, [("EARLY", day(5)), ("LATE", day(590))]
    )
    dedup_calls = calls_of(current, "settle_thinned")
    history = current.History.of_rows(make_dataframe(spark, schemas.QUOTE, rows))
    history.quotes_reaching(
        day(5), current.FACT_LOOKBACK, lookup.Lookup.of(stale_symbols_df, ["symbol"])
    )
    assert dedup_calls[0][0].count() == len(rows)
