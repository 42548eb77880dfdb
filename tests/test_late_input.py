"""Check that incremental loads apply late-arriving data and keep facts equal to a full rebuild.

All responses, files and corrections are synthetic.
"""

import shutil
from pathlib import Path

import pytest

from quotemill import schemas
from quotemill.functions.dates import is_in_dates
from quotemill.operators.enrich import enrich
from quotemill.operators.lookup import Lookup
from quotemill.plans import compaction, daily, holidays, processing, refresh, runs, star
from quotemill.plans.current import FACT_LOOKBACK, History, read_current_quotes
from quotemill.plans.late_quotes import merge_late_quotes, restate_facts
from quotemill.sources.csv_formats import DROP_HEADER
from quotemill.sources.inputs import DELIVERIES, LATE_QUOTES
from quotemill.sources.layers import KeyedTable
from quotemill.sources.warehouse import Warehouse
from tests.builders import (
    make_board_payload,
    make_daily_rows,
    day,
    make_dataframe,
    make_timestamp,
)
from tests.compare import as_tuples, assert_same_rows, count_rows_by_file

FRIDAY, MONDAY, TUESDAY = 4, 7, 8
HISTORY = [
    *make_daily_rows("A", [700, 800, 900, 950]),
    *make_daily_rows("B", [500, 400, 400, 300]),
]


@pytest.fixture(scope="module")
def backfilled(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("backfilled")))
    warehouse.open_history(make_dataframe(spark, schemas.QUOTE, HISTORY))
    star.rebuild_star(warehouse, read_current_quotes(warehouse))
    return warehouse


@pytest.fixture
def loaded(backfilled, warehouse):
    shutil.copytree(backfilled.root, warehouse.root)
    return warehouse


def responses(spark, *quotes):
    rows = [
        (
            payload_id,
            1,
            make_timestamp(day_offset),
            200,
            make_board_payload((symbol, price, "5")),
        )
        for payload_id, (day_offset, symbol, price) in enumerate(quotes)
    ]
    return make_dataframe(spark, schemas.BOARD_PAYLOADS, rows)


def late_quotes(spark, *rows):
    renames = {"quote_date": "date", "close_price": "close"}
    return make_dataframe(spark, schemas.LATE_QUOTES, rows).withColumnsRenamed(renames)


def read_fact_values(warehouse, symbol, day_offset, column):
    facts_df = warehouse.data_fact.read_days([day(day_offset)]).filter(
        f"symbol = '{symbol}'"
    )
    return [value for (value,) in as_tuples(facts_df.select(column))]


def assert_matches_full_rebuild(warehouse):
    rebuilt_df = enrich(read_current_quotes(warehouse))
    is_loaded = is_in_dates("date", star.get_loaded_dates(warehouse))
    assert_same_rows(warehouse.data_fact.read(), rebuilt_df.filter(is_loaded))


def test_file_thirty_days_late_updates_history_and_facts(spark, loaded, tmp_path):
    warehouse = Warehouse(spark, loaded.root, drops=str(tmp_path / "crawled"))

    def deliver_and_load(run_day, *files):
        for folder_day, symbol, close in files:
            folder = Path(warehouse.delivered.folder(day(folder_day)))
            folder.mkdir(parents=True, exist_ok=True)
            line = f"{symbol},{close},5,{day(folder_day)}"
            (folder / f"{symbol}.csv").write_text(f"{DROP_HEADER}\n{line}")
        processing.process_day(warehouse, day(run_day))
        star.load_processed(warehouse, [day(run_day)])

    deliver_and_load(FRIDAY, (FRIDAY, "A", 1_000))
    deliver_and_load(MONDAY, (MONDAY, "A", 2_000), (MONDAY, "B", 200))
    deliver_and_load(35, (FRIDAY, "B", 100))
    assert read_fact_values(warehouse, "B", FRIDAY, "close") == [100]
    assert read_fact_values(warehouse, "B", MONDAY, "price_change_in_day") == [100.0]

    deliver_and_load(36, (FRIDAY, "A", "withdrawn"))
    assert read_fact_values(warehouse, "A", FRIDAY, "close") == []
    assert warehouse.history.read().count() == len(HISTORY) + 3
    assert_matches_full_rebuild(warehouse)


def test_catch_up_restates_later_completed_day(spark, loaded):
    quotes = [(FRIDAY, "A", "1"), (TUESDAY, "A", "4")]
    daily.run_day(loaded, responses(spark, *quotes), day(TUESDAY))
    runs.record_runs(loaded, responses(spark, *quotes), [day(TUESDAY)])
    assert read_fact_values(loaded, "A", TUESDAY, "price_change_in_day") == [300.0]

    quotes.append((MONDAY, "A", "2"))
    daily.catch_up(loaded, responses(spark, *quotes), day(MONDAY), day(TUESDAY))
    assert read_fact_values(loaded, "A", TUESDAY, "price_change_in_day") == [100.0]
    assert runs.get_finished_runs(loaded) == {day(MONDAY): 10, day(TUESDAY): 11}
    assert_matches_full_rebuild(loaded)


def test_run_prunes_files_before_lookback_when_all_symbols_have_enough_rows(
    spark, warehouse
):
    warehouse.open_history(
        make_dataframe(
            spark, schemas.QUOTE, make_daily_rows("A", range(1, 901), start=-900)
        )
    )
    files = count_rows_by_file(warehouse.history.path)
    old_files = [file for file in files if file.parent.name[-10:] < "2022-11"]
    assert len(old_files) == 16
    for file in old_files:
        file.write_bytes(b"deliberately unreadable")
    daily.run_day(warehouse, responses(spark, (0, "A", "1.072")), day(0))
    assert read_fact_values(warehouse, "A", 0, "price_change_in_year") == [100.0]


def test_merged_close_is_used_by_next_run_and_survives_compaction(spark, loaded):
    merge_late_quotes(
        loaded, late_quotes(spark, (1, "A", day(3), 2_000, 1, make_timestamp(3)))
    )
    daily.run_day(loaded, responses(spark, (FRIDAY, "A", "1")), day(FRIDAY))
    compaction.compact_layers(loaded)
    compaction.store_compacted(loaded, loaded.history_as_of())

    assert read_fact_values(loaded, "A", 3, "close") == [2_000]
    assert read_fact_values(loaded, "A", FRIDAY, "price_change_in_day") == [-50.0]
    updated_df = loaded.merged_quotes().filter("outcome = 'updated'")
    assert as_tuples(updated_df.select("symbol", "close")) == [("A", 2_000)]
    assert_matches_full_rebuild(loaded)


def test_correction_for_dormant_symbol_uses_old_closes_in_moving_average(
    spark, warehouse
):
    history = [*HISTORY, *make_daily_rows("C", [100, 200], start=-700)]
    warehouse.open_history(make_dataframe(spark, schemas.QUOTE, history))
    star.rebuild_star(warehouse, read_current_quotes(warehouse))
    restate_facts(
        warehouse, late_quotes(spark, (1, "C", day(2), 600, 1, make_timestamp(9)))
    )
    assert read_fact_values(warehouse, "C", 2, "ma10") == [300.0]


def test_lookback_is_relative_to_per_symbol_change_date(spark):
    rows = [
        row
        for symbol in "AB"
        for row in make_daily_rows(symbol, range(1, 901), start=-900)
    ]
    rows += [
        row
        for start in (-900, -600, -1)
        for row in make_daily_rows("C", [1], start=start)
    ]
    stale_df = make_dataframe(
        spark, schemas.STALE_SYMBOL, [("A", day(-450)), ("B", day(-1)), ("C", day(-1))]
    )
    history = History.of_rows(make_dataframe(spark, schemas.QUOTE, rows))
    quotes_df = history.quotes_reaching(
        day(-450), FACT_LOOKBACK, Lookup.of(stale_df, ["symbol"])
    )
    earliest_dates = as_tuples(quotes_df.groupBy("symbol").agg({"date": "min"}))
    assert earliest_dates == [("A", day(-850)), ("B", day(-401)), ("C", day(-900))]
    assert quotes_df.filter("symbol = 'C'").count() == 3


def test_rejects_accumulate_across_distinct_merges(spark, warehouse):
    for quote_id in (1, 2, 1):
        merge_late_quotes(
            warehouse,
            late_quotes(spark, (quote_id, "A", day(0), 0, 1, make_timestamp(3))),
        )
    origins = as_tuples(warehouse.rejects("late_quotes").select("origin"))
    assert origins == [("late_quote/1",), ("late_quote/2",)]


def test_correction_writes_only_changed_facts(spark, loaded):
    counts_before = count_rows_by_file(loaded.data_fact.path)
    changed_df = restate_facts(
        loaded, late_quotes(spark, (1, "A", day(2), 1, 1, make_timestamp(9)))
    )
    counts_after = count_rows_by_file(loaded.data_fact.path)
    assert counts_before.items() <= counts_after.items()
    assert (
        sum(counts_after.values()) - sum(counts_before.values())
        == changed_df.count()
        == 2
    )


def test_correction_does_not_partially_load_a_date(spark, warehouse):
    warehouse.open_history(make_dataframe(spark, schemas.QUOTE, HISTORY))
    daily.run_day(warehouse, responses(spark, (FRIDAY, "A", "1")), day(FRIDAY))
    restate_facts(
        warehouse, late_quotes(spark, (1, "A", day(2), 1, 1, make_timestamp(9)))
    )
    assert star.get_loaded_dates(warehouse) == [day(FRIDAY)]
    assert_matches_full_rebuild(warehouse)


def test_refresh_resumes_after_interruption_and_is_idempotent(
    spark, loaded, monkeypatch
):
    delivery = (
        1,
        1,
        day(FRIDAY),
        make_timestamp(30),
        f"{DROP_HEADER}\nB,250,9,{day(FRIDAY)}\nB,?",
    )
    feeds = {
        DELIVERIES: make_dataframe(spark, schemas.DAILY_FILES, [delivery]),
        LATE_QUOTES: late_quotes(spark, (1, "A", day(3), 2_000, 1, make_timestamp(31))),
    }
    assert refresh.refresh(loaded, feeds, cutoff=make_timestamp(29)).isEmpty()

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(KeyedTable, "add", raise_interrupt)
        refresh.refresh(loaded, feeds)
    changed_keys = as_tuples(refresh.refresh(loaded, feeds).select("symbol", "date"))
    assert changed_keys == [("A", day(3)), ("B", day(FRIDAY))]
    assert refresh.refresh(loaded, feeds).isEmpty()
    assert loaded.history.read().count() == len(HISTORY) + 1
    assert as_tuples(refresh.build_quarantine_ledger(loaded)) == [
        ("line", 1, 3, make_timestamp(30), "B,?", "malformed")
    ]
    assert_matches_full_rebuild(loaded)


def test_holiday_exclusion_is_idempotent_and_applies_to_later_runs(spark, warehouse):
    history = [
        *make_daily_rows("A", [700, 700, 900, 950]),
        *make_daily_rows("B", [500, 500, 400, 300]),
    ]
    warehouse.open_history(make_dataframe(spark, schemas.QUOTE, history))
    star.rebuild_star(warehouse, read_current_quotes(warehouse))
    calendar = [day(2), day(FRIDAY)]
    assert holidays.compare_calendar(warehouse, calendar) == ([day(1)], [day(2)])

    restate_facts(
        warehouse, late_quotes(spark, (1, "C", day(2), 1, 1, make_timestamp(9)))
    )
    assert holidays.apply_calendar(warehouse, calendar).count() == 5
    assert holidays.apply_calendar(warehouse, calendar).isEmpty()
    daily.run_day(warehouse, responses(spark, (FRIDAY, "A", "1")), day(FRIDAY))
    assert warehouse.history.read().filter("dayoff = 'Yes'").count() == 3
    assert star.get_loaded_dates(warehouse) == [day(0), day(1), day(3)]
    assert_same_rows(warehouse.data_fact.read(), enrich(read_current_quotes(warehouse)))
