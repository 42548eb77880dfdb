"""Tests that applying a holiday calendar keeps the number of rows per task low.

All quotes are synthetic.
"""

from datetime import date

import pytest

from quotemill import schemas
from quotemill.operators import skew
from quotemill.operators.enrich import enrich
from quotemill.plans.current import read_current_quotes
from quotemill.plans.holidays import apply_calendar
from quotemill.plans.star import rebuild_star
from quotemill.sources.table import Table
from tests.builders import make_daily_rows, day, make_dataframe
from tests.compare import assert_same_rows, count_rows_by_file

HOLIDAYS = [day(2), day(35)]
EDGE_CASE_HISTORY = [
    *make_daily_rows("A", [10, None, 30, 40]) * 2,
    *make_daily_rows("", [1, 2, 3], start=34),
    (None, day(2), 1, 1, "No"),
    ("A", None, 1, 1, "Yes"),
    ("B", day(1), 1, None, "Yes"),
]


def init_warehouse_with_facts(warehouse, rows):
    warehouse.open_history(make_dataframe(warehouse.spark, schemas.QUOTE, rows))
    rebuild_star(warehouse, read_current_quotes(warehouse))


def assert_is_retagged(warehouse, rows):
    def get_dayoff_flag(quote_date):
        return "Yes" if quote_date in HOLIDAYS or quote_date.weekday() > 4 else "No"

    expected_rows = [
        (*row[:-1], get_dayoff_flag(row[1])) if row[1] else row for row in rows
    ]
    assert_same_rows(
        warehouse.history_as_of(),
        make_dataframe(warehouse.spark, schemas.QUOTE, expected_rows),
    )


def test_task_sizing_includes_facts_without_writing_extra_files(warehouse, monkeypatch):
    rows = [
        row
        for index in range(100)
        for row in make_daily_rows(f"S{index}", [1, 2, 3, 4, 5])
    ]
    init_warehouse_with_facts(warehouse, rows)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    changes_df = apply_calendar(warehouse, HOLIDAYS)
    total_rows = 2 * len(rows) + warehouse.data_fact.read().count()
    assert total_rows / changes_df.rdd.getNumPartitions() <= skew.ROWS_PER_TASK
    file_row_counts = count_rows_by_file(
        f"{warehouse.data_fact.path}/day={day(2)}/_layers"
    )
    assert 0 < len(file_row_counts) <= skew.get_shuffle_partitions(changes_df)
    assert_same_rows(warehouse.data_fact.read(), enrich(read_current_quotes(warehouse)))


def test_retagging_avoids_sorting_history_and_preserves_edge_case_rows(
    spark, warehouse, monkeypatch
):
    streamed_row = ("C", day(2), 7, 1, "No")
    streamed_df = make_dataframe(
        spark, schemas.HISTORY, [(*streamed_row, date.min, "streamed")]
    )
    warehouse.history.add(streamed_df)
    init_warehouse_with_facts(warehouse, EDGE_CASE_HISTORY)
    sorted_columns = set()
    original_sort = type(streamed_df).sortWithinPartitions

    def spy_sort(df, *sort_keys):
        sorted_columns.update(df.columns)
        return original_sort(df, *sort_keys)

    monkeypatch.setattr(type(streamed_df), "sortWithinPartitions", spy_sort)
    apply_calendar(warehouse, HOLIDAYS)
    assert sorted_columns and "dayoff" not in sorted_columns
    assert_is_retagged(warehouse, [*EDGE_CASE_HISTORY, streamed_row])
    assert_same_rows(warehouse.data_fact.read(), enrich(read_current_quotes(warehouse)))


def test_retagging_interrupted_between_partitions_is_visible_and_completes_on_rerun(
    warehouse, monkeypatch
):
    original_stream = Table._stream

    def interrupt_after_one_partition(table, partitions, root):
        if root != table.path:
            return original_stream(table, partitions, root)
        original_stream(table, dict([partitions.popitem()]), root)
        raise KeyboardInterrupt

    init_warehouse_with_facts(warehouse, EDGE_CASE_HISTORY)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "_stream", interrupt_after_one_partition)
        apply_calendar(warehouse, HOLIDAYS)
    assert_is_retagged(warehouse, EDGE_CASE_HISTORY)
    apply_calendar(warehouse, HOLIDAYS)
    assert_is_retagged(warehouse, EDGE_CASE_HISTORY)
    assert_same_rows(warehouse.data_fact.read(), enrich(read_current_quotes(warehouse)))
