"""Check that a refresh avoids redundant reads and recomputation.

All quotes and corrections are synthetic.
"""

import pytest
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.catalog import load_sql
from quotemill.operators import skew
from quotemill.operators.history import deduplicate_quotes
from quotemill.operators.lookup import Lookup
from quotemill.plans import current, refresh, star
from tests.builders import (
    make_daily_rows,
    day,
    make_dataframe,
    make_timestamp,
    write_inputs,
)
from tests.compare import as_tuples, assert_same_rows, run_sql

EDGE_CASE_ROWS = [
    (None, day(3), 1, 1, "No"),
    ("A", None, 1, 1, "No"),
    ("", day(3), 5, 1, "No"),
    *[("A", day(2), None, None, "No")] * 2,
]


def quotes_reaching(spark, history, stale_dates):
    symbols = Lookup.of(
        make_dataframe(spark, schemas.STALE_SYMBOL, stale_dates.items()), ["symbol"]
    )
    return history.quotes_reaching(
        min(stale_dates.values()), current.FACT_LOOKBACK, symbols
    )


def test_each_run_reads_back_only_facts_it_wrote(spark, tmp_path, monkeypatch):
    late_quotes = [
        *[(1, "A", day(1), 50, None, make_timestamp(10))] * 2,
        (2, None, day(1), 60, 1, make_timestamp(10)),
        (3, "A", day(2), 70, 1, make_timestamp(40)),
    ]
    history = [*make_daily_rows("A", [10, 20, 30, 40]), *EDGE_CASE_ROWS]
    data_dir = write_inputs(
        tmp_path, {"quote_history": history, "late_quotes": late_quotes}
    )
    scanned_dirs = []
    original_materialize = refresh.materialize

    def spy_materialize(facts_df):
        scanned_dirs.append(
            {file.split("/")[-2].lstrip("0") for file in facts_df.inputFiles()}
        )
        return original_materialize(facts_df)

    monkeypatch.setattr(refresh, "materialize", spy_materialize)
    changed_df = refresh.refresh_warehouse(spark, data_dir)
    assert_same_rows(changed_df, run_sql(load_sql("refresh_warehouse"), data_dir))
    assert scanned_dirs == [{"1"}, set(), {"2"}]


def test_reading_new_facts_handles_tombstones_duplicates_and_compaction(
    spark, warehouse
):
    def make_facts_df(*rows):
        return make_dataframe(
            spark, schemas.FACT, [(s, day(0), close, *[None] * 9) for s, close in rows]
        )

    warehouse.data_fact.rebuild(make_facts_df(("A", 1), ("B", 2), ("C", 3)))
    changes_df = make_facts_df(("A", 7), ("A", 7), ("B", None)).withColumn(
        star.TOMBSTONE_COLUMN, F.isnull("close")
    )
    warehouse.data_fact.add(changes_df)
    for _ in range(2):
        actual_df = star.read_stored_facts(
            warehouse, changes_df.distinct(), just_added=True
        )
        assert as_tuples(actual_df.select("symbol", "close")) == [("A", 7)]
        warehouse.data_fact.compact()


def test_single_scan_includes_older_rows_for_sparse_symbols(spark, warehouse, capsys):
    rows = [
        *make_daily_rows("A", [1, 2]),
        *make_daily_rows("A", [3], start=590),
        *EDGE_CASE_ROWS,
    ]
    history_df = make_dataframe(spark, schemas.QUOTE, rows)
    warehouse.open_history(history_df)
    quotes_df = quotes_reaching(
        spark, current.History.of(warehouse), {"": day(3), "A": day(590)}
    )
    assert_same_rows(quotes_df, deduplicate_quotes(history_df))
    quotes_df.select("*").explain()
    assert capsys.readouterr().out.count("FileScan") == 1


@pytest.mark.parametrize(("copies", "searches"), [(10, 0), (1_000, 1)])
def test_skewed_key_search_runs_only_when_data_is_skewed(
    spark, monkeypatch, copies, searches
):
    symbols = [f"S{i}" for i in range(100)]
    rows = [
        row
        for symbol in symbols
        for row in make_daily_rows(symbol, range(1, 9), start=590)
    ]
    history_df = make_dataframe(
        spark, schemas.QUOTE, rows + make_daily_rows("S1", [5]) * copies
    )
    calls, original_thin_out = [], current.thin_out
    monkeypatch.setattr(skew, "MIN_CROWD", 5)
    monkeypatch.setattr(
        current, "thin_out", lambda df: calls.append(df) or original_thin_out(df)
    )
    stale_dates = dict.fromkeys(symbols, day(595)) | {"S0": day(3)}
    assert_same_rows(
        quotes_reaching(spark, current.History.of_rows(history_df), stale_dates),
        deduplicate_quotes(history_df),
    )
    assert len(calls) == searches


def test_mark_stale_evaluates_quotes_once(spark, warehouse):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    quotes_df = make_dataframe(spark, schemas.QUOTE, EDGE_CASE_ROWS).mapInArrow(
        count_rows, schemas.QUOTE
    )
    for call_count in (1, 2):
        star.mark_stale(warehouse, quotes_df)
        assert as_tuples(warehouse.stale.read()) == [("", day(3)), ("A", day(2))]
        assert row_counter.value == call_count * len(EDGE_CASE_ROWS)
