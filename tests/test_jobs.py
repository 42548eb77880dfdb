"""Tests for batch job outputs, idempotency and recovery after interruption.

The failed responses and corrupted lines are synthetic.
"""

from pathlib import Path

import pytest

from quotemill import schemas
from quotemill.operators.enrich import enrich
from quotemill.plans import compaction, daily, intake, late_quotes, processing, star
from quotemill.plans.current import read_current_quotes
from quotemill.sources.csv_formats import DROP_HEADER, PROCESSED_HEADER, SNAPSHOT
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming.quotes import DailyFacts
from tests.builders import (
    make_board_payload,
    make_daily_rows,
    day,
    make_dataframe,
    make_timestamp,
)
from tests.compare import as_tuples, assert_same_rows

FRIDAY, SATURDAY, NEXT_MONDAY = 4, 5, 7

HISTORY = [
    *make_daily_rows("A", [1_000, 1_100, 1_200, 1_300]),
    *make_daily_rows("B", [500, 400, 400, 300]),
    ("B", day(3), 310, 99, "No"),
    ("Symbol", None, None, None, "No"),
]


@pytest.fixture
def opened(spark, warehouse):
    warehouse.open_history(make_dataframe(spark, schemas.QUOTE, HISTORY))
    return warehouse


@pytest.fixture
def responses(spark):
    board_responses = [
        (FRIDAY, 200, make_board_payload(("A", "1.4", "5"), ("B", "N/A", "5"))),
        (FRIDAY, 500, "busy"),
        (SATURDAY, 200, make_board_payload(("A", "1.4", "5"))),
        (
            NEXT_MONDAY,
            200,
            make_board_payload(("A", "2.8", "6"), ("A", "2.8", "6"), ("B", "0.6", "1")),
        ),
    ]
    rows = [
        (index, 1, make_timestamp(offset), *rest)
        for index, (offset, *rest) in enumerate(board_responses)
    ]
    return make_dataframe(spark, schemas.BOARD_PAYLOADS, rows)


@pytest.fixture
def late(spark):
    rows = [
        (1, "A", day(1), 2_000, 7, make_timestamp(9)),
        (2, "A", day(1), 0, 7, make_timestamp(10)),
        (3, "C", day(-3), 50, 1, make_timestamp(9)),
    ]
    return make_dataframe(spark, schemas.LATE_QUOTES, rows).toDF(
        "quote_id", "symbol", "date", "close", "volume", "arrived_at"
    )


def snapshot_warehouse(warehouse: Warehouse) -> dict[str, list[tuple]]:
    tables = {
        "extracted": warehouse.extracted.read(warehouse.extracted.days()),
        "processed": warehouse.processed.read(warehouse.processed.days()),
        "history": warehouse.history.read(),
        "data_fact": warehouse.data_fact.read(),
        "date_dim": warehouse.date_dim.read(),
        "runs": warehouse.runs.read(),
    }
    return {name: as_tuples(df) for name, df in tables.items()}


def read_csv_lines(directory: str) -> list[str]:
    return [
        line
        for file in Path(directory).glob("*.csv")
        for line in file.read_text().splitlines()
    ]


def read_quarantine_reasons(warehouse: Warehouse, kind: str) -> list[str]:
    return [
        reason
        for (reason,) in as_tuples(warehouse.quarantine(kind).read().select("reason"))
    ]


def test_weekday_run_writes_all_outputs_and_is_idempotent(opened, responses):
    report = daily.run_day(opened, responses, day(FRIDAY))
    first_snapshot = snapshot_warehouse(opened)

    assert (report.branch, report.board_answered) == ("weekday", True)
    extracted_lines = read_csv_lines(f"{opened.root}/drops/extracted/2024/1/5")
    assert extracted_lines == [DROP_HEADER, "A,1400,5,2024-01-05"]
    assert read_csv_lines(f"{opened.root}/processed/2024/1/5") == [
        PROCESSED_HEADER,
        "A,2024-01-05,1400,5,1200.0,1200.0,1200.0,7.69,40.0,40.0,40.0,40.0",
    ]
    assert first_snapshot["date_dim"] == [(day(FRIDAY), "friday", 5, 1, 2024)]
    assert first_snapshot["data_fact"] == first_snapshot["processed"]
    assert len(first_snapshot["history"]) == len(HISTORY) + 1

    daily.run_day(opened, responses, day(FRIDAY))
    assert snapshot_warehouse(opened) == first_snapshot
    assert read_quarantine_reasons(opened, "board") == ["failed", "invalid_price"]


def test_weekend_run_only_appends_to_history(opened, responses):
    assert daily.run_day(opened, responses, day(SATURDAY)).branch == "weekend"
    snapshot = snapshot_warehouse(opened)
    assert (
        "A",
        day(SATURDAY),
        1_400,
        5,
        "Yes",
        day(SATURDAY),
        "extracted",
    ) in snapshot["history"]
    assert snapshot["processed"] == snapshot["data_fact"] == snapshot["date_dim"] == []
    assert opened.history_as_of(day(FRIDAY)).count() == len(HISTORY) + 1


def test_reports_day_without_successful_response(opened, responses, caplog):
    assert not daily.run_day(opened, responses, day(SATURDAY + 1)).board_answered
    assert "no successful response on 2024-01-07" in caplog.text


def test_resumed_catch_up_matches_uninterrupted_run(spark, opened, responses, tmp_path):
    date_range = day(FRIDAY), day(NEXT_MONDAY)
    reference_warehouse = Warehouse(spark, str(tmp_path / "unbroken"))
    reference_warehouse.open_history(make_dataframe(spark, schemas.QUOTE, HISTORY))
    daily.catch_up(reference_warehouse, responses, *date_range)

    daily.catch_up(
        opened, responses, *date_range, runs_per_step=2, stop_at=day(NEXT_MONDAY)
    )
    assert opened.history.read_runs(day(NEXT_MONDAY)).count() == 3
    assert opened.data_fact.partitions() == [str(day(FRIDAY))]
    committed_files = opened.data_fact.read().inputFiles()

    daily.catch_up(opened, responses, *date_range, runs_per_step=2)
    assert snapshot_warehouse(opened) == snapshot_warehouse(reference_warehouse)
    assert opened.data_fact.read_days([day(FRIDAY)]).inputFiles() == committed_files


def test_delivered_files_are_tagged_by_folder_date_and_invalid_lines_quarantined(
    spark, opened
):
    csv_text = (
        f"{DROP_HEADER}\nA,9,9,{day(FRIDAY)}\n{DROP_HEADER}\nA,N/A,9,{day(FRIDAY)}\nA,9"
    )
    files_df = make_dataframe(
        spark,
        schemas.DAILY_FILES,
        [(1, 1, day(SATURDAY), make_timestamp(SATURDAY), csv_text)],
    )
    for _ in range(2):
        intake.land_deliveries(opened, files_df)
        processing.process_day(opened, day(SATURDAY))
    added_rows = as_tuples(opened.history.read_runs(day(SATURDAY)))
    assert added_rows == [("A", day(FRIDAY), 9, 9, "Yes", day(SATURDAY), "delivered")]
    assert as_tuples(
        opened.rejects("deliveries", "drops")["origin", "reason", "record"]
    ) == [
        ("file/1/3", "header", DROP_HEADER),
        ("file/1/4", "invalid", f"A,N/A,9,{day(FRIDAY)}"),
        ("file/1/5", "malformed", "A,9"),
    ]


def test_invalid_record_keeps_line_number_across_input_splits(spark, tmp_path):
    drop_dir = tmp_path / "crawled/2024/1/6"
    drop_dir.mkdir(parents=True)
    lines = [
        "Volume,Close,Symbol,Date",
        "",
        *[f"5,9,A,{day(SATURDAY)}"] * 500,
        "5,N/A,A,x",
    ]
    (drop_dir / "crawl.csv").write_text("\r\n".join(lines))
    small_split_spark = spark.newSession()
    small_split_spark.conf.set("spark.sql.files.maxPartitionBytes", 2_000)
    warehouse = Warehouse(
        small_split_spark, str(tmp_path / "warehouse"), drops=str(tmp_path / "crawled")
    )
    processing.process_day(warehouse, day(SATURDAY))
    assert warehouse.history.read().count() == 500
    assert as_tuples(warehouse.rejects("drops")["origin", "record"]) == [
        ("file/2024/1/6/crawl.csv/503", "5,N/A,A,x")
    ]


def test_daily_run_preserves_drops_ingested_by_stream(spark, opened, responses):
    file_row = (
        1,
        1,
        day(FRIDAY),
        make_timestamp(FRIDAY),
        f"{DROP_HEADER}\nB,250,9,{day(FRIDAY)}",
    )
    DailyFacts(opened).absorb(
        make_dataframe(spark, schemas.DAILY_FILES, [file_row]), "first"
    )
    daily.run_day(opened, responses, day(FRIDAY))
    closes = as_tuples(opened.data_fact.read().select("symbol", "close"))
    assert closes == [("A", 1_400), ("B", 250)]


def test_reloading_date_overwrites_only_its_facts(opened):
    processing.write_processed(opened, [day(2), day(3)])
    star.load_processed(opened, [day(2), day(3)])
    symbol_a_df = opened.data_fact.read_days([day(3)]).filter("symbol = 'A'")
    opened.processed.replace([day(3)], symbol_a_df)
    star.load_processed(opened, [day(3)])
    keys = as_tuples(opened.data_fact.read().select("date", "symbol"))
    assert keys == [(day(2), "A"), (day(2), "B"), (day(3), "A")]
    assert opened.date_dim.read().count() == 2


def test_second_backfill_overwrites_fact_and_dimension_tables(opened):
    quotes_df = read_current_quotes(opened)
    star.rebuild_star(opened, quotes_df)
    star.rebuild_star(opened, quotes_df.filter(quotes_df.date == day(1)))
    assert as_tuples(opened.data_fact.read().select("date")) == [(day(1),)] * 2
    assert as_tuples(opened.date_dim.read().select("date")) == [(day(1),)]


def test_compaction_quarantines_all_excluded_rows(spark, warehouse, tmp_path):
    snapshot_path = str(tmp_path / "snapshot")
    SNAPSHOT.writer(make_dataframe(spark, schemas.QUOTE, [*HISTORY, HISTORY[0]])).save(
        snapshot_path
    )
    compaction.compact_snapshot(warehouse, snapshot_path)
    assert warehouse.quotes.read().count() == 8
    assert read_quarantine_reasons(warehouse, "history") == [
        "no_date",
        "superseded",
        "superseded",
    ]


def test_merging_late_quotes_is_idempotent(spark, warehouse, late):
    compaction.store_compacted(warehouse, make_dataframe(spark, schemas.QUOTE, HISTORY))
    original_files = warehouse.quotes.read().inputFiles()
    late_quotes.merge_late_quotes(warehouse, late)
    merged_rows = as_tuples(warehouse.merged_quotes())
    late_quotes.merge_late_quotes(warehouse, late)
    assert as_tuples(warehouse.merged_quotes()) == merged_rows
    assert warehouse.quotes.read().inputFiles() == original_files
    assert read_quarantine_reasons(warehouse, "late_quotes") == ["no_positive_close"]


def test_restated_facts_match_full_rebuild_and_later_runs_use_corrections(
    opened, late, responses
):
    star.rebuild_star(opened, read_current_quotes(opened))
    changed_df = late_quotes.restate_facts(opened, late)
    assert as_tuples(changed_df.select("symbol", "date", "is_new")) == [
        *(("A", day(offset), False) for offset in (1, 2, 3)),
        ("C", day(-3), True),
    ]
    assert late_quotes.restate_facts(opened, late).isEmpty()

    daily.run_day(opened, responses, day(FRIDAY))
    corrected_rows = [
        *make_daily_rows("A", [1_000, 2_000, 1_200, 1_300, 1_400]),
        *make_daily_rows("B", [500, 400, 400, 300]),
        *make_daily_rows("C", [50], start=-3),
    ]
    rebuilt_df = enrich(make_dataframe(opened.spark, schemas.QUOTE, corrected_rows))
    assert_same_rows(opened.data_fact.read().drop("volume"), rebuilt_df.drop("volume"))
    assert opened.date_dim.read().count() == 6
