"""End-to-end CLI tests covering the lifecycle of a small warehouse. All input is synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quotemill.catalog import all_queries
from quotemill.cli import EXIT_NO_BOARD_DATA, main
from tests.builders import make_board_payload, day, make_timestamp, write_inputs
from tests.compare import as_tuples


def test_lists_every_query_with_description(capsys):
    assert main(["list"]) == 0
    listed_queries = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_queries] == list(all_queries())


def test_rejects_unknown_query_before_spark_starts():
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--data", "anywhere"])


def test_end_to_end_from_csv_history_to_reports(
    spark, tmp_path, tmp_path_factory, capsys
):
    def run(command, *options):
        return main(
            [command, "--warehouse", str(tmp_path / "warehouse"), *map(str, options)]
        )

    def run_and_collect(command, *options):
        output_path = tmp_path_factory.mktemp(command) / "result"
        assert run(command, "--output", output_path, *options) == 0
        return sorted(
            tuple(row.values()) for row in pq.read_table(output_path).to_pylist()
        )

    snapshot_path = tmp_path / "history.csv"
    snapshot_path.write_text(
        f"Symbol,Date,Close,Volume,Dayoff\nA,{day(0)},1000.0,5,No\nB,{day(0)},1000,5,No\n"
    )
    payload = make_board_payload(("A", "2", "5"), ("B", "0.5", "5"))
    input_dir = write_inputs(
        tmp_path,
        {
            "board_payloads": [(1, 1, make_timestamp(1), 200, payload)],
            "late_quotes": [(1, "B", day(2), 125, 5, make_timestamp(3))],
            "daily_files": [
                (
                    1,
                    1,
                    day(3),
                    make_timestamp(9),
                    f"Close,Symbol,Volume,Date\n9,A,5,{day(3)}",
                )
            ],
            "exchange_holidays": [(1, day(3), None)],
        },
    )
    drop_dir = Path(tmp_path, "crawled/2024/1/3")
    drop_dir.mkdir(parents=True)
    (drop_dir / "crawl.csv").write_text(
        f"Close,Symbol,Volume,Date\n3000,A,5,{day(2)}\n30"
    )

    assert run("open", "--snapshot", snapshot_path) == 0
    assert run_and_collect("audit") == [(day(0), 2, 2, 0, 0, 0, 0)]
    assert run("backfill") == 0
    assert run("daily", "--data", input_dir, "--date", day(1)) == 0
    assert run("process", "--drops", tmp_path / "crawled", "--date", day(2)) == 0
    assert run("daily", "--data", input_dir, "--date", day(5)) == EXIT_NO_BOARD_DATA
    assert [row[:3] for row in run_and_collect("restate", "--data", input_dir)] == [
        ("B", day(2), 125)
    ]
    assert run_and_collect("audit") == []

    assert run_and_collect("changes")[:2] == [
        ("day", "A", day(2), 50.0, 1, "green"),
        ("day", "B", day(2), -75.0, 0, "red"),
    ]
    assert run_and_collect("breadth", "--sessions", 1)[0] == (
        day(2),
        10,
        "short",
        -1,
        1,
    )
    weekday_sql = "SELECT weekday, sum(close) FROM data_fact JOIN date_dim USING (date) GROUP BY 1"
    assert run("sql", weekday_sql) == 0
    assert "|wednesday|3125" in capsys.readouterr().out

    assert run("export", "--snapshot", tmp_path / "export", "--date", day(1)) == 0
    assert run("compact", "--snapshot", tmp_path / "export") == 0
    outcome_sql = (
        "SELECT outcome, count(*) AS n, max(date) AS last FROM quotes GROUP BY 1"
    )
    assert run_and_collect("sql", outcome_sql) == [
        ("inserted", 1, day(2)),
        ("unchanged", 4, day(1)),
    ]
    assert run("merge", "--data", input_dir) == 0
    assert run_and_collect(
        "sql", "SELECT close FROM quotes WHERE outcome = 'inserted'"
    ) == [(125,)]
    assert run_and_collect("sql", "SELECT kind, record FROM quarantine") == [
        ("drops", "30")
    ]

    assert [row[:3] for row in run_and_collect("refresh", "--data", input_dir)] == [
        ("A", day(3), 9)
    ]
    assert [row[:3] for row in run_and_collect("calendar", "--data", input_dir)] == [
        ("A", day(3), None)
    ]


def test_catch_up_from_saved_responses_retries_only_incomplete_runs(
    warehouse, tmp_path
):
    def save_response(offset, price):
        response_dir = tmp_path / "saved" / "2024" / "1" / str(day(offset).day)
        response_dir.mkdir(parents=True, exist_ok=True)
        (response_dir / "board.json").write_text(
            make_board_payload(("A", price, "5")) + "\n"
        )

    def run(command, *options):
        path_options = "--warehouse", warehouse.root, "--responses", tmp_path / "saved"
        return main([command, *map(str, path_options + options)])

    save_response(5, "1")
    assert run("daily", "--date", day(5)) == 0
    assert run("daily", "--date", day(6)) == EXIT_NO_BOARD_DATA
    save_response(5, "9")
    save_response(6, "2")
    assert run("catch-up", "--first", day(5), "--last", day(6)) == 0
    assert as_tuples(warehouse.history_as_of().select("close")) == [(1_000,), (2_000,)]
    assert as_tuples(warehouse.runs.read()) == [
        (day(5), "weekend", 1, 1, 1, 0),
        (day(6), "weekend", 1, 1, 2, 0),
    ]
