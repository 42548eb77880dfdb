"""Test reading board responses and CSV files. The corrupted inputs are synthetic."""

import pytest
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.sources import board, drops
from quotemill.sources.csv_formats import PROCESSED, SNAPSHOT
from tests.builders import make_board_payload, day, make_dataframe, make_timestamp
from tests.compare import as_tuples
from tests.odd_market import EDGE_CASE_SYMBOLS


@pytest.fixture
def parse(spark):
    def parse_bodies(*bodies, status=200):
        rows = [
            (payload_id, 1, make_timestamp(0), status, body)
            for payload_id, body in enumerate(bodies)
        ]
        parsed_df = board.parse_responses(
            make_dataframe(spark, schemas.BOARD_PAYLOADS, rows)
        )
        return parsed_df.orderBy("payload_id", "entry_no").collect()

    return parse_bodies


def test_price_truncation_matches_stored_history(parse):
    entries = parse(
        make_board_payload(("A", "2.03", "1"), ("A", 16.15, 2), ("A", 12_345_678.5, 3))
    )
    assert [(e.close, e.volume) for e in entries] == [
        (2029, 1),
        (16149, 2),
        (12_345_678_500, 3),
    ]


def test_invalid_entries_get_reject_reason_without_affecting_valid_entries(parse):
    body = make_board_payload(
        (7, "1", "1"), ("A", "N/A", "1"), ("A", "1", "-1"), ("A", "1", "1")
    )
    reasons = [entry.reason for entry in parse(body)]
    assert reasons == ["invalid_symbol", "invalid_price", "invalid_lot", None]


def test_body_is_not_evaluated_and_must_be_single_json_array(parse):
    valid_body = make_board_payload(("A", "1", "1"))
    bodies = [
        "[print('hello')]",
        valid_body[:-1],
        valid_body + "]",
        f"{valid_body},{valid_body}",
        valid_body[1:-1],
    ]
    rejected = [(row.reason, row.record) for row in parse(*bodies)]
    assert rejected == [("unreadable", body) for body in bodies]
    assert [row.reason for row in parse(valid_body, status=503)] == ["failed"]


def test_files_in_one_folder_may_differ_in_column_order_and_line_ending(
    spark, tmp_path
):
    folder = tmp_path / "2024" / "1" / "2"
    folder.mkdir(parents=True)
    header = "Symbol,Close,Volume,Date"
    reordered_header = "Volume,Close,Symbol,Date"
    (folder / "a.csv").write_bytes(
        f"{header}\r\nA,5,6,{day(1)}\r\n{header}\r\nB,7\r\n".encode()
    )
    (folder / "b.csv").write_bytes(
        f"{reordered_header}\n1,2.0,C,{day(1)}\n\n1,x,D,{day(1)}".encode()
    )
    (folder / "c.csv").write_bytes(b"")
    lines_df = drops.validate_lines(drops.read_lines(spark, [str(folder)]))
    valid_df = drops.filter_valid_lines(lines_df).select(
        "symbol", "close", "volume", "folder_date"
    )
    assert as_tuples(valid_df) == [("A", 5, 6, day(1)), ("C", 2, 1, day(1))]
    numbered_df = drops.validate_lines(drops.read_numbered_lines(spark, [str(folder)]))
    assert as_tuples(
        drops.get_rejected_lines(numbered_df).select("origin", "reason", "record")
    ) == [
        ("file/2024/1/2/a.csv/3", "header", header),
        ("file/2024/1/2/a.csv/4", "malformed", "B,7"),
        ("file/2024/1/2/b.csv/4", "invalid", f"1,x,D,{day(1)}"),
    ]


def test_header_applies_to_every_split_of_large_file(spark, tmp_path):
    folder = tmp_path / "2024" / "1" / "1"
    folder.mkdir(parents=True)
    lines = [
        "Date,Volume,Close,Symbol",
        *(f"{day(0)},1,{n},S{n}" for n in range(2_000)),
    ]
    (folder / "large.csv").write_text("\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 4_000)
    quotes_df = drops.validate_lines(drops.read_lines(session, [str(folder)]))
    assert as_tuples(quotes_df.select("close", "symbol")) == [
        (n, f"S{n}") for n in range(2_000)
    ]


def test_history_round_trips_through_csv_snapshot(spark, tmp_path):
    symbols = [*EDGE_CASE_SYMBOLS, None, "back\\slash", "cr\r\nlf", '""', "#"]
    rows = [(symbol, day(0), -(2**63), None, "No") for symbol in symbols]
    history_df = make_dataframe(
        spark, schemas.QUOTE, [*rows, ("A", None, None, 2**63 - 1, "Yes")]
    )
    SNAPSHOT.writer(history_df).save(str(tmp_path / "snapshot"))
    assert as_tuples(SNAPSHOT.read(spark, [str(tmp_path / "snapshot")])) == as_tuples(
        history_df
    )


def test_large_snapshot_is_read_in_splits(spark, tmp_path):
    snapshot = tmp_path / "history.csv"
    lines = [SNAPSHOT.header, *(f"A,{day(0)},{close},1,No" for close in range(2_000))]
    snapshot.write_text("\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 4_000)
    history_df = SNAPSHOT.read(session, [str(snapshot)])
    closes, partition_ids = zip(
        *as_tuples(history_df.select("close", F.spark_partition_id())), strict=True
    )
    assert closes == tuple(range(2_000))
    assert len(set(partition_ids)) > 1


def test_processed_files_load_by_position_regardless_of_header(spark, tmp_path):
    file = tmp_path / "processed.csv"
    file.write_text(f"a,b,c,d,e,f,g,h,i,j,k,l\nA,{day(0)},81000.0,,1.5,,3,0.25,,,,-4\n")
    assert as_tuples(PROCESSED.read(spark, [str(file)])) == [
        ("A", day(0), 81_000, None, 1.5, None, 3.0, 0.25, None, None, None, -4.0)
    ]
