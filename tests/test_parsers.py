"""Compare the JSON and CSV parsers with pure-Python references on recorded and fuzzed input.

The corrupted responses and files are synthetic.
"""

import json
import random
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from datetime import date

import pytest

from quotemill import schemas
from quotemill.plans.intake import land_deliveries
from quotemill.sources import board, drops
from quotemill.sources.csv_formats import DROP_HEADER
from tests.builders import make_board_payload, day, make_dataframe, make_timestamp
from tests.compare import as_tuples, run_sql

JSON_FUZZ_FRAGMENTS = [
    *'[]{}",:\\ \t\n-+.e019é',
    "null",
    "true",
    "NaN",
    "\\u0041",
    "[1]",
    "{}",
    "/**/",
]
CSV_FUZZ_FRAGMENTS = [
    *',"\\ \t\r\n-+.e019#é\0\u2028\u0663',
    "\r\n",
    ".0",
    "Close",
    "9" * 19,
]

# JSON injection attempts that close an enclosing wrapper, and arrays whose other entries match
# no schema. E is a placeholder for a valid entry.
EDGE_CASE_JSON_TEMPLATES = [
    "[E],null]} <html>",
    '[E],[{"lot":"0"}]]}',
    '1],"parts":[[],[E]',
    '[E]],"other":[[1]',
    '[E,7,{"x":1,"x":2}]',
    '[E,{"sym":{"a":1,"a":2}}]',
    r'[E,"{\"sym\":\"CD\",\"lastPrice\":\"1\",\"lot\":\"2\"}"]',
]


class RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def generate_mutations(
    text: str, fragments: Sequence[str], count: int
) -> Iterator[str]:
    rng = random.Random(0)
    for _ in range(count):
        mutated = text
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(mutated) + 1)
            end = start + rng.choice([0, 0, 1, 1, 2, 5])
            mutated = mutated[:start] + rng.choice(["", *fragments]) + mutated[end:]
        yield mutated


def parse_expected_quotes(body: str | None) -> Iterator[tuple]:
    try:
        entries = json.loads(
            body or "",
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=int,
        )
    except ValueError:
        return
    for entry_no, entry in enumerate(
        entries if isinstance(entries, list) else [], start=1
    ):
        match entry:
            case {"sym": str(symbol), "lastPrice": str(price), "lot": str(lot)}:
                has_valid_symbol = symbol and not isinstance(symbol, RawJsonNumber)
                if has_valid_symbol and re.fullmatch(
                    r"[0-9]+(\.[0-9]+)? [0-9]+", f"{price} {lot}"
                ):
                    close, volume = int(float(price) * 1000), int(lot)
                    if max(close, volume) < 2**63:
                        yield entry_no, symbol, close, volume


def classify_csv_lines(text: str) -> Iterator[tuple]:
    header, *lines = re.split(r"\r?\n", text)
    columns = header.split(",")
    for line_no, line in enumerate(lines, start=2):
        fields, quote = line.split(","), None
        if line == header:
            status = "header"
        elif len(fields) != 4 or sorted(columns) != [
            "Close",
            "Date",
            "Symbol",
            "Volume",
        ]:
            status = "malformed"
        else:
            quote = parse_quote_fields(dict(zip(columns, fields, strict=True)))
            status = "ok" if quote else "invalid"
        if line:
            yield line_no, status, *(quote or [None] * 4)


def parse_quote_fields(fields: dict[str, str]) -> tuple | None:
    raw_numbers = fields["Close"], fields["Volume"]
    if not fields["Symbol"] or not all(
        re.fullmatch(r"-?[0-9]+(\.0)?", text) for text in raw_numbers
    ):
        return None
    numbers = [int(text.removesuffix(".0")) for text in raw_numbers]
    try:
        quote_date = date.fromisoformat(fields["Date"])
    except ValueError:
        return None
    is_valid = str(quote_date) == fields["Date"] and all(
        -(2**63) <= n < 2**63 for n in numbers
    )
    return (fields["Symbol"], quote_date, *numbers) if is_valid else None


def load_recorded_texts(datasets, sql: str) -> list[str]:
    return [
        text
        for data_dir in datasets.values()
        for text in run_sql(sql, data_dir)[0].to_pylist()
    ]


@pytest.fixture
def csv_texts(datasets):
    lines = ["Volume,Close,Date,Symbol", *(f"{n},10.0,{day(n)},AB" for n in range(4))]
    seed_csv = "\r\n".join(lines) + "\n" + "\n".join(lines)
    recorded = load_recorded_texts(datasets, "SELECT csv_text FROM daily_files")
    standard_csv = f"{DROP_HEADER}\r\nAB,10,5,{day(0)}\r\n" * 2
    truncated = (standard_csv[:length] for length in range(len(standard_csv)))
    return [
        *recorded,
        *truncated,
        *generate_mutations(seed_csv, CSV_FUZZ_FRAGMENTS, 5_000),
    ]


def make_daily_files_df(spark, texts: Sequence[str]):
    rows = [
        (file_id, 1, day(0), make_timestamp(0), text)
        for file_id, text in enumerate(texts)
    ]
    return make_dataframe(spark, schemas.DAILY_FILES, rows)


def test_board_parser_matches_reference(spark, datasets):
    flat_body = make_board_payload(
        ("AB", "2.03", "10"), ("CD", 16.15, 20), ('"lot": 1,', 7, 0)
    )
    mixed_body = '[3,{"sym":"EF","more":{"lot":5,"x":[1.5]},"lastPrice":0.5,"lot":"007"},"AB",[]]'
    bodies = load_recorded_texts(datasets, "SELECT body FROM board_payloads")
    bodies += [
        template.replace("E", '{"sym":"AB","lastPrice":1,"lot":2}')
        for template in EDGE_CASE_JSON_TEMPLATES
    ]
    bodies += [
        body
        for seed in (flat_body, mixed_body)
        for body in generate_mutations(seed, JSON_FUZZ_FRAGMENTS, 5_000)
    ]
    rows = [
        (payload_id, 1, make_timestamp(0), 200, body)
        for payload_id, body in enumerate(bodies)
    ]
    quotes_df = board.filter_valid_quotes(
        board.parse_responses(make_dataframe(spark, schemas.BOARD_PAYLOADS, rows))
    )
    actual = as_tuples(
        quotes_df.select("payload_id", "entry_no", "symbol", "close", "volume")
    )
    expected = [
        (payload_id, *quote)
        for payload_id, body in enumerate(bodies)
        for quote in parse_expected_quotes(body)
    ]
    assert {bodies[row[0]] for row in {*actual} ^ {*expected}} == set()


def test_csv_parser_matches_reference(spark, csv_texts):
    lines_df = drops.parse_deliveries(make_daily_files_df(spark, csv_texts))
    actual = as_tuples(
        lines_df["file_id", "line_no", "status", "symbol", "date", "close", "volume"]
    )
    expected = [
        (file_id, *row)
        for file_id, text in enumerate(csv_texts)
        for row in classify_csv_lines(text)
    ]
    assert {csv_texts[row[0]] for row in {*actual} ^ {*expected}} == set()


def test_landing_files_in_drop_folder_preserves_quotes(spark, warehouse, csv_texts):
    land_deliveries(warehouse, make_daily_files_df(spark, csv_texts))
    lines_df = drops.validate_lines(
        drops.read_lines(spark, [warehouse.delivered.folder(day(0))])
    )
    actual = Counter(
        as_tuples(
            drops.filter_valid_lines(lines_df)["symbol", "date", "close", "volume"]
        )
    )
    expected = Counter(
        row[2:]
        for text in csv_texts
        for row in classify_csv_lines(text)
        if row[1] == "ok"
    )
    assert (actual - expected, expected - actual) == ({}, {})
