"""A small market dataset with every kind of data quality issue and heavily skewed keys.

The skewed keys account for a third of a table. All data is synthetic, including the
deliberately corrupted files and responses.
"""

import random
from datetime import timedelta

from tests.builders import make_board_payload, day, make_timestamp

# The history ends the day before ``day(0)``; file drops and responses start after it.
HISTORY_DAYS = 460
REGULAR_SYMBOLS = ["AAA", "BBB", "CCC", "DDD", "EEE", "FFF"]
SKEWED_SYMBOL = "HOT"
EDGE_CASE_SYMBOLS = [
    "aaa",
    " BBB",
    "CCC ",
    "",
    'A,"B"',
    "two\nlines",
    "\U0001f402",
    "Ａ",
    "null",
]

DEFAULT_CSV_HEADER = "Symbol,Close,Volume,Date"


def make_input_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return {
        "quote_history": _make_history(rng),
        "daily_files": _files(),
        "board_payloads": _make_responses(),
        "board_ticks": _make_ticks(rng),
        "late_quotes": _make_late_quotes(rng),
        "watchlists": _make_watchlists(),
        "corporate_actions": _make_corporate_actions(),
        "exchange_holidays": _make_holidays(),
    }


def _make_random_walk(
    rng: random.Random, symbol: str, days: range, market_returns: dict[int, float]
) -> list[tuple]:
    rows, close, volume = [], 20_000, 1_000
    for offset in days:
        is_weekend = day(offset).weekday() >= 5
        if not is_weekend and offset % 97:
            close = (
                round(close * (1 + market_returns[offset] + rng.gauss(0, 0.012)) / 10)
                * 10
            )
            volume = round(rng.lognormvariate(7, 0.8))
        rows.append((symbol, day(offset), close, volume, "Yes" if is_weekend else "No"))
    return rows


def _make_history(rng: random.Random) -> list[tuple]:
    days = range(-HISTORY_DAYS, 0)
    market_returns = {offset: rng.gauss(0, 0.02) for offset in range(-1200, 0)}
    rows = [
        row
        for symbol in REGULAR_SYMBOLS
        for row in _make_random_walk(rng, symbol, days, market_returns)
    ]
    rows = [
        row
        for row in rows
        if rng.random() > 0.01 and row[1] not in (day(-40), day(-39))
    ]
    for symbol, quote_date, close, volume, dayoff in _make_random_walk(
        rng, "BAD", days, market_returns
    ):
        close = rng.choices(
            [close, None, 0, -close, close * 10, 10**15], [90, 3, 2, 2, 2, 1]
        )[0]
        volume = rng.choices([volume, None, 0, -5], [91, 3, 3, 3])[0]
        rows.append(
            (
                symbol,
                quote_date,
                close,
                volume,
                rng.choices([dayoff, "Yes", "No"], [94, 3, 3])[0],
            )
        )
    for symbol, quote_date, close, volume, dayoff in _make_random_walk(
        rng, "SPLIT", days, market_returns
    ):
        rows.append(
            (
                symbol,
                quote_date,
                close // 2 if quote_date > day(-100) else close,
                volume,
                dayoff,
            )
        )
    rows += _make_random_walk(rng, "PAUSED", range(-1200, -800), market_returns)
    rows += _make_random_walk(rng, "PAUSED", range(-30, 0), market_returns)
    rows += _make_random_walk(rng, "GONE", range(-HISTORY_DAYS, -200), market_returns)
    rows += [("FLAT", day(offset), 500, 0, "No") for offset in range(-120, 0)]
    rows += [("NULLS", day(offset), None, None, "No") for offset in range(-15, 0)]
    rows += [("OFF", day(-1), 900, 5, "Yes"), ("ONE", day(-3), 700, 5, "No")]
    rows += [
        (symbol, day(n), 1_000 - n, 10, "No")
        for symbol in EDGE_CASE_SYMBOLS
        for n in (-4, -3)
    ]
    rows += [("Symbol", None, None, None, "No"), (None, day(-3), 5, 5, "No")] * 2
    rows += [
        ("TIE", day(-3), *rest)
        for rest in [(5, 9, "No"), (6, 9, "Yes"), (None, 9, "No")]
    ]
    rows += [("TIE", day(-4), *rest) for rest in [(5, None, "Yes"), (5, None, "No")]]
    rows += [("TIE", day(-5), *rest) for rest in [(9, None, "No"), (1, -1, "No")]]
    for symbol, quote_date, close, volume, dayoff in _make_random_walk(
        rng, SKEWED_SYMBOL, days, market_returns
    ):
        rows += [
            (symbol, quote_date, close - 10 * n, volume - n // 2, dayoff)
            for n in range(5)
        ]
    rows += [(SKEWED_SYMBOL, day(-10), 15_000, 1, "No")] * 40
    rng.shuffle(rows)
    return rows


def _files() -> list[tuple]:
    def make_valid_csv(offset: int, line_ending: str = "\n") -> str:
        lines = [
            f"{s},{21_000 + 70 * offset},{50 + offset},{day(offset)}"
            for s in REGULAR_SYMBOLS[:3]
        ]
        return line_ending.join([DEFAULT_CSV_HEADER, *lines, ""])

    edge_case_lines = [
        f"DDD,100.0,7.0,{day(2)}",
        f"DDD,100.00,7,{day(2)}",
        f"DDD,100.5,7,{day(2)}",
        f"EEE,N/A,7,{day(2)}",
        f"EEE,,7,{day(2)}",
        f",100,7,{day(2)}",
        f"EEE, 100,7,{day(2)}",
        f"EEE,+100,7,{day(2)}",
        f"EEE,-100,-7,{day(2)}",
        f"FFF,9223372036854775808,7,{day(2)}",
        f"FFF,007,9223372036854775807,{day(2)}",
        f'"FFF",100,7,{day(2)}',
        f" FFF ,100,7,{day(2)}",
        f"#FFF\\,100,7,{day(2)}",
        f"A\rB,100,7,{day(2)}",
        f"NEW,0,0,{day(2)}",
        "FFF,100,7,2024-02-30",
        "FFF,100,7,2024-1-3",
        f"FFF,100,7,{day(2)} 10:00",
        f"FFF,100,7,{day(2)},more",
        "FFF,100,7,",
        "FFF,100",
        "",
        " ",
        ",,,",
        DEFAULT_CSV_HEADER,
        "Date,Volume,Close,Symbol",
    ]
    files = [
        (0, 0, make_valid_csv(0)),
        (0, 0, make_valid_csv(0)),
        (1, 6, make_valid_csv(1, "\r\n")),
        (2, 2, "\n".join([DEFAULT_CSV_HEADER, *edge_case_lines])),
        (
            2,
            2,
            f"Volume,Date,Symbol,Close\r\n9,{day(2)},AAA,19000\r\n{DEFAULT_CSV_HEADER}\r\n9,{day(2)},BB",
        ),
        (3, 3, ""),
        (3, 3, DEFAULT_CSV_HEADER),
        (3, 3, make_valid_csv(3, "\r\n")[:-1]),
        (3, 3, f"\n{DEFAULT_CSV_HEADER}\nAAA,1,1,{day(3)}\n"),
        (3, 3, f"Symbol,Close,Close,Date\nAAA,1,x,{day(3)}\n"),
        (3, 3, f"symbol,close,volume,date\nAAA,1,1,{day(3)}\n"),
        (4, 4, make_valid_csv(4) + make_valid_csv(4) + make_valid_csv(5)),
        (5, 5, make_valid_csv(5) + f"AAA,5,99999,{day(4)}\n"),
        (6, 8, make_valid_csv(6)),
        (
            8,
            8,
            make_valid_csv(8) + f"BBB,18000,99999,{day(-3)}\nPAUSED,9000,5,{day(8)}\n",
        ),
        (8, 8, make_valid_csv(8) + f"{SKEWED_SYMBOL},15000,3,{day(8)}\n" * 40),
    ]
    return [
        (file_id, file_id % 3, day(folder_offset), make_timestamp(landed_offset), text)
        for file_id, (folder_offset, landed_offset, text) in enumerate(files)
    ]


def _make_responses() -> list[tuple]:
    valid_payload = make_board_payload(
        ("AAA", "2.03", "10"), ("BBB", 16.15, 20), ("CCC", 21, 0)
    )
    edge_case_payload = make_board_payload(
        ("AAA", "2.0300", "11"),
        ("DDD", "-1.5", "1"),
        ("DDD", "1e3", "1"),
        ("DDD", ".5", "1"),
        ("DDD", "5.", "1"),
        ("DDD", " 5", "1"),
        ("DDD", "5", "1.0"),
        ("DDD", "5", 1.5),
        ("DDD", None, "1"),
        ("DDD", True, "1"),
        ("DDD", "9" * 17, "1"),
        ("DDD", "5", "9" * 19),
        ("EEE", "0", "007"),
        ("", "5", "1"),
        (None, "5", "1"),
        (123, "5", "1"),
        (["FFF"], "5", "1"),
        *((symbol, "4.35", "1") for symbol in EDGE_CASE_SYMBOLS),
    )
    nested_record = (
        '{"sym": "FFF", "more": {"sym": "X", "lot": 9}, "lastPrice": 8.2, "lot": 3}'
    )
    responses = [
        (0, 200, valid_payload),
        (0, 200, edge_case_payload),
        (0, 500, valid_payload),
        (0, None, None),
        (1, 200, None),
        (1, 200, ""),
        (1, 200, "<html>busy</html>"),
        (1, 200, valid_payload[:-9]),
        (1, 200, valid_payload + " and more"),
        (1, 200, valid_payload + valid_payload),
        (1, 200, valid_payload.replace('"', "'")),
        (1, 200, nested_record),
        (1, 200, "null"),
        (1, 200, " [] "),
        (2, 200, f'[7, null, "AAA", [{nested_record}], {nested_record}, {{}}]'),
        (5, 200, valid_payload),
        (7, 200, valid_payload),
        *[
            (
                7,
                200,
                make_board_payload((SKEWED_SYMBOL, "15.5", "5"), ("PAUSED", "9", "5")),
            )
        ]
        * 12,
    ]
    return [
        (
            index,
            1 if SKEWED_SYMBOL in (body or "") else index % 4,
            make_timestamp(fetched_offset),
            status,
            body,
        )
        for index, (fetched_offset, status, body) in enumerate(responses)
    ]


def _make_ticks(rng: random.Random) -> list[tuple]:
    ticks = []

    def add_tick(symbol, price, lot, quoted_at, delay=1.5):
        received_at = (quoted_at or make_timestamp(0)) + timedelta(seconds=delay)
        ticks.append(
            (len(ticks) * 7919 % 100_003, symbol, price, lot, quoted_at, received_at)
        )

    for offset in (-4, -3, 0):
        for symbol in [
            *REGULAR_SYMBOLS[:4],
            "BAD",
            "NEW",
            "NULLS",
            *([SKEWED_SYMBOL] * (12 if offset else 1)),
        ]:
            for _ in range(25):
                elapsed_seconds = rng.randrange(0, 6 * 3600 + 900, 30)
                price = rng.choices(
                    [rng.uniform(5, 40), None, 0.0, 1e9], [94, 2, 2, 2]
                )[0]
                lot = rng.choices(
                    [elapsed_seconds + rng.randrange(900), None, -3], [90, 5, 5]
                )[0]
                delay = rng.choices([0.25, 60, 60.5, -2, 3 * 86_400], [80, 5, 5, 5, 5])[
                    0
                ]
                add_tick(
                    symbol,
                    price,
                    lot,
                    make_timestamp(offset, "09:00")
                    + timedelta(seconds=elapsed_seconds),
                    delay,
                )
    for time_of_day in ("08:00", "09:30", "09:45", "10:00:01", "15:00", "23:55"):
        add_tick(
            "FLAT",
            {"09:30": 0.525, "09:45": 0.475}.get(time_of_day, 0.5),
            None,
            make_timestamp(0, time_of_day),
        )
    add_tick("FLAT", 0.0001, 0, make_timestamp(1, "00:05"), delay=86_400)
    add_tick("FLAT", float("nan"), 1, make_timestamp(1, "09:00"))
    add_tick("FLAT", 0.5, 1, None)
    add_tick(None, 0.5, 1, make_timestamp(1, "09:00"))
    # This timestamp falls in New York's daylight saving time gap.
    add_tick("FLAT", 0.5, 1, make_timestamp(69, "02:30"), delay=3_600)
    ticks += rng.sample(ticks, 60) + [ticks[200]] * 300
    rng.shuffle(ticks)
    return ticks


def _make_late_quotes(rng: random.Random) -> list[tuple]:
    quotes = [
        ("AAA", -4, 22_222, 5, 1),
        ("AAA", -4, 11_111, 5, 0),
        ("AAA", -4, 0, 5, 2),
        ("BBB", -400, 12_345, None, 1),
        ("BBB", -400, 12_346, None, 1),
        ("CCC", -40, 19_000, 5, 0),
        ("CCC", -1, 19_000, 5, 0),
        ("FLAT", -2, 500, 0, 0),
        ("FLAT", -2, 600, 0, 1),
        ("FLAT", -2, 500, 0, 2),
        ("OFF", -1, 901, 5, 0),
        ("OFF", -2, 901, 5, 0),
        ("NULLS", -5, 1, None, 2),
        ("TIE", -3, 7, 1, 2),
        ("PAUSED", -600, 9_000, 5, 2),
        ("NEW", -3, 100, 1, 0),
        ("NEW", -4, None, 1, 0),
        (None, -3, 100, 1, 0),
        *(
            (SKEWED_SYMBOL, -10, rng.choice([15_000, 15_010]), 1, n % 3)
            for n in range(30)
        ),
    ]
    rows = [
        (
            index * 37 % 101,
            symbol,
            day(quote_offset),
            close,
            volume,
            make_timestamp(arrival_offset),
        )
        for index, (symbol, quote_offset, close, volume, arrival_offset) in enumerate(
            quotes
        )
    ]
    return [*rows, *rows[:5], (999, "AAA", None, 100, 1, make_timestamp(0))]


def _make_corporate_actions() -> list[tuple]:
    actions = [
        ("SPLIT", -99, 1, 3, None),
        ("SPLIT", -99, 1, 2, 150),
        ("AAA", -58, 20, 21, None),
        ("AAA", -57, 50, 51, 300),
        ("AAA", -56, None, None, 200),
        ("BBB", -200, 2, 1, None),
        ("CCC", -30, 1, 2, None),
        ("CCC", -30, None, None, None),
        ("DDD", -30, 0, 2, -5),
        ("DDD", -900, 1, 2, 10),
        ("DDD", 30, 1, 2, 10),
        ("FLAT", -21, 11, 10, 0),
        ("PAUSED", -500, 1, 2, None),
        ("NEW", -3, 1, 2, None),
        (None, -3, 1, 2, None),
    ]
    rows = [
        (action_id, symbol, day(offset), *terms, make_timestamp(action_id - 1_000))
        for action_id, (symbol, offset, *terms) in enumerate(actions)
    ]
    return [*rows, *rows[:4], (99, "EEE", None, 1, 2, None, make_timestamp(0))]


def _make_holidays() -> list[tuple]:
    dates = [day(-97), day(-97), day(-194), day(-20), day(-1), day(300), None]
    return [(index, holiday_date, "Fête") for index, holiday_date in enumerate(dates)]


def _make_watchlists() -> list[tuple]:
    membership_intervals = [
        *(
            (1, symbol, -500, None)
            for symbol in [*REGULAR_SYMBOLS, "BAD", "FLAT", "GONE", "SPLIT", "NEW"]
        ),
        (1, "AAA", -500, None),
        (2, "AAA", -300, -200),
        (2, "AAA", -250, -100),
        (2, "AAA", -100, -90),
        (2, "AAA", 1, None),
        (2, "BBB", -50, -50),
        (2, "CCC", -50, -60),
        (2, "DDD", -400, None),
        (2, "DDD", -300, -290),
        (2, "aaa", -10, None),
        (3, "NULLS", -10, -3),
        (3, "PAUSED", -2000, None),
        *((list_id, SKEWED_SYMBOL, -20 * list_id, None) for list_id in range(1, 16)),
    ]
    return [
        (
            list_id,
            symbol,
            day(added_offset),
            None if removed_offset is None else day(removed_offset),
        )
        for list_id, symbol, added_offset, removed_offset in membership_intervals
    ]
