"""Tests comparing stateful indicators with iterative reference implementations."""

from fractions import Fraction
from itertools import pairwise
from statistics import pstdev

import pytest

from quotemill import schemas
from quotemill.indicators import oscillators, ranges, trades
from tests.builders import make_daily_rows, day, make_dataframe
from tests.compare import as_tuples, assert_has_rows, load_sessions_by_symbol


def compute_expected_rows(reference_fn, data_dir):
    rows = [
        (symbol, *row)
        for symbol, sessions in load_sessions_by_symbol(data_dir).items()
        for row in reference_fn(
            [(session["date"], session["close"]) for session in sessions]
        )
    ]
    assert rows
    return rows


def strength_rows(sessions):
    deltas = [
        (date, close - prev_close)
        for (_, prev_close), (date, close) in pairwise(sessions)
    ]
    gain = sum(max(delta, 0) for _, delta in deltas[:14]) / 14
    loss = sum(max(-delta, 0) for _, delta in deltas[:14]) / 14
    for index, (date, delta) in enumerate(deltas[13:]):
        if index:
            gain = (13 * gain + max(delta, 0)) / 14
            loss = (13 * loss + max(-delta, 0)) / 14
        yield date, gain, loss, 100 * gain / (gain + loss) if gain + loss else 50.0


def macd_rows(sessions):
    fast_ema = slow_ema = float(sessions[0][1])
    signal = 0.0
    for date, close in sessions:
        fast_ema += 2 / 13 * (close - fast_ema)
        slow_ema += 2 / 27 * (close - slow_ema)
        signal += 2 / 10 * (fast_ema - slow_ema - signal)
        yield date, fast_ema, slow_ema, fast_ema - slow_ema, signal


def swing_rows(sessions):
    is_rising, (extreme_date, extreme_close) = True, sessions[0]
    for date, close in sessions[1:]:
        ratio = Fraction(close, extreme_close)
        if ratio <= Fraction(9, 10) if is_rising else ratio >= Fraction(11, 10):
            yield extreme_date, "peak" if is_rising else "trough", extreme_close, date
            is_rising = not is_rising
            extreme_date = date
            extreme_close = close
        elif ratio > 1 if is_rising else ratio < 1:
            extreme_date, extreme_close = date, close


def trade_rows(sessions):
    closes = [close for _, close in sessions]
    windows = (closes[max(0, end - 51) : end] for end in range(1, len(closes) + 1))
    above_ma = [window[-1] * len(window) >= sum(window) for window in windows]
    entry_index = None
    for index, (date, close) in enumerate(sessions):
        if entry_index is None:
            entry_index = (
                index if index and above_ma[index] and not above_ma[index - 1] else None
            )
        elif close <= Fraction(92, 100) * max(closes[entry_index : index + 1]):
            yield *sessions[entry_index], date, close, close / closes[entry_index]
            entry_index = None
    if entry_index is not None:
        yield *sessions[entry_index], None, None, None


def test_rsi_matches_reference(spark, data_dir):
    actual = oscillators.relative_strength_index(spark, data_dir).toArrow()
    assert_has_rows(actual, compute_expected_rows(strength_rows, data_dir))


def test_macd_matches_reference(spark, data_dir):
    actual = oscillators.ema_macd(spark, data_dir).toArrow()
    assert_has_rows(actual, compute_expected_rows(macd_rows, data_dir))


def test_swing_points_match_reference(spark, data_dir):
    actual = trades.swing_points(spark, data_dir).toArrow()
    assert_has_rows(actual, compute_expected_rows(swing_rows, data_dir))


def test_trailing_stops_match_reference(spark, data_dir):
    actual = trades.trailing_stop_trades(spark, data_dir).toArrow()
    assert_has_rows(actual, compute_expected_rows(trade_rows, data_dir))


def test_symbol_can_span_multiple_arrow_batches(spark, datasets):
    small_batch_spark = spark.newSession()
    small_batch_spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    actual = oscillators.ema_macd(small_batch_spark, datasets["odd"]).toArrow()
    assert_has_rows(actual, compute_expected_rows(macd_rows, datasets["odd"]))


def test_reversal_of_exactly_ten_percent_confirms_swing(spark):
    sessions = make_dataframe(
        spark, schemas.QUOTE, make_daily_rows("A", [100, 100, 91, 90, 98, 99])
    )
    assert as_tuples(trades.find_swings(sessions)) == [
        ("A", day(0), "peak", 100, day(3)),
        ("A", day(3), "trough", 90, day(5)),
    ]


def test_outlier_does_not_reduce_precision_of_later_bollinger_bands(spark):
    closes = [10**15, *range(100, 121), *[7] * 21]
    actual = as_tuples(
        ranges.compute_bollinger_bands(
            make_dataframe(spark, schemas.QUOTE, make_daily_rows("A", closes))
        )
    )
    expected_stddevs = [
        pstdev(closes[end - 21 : end]) for end in range(21, len(closes) + 1)
    ]
    assert [row[4] for row in actual] == pytest.approx(
        expected_stddevs, rel=1e-12, abs=0
    )
