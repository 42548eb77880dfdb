"""Tests for split adjustment using synthetic splits, price outliers and market-wide moves."""

import pytest

from quotemill.quality.splits import reconcile_splits_with_prices, split_adjusted_closes
from tests.builders import make_daily_rows, day, make_timestamp, write_inputs
from tests.compare import as_tuples

CONSTANT_PRICE_HISTORY = [
    row for i in range(15) for row in make_daily_rows(f"S{i}", [100] * 5)
]


def make_split_notice(symbol, day_offset, old_shares, new_shares):
    return 1, symbol, day(day_offset), old_shares, new_shares, None, make_timestamp(0)


@pytest.fixture(scope="module")
def adjusted(spark, tmp_path_factory):
    history = [
        *CONSTANT_PRICE_HISTORY,
        *make_daily_rows("HALVED", [100, 100, 53, 54, 53]),
        *make_daily_rows("BEFORE", [100, 100, 1_000, 50, 50]),
        *make_daily_rows("AFTER", [100, 100, 50, 500, 50]),
        *make_daily_rows("FELL", [100, 100, 80, 80, 80]),
        *make_daily_rows("BONUS", [100, 100, 81, 80, 80]),
        *make_daily_rows("LAST", [100, 100, 100, 100, 50]),
    ]
    # The whole market falls by a third during a gap in the crawled data.
    for symbol in ("M1", "M2", "M3"):
        history += make_daily_rows(symbol, [150, 150], start=7) + make_daily_rows(
            symbol, [100, 99], start=14
        )
    tables = {
        "quote_history": history,
        "corporate_actions": [make_split_notice("BONUS", 2, 4, 5)],
    }
    adjusted_df = split_adjusted_closes(
        spark, write_inputs(tmp_path_factory.mktemp("splits"), tables)
    )
    sorted_rows = sorted(adjusted_df.toArrow().to_pylist(), key=lambda row: row["date"])
    return lambda symbol, column: [
        row[column] for row in sorted_rows if row["symbol"] == symbol
    ]


def test_split_adjustment_uses_split_ratio_and_preserves_daily_return(adjusted):
    assert adjusted("HALVED", "factor") == [0.5, 0.5, 1, 1, 1]
    assert adjusted("HALVED", "adjusted_close") == [50, 50, 53, 54, 53]


def test_outlier_adjacent_to_split_has_null_adjusted_close(adjusted):
    assert adjusted("BEFORE", "adjusted_close") == [50, 50, None, 50, 50]
    assert adjusted("AFTER", "adjusted_close") == [50, 50, 50, None, 50]


def test_market_wide_move_is_not_flagged_or_adjusted(adjusted):
    assert adjusted("M1", "event") == [None] * 4
    assert adjusted("M1", "factor") == [1] * 4


def test_other_jumps_are_flagged_but_adjusted_only_if_announced(adjusted):
    assert adjusted("FELL", "event") == [None, None, "jump", None, None]
    assert adjusted("LAST", "event")[-1] == "jump"
    assert adjusted("FELL", "factor") == adjusted("LAST", "factor") == [1] * 5
    assert adjusted("BONUS", "adjusted_close") == [80, 80, 81, 80, 80]


def test_ratios_at_thresholds_are_compared_without_rounding(spark, tmp_path):
    history = [
        *CONSTANT_PRICE_HISTORY,
        *make_daily_rows("ON", [330, 330, 100, 100]),
        *make_daily_rows("OVER", [33 * 10**16 + 1] * 2 + [10**17] * 2),
        *make_daily_rows("LEVEL", [115, 115, 100, 100]),
        *make_daily_rows("SHIFT", [116, 116, 100, 100]),
    ]
    notices = [make_split_notice("ON", 2, 1, 3), make_split_notice("OVER", 2, 1, 3)]
    data_dir = write_inputs(
        tmp_path, {"quote_history": history, "corporate_actions": notices}
    )
    assert as_tuples(
        reconcile_splits_with_prices(spark, data_dir).select("symbol", "verdict")
    ) == [
        ("ON", "confirmed"),
        ("OVER", "contradicted"),
        ("SHIFT", "unannounced"),
    ]
