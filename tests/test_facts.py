"""Tests for fact row values, using series small enough to verify by hand."""

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.operators.averages import with_moving_averages
from quotemill.operators.enrich import enrich
from quotemill.operators.history import deduplicate_quotes, find_trading_window_start
from quotemill.operators.repeats import enrich_with_duplicates
from tests.builders import make_daily_rows, day, make_dataframe
from tests.compare import as_tuples, assert_same_rows


@pytest.fixture
def facts_of(spark):
    return (
        lambda rows: enrich(
            deduplicate_quotes(make_dataframe(spark, schemas.QUOTE, rows))
        )
        .orderBy("date")
        .collect()
    )


def test_moving_average_window_spans_n_plus_one_rows(facts_of):
    last_fact = facts_of(make_daily_rows("A", range(1, 61)))[-1]
    assert (last_fact.ma10, last_fact.ma20, last_fact.ma50) == (55, 50, 35)


def test_non_trading_days_affect_price_changes_but_not_averages(facts_of):
    rows = [
        ("A", day(4), 100, 1, "No"),
        ("A", day(5), 400, 1, "Yes"),
        ("A", day(7), 200, 1, "No"),
    ]
    friday, monday = facts_of(rows)
    assert (friday.price_change_in_day, friday.price_change_in_year) == (0, 0)
    assert (monday.ma10, monday.price_change_in_day, monday.price_change_in_week) == (
        150,
        -50,
        100,
    )


def test_missing_day_shifts_base_price_to_earlier_date(facts_of):
    rows = make_daily_rows("A", [50, 100, 1, 1, 1, 1, 1, 1, 200])
    assert facts_of(rows)[-1].price_change_in_week == 100
    assert facts_of(rows[:3] + rows[4:])[-1].price_change_in_week == 300


def test_price_change_is_null_for_null_or_zero_base_price(facts_of):
    facts = facts_of(make_daily_rows("A", [None, 0, 10, 20]))
    assert [fact.price_change_in_day for fact in facts] == [None, None, None, 100]
    assert [fact.price_change_in_week for fact in facts] == [None] * 4
    assert [fact.ma10 for fact in facts] == [None, 0, 5, 10]


def test_rounds_half_away_from_zero(facts_of):
    assert facts_of(make_daily_rows("A", [1] + [0] * 7))[-1].ma10 == 0.13
    assert facts_of(make_daily_rows("A", [-1] + [0] * 7))[-1].ma10 == -0.13
    assert facts_of(make_daily_rows("A", [800, 799]))[
        -1
    ].price_change_in_day == np.float32(-0.13)


def test_outlier_close_does_not_corrupt_later_averages(facts_of):
    facts = facts_of(make_daily_rows("A", [2**63 - 1, 2**63 - 1, *[7] * 11]))
    assert facts[1].ma10 == float(2**63)
    assert facts[-1].ma10 == 7


def test_compares_close_with_moving_average_exactly(spark):
    closes = [2**60 + delta for delta in (0, 1, 0, 0, 3, 0, 1, 1)]
    averages_df = with_moving_averages(
        make_dataframe(spark, schemas.QUOTE, make_daily_rows("A", closes)), [2]
    ).orderBy("date")
    windows = [closes[max(0, end - 3) : end] for end in range(1, len(closes) + 1)]
    expected = [window[-1] >= Fraction(sum(window), len(window)) for window in windows]
    assert [row.above2 for row in averages_df.collect()] == expected


def test_running_totals_match_native_spark_windows_and_rounding(spark):
    rng = random.Random(1)
    closes = [
        rng.choices([rng.randrange(1, 90_000), None], [30, 1])[0] for _ in range(3_000)
    ]
    quotes_df = make_dataframe(spark, schemas.QUOTE, make_daily_rows("A", closes))

    def make_trailing_window(preceding_rows):
        return (
            Window.partitionBy("symbol").orderBy("date").rowsBetween(-preceding_rows, 0)
        )

    def compute_percent_change(preceding_rows):
        base_price = F.first("close").over(make_trailing_window(preceding_rows))
        return F.round(
            ((F.col("close") - base_price) / base_price * 100).cast("float"), 2
        )

    expected_df = quotes_df.drop("dayoff").withColumns(
        {
            f"ma{n}": F.round(F.avg("close").over(make_trailing_window(n)), 2)
            for n in schemas.MA_LENGTHS
        }
        | {
            f"price_change_in_{name}": compute_percent_change(n)
            for name, n in schemas.CHANGE_HORIZONS.items()
        }
    )
    assert_same_rows(enrich(quotes_df), expected_df)


def test_deduplication_keeps_latest_crawl_per_day(spark):
    candidates = [
        (30, None, "No"),
        (None, 9, "No"),
        (20, 9, "Yes"),
        (20, 9, "No"),
        (99, 8, "No"),
    ]
    rows = [("A", day(0), *candidate) for candidate in candidates] + [
        (None, day(0), 1, 1, "No")
    ]
    assert as_tuples(
        deduplicate_quotes(make_dataframe(spark, schemas.QUOTE, rows))
    ) == [("A", day(0), 20, 9, "No")]


def test_duplicated_day_fans_out_to_four_rows_without_deduplication(spark):
    rows = make_daily_rows("A", [100]) + make_daily_rows("A", [400], start=1) * 2
    facts_df = enrich_with_duplicates(make_dataframe(spark, schemas.QUOTE, rows))
    pairs = as_tuples(
        facts_df.filter(facts_df.date == day(1)).select("ma10", "price_change_in_day")
    )
    assert pairs == [(250, 0), (250, 300), (300, 0), (300, 300)]


def test_trading_window_ignores_date_with_only_superseded_trading_rows(spark):
    rows = make_daily_rows("A", [1, 1, 1]) + [("A", day(2), 1, 999, "Yes")]
    assert find_trading_window_start(
        make_dataframe(spark, schemas.QUOTE, rows), 1
    ) == day(1)
