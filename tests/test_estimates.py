"""Tests that sketches and sampling-based searches match exact results within error bounds."""

import math

import numpy as np
import pyarrow as pa
import pytest

from quotemill.catalog import load_sql
from quotemill.intraday import feed_load
from quotemill.market.cross_section import RETURN_QUANTILES, approx_return_quantiles
from quotemill.operators import neighbours
from quotemill.operators.kernels import as_vectors
from tests.compare import as_tuples, run_sql


def query_exact_values(sql, data_dir):
    """Run ``sql`` and return a dict mapping the first column to the second."""
    return dict(zip(*run_sql(sql, data_dir).to_pydict().values(), strict=True))


def assert_near_quantiles(estimates, quantiles, sorted_values, slack):
    assert estimates == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles.values(), strict=True):
        min_rank = max(math.floor((quantile - slack) * len(sorted_values)), 1)
        max_rank = min(
            math.ceil((quantile + slack) * len(sorted_values)) + 1, len(sorted_values)
        )
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_return_quantiles(spark, data_dir):
    returns = query_exact_values(
        f"""WITH {load_sql("sessions")}
        SELECT period, list(daily_return ORDER BY daily_return)
        FROM sessions, unnest([strftime(date, '%Y-%m'), 'all']) periods(period)
        WHERE daily_return IS NOT NULL GROUP BY period""",
        data_dir,
    )
    actual = as_tuples(approx_return_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (key, len(values)) for key, values in returns.items()
    )
    for period, _, *estimates in actual:
        assert_near_quantiles(estimates, RETURN_QUANTILES, returns[period], slack=0.002)


def test_feed_delay(spark, data_dir):
    delays = query_exact_values(
        """SELECT date_trunc('hour', quoted_at), list_sort(list(epoch(received_at - quoted_at)))
        FROM (SELECT DISTINCT * FROM board_ticks WHERE quoted_at IS NOT NULL) GROUP BY 1""",
        data_dir,
    )
    actual = as_tuples(feed_load.approx_feed_delay(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (key, len(d), d[-1]) for key, d in delays.items()
    )
    for hour, _, _, *estimates in actual:
        assert_near_quantiles(
            estimates, feed_load.DELAY_QUANTILES, delays[hour], slack=0.0005
        )


def test_active_symbols(spark, data_dir):
    exact_counts = run_sql(
        f"""WITH {load_sql("usable_ticks")}
        SELECT grain, date_trunc(grain, quoted_at) AS start, count(DISTINCT symbol) AS symbols,
               count(DISTINCT (symbol, last_price)) AS levels
        FROM ticks, unnest(['hour', 'day', 'week']) grains(grain) GROUP BY 1, 2 ORDER BY 1, 2""",
        data_dir,
    )
    actual = as_tuples(feed_load.approx_active_symbols(spark, data_dir))
    for estimated, exact in zip(actual, exact_counts.to_pylist(), strict=True):
        assert estimated[:2] == (exact["grain"], exact["start"])
        assert estimated[2:] == pytest.approx(
            (exact["symbols"], exact["levels"]), rel=0.05
        )


def test_busiest_symbols(spark, data_dir):
    expected = run_sql(
        """SELECT received_at::DATE AS date, sym, count(*) AS n,
                  sum(n) OVER (PARTITION BY date)::BIGINT AS total
        FROM board_ticks WHERE sym IS NOT NULL GROUP BY 1, 2
        QUALIFY n * 500 >= total ORDER BY 1, 2""",
        data_dir,
    )
    actual = as_tuples(feed_load.approx_busiest_symbols(spark, data_dir))
    assert actual == [tuple(row.values()) for row in expected.to_pylist()]


def test_neighbour_search_shuffles_one_byte_per_dimension_and_distinguishes_similar_vectors(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=120) + 0.002 * rng.normal(size=(20, 120))
    symbols = pa.array(np.arange(len(vectors)).astype(str))
    vectors_df = spark.createDataFrame(
        pa.table({"symbol": symbols, "vector": as_vectors(vectors)})
    )
    original_compare = neighbours._compare
    payload_sizes = []

    def spy_compare(groups, members_df, count):
        payload_sizes.append(members_df.toArrow().nbytes)
        return original_compare(groups, members_df, count)

    monkeypatch.setattr(neighbours, "_compare", spy_compare)
    actual = as_tuples(neighbours.find_nearest_neighbours(vectors_df, 5))
    assert max(payload_sizes) < 2 * vectors.size

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    assert len(actual) == 5 * len(vectors)
    for symbol, rank, neighbour, similarity in actual:
        assert int(neighbour) == cosines[int(symbol)].argsort()[-1 - rank]
        assert similarity == pytest.approx(
            cosines[int(symbol), int(neighbour)], abs=1e-12
        )


@pytest.mark.parametrize("copies", [0, 700])
def test_approximate_neighbours_are_close_to_exact(spark, copies):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 30))
    vectors = centroids[rng.integers(12, size=1_400)] + 0.8 * rng.normal(
        size=(1_400, 30)
    )
    vectors = np.vstack([vectors, np.tile(vectors[0], (copies, 1)), np.zeros(30)])
    symbols = pa.array(np.arange(len(vectors)).astype(str))
    vectors_df = spark.createDataFrame(
        pa.table({"symbol": symbols, "vector": as_vectors(vectors)})
    )
    actual = neighbours.find_nearest_neighbours(vectors_df, 5).toArrow()

    unit_vectors = vectors[:-1] / np.linalg.norm(vectors[:-1], axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -np.inf)
    symbol, rank, neighbour = (
        column.to_numpy().astype(int) for column in actual.columns[:3]
    )
    similarity = actual["similarity"].to_numpy()
    assert (
        len({*zip(symbol, rank)})
        == len({*zip(symbol, neighbour)})
        == 5 * len(unit_vectors)
    )
    np.testing.assert_allclose(similarity, cosines[symbol, neighbour], atol=1e-9)
    best_similarity = np.sort(cosines)[symbol, -rank]
    assert np.mean(similarity >= best_similarity - 0.05) >= 0.9
