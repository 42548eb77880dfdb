"""Validate models against NumPy reference results, holdout data and injected patterns."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.catalog import load_sql
from quotemill.models import anomalies, autoregression, forecasts, regimes, structure
from quotemill.operators.history import load_sessions
from quotemill.sources.csv_formats import DROP_HEADER
from tests.builders import (
    make_daily_rows,
    day,
    make_dataframe,
    make_timestamp,
    write_inputs,
)
from tests.compare import (
    as_tuples,
    assert_has_rows,
    assert_same_rows,
    run_sql,
    load_sessions_by_symbol,
)


def session_frame(data_dir) -> pd.DataFrame:
    sql = f"WITH {load_sql('sessions')} FROM sessions ORDER BY symbol, date"
    return run_sql(sql, data_dir).to_pandas(date_as_object=False)


def load_return_matrix(data_dir, num_dates: int) -> pd.DataFrame:
    returns = session_frame(data_dir).dropna(subset="daily_return")
    return returns.pivot(index="symbol", columns="date", values="daily_return").iloc[
        :, -num_dates:
    ]


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / (len(labels) - n_pos)
    )


def to_indexed_pandas(df) -> pd.DataFrame:
    return (
        df.toArrow()
        .to_pandas(date_as_object=False)
        .set_index(["symbol", "date"])
        .sort_index()
    )


def held_out(sessions: pd.DataFrame) -> pd.DataFrame:
    recent = sessions[sessions.date > sessions.date.max() - pd.Timedelta(days=90)]
    return recent.set_index(["symbol", "date"])


def test_autoregression_matches_least_squares(spark, data_dir):
    expected = []
    for symbol, sessions in load_sessions_by_symbol(data_dir).items():
        returns = np.array([session["daily_return"] for session in sessions[1:]])
        if len(returns) < 62:
            continue
        design = np.column_stack(
            [np.ones(len(returns) - 2), returns[1:-1], returns[:-2]]
        )
        scale = np.abs(design).max(axis=0).clip(1e-300)
        weights, _, rank, _ = np.linalg.lstsq(design / scale, returns[2:])
        weights /= scale
        rmse = np.sqrt(np.mean((returns[2:] - design @ weights) ** 2))
        fit = (
            [*weights, rmse, weights @ [1, returns[-1], returns[-2]]]
            if rank == 3
            else [None] * 5
        )
        expected.append((symbol, len(design), *fit))
    assert_has_rows(
        autoregression.symbol_return_models(spark, data_dir).toArrow(), expected
    )


def test_factors_match_singular_vectors(spark, data_dir):
    matrix = load_return_matrix(data_dir, 250).fillna(0).clip(-0.15, 0.15)
    _, singular_values, vectors = np.linalg.svd(matrix, full_matrices=False)
    actual = (
        structure.market_factors(spark, data_dir)
        .toArrow()
        .to_pandas(date_as_object=False)
    )
    weights = actual.pivot(index="factor", columns="date", values="weight")
    assert list(weights.columns) == list(matrix.columns)
    np.testing.assert_allclose(
        np.abs(weights.to_numpy() @ vectors[:3].T), np.eye(3), atol=1e-7
    )
    explained_shares = actual.groupby("factor").explained_share.first()
    np.testing.assert_allclose(
        explained_shares, singular_values[:3] ** 2 / (singular_values**2).sum()
    )


def test_similar_symbols_are_nearest_neighbours_by_cosine_similarity(spark, data_dir):
    returns = load_return_matrix(data_dir, 120).fillna(0)
    returns = returns[returns.any(axis=1)]
    unit_vectors = returns.div(np.linalg.norm(returns, axis=1), axis=0)
    similarities = unit_vectors @ unit_vectors.T
    actual = as_tuples(structure.similar_symbols(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (s, n) for s in sorted(unit_vectors.index) for n in range(1, 6)
    ]
    for symbol, rank, neighbour, similarity in actual:
        candidates = similarities[symbol].drop(symbol)
        assert similarity == pytest.approx(candidates[neighbour], abs=1e-9)
        assert similarity == pytest.approx(
            candidates.nlargest(5).iloc[rank - 1], abs=1e-9
        )


def test_symbols_are_assigned_to_nearest_centroid(spark, data_dir):
    features = run_sql(
        f"""WITH {load_sql("sessions")}
        SELECT symbol, avg(abs(daily_return)) AS mean_move,
               avg((daily_return > 0)::INT) AS up_share,
               avg(ln(1 + greatest(volume, 0))) AS liquidity
        FROM sessions WHERE daily_return IS NOT NULL GROUP BY 1 HAVING count(*) >= 60""",
        data_dir,
    )
    actual = structure.cluster_symbols(spark, data_dir).toArrow()
    assert_has_rows(
        actual.drop_columns("cluster"), (row.values() for row in features.to_pylist())
    )
    points = actual.to_pandas().set_index("cluster").drop(columns="symbol")
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby("cluster").mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.mean(distances.argmin(axis=1) == points.index) >= 0.98


def test_rise_classifier_holdout_auc_is_near_or_above_baseline(spark, data_dir):
    sessions = session_frame(data_dir)
    sessions["next_close"] = sessions.groupby("symbol").close.shift(-1)
    holdout = held_out(sessions).dropna(subset=["daily_return", "next_close"])
    predictions = to_indexed_pandas(forecasts.predict_next_session_up(spark, data_dir))
    assert predictions.label.to_dict() == (holdout.next_close > holdout.close).to_dict()
    assert predictions.probability.between(0, 1).all()
    baseline_auc = compute_roc_auc(predictions.label, holdout.daily_return)
    assert (
        compute_roc_auc(predictions.label, predictions.probability)
        > baseline_auc - 0.04
    )


def test_volume_forecast_beats_naive_baseline(spark, data_dir):
    sessions = session_frame(data_dir).query("volume > 0").copy()
    sessions["next_volume"] = sessions.groupby("symbol").volume.shift(-1)
    sessions["earlier"] = sessions.groupby("symbol").cumcount()
    holdout = held_out(sessions).query("earlier >= 5").dropna(subset="next_volume")
    predictions = to_indexed_pandas(forecasts.forecast_volume(spark, data_dir))
    assert predictions.next_volume.to_dict() == holdout.next_volume.to_dict()
    errors = (
        np.log(predictions[["forecast", "volume"]].div(predictions.next_volume, axis=0))
        .abs()
        .mean()
    )
    assert errors.forecast < errors.volume


@pytest.mark.parametrize(
    ("model", "output"),
    [(forecasts.chance_of_rise, "probability"), (forecasts.next_volumes, "forecast")],
)
def test_forecast_has_no_lookahead_bias(spark, datasets, model, output):
    sessions_df = load_sessions(spark, datasets["odd"])
    is_future = F.col("date") > F.lit(day(-30))
    perturbed_cols = {
        name: F.when(is_future, 7).otherwise(F.col(name))
        for name in ("close", "volume")
    }
    traded_df = sessions_df.where(F.col("volume") > 0)
    before, after = (
        to_indexed_pandas(model(df).where(~is_future))
        for df in (traded_df, traded_df.withColumns(perturbed_cols))
    )
    np.testing.assert_allclose(after[output], before[output], rtol=1e-6)


def test_breadth_forecast_mse_is_near_or_below_naive_baseline(spark, data_dir):
    expected = run_sql(
        f"""WITH breadth AS ({load_sql("watchlist_breadth")}), {load_sql("settled_history")},
        latest AS (SELECT DISTINCT date FROM settled WHERE dayoff = 'No' ORDER BY 1 DESC LIMIT 60)
        SELECT list_id, date, above_ma20 / quoted AS share, lead(share, 5) OVER later AS target,
               if(lead(date, 5) OVER later >= (SELECT min(date) FROM latest), 'test', 'train')
        FROM breadth WINDOW later AS (PARTITION BY list_id ORDER BY date)
        QUALIFY target IS NOT NULL""",
        data_dir,
    )
    actual = forecasts.forecast_watchlist_breadth(spark, data_dir).toArrow()
    assert_has_rows(
        actual.drop_columns("forecast"), (row.values() for row in expected.to_pylist())
    )
    predictions = actual.to_pandas()
    mse = (
        predictions[["forecast", "share"]]
        .sub(predictions.target, axis=0)
        .pow(2)
        .groupby(predictions.split)
        .mean()
    )
    assert predictions.forecast.between(0, 1).all()
    assert mse.forecast["train"] < mse.share["train"]
    assert mse.forecast["test"] < 1.1 * mse.share["test"]


def test_detects_synthetic_regimes_and_start_dates(spark):
    rng = np.random.default_rng(2)
    true_regimes = np.repeat(
        ["calm", "rising", "falling", "calm", "falling", "rising"], 80
    )
    drift = (
        pd.Series(true_regimes)
        .map({"falling": -0.01, "calm": 0, "rising": 0.01})
        .to_numpy()
    )
    rows = [("ALONE", day(0), 5, None, "No")]
    for i in range(30):
        closes = 50_000 * np.cumprod(1 + drift + rng.normal(0, 0.015, len(drift)))
        rows += make_daily_rows(f"S{i}", closes.astype(int).tolist())
    measures = regimes.compute_daily_measures(
        make_dataframe(spark, schemas.QUOTE, rows)
    )
    actual = regimes.label_regimes(measures).toPandas().sort_values("date")
    assert np.mean(actual.regime == true_regimes[1:]) > 0.9
    assert 5 <= actual.switched.sum() <= 10
    assert set(actual.since) == {actual.date.min(), *actual.date[actual.switched]}
    np.testing.assert_allclose(
        actual[["p_falling", "p_calm", "p_rising"]].sum(axis=1), 1
    )


def test_flags_only_injected_anomalies_for_review(spark):
    rng = np.random.default_rng(3)
    closes = (20_000 * np.cumprod(1 + rng.normal(0, 0.01, 200))).astype(int).tolist()
    volumes = rng.lognormal(8, 0.3, 200).astype(int).tolist()
    closes[80] *= 10
    closes[120], volumes[140], volumes[160] = None, volumes[140] * 200, -1
    closes[180:] = [close // 2 for close in closes[180:]]
    rows = [("A", day(n), closes[n], volumes[n], "No") for n in range(200)]
    scored_df = anomalies.score_quotes(
        make_dataframe(spark, schemas.QUOTE, [*rows, *make_daily_rows("B", [5])])
    )
    assert as_tuples(scored_df.where("needs_review").select("date", "reason")) == [
        (day(80), "unusual_price"),
        (day(120), "impossible_close"),
        (day(140), "unusual_volume"),
        (day(160), "impossible_volume"),
        (day(180), "unusual_price"),
    ]


def test_pending_drops_are_scored_against_history(spark, tmp_path):
    history = [
        row
        for symbol in "AB"
        for row in make_daily_rows(symbol, [1_000, 1_010] * 15, start=-30)
    ]
    # The price outlier and the corrupted line are synthetic.
    quotes = [("A", 1_005), ("A", 1_005), ("B", 10_050), ("NEW", 0), ("BAD", "N/A")]
    text = "\n".join(
        [DROP_HEADER, *(f"{symbol},{close},100,{day(0)}" for symbol, close in quotes)]
    )
    tables = {
        "quote_history": history,
        "daily_files": [(1, 1, day(0), make_timestamp(0), text)],
    }
    scored_df = anomalies.screen_pending_drops(spark, write_inputs(tmp_path, tables))
    assert as_tuples(scored_df.select("symbol", "reason")) == [
        ("A", None),
        ("A", None),
        ("B", "unusual_price"),
        ("NEW", "impossible_close"),
    ]


def test_screening_includes_lines_on_non_trading_days(spark, tmp_path):
    sunday, monday = day(-1), day(0)
    quotes = [(10_000, 100, sunday), (1_000, 99, sunday), (1_010, 100, monday)]
    text = "\n".join(
        [DROP_HEADER, "A,N/A", *("A,{},{},{}".format(*quote) for quote in quotes)]
    )
    tables = {
        "quote_history": make_daily_rows("A", [1_000, 1_010] * 40, start=-400),
        "daily_files": [(7, 1, sunday, make_timestamp(0), text)],
    }
    scored_df = anomalies.screen_pending_drops(spark, write_inputs(tmp_path, tables))
    assert as_tuples(scored_df.select("file_id", "line_no", "reason")) == [
        (7, 3, "unusual_price"),
        (7, 4, None),
        (7, 5, None),
    ]


def test_screening_returns_one_row_per_valid_line(spark, data_dir):
    valid_lines_sql = f"SELECT file_id, line_no FROM ({load_sql('read_daily_files')}) WHERE status = 'ok'"
    scored_df = anomalies.screen_pending_drops(spark, data_dir)
    assert_same_rows(
        scored_df.select("file_id", "line_no"), run_sql(valid_lines_sql, data_dir)
    )
