"""Cross-sectional structure of returns: nearest neighbours, clusters and common factors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.prices import clamp_non_negative
from quotemill.operators.history import load_sessions, compute_daily_returns
from quotemill.operators.kernels import as_matrix
from quotemill.operators.neighbours import find_nearest_neighbours
from quotemill.operators.return_vectors import build_recent_return_vectors
from quotemill.sources.scratch import materialize

PROFILE_DATES = 120
NEIGHBOURS = 5

CLUSTERS = 4
MIN_CLUSTER_RETURNS = 60
_CLUSTER_ATTEMPTS = 10

FACTOR_DATES = 250
FACTORS = 3
FACTOR_RETURN_LIMIT = 0.15

# Components that explain less than this share are floating-point noise and do not add to the rank.
_NOISE_TOLERANCE = 1e-13


def find_most_similar(sessions: DataFrame) -> DataFrame:
    """Find each symbol's five nearest neighbours by cosine similarity of the last 120 daily returns."""
    _, vectors = build_recent_return_vectors(sessions, PROFILE_DATES)
    return find_nearest_neighbours(vectors, NEIGHBOURS)


def cluster_by_behaviour(sessions: DataFrame) -> DataFrame:
    """Return each symbol's three features and its k-means ``cluster`` on their standardised values."""
    features = {
        "mean_move": F.abs("daily_return"),
        "up_share": (F.col("daily_return") > 0).cast("double"),
        "liquidity": F.log1p(clamp_non_negative("volume")),
    }
    features_df = materialize(
        compute_daily_returns(sessions)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("returns"),
            *(F.avg(v).alias(name) for name, v in features.items()),
        )
        .filter(F.col("returns") >= MIN_CLUSTER_RETURNS)
        .drop("returns")
    )
    stats = features_df.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in features)
    ).first()
    standardised = (
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(features, stats, strict=True)
    )
    points = features_df.withColumn("point", F.array(*standardised))
    return _assign_clusters(points).select(*features_df.columns, "cluster")


def _assign_clusters(points: DataFrame) -> DataFrame:
    cluster_count = points.select("point").distinct().limit(CLUSTERS).count()
    if cluster_count < 2:
        return points.withColumn("cluster", F.lit(0))
    points = points.withColumn("features", array_to_vector("point"))
    # K-means can produce an empty cluster; if so, retry with a different seed.
    for seed in range(_CLUSTER_ATTEMPTS):
        kmeans = KMeans(
            k=cluster_count, initSteps=2 + seed, maxIter=200, tol=2e-3, seed=seed
        )
        model = kmeans.setPredictionCol("cluster").fit(points)
        if min(model.summary.clusterSizes) > 0:
            return model.transform(points)
    raise RuntimeError(f"k-means found no {cluster_count} non-empty clusters")


def compute_common_factors(sessions: DataFrame) -> DataFrame:
    """Compute the leading right singular vectors of the symbols-by-dates matrix of clipped returns.

    These are the eigenvectors of its Gram matrix, which Spark sums over all symbols and which is
    250 by 250 for any number of symbols. Signs are chosen so that the weight with the largest
    magnitude is positive.
    """
    dates, vectors = build_recent_return_vectors(sessions, FACTOR_DATES)
    gram = _gram_matrix(vectors, len(dates))
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    top_indices = np.flatnonzero(eigenvalues > _NOISE_TOLERANCE * gram.trace())[::-1][
        :FACTORS
    ]
    weights = [w * np.sign(w[np.abs(w).argmax()]) for w in eigenvectors.T[top_indices]]
    factors = pa.table(
        {
            "factor": np.repeat(
                np.arange(len(top_indices), dtype=np.int32) + 1, len(dates)
            ),
            "date": pa.array(dates * len(top_indices), pa.date32()),
            "weight": np.ravel(weights),
            "explained_share": np.repeat(
                eigenvalues[top_indices] / gram.trace(), len(dates)
            ),
        }
    )
    return sessions.sparkSession.createDataFrame(factors)


def _gram_matrix(vectors: DataFrame, size: int) -> np.ndarray:
    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            clipped = as_matrix(batch["vector"]).clip(
                -FACTOR_RETURN_LIMIT, FACTOR_RETURN_LIMIT
            )
            total += clipped.T @ clipped
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partial_sums = vectors.select("vector").mapInArrow(
        compute_partial_gram, "cell bigint, value double"
    )
    cells = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return cells.sort_by("cell")["value"].to_numpy().reshape(size, size)


def similar_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each symbol, find the five others in the market with the most similar recent returns."""
    return find_most_similar(load_sessions(spark, data_dir))


def cluster_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into four clusters by volatility, share of up days and liquidity."""
    return cluster_by_behaviour(load_sessions(spark, data_dir))


def market_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the three common factors that best explain the last trading year's daily returns."""
    return compute_common_factors(load_sessions(spark, data_dir))
