"""Approximate nearest neighbours by cosine, using NN-descent (Dong, Charikar and Li, WWW 2011).

Each vector keeps a list of its best candidates, initialized using random hyperplanes. Each
iteration then compares the vectors that share a neighbour. Group sizes are bounded, so the cost
per vector of an iteration is independent of the number of vectors.

An iteration shuffles each vector to dozens of groups, so it uses int8-quantized sketches. The full
vectors are shuffled once, at the end, to rerank the top candidates by exact cosine similarity.
"""

import logging
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.execution import prevent_inlining
from quotemill.operators.kernels import (
    as_matrix,
    as_vectors,
    rebatch_by_group,
    with_batch_column,
)
from quotemill.operators.ranking import with_position
from quotemill.operators.skew import get_shuffle_partitions, salted_join, top_n_per_key
from quotemill.sources.scratch import materialize, materialize_to_storage

log = logging.getLogger(__name__)

# Candidates kept per vector. Increase for less structured or much larger datasets.
SEARCH_WIDTH = 24

# Initial groups: this many orderings of all vectors, split into groups of 1x to 2x this size.
INITIAL_ORDERINGS = 4
INITIAL_GROUP_SIZE = 64

# Convergence threshold: stop when an iteration improves the mean similarity by less than this.
MIN_GAIN = 0.002

_HYPERPLANES = 40

# Candidates within this margin of the cutoff are reranked; several times the quantization error.
_SKETCH_SLACK = 0.02


def find_nearest_neighbours(
    vectors: DataFrame, count: int, search_width: int = SEARCH_WIDTH
) -> DataFrame:
    """Find ``count`` neighbours, with exact cosines, per ``symbol`` with a non-zero ``vector``."""
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    unit_vectors = materialize(
        vectors.withColumn("norm", prevent_inlining(norm))
        .filter(F.col("norm") > 0)
        .select(
            "symbol", F.transform("vector", lambda v: v / F.col("norm")).alias("vector")
        )
    )
    search_width = max(search_width, count)
    sketches = materialize(
        with_batch_column(unit_vectors, _encode_sketches, "sketch binary").drop(
            "vector"
        )
    )
    candidates = _compare(
        _build_initial_groups(unit_vectors),
        sketches.withColumn("bar", F.lit(-2.0)),
        search_width,
    )
    mean_similarity = -1.0
    while True:
        top_candidates = materialize_to_storage(
            _select_top_candidates(candidates, search_width)
        )
        results = top_candidates.filter(F.col("place") <= count)
        previous_mean = mean_similarity
        mean_similarity = results.agg(F.avg("similarity")).first()[0]
        log.info("mean similarity of the neighbours: %s", mean_similarity)
        if mean_similarity is None or mean_similarity - previous_mean < MIN_GAIN:
            return _rerank_candidates(top_candidates, unit_vectors, count)
        # Only emit pairs that score higher than the vector's current worst candidate.
        thresholds = top_candidates.groupBy("symbol").agg(
            F.min("similarity").alias("bar")
        )
        new_candidates = _compare(
            _build_neighbourhoods(top_candidates, search_width),
            sketches.join(thresholds, "symbol"),
            count,
        )
        candidates = top_candidates.drop("place").union(new_candidates)


def _encode_sketches(batch: pa.RecordBatch) -> pa.Array:
    matrix = as_matrix(batch["vector"])
    quantized = np.rint(
        127 * matrix / np.abs(matrix).max(axis=1, keepdims=True)
    ).astype(np.int8)
    return pa.array(map(bytes, quantized), pa.binary())


def _decode_sketches(sketches: pa.ChunkedArray) -> np.ndarray:
    quantized = np.frombuffer(b"".join(sketches.to_numpy()), np.int8).reshape(
        len(sketches), -1
    )
    return quantized / np.linalg.norm(quantized, axis=1, keepdims=True)


def _rerank_candidates(
    candidates: DataFrame, unit_vectors: DataFrame, count: int
) -> DataFrame:
    """Return each vector's top ``count`` candidates by exact cosine similarity."""

    def compute_cosine(batch: pa.RecordBatch) -> pa.Array:
        return pa.array(
            np.vecdot(as_matrix(batch["vector"]), as_matrix(batch["other"]))
        )

    top_similarity = F.when(F.col("place") <= count, F.col("similarity"))
    threshold = F.min(top_similarity).over(Window.partitionBy("symbol")) - _SKETCH_SLACK
    shortlist = (
        candidates.withColumn("bar", threshold)
        .filter("similarity >= bar")
        .select("symbol", "neighbour")
    )
    neighbour_vectors = salted_join(
        materialize(shortlist), unit_vectors.toDF("neighbour", "other"), ["neighbour"]
    )
    scored = with_batch_column(
        neighbour_vectors.join(unit_vectors, "symbol"),
        compute_cosine,
        "similarity double",
    )
    return _select_top_candidates(scored, count).select(
        "symbol", "place", "neighbour", "similarity"
    )


def _build_initial_groups(unit_vectors: DataFrame) -> DataFrame:
    """Sort vectors by their random-hyperplane LSH codes and group consecutive vectors."""

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = as_matrix(batch["vector"])
            shape = INITIAL_ORDERINGS, matrix.shape[1], _HYPERPLANES
            sign_bits = matrix @ np.random.default_rng(0).normal(size=shape) > 0
            codes = sign_bits @ (1 << np.arange(_HYPERPLANES))
            yield pa.record_batch(
                {"symbol": batch["symbol"], "codes": as_vectors(codes.T)}
            )

    hashed = unit_vectors.mapInArrow(hash_vectors, "symbol string, codes array<bigint>")
    orderings = materialize(
        hashed.select("symbol", F.posexplode("codes").alias("order", "code"))
    )
    num_buckets = F.greatest(
        F.floor(F.col("group_size") / INITIAL_GROUP_SIZE), F.lit(1)
    )
    bucket = F.floor(F.col("position") / F.col("group_size") * num_buckets)
    ranked = with_position(orderings, ["order"], ["code", "symbol"])
    return ranked.select(F.xxhash64("order", bucket).alias("group"), "symbol")


def _build_neighbourhoods(candidates: DataFrame, search_width: int) -> DataFrame:
    """Group each vector's candidates with its most similar reverse neighbours."""
    reverse_neighbours = top_n_per_key(
        candidates, ["neighbour"], [F.desc("similarity"), F.asc("symbol")], search_width
    )
    edges = candidates.select("symbol", "neighbour").union(
        reverse_neighbours.select("neighbour", "symbol")
    )
    return materialize(
        edges.distinct()
        .select(F.xxhash64("symbol"), "neighbour")
        .toDF("group", "symbol")
    )


def _compare(groups: DataFrame, sketches: DataFrame, count: int) -> DataFrame:
    """Find each member's top ``count`` matches in its group that exceed its threshold ``bar``."""

    def score_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in rebatch_by_group(batches, "group"):
            matrix = _decode_sketches(table["sketch"])
            thresholds = table["bar"].to_numpy()
            matches = []
            for start, end in pairwise(bounds):
                cosines = (matrix[start:end] @ matrix[start:end].T).astype(np.float32)
                np.fill_diagonal(cosines, -np.inf)
                top_indices = np.argsort(cosines, kind="stable")[:, -count:]
                cosines = np.take_along_axis(cosines, top_indices, axis=1)
                rows, cols = np.nonzero(cosines > thresholds[start:end, None])
                matches.append(
                    (start + rows, start + top_indices[rows, cols], cosines[rows, cols])
                )
            rows, neighbour_rows, cosines = map(
                np.concatenate, zip(*matches, strict=True)
            )
            symbols = table["symbol"].combine_chunks()
            columns = [symbols.take(rows), symbols.take(neighbour_rows), cosines]
            yield pa.record_batch(columns, ["symbol", "neighbour", "similarity"])

    members = salted_join(groups, sketches, ["symbol"]).repartition(
        get_shuffle_partitions(groups), "group"
    )
    return members.sortWithinPartitions("group", "symbol").mapInArrow(
        score_groups, "symbol string, neighbour string, similarity float"
    )


def _select_top_candidates(found: DataFrame, limit: int) -> DataFrame:
    deduplicated = found.groupBy("symbol", "neighbour").agg(
        F.max("similarity").alias("similarity")
    )
    # Break ties by hash so that identical vectors do not all select the same few neighbours.
    order = [F.desc("similarity"), F.xxhash64("symbol", "neighbour")]
    return top_n_per_key(deduplicated, ["symbol"], order, limit)
