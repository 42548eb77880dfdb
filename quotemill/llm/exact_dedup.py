"""Exact deduplication with separate handling of heavy hitters to avoid skew.

Misra-Gries summaries identify candidate frequent digests. These are counted exactly and their
canonical ids are broadcast, so their duplicates are resolved map-side. All remaining digests are
guaranteed to be rare enough for a regular shuffle.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to a single
space. Null text is treated as empty.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.llm.blocks import Batches, Columns, map_partitions
from quotemill.llm.tables import read_table, sanitise_text
from quotemill.operators.execution import prevent_inlining
from quotemill.operators.skew import first_per_key, get_shuffle_partitions
from quotemill.sources.scratch import materialize

# Skips single spaces, which make up most whitespace and need no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

# Ensures that a digest not detected as frequent fills at most an eighth of a partition.
_COUNTERS_PER_PARTITION = 16


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return label_exact_duplicates(read_table(spark, data_dir))


def label_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    The smallest id in each duplicate group is kept, with nulls ordered last. All rows that share
    both the text and the canonical id are marked ``kept``. Empty input returns no rows.
    """
    digests = _compute_digests(docs)
    joined = digests.join(find_frequent_digests(digests), "digest", "left")
    window = Window.partitionBy("digest")
    infrequent = joined.filter(F.col("group_size").isNull()).withColumns(
        {
            "keep_id": F.min("doc_id").over(window),
            "group_size": F.count("*").over(window),
        }
    )
    return infrequent.unionByName(
        joined.filter(F.col("group_size").isNotNull())
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        _is_canonical().alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per text, preserving all columns.

    Keeps a row that ``label_exact_duplicates`` marks ``kept``, breaking ties by row hash.
    """
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    rows = rows.select(
        "doc_id", "row", prevent_inlining(_text_digest()).alias("digest")
    )
    joined = rows.join(find_frequent_digests(_compute_digests(docs)), "digest", "left")
    candidates = joined.filter(F.col("group_size").isNull() | _is_canonical())
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64(F.col("row").cast("string"))]
    return first_per_key(candidates, ["digest"], order).select("row.*")


def find_frequent_digests(digests: DataFrame) -> DataFrame:
    """Return the ``keep_id`` and ``group_size`` of each heavy hitter, with a broadcast hint.

    With ``k`` counters and ``n`` rows, the merged summaries undercount a digest by at most
    ``n / (k + 1)``. At most ``k`` digests exceed that threshold, which bounds the broadcast size,
    and they include every digest whose true count is more than twice the threshold.
    """
    counters = _COUNTERS_PER_PARTITION * get_shuffle_partitions(digests)
    summarise = partial(misra_gries, counters=counters)
    summaries = map_partitions(
        digests.select("digest"), summarise, "digest binary, rows long"
    )
    candidates = (
        summaries.groupBy("digest")
        .agg(F.sum("rows").alias("rows"))
        .filter(F.col("rows") > max(1, digests.count() // (counters + 1)))
    )
    heavy_hitters = (
        digests.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return F.broadcast(materialize(heavy_hitters))


def misra_gries(batches: Batches, counters: int) -> Iterator[Columns]:
    """Yield a summary of at most ``counters`` digests, with lower-bound counts in ``rows``.

    Each batch is merged in one step, then the ``counters + 1``-th largest count is subtracted from
    all counts (Agarwal et al., Mergeable Summaries, PODS 2012).
    """
    digests = pa.array([], pa.binary())
    counts = np.zeros(0, np.int64)
    for batch in batches:
        encoded = pa.concat_arrays(
            [digests, batch["digest"].cast(pa.binary())]
        ).dictionary_encode()
        weights = np.concatenate([counts, np.ones(len(batch))])
        counts = np.bincount(encoded.indices.to_numpy(), weights).astype(np.int64)
        if len(counts) > counters:
            counts -= np.partition(counts, -counters - 1)[-counters - 1]
        digests = encoded.dictionary.filter(counts > 0)
        counts = counts[counts > 0]
    yield {"digest": digests, "rows": counts}


def _compute_digests(docs: DataFrame) -> DataFrame:
    return materialize(docs.select("doc_id", _text_digest().alias("digest")))


def _text_digest() -> Column:
    return F.unhex(
        F.sha2(
            F.regexp_replace(sanitise_text(), _IRREGULAR_WHITESPACE_PATTERN, " "), 256
        )
    )


def _is_canonical() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("keep_id"))
