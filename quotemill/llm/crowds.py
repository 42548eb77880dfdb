"""Exact similarity join for the edges that an LSH forest leaves unresolved in its dense regions.

Uses prefix filtering: with shingles ordered by ascending frequency, two similar sets must share a
prefix shingle (Chaudhuri, Ganti and Kaushik, ICDE 2006). This prunes documents that only share
boilerplate. The rest are grouped by pivot, the most representative document for each such shingle.
Most match their pivot. Only those that do not are compared with the whole candidate group, in
size-bounded tiles, and pairs within the group's largest connected component are skipped.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.blocks import (
    Columns,
    from_list_array,
    map_partitions,
    offsets_to_segment_ids,
    concat_ranges,
)
from quotemill.llm.similarity import JaccardThreshold
from quotemill.operators.lookup import Lookup
from quotemill.sources.scratch import materialize

# Approximate number of shingles on each side of a tile.
TILE_SHINGLES = 200_000

# Fixed size of the shingle frequency table. Counts only determine the sort order, so hash
# collisions can slow the search but never cause a missed edge.
_NUM_COUNTERS = 1 << 20
_RARE_THRESHOLD = 8

_PREFIX_SCHEMA = "shingle long, doc_id long, component long, size long, reach long"


def build_candidate_groups(
    shingle_sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Group documents with ``shingles`` and a ``component`` by pivot, one row per group member.

    Any two similar documents in different components share a ``pivot``. ``reach`` is the maximum
    ``size`` of a document that the member can match in that group.
    """
    prefixes = materialize(_extract_prefixes(shingle_sets, threshold))
    pivot_rank = F.struct(
        (F.col("reach") / F.col("size")).alias("slack"), "doc_id", "component"
    )
    pivots = (
        prefixes.groupBy("shingle")
        .agg(
            F.max(pivot_rank).alias("best"),
            F.min("size").alias("least"),
            has_multiple_components().alias("mixed"),
        )
        .filter("mixed")
        .select("shingle", "least", "best.doc_id", "best.component")
        .toDF("shingle", "least", "pivot", "pivot_component")
    )
    return materialize(
        Lookup.of(pivots, ["shingle"])
        .attach_to(prefixes, "inner")
        .filter(
            (F.col("reach") >= F.col("least")) & (F.col("doc_id") != F.col("pivot"))
        )
        .groupBy("pivot", "pivot_component", "doc_id", "component", "size")
        .agg(F.max("reach").alias("reach"))
    )


def build_pivot_pairs(groups: DataFrame) -> DataFrame:
    """Pair each member ``a`` with its pivot ``b``, unless they are in the same component."""
    unconnected = groups.filter(F.col("component") != F.col("pivot_component"))
    return unconnected.select("doc_id", "pivot").toDF("a", "b")


def find_remaining_edges(
    groups: DataFrame, shingle_sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame | None:
    """Return edges ``(a, b)`` between each group's components, or None if each has only one."""
    component_rank = F.struct("shingles", "component")
    tile_grids = (
        groups.groupBy("pivot", "component")
        .agg(F.sum("size").alias("shingles"))
        .groupBy("pivot")
        .agg(F.max(component_rank).alias("main"), F.sum("shingles").alias("total"))
        .filter(F.col("total") > F.col("main.shingles"))
        .select(
            "pivot",
            F.col("main.component").alias("main"),
            F.ceil((F.col("total") - F.col("main.shingles")) / TILE_SHINGLES).alias(
                "height"
            ),
            F.ceil(F.col("total") / TILE_SHINGLES).alias("width"),
        )
    )
    tile_grids = Lookup.of(tile_grids, ["pivot"])
    if not tile_grids.count:
        return None

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, threshold)

    members = tile_grids.attach_to(groups, "inner").join(
        shingle_sets.select("doc_id", "shingles"), "doc_id"
    )
    tiled = members.select(
        "pivot", "doc_id", "component", "shingles", F.inline(_assign_tiles())
    )
    return tiled.groupBy("pivot", "row", "column").applyInArrow(
        compare, "a long, b long"
    )


def has_multiple_components() -> Column:
    """Return an aggregate expression that is true if a group has more than one ``component``."""
    return F.min("component") != F.max("component")


def _extract_prefixes(
    shingle_sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    slot = F.pmod("shingle", F.lit(_NUM_COUNTERS))
    slot_counts = (
        shingle_sets.select(F.explode("shingles").alias("shingle"))
        .groupBy(slot)
        .count()
    )
    slots, counts = (
        slot_counts.filter(F.col("count") > _RARE_THRESHOLD).toArrow().columns
    )
    log_freqs = np.zeros(_NUM_COUNTERS, np.uint8)
    log_freqs[slots.to_numpy()] = np.log2(counts.to_numpy()) * 4
    log_freqs_bc = shingle_sets.sparkSession.sparkContext.broadcast(log_freqs)

    def extract_batch_prefixes(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = from_list_array(batch["shingles"])
        sizes = np.diff(offsets)
        segment_ids = offsets_to_segment_ids(offsets)
        # Shingle sets are already sorted, so a stable sort breaks ties consistently across them.
        order = np.argsort(
            segment_ids << 8 | log_freqs_bc.value[shingles % _NUM_COUNTERS],
            kind="stable",
        )
        positions = concat_ranges(
            offsets[:-1], sizes - threshold.least_shared(sizes) + 1
        )
        doc_indices = segment_ids[positions]
        return {
            "shingle": shingles[order[positions]],
            "doc_id": batch["doc_id"].take(doc_indices),
            "component": batch["component"].take(doc_indices),
            "size": sizes[doc_indices],
            "reach": threshold.largest_partner(
                offsets[doc_indices + 1] - positions, sizes[doc_indices]
            ),
        }

    return map_partitions(
        shingle_sets,
        lambda batches: map(extract_batch_prefixes, batches),
        _PREFIX_SCHEMA,
    )


def _assign_tiles() -> Column:
    """Assign each member a column of tiles, plus a row to probe if outside the main component."""
    height, width = F.col("height"), F.col("width")

    def make_tile(row: Column, column: Column, is_probe: bool) -> Column:
        return F.struct(
            row.alias("row"), column.alias("column"), F.lit(is_probe).alias("asks")
        )

    doc_row, doc_column = (
        F.pmod(F.xxhash64("doc_id"), count) for count in (height, width)
    )
    probe_tiles = F.transform(
        F.sequence(F.lit(0), width - 1), lambda i: make_tile(doc_row, i, True)
    )
    target_tiles = F.transform(
        F.sequence(F.lit(0), height - 1), lambda i: make_tile(i, doc_column, False)
    )
    return F.when(F.col("component") == F.col("main"), target_tiles).otherwise(
        F.concat(probe_tiles, target_tiles)
    )


def _compare_tile(tile: pa.Table, threshold: JaccardThreshold) -> pa.Table:
    """Return similarity edges that form a spanning forest over the tile's components."""
    tile = tile.sort_by("asks")
    shingles, offsets = from_list_array(tile["shingles"])
    unique_shingles, codes = np.unique(shingles, return_inverse=True)
    sizes = np.diff(offsets)
    doc_ids = tile["doc_id"].to_numpy()
    components = tile["component"].to_numpy().copy()
    num_targets = len(tile) - tile["asks"].to_numpy().sum()
    edges = []
    for probe in range(num_targets, len(tile)):
        in_probe = np.zeros(len(unique_shingles), bool)
        in_probe[codes[offsets[probe] : offsets[probe + 1]]] = True
        overlaps = np.add.reduceat(
            in_probe.take(codes[: offsets[num_targets]]), offsets[:num_targets]
        )
        matches = np.flatnonzero(
            threshold.links(overlaps, sizes[probe], sizes[:num_targets])
        )
        while len(matches := matches[components[matches] != components[probe]]):
            edges.append((doc_ids[probe], doc_ids[matches[0]]))
            components[components == components[matches[0]]] = components[probe]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])
