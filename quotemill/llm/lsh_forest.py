"""An LSH forest (Bawa, Condie and Ganesan, WWW 2005), represented as sorted signatures.

Each tree reads the MinHash signature from a different offset. Sorting by these labels makes the
documents in every tree node contiguous, so a single range shuffle builds the whole forest and
distributes nodes of any size evenly across tasks.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.blocks import (
    Columns,
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    from_binaries,
    map_partitions,
)
from quotemill.llm.similarity import JaccardThreshold
from quotemill.llm.words import odd_multipliers

_LABEL_DTYPE = np.dtype("<u2")
_PLACEMENT_SCHEMA = (
    "doc_id long, region long, depth int, crowded boolean, neighbours array<long>"
)


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest whose regions (nodes at ``min_depth``) split until nodes fit ``leaf_size``."""

    trees: int
    min_depth: int = 5
    max_depth: int = 13
    leaf_size: int = 8

    @classmethod
    def for_similarity(
        cls, similarity: float, false_negative_rate: float = 1e-7
    ) -> Self:
        """Size a forest so that pairs at exactly this similarity share no region at this rate."""
        depth = max(
            (d for d in range(1, cls.min_depth + 1) if similarity**d >= 0.25), default=1
        )
        tree_miss_prob = max(1 - similarity**depth, false_negative_rate)
        return cls(math.ceil(math.log(false_negative_rate, tree_miss_prob)), depth)

    @property
    def labels(self) -> int:
        """The signature length. Regions of different trees use disjoint signature positions."""
        return max(self.trees * self.min_depth, self.max_depth)

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Compute the MinHash signature of each shingle set, keeping 16 bits per hash function."""
        values = shingles.astype(np.uint32)
        non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][non_empty]
        permuted = np.empty_like(values)
        minhashes = np.zeros((len(non_empty), self.labels), _LABEL_DTYPE)
        for hash_index, multiplier in enumerate(
            odd_multipliers(self.labels).astype(np.uint32)
        ):
            np.multiply(values, multiplier, out=permuted)
            minhashes[non_empty, hash_index] = np.minimum.reduceat(permuted, starts)
        return to_binary_array(
            minhashes.ravel(), np.arange(len(non_empty) + 1) * self.labels
        )

    def place(self, signatures_df: DataFrame, threshold: JaccardThreshold) -> DataFrame:
        """Return a row for each tree in which a ``doc_id`` has ``neighbours`` or is ``crowded``.

        A document is assigned to the shallowest node that is small enough, and its neighbours are
        the preceding documents in that node. If the node is the ``region`` itself, all pairs in the
        region are emitted. Otherwise the region is dense: the document is flagged ``crowded``, and
        its immediate predecessor in the region is also a neighbour. ``depth`` is the length of its
        common prefix with that predecessor.
        """
        circular_signature = F.concat("signature", "signature")
        label_bytes = _LABEL_DTYPE.itemsize
        prefix_bytes = label_bytes * self.min_depth
        path_bytes = label_bytes * (self.max_depth - self.min_depth)
        start = F.col("tree") * prefix_bytes + 1
        entries_df = signatures_df.withColumn(
            "tree", F.explode(F.lit(list(range(self.trees))))
        ).select(
            F.xxhash64(
                "tree", F.substring(circular_signature, start, prefix_bytes)
            ).alias("region"),
            F.substring(circular_signature, start + prefix_bytes, path_bytes).alias(
                "path"
            ),
            "n_shingles",
            "doc_id",
        )
        sorted_df = entries_df.repartitionByRange(
            *entries_df.columns
        ).sortWithinPartitions(entries_df.columns)
        return map_partitions(
            sorted_df,
            lambda batches: (self._scan(b, threshold) for b in batches),
            _PLACEMENT_SCHEMA,
        )

    def _scan(self, batch: pa.RecordBatch, threshold: JaccardThreshold) -> Columns:
        regions, sizes, doc_ids = map(
            np.asarray, batch.select(["region", "n_shingles", "doc_id"])
        )
        paths = from_binaries(batch["path"], _LABEL_DTYPE)[0].reshape(len(batch), -1)
        path_lcp = np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(
            axis=1
        )
        adjacent_lcp = (self.min_depth + path_lcp) * (regions[1:] == regions[:-1])

        # ``lcp[i, k]`` is the length of the longest common prefix (LCP) of rows i and i - k - 1.
        padded_lcp = np.pad(adjacent_lcp.astype(np.int16), (self.leaf_size, 0))
        lcp = np.minimum.accumulate(
            sliding_window_view(padded_lcp, self.leaf_size)[:, ::-1], axis=1
        )
        window_lcp = np.pad(lcp[:, -1], (0, self.leaf_size))
        overflow_depth = sliding_window_view(window_lcp, self.leaf_size + 1).max(axis=1)
        is_neighbour = lcp > overflow_depth[:, None]
        is_neighbour[:, 0] = lcp[:, 0] > 0

        rows, lags = np.nonzero(is_neighbour)
        neighbour_rows = rows - lags - 1
        size_compatible = threshold.allows_sizes(sizes[rows], sizes[neighbour_rows])
        counts = np.bincount(rows[size_compatible], minlength=len(batch))
        # The first and last regions may continue in another batch, so their sizes are unknown here.
        is_dense = (
            (overflow_depth > 0) | (regions == regions[0]) | (regions == regions[-1])
        )
        output_mask = is_dense | (counts > 0)
        return {
            "doc_id": doc_ids[output_mask],
            "region": regions[output_mask],
            "depth": lcp[output_mask, 0],
            "crowded": is_dense[output_mask],
            "neighbours": to_list_array(
                doc_ids[neighbour_rows[size_compatible]],
                sizes_to_offsets(counts[output_mask]),
            ),
        }
