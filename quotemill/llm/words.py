"""Extract and hash words and word shingles directly from the UTF-8 bytes of a block of texts.

Words and shingles are identified by 64-bit hashes.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm.blocks import (
    to_binary_array,
    sizes_to_offsets,
    from_binaries,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_starts,
)

# Unicode has letters, digits and whitespace only in its first four planes.
NUM_CODE_POINTS = 0x40000

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MIX_MULTIPLIERS[1]
    return values ^ values >> 31


def odd_multipliers(count: int) -> np.ndarray:
    """Return deterministic pseudorandom odd multipliers, each defining a permutation of hashes."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    ) | np.uint64(1)


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def classify_bytes(data: np.ndarray, kind_lookup: np.ndarray) -> np.ndarray:
    """Classify each UTF-8 byte by looking up its character's code point in ``kind_lookup``."""
    byte_kinds = kind_lookup.take(data)
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    code_points = to_code_points(data[non_ascii_indices].tobytes().decode())
    char_indices = np.cumsum(~is_continuation_byte(data[non_ascii_indices])) - 1
    byte_kinds[non_ascii_indices] = kind_lookup.take(code_points, mode="clip")[
        char_indices
    ]
    return byte_kinds


def to_space_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' bytes and offsets, appending a space to each so no word spans two texts."""
    return from_binaries(pc.binary_join_element_wise(texts.cast(pa.string()), "", " "))


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash slices of ``data``, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_chunks(starts, ends - starts)
    long_slices = np.flatnonzero(ends - starts > 8)
    extra_chunk_counts = (ends[long_slices] - starts[long_slices] - 1) // 8
    slice_indices = np.repeat(long_slices, extra_chunk_counts)
    offsets = starts[slice_indices] + 8 * concat_ranges(1, extra_chunk_counts)
    np.add.at(
        hashes, slice_indices, hash_chunks(offsets, ends[slice_indices] - offsets)
    )
    return hashes


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; ``bounds`` holds the per-text word offsets."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Self:
        """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
        data, text_starts = to_space_terminated_bytes(texts)
        data = np.frombuffer(data.tobytes().lower(), np.uint8)
        return cls._runs(
            data, text_starts, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        )

    @classmethod
    def of_kinds(cls, texts: pa.Array, kind_lookup: np.ndarray) -> Self:
        """Split texts into runs of code points with the same nonzero value in ``kind_lookup``."""
        data, text_starts = to_space_terminated_bytes(texts)
        return cls._runs(data, text_starts, classify_bytes(data, kind_lookup))

    @classmethod
    def _runs(
        cls, data: np.ndarray, text_starts: np.ndarray, byte_kinds: np.ndarray
    ) -> Self:
        run_starts = find_run_starts(byte_kinds)
        word_runs = np.flatnonzero(byte_kinds[run_starts])
        starts = run_starts[word_runs]
        return cls(
            data,
            text_starts,
            starts,
            run_starts[word_runs + 1],
            starts.searchsorted(text_starts),
        )

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Return the vocabulary, lowercased after deduplication, and each word's index in it."""
        lengths = self.ends - self.starts
        word_array = to_binary_array(
            self.data[concat_ranges(self.starts, lengths)], sizes_to_offsets(lengths)
        )
        encoded_words = word_array.dictionary_encode()
        return (
            pc.utf8_lower(encoded_words.dictionary.cast(pa.string())),
            encoded_words.indices.to_numpy(),
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's ``width``-word shingles, in order, and per-text offsets.

        A text with at least one word but fewer than ``width`` produces a single shingle.
        """
        counts = np.diff(self.bounds)
        padded_offsets = sizes_to_offsets(counts + width)
        padded = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], counts)] = hash_slices(
            self.data, self.starts, self.ends
        )
        rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
        for step in range(width):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes += padded[step : step + len(rolling_hashes)]
        counts = np.maximum(counts - width + 1, counts > 0)
        return mix64(
            rolling_hashes[concat_ranges(padded_offsets[:-1], counts)]
        ), sizes_to_offsets(counts)

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ``shingles`` with the hashes sorted and deduplicated within each text."""
        hashes, offsets = self.shingles(width)
        for start, end in pairwise(offsets):
            hashes[start:end].sort()
        unique_indices = find_run_starts(hashes, offsets_to_segment_ids(offsets))
        return hashes[unique_indices], unique_indices.searchsorted(offsets)
