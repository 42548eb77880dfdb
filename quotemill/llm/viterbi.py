"""Viterbi decoding of sequences with a constant penalty for switching labels."""

from itertools import pairwise

import numpy as np

from quotemill.llm.blocks import sizes_to_offsets, offsets_to_segment_ids, concat_ranges


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the best-path label for each column of ``scores``, which has one row per label.

    ``offsets`` delimit the sequences. They are decoded in lockstep, so similar lengths run fastest.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = sizes_to_offsets(active_counts)
    time_major_indices = offsets[
        longest_first[concat_ranges(0, active_counts)]
    ] + offsets_to_segment_ids(step_offsets)
    steps = list(pairwise(step_offsets.tolist()))

    # Score of the best path ending in each label, relative to the best path overall.
    path_scores = scores.take(time_major_indices, axis=1)
    prev_scores = np.zeros((len(scores), len(lengths)), scores.dtype)
    for start, end in steps:
        step_scores = path_scores[:, start:end]
        step_scores += prev_scores[:, : end - start]
        step_scores -= np.maximum.reduce(step_scores)
        prev_scores = np.maximum(step_scores, -penalty)

    labels = path_scores.argmax(axis=0)
    can_keep_label = path_scores >= -penalty
    columns = np.arange(len(time_major_indices))
    for (start, end), (prev_start, _) in pairwise(reversed(steps)):
        step_labels = labels[start:end]
        prev_slice = slice(prev_start, prev_start + end - start)
        np.copyto(
            labels[prev_slice],
            step_labels,
            where=can_keep_label[step_labels, columns[prev_slice]],
        )

    ordered_labels = np.empty_like(labels)
    ordered_labels[time_major_indices] = labels
    return ordered_labels
