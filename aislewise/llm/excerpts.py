"""Split texts into short, overlapping excerpts so that identical windows fall in excerpts with the same anchor.

A window's *anchor* is the minimum hash of its k-grams, where k is about half the window length (Schleimer,
Wilkerson and Aiken, "Winnowing", 2003). Adjacent windows usually share an anchor, and each such run forms an excerpt.
"""

from typing import NamedTuple

import numpy as np

from aislewise.llm.arrays import (
    GOLDEN_RATIO_64,
    ragged_indices,
    mix64,
    rolling_hashes,
    run_offsets,
)

# The bitmask of an excerpt's duplicate windows must fit in one integer.
_MAX_WINDOWS = 32

# Anchors are computed for this many windows at a time, so that each pass fits in the CPU cache.
_WINDOWS_PER_BATCH = 1 << 14


class Excerpts(NamedTuple):
    """Parallel arrays of each excerpt's text index, start offset in the byte buffer, window count and anchor."""

    texts: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray


def max_windows(window_length: int) -> int:
    """Return the maximum number of windows of ``window_length`` bytes per excerpt."""
    return min(window_length - _gram(window_length) + 1, _MAX_WINDOWS)


def split_excerpts(
    data: np.ndarray, offsets: np.ndarray, window_length: int
) -> Excerpts:
    """Return ordered excerpts that cover every window of ``window_length`` bytes within a text exactly once."""
    run_starts, run_anchors = _anchor_runs(data, window_length)
    window_ends = np.maximum(offsets[1:] - window_length + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([run_starts, offsets, window_ends]))
    starts = boundaries[:-1]
    sizes = np.diff(boundaries)
    text_indices = np.searchsorted(offsets[1:-1], starts, "right")
    is_valid = (sizes > 0) & (starts < window_ends[text_indices])
    text_indices = text_indices[is_valid]
    starts = starts[is_valid]
    sizes = sizes[is_valid]
    anchors = mix64(run_anchors[np.searchsorted(run_starts, starts, "right") - 1])

    # Periodic text can repeat the same anchor indefinitely, so split long runs into chunks.
    chunk_size = max_windows(window_length)
    runs, chunks = ragged_indices(-(-sizes // chunk_size))
    chunk_offsets = chunks * chunk_size
    return Excerpts(
        text_indices[runs],
        starts[runs] + chunk_offsets,
        np.minimum(sizes[runs] - chunk_offsets, chunk_size),
        anchors[runs],
    )


def _gram(window_length: int) -> int:
    return max(1, window_length // 2 - 1)


def _anchor_runs(data: np.ndarray, window_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor of each run of consecutive windows with the same anchor."""
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    grams_per_window = window_length - _gram(window_length) + 1
    for batch_start in range(0, len(data) - window_length + 1, _WINDOWS_PER_BATCH):
        min_hashes = rolling_hashes(
            data[batch_start : batch_start + _WINDOWS_PER_BATCH + window_length - 1]
            * GOLDEN_RATIO_64,
            _gram(window_length),
        )
        grams_covered = 1
        while grams_covered < grams_per_window:
            step = min(grams_covered, grams_per_window - grams_covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            grams_covered += step
        run_starts = run_offsets(min_hashes)[:-1]
        starts.append(batch_start + run_starts)
        anchors.append(min_hashes[run_starts])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    run_starts = run_offsets(anchors)[:-1]
    return starts[run_starts], anchors[run_starts]
