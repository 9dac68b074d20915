"""Compute anchors (minimizers): the smallest n-gram hash in each window. Equal windows always share an anchor.

Adjacent windows usually have the same anchor, so a text has far fewer runs than windows.
Hashes are only used to find candidates. Window equality is always verified on the content.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.text.arrays import Ragged, runs

# 2^64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows, each with its row index, start offset in that row, window count and anchor."""

    owners: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray


def find_anchor_runs(symbols: Ragged, window: int, gram: int) -> AnchorRuns:
    """Split each row's windows into runs that share the same anchor position.

    Equal windows have their anchor at the same relative offset, so they are never in the same run.
    """
    gram_hashes = _sliding_reduce(
        symbols.values.astype(np.uint64), gram, _combine_hashes
    )
    min_hashes = _sliding_reduce(gram_hashes, window - gram + 1, np.minimum)
    row_starts = symbols.offsets[:-1]
    start_limits = np.maximum(symbols.offsets[1:] - window + 1, row_starts)

    is_run_start = np.zeros(len(symbols.values) + 1, bool)
    is_run_start[1 : len(min_hashes)] = (min_hashes[1:] != min_hashes[:-1]) | (
        gram_hashes[: len(min_hashes)] == min_hashes
    )[:-1]
    is_run_start[row_starts] = is_run_start[start_limits] = True
    starts, window_counts = runs(is_run_start)
    row_indices = np.searchsorted(row_starts, starts, "right") - 1
    in_bounds = starts < start_limits[row_indices]
    row_indices = row_indices[in_bounds]
    starts = starts[in_bounds]
    return AnchorRuns(
        row_indices,
        starts - row_starts[row_indices],
        window_counts[in_bounds],
        min_hashes[starts].view(np.int64),
    )


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, in O(log width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> 29
    mixed += right
    return mixed
