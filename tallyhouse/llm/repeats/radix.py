"""Most-significant-digit radix sort of suffixes, limited to a fixed depth."""

import numpy as np

from tallyhouse.llm.text.arrays import (
    run_start_mask,
    sliding_uint64,
    concat_ranges,
    runs,
)

DIGIT_BYTES = 8


def find_tied_suffixes(
    data: np.ndarray, starts: np.ndarray, is_bucket_start: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` bytes and return those that are still tied with another.

    ``is_bucket_start`` marks bucket boundaries in ``starts``; suffixes are only compared within a bucket.
    Each pass splits the buckets by the next digit and drops singletons. Returns the remaining
    ``(starts, is_bucket_start)``, where each bucket holds all occurrences of one window.
    """
    digits = sliding_uint64(data).astype(np.uint64)
    starts, is_bucket_start = _drop_singleton_buckets(starts, is_bucket_start)
    for offset in range(0, depth, DIGIT_BYTES):
        digit = digits[offset:].take(starts)
        if offset + DIGIT_BYTES > depth:
            digit >>= 8 * (offset + DIGIT_BYTES - depth)
        mismatches = np.flatnonzero(run_start_mask(digit) & ~is_bucket_start)
        if len(mismatches):
            bucket_offsets, sizes = runs(is_bucket_start)
            buckets_to_split = np.searchsorted(bucket_offsets, mismatches, "right") - 1
            buckets_to_split = buckets_to_split[run_start_mask(buckets_to_split)]
            indices = concat_ranges(
                bucket_offsets[buckets_to_split], sizes[buckets_to_split]
            )
            order = indices[
                np.lexsort(
                    (
                        digit[indices],
                        np.repeat(buckets_to_split, sizes[buckets_to_split]),
                    )
                )
            ]
            starts[indices] = starts[order]
            is_bucket_start[indices] |= run_start_mask(digit[order])
            starts, is_bucket_start = _drop_singleton_buckets(starts, is_bucket_start)
    return starts, is_bucket_start


def _drop_singleton_buckets(
    starts: np.ndarray, is_bucket_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_tied = ~(is_bucket_start & np.append(is_bucket_start[1:], True))
    return starts[is_tied], is_bucket_start[is_tied]
