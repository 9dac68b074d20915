"""Build a sequence packing plan from a histogram of chunk sizes.

The cost depends only on the number of sizes, not on the number of chunks.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np

from tallyhouse.llm.packing import nnls

Combination = tuple[int, ...]


def plan(histogram: np.ndarray, depth: int) -> Counter[Combination]:
    """Return the sequence count for each combination of sizes, allocating exactly one slot per chunk.

    ``histogram[s - 1]`` counts the chunks of size s, and the sequence capacity is ``len(histogram)``.
    NNLS gives a repeat count for each exact packing of at most ``depth`` chunks. The counts are rounded
    and capped by the available chunks, and the remaining chunks are packed greedily.
    """
    capacity = len(histogram)
    packings = list(enumerate_exact_packings(capacity, depth, capacity))
    columns = np.array(
        [
            [size - 1 for size in sizes] + [capacity] * (depth - len(sizes))
            for sizes in packings
        ]
    )
    repeats = nnls.solve_nnls(columns, histogram)

    remaining = Counter({size: int(n) for size, n in enumerate(histogram, 1)})
    sequence_counts: Counter[Combination] = Counter()
    for index in np.flatnonzero(repeats >= 0.5):
        required = Counter(packings[index])
        count = min(
            round(repeats[index]),
            *(remaining[size] // n for size, n in required.items()),
        )
        sequence_counts[packings[index]] = count
        remaining.subtract({size: n * count for size, n in required.items()})
    return sequence_counts + best_fit_decreasing(+remaining, capacity)


def enumerate_exact_packings(
    capacity: int, depth: int, max_size: int
) -> Iterator[Combination]:
    """Yield the integer partitions of ``capacity`` into at most ``depth`` parts up to ``max_size``, largest first."""
    if capacity == 0:
        yield ()
    elif depth:
        for size in range(min(capacity, max_size), (capacity - 1) // depth, -1):
            for rest in enumerate_exact_packings(capacity - size, depth - 1, size):
                yield size, *rest


def best_fit_decreasing(
    chunk_counts: Counter[int], capacity: int
) -> Counter[Combination]:
    """Run best-fit decreasing bin packing, updating sequences with identical contents in bulk."""
    bins_by_space: list[Counter[Combination]] = [Counter() for _ in range(capacity + 1)]
    bins_by_space[capacity][()] = chunk_counts.total()
    for size in sorted(chunk_counts, reverse=True):
        remaining = chunk_counts[size]
        while remaining:
            space = next(
                space for space in range(size, capacity + 1) if bins_by_space[space]
            )
            packing, num_available = bins_by_space[space].popitem()
            chunks_per_bin = min(space // size, remaining)
            num_filled = min(num_available, remaining // chunks_per_bin)
            if num_filled < num_available:
                bins_by_space[space][packing] = num_available - num_filled
            bins_by_space[space - chunks_per_bin * size][
                packing + (size,) * chunks_per_bin
            ] += num_filled
            remaining -= num_filled * chunks_per_bin
    return Counter(
        {
            packing: count
            for bins in bins_by_space[:capacity]
            for packing, count in bins.items()
        }
    )
