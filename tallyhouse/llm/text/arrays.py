"""Ragged arrays (variable-length rows in one flat array) and related indexing utilities."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Tasks process each batch in slices of this many values to bound the size of temporary arrays.
SLICE_SIZE = 2**19


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert row lengths to start offsets, with the total length as the last element."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any key differs from its previous value."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def iter_row_slices(offsets: np.ndarray, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``size`` values each. A longer row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Dictionary-encode the rows of a matrix, numbering distinct rows from 0 in order of first appearance."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    rows = pa.Array.from_buffers(
        row_type,
        len(matrix),
        [None, pa.py_buffer(np.ascontiguousarray(matrix).ravel())],
    )
    return rows.dictionary_encode().indices.to_numpy()


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a big-endian uint64, zero-padded past the end of the data."""
    return np.ndarray(
        len(data), ">u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )


@dataclass(frozen=True)
class Ragged:
    """Ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]`` and the rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_binary(cls, column: pa.Array) -> "Ragged":
        """Build a ragged byte array from an Arrow column that has no nulls."""
        if not len(column):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, column: pa.Array) -> "Ragged":
        """Build a ragged array from a numeric Arrow list column that has no nulls."""
        return cls(
            column.flatten().to_numpy(),
            lengths_to_offsets(column.value_lengths().to_numpy()),
        )

    @classmethod
    def gather(
        cls, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> "Ragged":
        """Gather the given ranges of ``values`` into rows. The ranges may overlap."""
        return cls(values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> "Ragged":
        offsets = self.offsets[rows.start : rows.stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __add__(self, other: "Ragged") -> "Ragged":
        offsets = np.concatenate([self.offsets, other.offsets[1:] + len(self.values)])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by ``mask`` in each row."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def take(self, indices: np.ndarray) -> "Ragged":
        starts = self.offsets[indices]
        return Ragged.gather(self.values, starts, self.offsets[indices + 1] - starts)

    def expand(self, lookup_table: "Ragged") -> "Ragged":
        """Replace each value with the contents of the ``lookup_table`` row at that index."""
        rows = lookup_table.take(self.values)
        return Ragged(rows.values, rows.offsets[self.offsets])

    def slices(self, size: int = SLICE_SIZE) -> Iterator["Ragged"]:
        return (self[rows] for rows in iter_row_slices(self.offsets, size))

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array containing the raw bytes of each row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets, pa.py_buffer(self.values)]
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)
