"""Join runs of windows back to their documents and merge them into spans."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from tallyhouse.llm.text.arrays import Ragged, lengths_to_offsets, concat_ranges
from tallyhouse.operators.joins import lookup_join

RUN_SCHEMA = "doc_id bigint, start int, windows int"
SPAN_ARRAY_TYPE = "array<struct<start: bigint, length: bigint>>"


class Spans(NamedTuple):
    """Half-open intervals ``[start, end)`` within rows, sorted by row index (``owners``) and start."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def merged(self) -> "Spans":
        """Merge overlapping and adjacent spans and drop empty ones. The input need not be sorted."""
        non_empty = self.starts < self.ends
        row_keys = self.owners[non_empty].astype(np.int64) << 32
        starts = np.sort(row_keys + self.starts[non_empty])
        ends = np.sort(row_keys + self.ends[non_empty])
        gaps = np.flatnonzero(starts[1:] > ends[:-1])
        starts = np.r_[starts[:1], starts[gaps + 1]]
        ends = np.r_[ends[gaps], ends[-1:]]
        return Spans(starts >> 32, starts % 2**32, ends % 2**32)

    def widened(self, amount: int) -> "Spans":
        return Spans(self.owners, self.starts, self.ends + amount)

    def total(self, n_rows: int) -> np.ndarray:
        """Return the total span length per row."""
        return np.bincount(self.owners, self.ends - self.starts, n_rows).astype(
            np.int64
        )

    def cut_from(self, rows: Ragged) -> Ragged:
        """Extract the values in each span."""
        return Ragged.gather(
            rows.values,
            rows.offsets[self.owners] + self.starts,
            self.ends - self.starts,
        )

    def removed_from(self, rows: Ragged) -> Ragged:
        """Return the rows with these spans removed. The spans must not overlap."""
        remaining = np.delete(
            rows.values,
            concat_ranges(
                rows.offsets[self.owners] + self.starts, self.ends - self.starts
            ),
        )
        return Ragged(
            remaining, lengths_to_offsets(rows.lengths - self.total(len(rows)))
        )

    def to_lists(self, n_rows: int) -> pa.Array:
        """Convert to an Arrow array with one ``SPAN_ARRAY_TYPE`` value per row."""
        spans = pa.StructArray.from_arrays(
            [self.starts, self.ends - self.starts], ["start", "length"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(self.owners, np.arange(n_rows + 1)), spans
        )


def with_runs(documents: DataFrame, runs: DataFrame) -> DataFrame:
    """Add a ``runs`` array to each document, or null if it has none. Its size is bounded by the document's length."""
    runs_by_doc = runs.groupBy("doc_id").agg(
        collect_list(struct("start", "windows")).alias("runs")
    )
    return lookup_join(documents, runs_by_doc, "doc_id", "left")


def runs_to_start_spans(runs: pa.Array, lengths: np.ndarray, window: int) -> Spans:
    """Convert arrays from ``with_runs`` to merged spans of window starts, clipped so each window fits its row."""
    row_indices = np.repeat(
        np.arange(len(runs)), runs.value_lengths().fill_null(0).to_numpy()
    )
    starts, window_counts = (field.to_numpy() for field in runs.flatten().flatten())
    return Spans(
        row_indices,
        starts,
        np.minimum(starts + window_counts, lengths[row_indices] - window + 1),
    ).merged()
