"""Byte-level suffix-array deduplication using a depth-limited radix sort. Removes every occurrence of a repeat.

The first radix digit of a suffix is its window's anchor, and the Spark shuffle performs that pass.
Adjacent suffixes share an anchor, so they are shuffled as one text segment instead of 200 bytes each.
The remaining digits are the suffix's own bytes, and those passes run within each task.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, repeat
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from tallyhouse.llm.groups import (
    average_partition_size,
    partition_and_sort_by,
    rebatch_by_group,
)
from tallyhouse.llm.repeats.anchors import find_anchor_runs
from tallyhouse.llm.repeats.radix import find_tied_suffixes
from tallyhouse.llm.repeats.sieve import WindowUnit, find_candidate_passages
from tallyhouse.llm.repeats.spans import (
    RUN_SCHEMA,
    SPAN_ARRAY_TYPE,
    Spans,
    runs_to_start_spans,
    with_runs,
)
from tallyhouse.llm.scratch import materialize, workspace
from tallyhouse.llm.text.arrays import Ragged, run_start_mask, runs
from tallyhouse.llm.text.columns import (
    Columns,
    select_id_and_bytes,
    map_batches,
    make_text_udf,
    iter_text_slices,
)
from tallyhouse.llm.text.words import window_starts

WINDOW_BYTES = 200
MAX_BUCKET_BYTES = 2**22

_SMALL_BUCKET_BYTES = 2**17
_BYTE_UNIT = WindowUnit(
    hashes=lambda texts: texts, spell=lambda texts, spans: spans.cut_from(texts)
)


def find_repeated_windows(
    documents: DataFrame,
    window: int = WINDOW_BYTES,
    max_bucket_bytes: int = MAX_BUCKET_BYTES,
) -> DataFrame:
    """Return possibly overlapping runs ``(doc_id, start, windows)`` of exactly the windows that occur more than once.

    A bucket larger than ``max_bucket_bytes`` or the average partition size is repartitioned using
    anchors over longer n-grams, and finally over the whole window. Segments that still share a bucket
    are then identical, and are deduplicated map-side by the tasks that produce them.
    """
    if max_bucket_bytes < 2 * window:
        raise ValueError("A bucket must hold two windows at least.")
    initial_gram = -(-window // 3)
    with workspace(documents.sparkSession) as scratch:
        pending = scratch.store(
            find_candidate_passages(documents, _BYTE_UNIT, window, initial_gram)
        )
        avg_partition_bytes = average_partition_size(
            documents.sparkSession,
            pending.select(F.sum(length("text"))).first()[0] or 0,
        )
        capacity = min(
            max_bucket_bytes, max(avg_partition_bytes, _SMALL_BUCKET_BYTES, 2 * window)
        )
        repeat_dfs = []
        for gram in chain([initial_gram, window + 1 - isqrt(window)], repeat(window)):
            split_passages = partial(
                _split_passages_by_anchor, window=window, gram=gram
            )
            rows = scratch.store(
                map_batches(
                    pending, split_passages, f"{RUN_SCHEMA}, anchor bigint, text binary"
                )
            )
            segments = rows.filter("anchor IS NOT NULL")
            bucket_sizes = segments.groupBy("anchor").agg(
                F.sum(col("windows") + window - 1).alias("bytes")
            )
            hot_anchors = scratch.store(bucket_sizes.filter(col("bytes") > capacity))
            buckets = partition_and_sort_by(
                segments.join(hot_anchors, "anchor", "left_anti").drop("windows"),
                "anchor",
            )
            repeat_dfs.append(
                map_batches(buckets, partial(_sort_buckets, window=window), RUN_SCHEMA)
            )
            repeat_dfs.append(rows.filter("anchor IS NULL").drop("anchor", "text"))
            if hot_anchors.isEmpty():
                return materialize(reduce(DataFrame.union, repeat_dfs))
            skewed_segments = segments.join(hot_anchors, "anchor", "left_semi")
            pending = skewed_segments.hint("rebalance", "anchor").sortWithinPartitions(
                "anchor"
            )


def remove_repeats(
    documents: DataFrame,
    window: int = WINDOW_BYTES,
    max_bucket_bytes: int = MAX_BUCKET_BYTES,
) -> DataFrame:
    """Remove the UTF-8 bytes covered by any window that also occurs elsewhere in the input.

    Returns ``(doc_id, kept, n_bytes, n_removed, spans)``. ``kept`` is binary because a removal may split a
    character, and ``spans`` are the maximal removed byte ranges. Windows never cross document boundaries.

    Null text is treated as empty. Rows with a null id are not matched and keep their text. Duplicate rows count as
    repeats of each other, and rows that share an id have the same positions removed. Other columns are dropped.
    """
    docs_with_runs = with_runs(
        select_id_and_bytes(documents),
        find_repeated_windows(documents, window, max_bucket_bytes),
    )
    remove_spans_udf = make_text_udf(
        partial(_remove_spans, window=window),
        f"kept binary, n_bytes bigint, n_removed bigint, spans {SPAN_ARRAY_TYPE}",
    )
    return docs_with_runs.select(
        "doc_id", remove_spans_udf("text", "runs").alias("cut")
    ).select("doc_id", "cut.*")


def _split_passages_by_anchor(
    batches: Iterator[pa.RecordBatch], window: int, gram: int
) -> Iterator[Columns]:
    """Split passages by anchor. Emit each distinct segment once, plus every copy of a duplicate with a null anchor."""
    for batch, texts in iter_text_slices(batches):
        row_indices, starts, window_counts, anchors = find_anchor_runs(
            texts, window, gram
        )
        encoded = (
            Spans(row_indices, starts, starts + window_counts + window - 1)
            .cut_from(texts)
            .to_binary()
            .dictionary_encode()
        )
        codes = encoded.indices.to_numpy()
        _, first_indices, counts = np.unique(
            codes, return_index=True, return_counts=True
        )
        run_columns = (
            batch["doc_id"].to_numpy()[row_indices],
            batch["start"].to_numpy()[row_indices] + starts,
            window_counts,
        )
        yield *(column[first_indices] for column in run_columns), anchors[
            first_indices
        ], encoded.dictionary
        duplicates = np.flatnonzero(counts[codes] > 1)
        yield *(column[duplicates] for column in run_columns), pa.nulls(
            len(duplicates)
        ), pa.nulls(len(duplicates))


def _sort_buckets(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[Columns]:
    for batch in rebatch_by_group(batches, "anchor"):
        texts = Ragged.of_binary(batch["text"])
        starts = window_starts(texts.offsets, window)
        is_bucket_start = run_start_mask(
            batch["anchor"].to_numpy().repeat(starts.lengths)
        )
        repeated_starts = np.sort(
            find_tied_suffixes(texts.values, starts.values, is_bucket_start, window)[0]
        )
        row_indices = Ragged(
            repeated_starts, np.searchsorted(repeated_starts, texts.offsets)
        ).owners()
        run_offsets, window_counts = runs(
            run_start_mask(
                row_indices, repeated_starts - np.arange(len(repeated_starts))
            )
        )
        offset_deltas = batch["start"].to_numpy() - texts.offsets[:-1]
        yield batch["doc_id"].take(row_indices[run_offsets]), repeated_starts[
            run_offsets
        ] + offset_deltas[row_indices[run_offsets]], window_counts


def _remove_spans(texts: Ragged, repeats: pa.Array, window: int) -> pa.Array:
    spans = (
        runs_to_start_spans(repeats, texts.lengths, window).widened(window - 1).merged()
    )
    fields = [
        spans.removed_from(texts).to_binary(),
        texts.lengths,
        spans.total(len(texts)),
        spans.to_lists(len(texts)),
    ]
    return pa.StructArray.from_arrays(fields, ["kept", "n_bytes", "n_removed", "spans"])
