"""Filter out text that can't be part of a repeat before any suffixes are shuffled.

A window whose anchor occurs nowhere else is unique. This applies to most of a corpus, and checking it
costs only a few bytes per run of windows. The prefilter has no false negatives but many false
positives, so its candidates still need to be verified.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count

from tallyhouse.llm.repeats.anchors import AnchorRuns, find_anchor_runs
from tallyhouse.llm.repeats.spans import (
    RUN_SCHEMA,
    Spans,
    runs_to_start_spans,
    with_runs,
)
from tallyhouse.llm.text.arrays import Ragged, run_start_mask, iter_row_slices
from tallyhouse.llm.text.columns import (
    Columns,
    select_id_and_bytes,
    map_batches,
    iter_text_slices,
)


class WindowUnit(NamedTuple):
    """The unit of a window (word or byte): ``hashes`` hashes each unit and ``spell`` extracts the bytes of spans."""

    hashes: Callable[[Ragged], Ragged]
    spell: Callable[[Ragged, Spans], Ragged]


def find_candidate_passages(
    documents: DataFrame, unit: WindowUnit, window: int, gram: int
) -> DataFrame:
    """Return passages ``(doc_id, start, text, kin)`` that cover each window with a repeated anchor exactly once.

    ``kin`` is a passage's smallest anchor, shared by its duplicates and most of its near-duplicates.
    Rows with a null id are ignored.
    """

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            row_indices, starts, window_counts, anchors = _find_batch_anchor_runs(
                Ragged.of_binary(batch["text"]), unit, window, gram
            )
            # Emit only the first run per anchor in each batch for counting, so no anchor becomes a hot key.
            _, first_indices, codes, counts = np.unique(
                anchors, return_index=True, return_inverse=True, return_counts=True
            )
            yield batch["doc_id"].take(row_indices[first_indices]), starts[
                first_indices
            ], window_counts[first_indices], anchors[first_indices]
            is_repeated = counts[codes] > 1
            shared_spans = Spans(
                row_indices[is_repeated],
                starts[is_repeated],
                (starts + window_counts)[is_repeated],
            ).merged()
            null_anchors = pa.nulls(len(shared_spans.owners), pa.int64())
            yield batch["doc_id"].take(
                shared_spans.owners
            ), shared_spans.starts, shared_spans.ends - shared_spans.starts, null_anchors

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, texts in iter_text_slices(batches):
            hashes = unit.hashes(texts)
            passages = runs_to_start_spans(
                batch["runs"], hashes.lengths, window
            ).widened(window - 1)
            passage_runs = find_anchor_runs(passages.cut_from(hashes), window, gram)
            min_anchors = np.minimum.reduceat(
                passage_runs.anchors.view(np.uint64),
                np.flatnonzero(run_start_mask(passage_runs.owners)),
            )
            passage_texts = unit.spell(texts, passages).to_binary()
            yield batch["doc_id"].take(
                passages.owners
            ), passages.starts, passage_texts, min_anchors.view(np.int64)

    texts = select_id_and_bytes(documents).filter("doc_id IS NOT NULL")
    runs = map_batches(texts, find_runs, f"{RUN_SCHEMA}, anchor bigint").selectExpr(
        "doc_id",
        "start",
        "windows",
        "anchor IS NULL AS shared",
        "coalesce(anchor, xxhash64(doc_id, start)) AS anchor",
    )
    runs_with_counts = runs.withColumn(
        "occurrences", count("*").over(Window.partitionBy("anchor"))
    )
    candidates = with_runs(
        texts, runs_with_counts.filter("shared OR occurrences > 1")
    ).filter("runs IS NOT NULL")
    return map_batches(
        candidates,
        extract_passages,
        "doc_id bigint, start int, text binary, kin bigint",
    )


def _find_batch_anchor_runs(
    texts: Ragged, unit: WindowUnit, window: int, gram: int
) -> AnchorRuns:
    results = []
    for row_slice in iter_row_slices(texts.offsets):
        runs = find_anchor_runs(unit.hashes(texts[row_slice]), window, gram)
        results.append(runs._replace(owners=runs.owners + row_slice.start))
    return AnchorRuns(*map(np.concatenate, zip(*results, strict=True)))
