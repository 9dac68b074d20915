"""Word-level substring deduplication using prefix-partitioned suffix trees. Keeps the first occurrence.

Suffixes that pass the prefilter are partitioned by variable-length prefix, and each prefix's subtree
is built within one task. An internal node at least one window deep is a repeated window, and
its leaves are the occurrences. Suffixes are truncated at that depth to bound their shuffle
cost: a longer repeat appears as deep nodes at consecutive starts, which merge into one maximal span.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from tallyhouse.llm.groups import (
    average_partition_size,
    partition_and_sort_by,
    rebatch_by_group,
)
from tallyhouse.llm.repeats.prefixes import with_prefix_hash
from tallyhouse.llm.repeats.sieve import WindowUnit, find_candidate_passages
from tallyhouse.llm.repeats.spans import (
    RUN_SCHEMA,
    SPAN_ARRAY_TYPE,
    Spans,
    runs_to_start_spans,
    with_runs,
)
from tallyhouse.llm.repeats.suffix_tree import SuffixTree
from tallyhouse.llm.scratch import materialize, workspace
from tallyhouse.llm.text.arrays import (
    Ragged,
    run_start_mask,
    sliding_uint64,
    lengths_to_offsets,
)
from tallyhouse.llm.text.columns import (
    Columns,
    map_batches,
    make_text_udf,
    iter_text_slices,
    to_utf8_bytes,
)
from tallyhouse.llm.text.words import Words, window_starts
from tallyhouse.operators.joins import lookup_join

WINDOW_WORDS = 20
MAX_SUBTREE_SUFFIXES = 100_000

_TASK_TREE_BYTES = 2**20
_SMALL_SUBTREE_SUFFIXES = 1000

# Subtrees are independent, so they are shuffled in waves, each reusing the disk space freed by the previous one.
_NUM_WAVES = 2


def find_repeated_windows(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    max_subtree_suffixes: int = MAX_SUBTREE_SUFFIXES,
) -> DataFrame:
    """Return runs ``(doc_id, start, windows)`` covering exactly the windows that duplicate an earlier window.

    Occurrences are ordered by document id, then by start position within the document.
    """

    def deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, _ in iter_text_slices(batches, _TASK_TREE_BYTES):
            tree = _PassageSuffixTree(batch, window)
            repeats = tree.repeats()
            yield *repeats, pa.nulls(len(repeats[0]), pa.binary())
            yield from tree.first_occurrences()

    def search_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _PassageSuffixTree(batch, window).repeats()
            for batch in rebatch_by_group(batches, "prefix")
        )

    with workspace(documents.sparkSession) as scratch:
        passages = scratch.store(
            find_candidate_passages(
                documents,
                WindowUnit(_hash_words, _extract_phrases),
                window,
                -(-window // 2),
            )
        )

        # Deduplicate suffixes with a local tree in each task, so only first occurrences are shuffled by prefix.
        clustered = passages.hint("rebalance", "kin").sortWithinPartitions("kin")
        local_results = scratch.store(
            map_batches(clustered, deduplicate_locally, f"{RUN_SCHEMA}, text binary")
        )

        first_occurrences = local_results.filter("text IS NOT NULL").drop("windows")
        target_size = max(
            average_partition_size(
                documents.sparkSession, first_occurrences.count() // _NUM_WAVES
            ),
            _SMALL_SUBTREE_SUFFIXES,
        )
        suffixes = with_prefix_hash(
            first_occurrences, window, min(max_subtree_suffixes, target_size), scratch
        )
        repeat_dfs = [
            local_results.filter("text IS NULL").drop("text"),
            _drop_first_occurrences(suffixes.filter("crowded")),
        ]
        for wave in range(_NUM_WAVES):
            subtrees = suffixes.filter(
                f"NOT crowded AND pmod(prefix, {_NUM_WAVES}) = {wave}"
            ).drop("crowded")
            repeat_dfs.append(
                scratch.store(
                    map_batches(
                        partition_and_sort_by(subtrees, "prefix"),
                        search_subtrees,
                        RUN_SCHEMA,
                    )
                )
            )
        return materialize(reduce(DataFrame.union, repeat_dfs))


def remove_repeats(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    max_subtree_suffixes: int = MAX_SUBTREE_SUFFIXES,
) -> DataFrame:
    """Remove the words covered by any window that also occurs earlier in the input.

    Returns ``(document, text, n_words, n_removed, spans)``: the input row as a struct to avoid column
    name collisions, the remaining text with its original whitespace, word counts and the removed word spans.

    Null text stays null and has no words. Rows with a null id are not matched and keep their text. Rows that
    share an id count as one document: none precedes another, and the same positions are removed from each.
    """
    rows = documents.select(col("doc_id").cast("bigint"), struct("*").alias("document"))
    docs_with_runs = with_runs(
        rows, find_repeated_windows(documents, window, max_subtree_suffixes)
    )
    remove_spans_udf = make_text_udf(
        partial(_remove_spans, window=window),
        f"text binary, n_words bigint, n_removed bigint, spans {SPAN_ARRAY_TYPE}",
    )
    result = docs_with_runs.select(
        "document",
        remove_spans_udf(to_utf8_bytes("document.text"), "runs").alias("cut"),
    ).select("document", "cut.*")
    return result.withColumn(
        "text", when(isnotnull("document.text"), col("text").cast("string"))
    )


class _PassageSuffixTree:
    """A suffix tree over all windows in a batch of passages ``(doc_id, start, text)`` with space-separated words."""

    def __init__(self, passages: pa.RecordBatch, window: int) -> None:
        self._passages, self._window = passages, window
        word_lists = pc.split_pattern(passages["text"], " ")
        self._words = word_lists.flatten()
        word_offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        starts = window_starts(word_offsets, window)
        row_indices = starts.owners()
        doc_ids = passages["doc_id"].to_numpy()[row_indices]
        positions = (
            starts.values
            - word_offsets[row_indices]
            + passages["start"].to_numpy()[row_indices]
        )

        # Rank by (doc_id, position). Duplicate rows tie, so a first occurrence is kept in each of them.
        order = np.lexsort((positions, doc_ids))
        self._starts = starts.values[order]
        self._owners = row_indices[order]
        self._positions = positions[order]
        ranks = np.cumsum(run_start_mask(doc_ids[order], self._positions))
        tree = SuffixTree(
            self._words.dictionary_encode().indices.to_numpy(), self._starts, window
        )
        self._later = tree.later_leaves(window, ranks)

    def repeats(self) -> Columns:
        """Return the runs of windows that have an earlier occurrence in this tree."""
        positions = self._positions[self._later]
        spans = Spans(self._owners[self._later], positions, positions + 1).merged()
        return (
            self._passages["doc_id"].take(spans.owners),
            spans.starts,
            spans.ends - spans.starts,
        )

    def first_occurrences(self) -> Iterator[Columns]:
        """Yield the windows with no earlier occurrence in this tree, each as a separate passage."""
        byte_offsets = lengths_to_offsets(pc.binary_length(self._words).to_numpy() + 1)
        data = Ragged.of_binary(self._passages["text"]).values
        first_indices = np.flatnonzero(~self._later)
        for chunk in np.array_split(
            first_indices, 1 + len(first_indices) * self._window // 2**17
        ):
            starts = self._starts[chunk]
            row_indices = self._owners[chunk]
            # Passages have no trailing space, so the offsets overcount by one byte per preceding passage.
            texts = Ragged.gather(
                data,
                byte_offsets[starts] - row_indices,
                byte_offsets[starts + self._window] - byte_offsets[starts] - 1,
            )
            doc_ids = self._passages["doc_id"].take(row_indices)
            yield doc_ids, self._positions[chunk], np.ones_like(
                chunk
            ), texts.to_binary()


def _drop_first_occurrences(leaves: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each window, for nodes with too many leaves for a single task."""
    position = struct("doc_id", "start")
    first_occurrences = leaves.groupBy("text").agg(F.min(position).alias("first"))
    return (
        lookup_join(leaves, first_occurrences, "text")
        .filter(position != col("first"))
        .select("doc_id", "start", lit(1))
    )


def _hash_words(texts: Ragged) -> Ragged:
    """Compute a cheap hash of each word from its length and its first and last eight bytes."""
    words = Words.of(texts)
    chunks = sliding_uint64(texts.values)
    lengths = (words.ends - words.starts.values).astype(np.uint64)
    excess_bits = 64 - 8 * np.minimum(lengths, 8)
    heads = chunks[words.starts.values]
    tails = chunks[np.maximum(words.ends - 8, words.starts.values)]
    return Ragged(
        (heads >> excess_bits) * 1_000_003 + (tails >> excess_bits) + lengths,
        words.offsets,
    )


def _extract_phrases(texts: Ragged, spans: Spans) -> Ragged:
    words = Words.of(texts)
    spaced = words.spaced()
    starts, ends = (
        spaced.offsets[words.offsets[spans.owners] + positions]
        for positions in (spans.starts, spans.ends)
    )
    return Ragged.gather(spaced.values, starts, ends - starts - 1)


def _remove_spans(texts: Ragged, runs: pa.Array, window: int) -> pa.Array:
    words = Words.of(texts)
    spans = runs_to_start_spans(runs, words.counts, window).widened(window - 1).merged()
    first_words = words.offsets[spans.owners] + spans.starts
    last_words = words.offsets[spans.owners] + spans.ends - 1
    starts = words.starts.values[first_words]
    ends = words.ends[last_words]

    # Also remove the whitespace before a span, or after it if the span starts a line, to preserve line breaks.
    has_prev_word = spans.starts > 0
    has_next_word = spans.ends < words.counts[spans.owners]
    at_line_start = has_next_word & (
        ~has_prev_word | (texts.values[starts - 1] == ord("\n"))
    )
    ends[at_line_start] = words.starts.values[last_words[at_line_start] + 1]
    starts[has_prev_word & ~at_line_start] = words.ends[
        first_words[has_prev_word & ~at_line_start] - 1
    ]

    row_offsets = texts.offsets[spans.owners]
    remaining = Spans(
        spans.owners, starts - row_offsets, ends - row_offsets
    ).removed_from(texts)
    fields = [
        remaining.to_binary(),
        words.counts,
        spans.total(len(texts)),
        spans.to_lists(len(texts)),
    ]
    return pa.StructArray.from_arrays(fields, ["text", "n_words", "n_removed", "spans"])
