"""Test byte-level deduplication against a brute-force count of all sliding windows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.repeats.anchors import find_anchor_runs
from tallyhouse.llm.repeats.radix import find_tied_suffixes
from tallyhouse.llm.repeats.suffix_array import remove_repeats
from tallyhouse.llm.text.arrays import Ragged, lengths_to_offsets
from tests import support
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_document_rows,
)
from tests.support import assert_rows

REPETITIVE_BYTES_STRATEGY = st.lists(
    st.sampled_from([b"\0", b"\xff", b"ab", b"abababab", b"\0" * 9]), max_size=12
).map(b"".join)


def reference_dedup(rows, window: int) -> list[tuple]:
    """Deduplicate by brute force, returning ``(doc_id, remaining_bytes, n_bytes, n_removed, spans)`` per document."""

    def get_windows(doc_id, data: bytes) -> list[bytes]:
        return [
            data[start : start + window]
            for start in range(len(data) - window + 1)
            if doc_id is not None
        ]

    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(substring for row in encoded for substring in get_windows(*row))
    results = []
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for start, substring in enumerate(get_windows(doc_id, data)):
            if counts[substring] > 1:
                removal_mask[start : start + window] = b"\1" * window
        spans = [
            (run.start(), len(run[0])) for run in re.finditer(b"\1+", removal_mask)
        ]
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append((doc_id, remaining_bytes, len(data), sum(removal_mask), spans))
    return results


@settings(max_examples=300, deadline=None, database=None)
@given(REPETITIVE_BYTES_STRATEGY, st.integers(1, 20))
def test_radix_sort_returns_exactly_the_repeated_windows_in_order(data, depth):
    starts = np.arange(max(len(data) - depth + 1, 0))
    tied_starts, group_boundaries = find_tied_suffixes(
        np.frombuffer(data, np.uint8), starts, starts == 0, depth
    )
    counts = Counter(data[start : start + depth] for start in starts)
    repeated = sorted(
        substring for substring in counts.elements() if counts[substring] > 1
    )
    assert [data[start : start + depth] for start in tied_starts] == repeated
    assert [
        data[start : start + depth] for start in tied_starts[group_boundaries]
    ] == sorted(set(repeated))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(REPETITIVE_BYTES_STRATEGY, max_size=4),
    st.integers(1, 12),
    st.integers(0, 6),
)
def test_identical_windows_have_same_anchor_and_different_runs(
    texts, ngram_size, extra_bytes
):
    window = ngram_size + extra_bytes
    symbols = Ragged(
        np.frombuffer(b"".join(texts), np.uint8),
        lengths_to_offsets(list(map(len, texts))),
    )
    anchor_by_window, positions = {}, []
    for doc_index, start, count, anchor in zip(
        *find_anchor_runs(symbols, window, ngram_size)
    ):
        windows = {
            texts[doc_index][i : i + window] for i in range(start, start + count)
        }
        assert len(windows) == count and all(
            anchor_by_window.setdefault(content, anchor) == anchor
            for content in windows
        )
        positions += [(doc_index, i) for i in range(start, start + count)]
    assert positions == [
        (doc_index, i)
        for doc_index, text in enumerate(texts)
        for i in range(len(text) - window + 1)
    ]


@pytest.mark.parametrize(("window", "capacity"), [(1, 2), (30, 60), (200, 1000)])
def test_splits_oversized_buckets_without_missing_repeats(spark, window, capacity):
    rng = random.Random(window)
    passages = [
        generate_text(seed, rng.randrange(1, 90), vocabulary=50).replace("a", "é")
        for seed in range(12)
    ]
    rows = [
        (n, " ".join(rng.choices(passages, k=rng.randrange(4))) + generate_text(n, 9))
        for n in range(-40, 40)
    ]
    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 9}):
        assert_rows(
            remove_repeats(documents(spark, rows), window, capacity),
            reference_dedup(rows, window),
        )


def test_handles_edge_cases_overlaps_and_document_boundaries(spark):
    text = generate_text(8, 100)
    boundary_texts = [
        text[:199],
        text[:199],
        text[100:250],
        text[250:],
        text[100:],
        "a" * 201,
        "b" * 200,
        "c" * 50_000,
    ]
    split_char_texts = [f"é{generate_text(9, 60)}ä", f"©{generate_text(9, 60)}ö"]
    rows = [*make_edge_case_rows(), *enumerate(boundary_texts + split_char_texts, 60)]
    assert_rows(remove_repeats(documents(spark, rows)), reference_dedup(rows, 200))


def test_empty_input_returns_no_rows(spark):
    assert_rows(remove_repeats(documents(spark, [])), [])


def test_suffix_array_dedup_job_matches_brute_force(spark, small_extracts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, remaining_bytes, n_bytes, n_removed, spans in reference_dedup(
            read_document_rows(small_extracts), 200
        )
    ]
    assert_rows(queries.suffix_array_dedup(spark, small_extracts), expected)
