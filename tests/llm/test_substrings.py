"""Test substring deduplication against a brute-force sliding-window scan."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count

from tallyhouse.llm import queries, statements
from tallyhouse.llm.repeats import substrings
from tallyhouse.llm.repeats.prefixes import with_prefix_hash
from tallyhouse.llm.repeats.substrings import remove_repeats
from tallyhouse.llm.repeats.suffix_tree import SuffixTree
from tallyhouse.llm.scratch import workspace
from tallyhouse.session import create_small_df
from tests import support
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    fetch_sql_rows,
)
from tests.support import assert_rows


def reference_dedup(rows, window: int) -> list[tuple]:
    """Deduplicate by brute force, returning ``(doc_id, n_words, n_removed, remaining_words)`` per document."""
    first_seen, results = {}, []
    for doc_id, text in sorted(rows, key=lambda row: row[0] or 0):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            if first_seen.setdefault(
                tuple(words[start : start + window]), (doc_id, start)
            ) != (doc_id, start):
                removed.update(range(start, start + window))
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                [word for i, word in enumerate(words) if i not in removed],
            )
        )
    return results


def summary(deduped_df) -> list[tuple]:
    rows = deduped_df.collect()
    assert all(row.n_removed == sum(span.length for span in row.spans) for row in rows)
    return [
        (
            row.document.doc_id,
            row.n_words,
            row.n_removed,
            (row.text or "").encode().split(),
        )
        for row in rows
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 6))
def test_suffix_tree_has_nodes_for_branching_or_identical_suffixes(symbols, depth):
    suffixes = [
        tuple(symbols[start : start + depth])
        for start in range(len(symbols) - depth + 1)
    ]
    starts_by_prefix = defaultdict(list)
    for start, suffix in enumerate(suffixes):
        for length in range(depth + 1):
            starts_by_prefix[suffix[:length]].append(start)
    expected = {
        prefix: starts
        for prefix, starts in starts_by_prefix.items()
        if len(
            {
                suffixes[start][len(prefix)] if len(prefix) < depth else start
                for start in starts
            }
        )
        > 1
    }
    tree = SuffixTree(np.array(symbols, int), np.arange(len(suffixes)), depth)
    leaves = (
        (length, sorted(tree.leaves[first : first + size]))
        for length, first, size in zip(*tree.nodes)
    )
    assert {
        suffixes[starts[0]][:length]: starts for length, starts in leaves
    } == expected


@pytest.mark.parametrize(
    ("window", "vocabulary", "capacity"), [(1, 400, 100_000), (5, 3, 4), (20, 2, 10)]
)
def test_subtrees_find_all_cross_batch_repeats(
    spark, monkeypatch, window, vocabulary, capacity
):
    rng = random.Random(window)
    passages = [
        generate_text(seed, rng.randrange(1, 45), vocabulary) for seed in range(12)
    ]
    rows = [
        (
            rng.getrandbits(60) - 2**59,
            " ".join(rng.choices(passages, k=rng.randrange(5))),
        )
        for _ in range(80)
    ]
    monkeypatch.setattr(substrings, "_TASK_TREE_BYTES", 1)
    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 25}):
        assert_rows(
            summary(remove_repeats(documents(spark, rows), window, capacity)),
            reference_dedup(rows, window),
        )


def test_handles_edge_cases_and_repeats_within_a_document(spark):
    short_passage = generate_text(9, 19)
    rows = [
        *make_edge_case_rows(),
        (60, "la " * 5000),
        (61, f"x {short_passage} y {short_passage}"),
        (62, f"{short_passage} y\t\tz"),
    ]
    deduped_df = remove_repeats(documents(spark, rows))
    assert_rows(summary(deduped_df), reference_dedup(rows, 20))
    assert deduped_df.filter(
        "n_removed = 0 AND NOT text <=> document.text OR document.runs != 'runs'"
    ).isEmpty()


def test_preserves_line_breaks_around_removed_spans(spark):
    texts = [
        "a b c",
        "1 a b c\n2",
        "3\na b c 4",
        "5\na  b\tc\n6",
        "7 a b c 8",
        "a b c 9",
        "10 a b c",
        "a b c",
    ]
    expected = ["a b c", "1\n2", "3\n4", "5\n6", "7 8", "9", "10", ""]
    deduped_df = remove_repeats(documents(spark, enumerate(texts)), window=3)
    assert_rows(deduped_df.select("document.doc_id", "text"), enumerate(expected))


def test_rows_with_duplicate_ids_share_removed_spans_when_in_bounds(spark):
    deduped_df = remove_repeats(
        documents(spark, [(1, "a b"), (2, "x a b"), (2, "p q r s"), (2, "y z")]),
        window=2,
    )
    assert_rows(deduped_df.select("text"), [("a b",), ("x",), ("p s",), ("y z",)])


def test_empty_input_returns_no_rows(spark):
    assert_rows(remove_repeats(documents(spark, [])), [])


def test_extends_prefixes_only_for_oversized_groups(spark):
    texts = [
        "rare a a a",
        "rare b b b",
        *(f"the {n} a a" for n in range(3)),
        *(f"the same old {n}" for n in range(3)),
    ]
    suffixes_df = create_small_df(
        spark,
        [(text.encode(),) for text in texts + ["one and the same"] * 3],
        "text binary",
    )
    with workspace(spark) as scratch:
        groups_df = (
            with_prefix_hash(suffixes_df, 4, 2, scratch)
            .groupBy("prefix", "crowded")
            .agg(count("*"))
            .drop("prefix")
        )
        assert_rows(groups_df, [(False, 2), *[(False, 1)] * 6, (True, 3)])


def test_substring_dedup_job_matches_sql(spark, sample_extracts):
    assert_rows(
        queries.substring_dedup(spark, sample_extracts),
        fetch_sql_rows(statements.SUBSTRING_DEDUP_SQL, sample_extracts),
    )
