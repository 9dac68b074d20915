"""Tests that sequence packing preserves all tokens, respects the context window and needs little padding."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.packing import nnls
from tallyhouse.llm.packing.planning import enumerate_exact_packings, plan
from tallyhouse.llm.packing.sequences import (
    assemble_sequences,
    tokenize_and_chunk,
    pack,
)
from tallyhouse.llm.tokens.pretrained import load_tokenizer
from tallyhouse.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    read_document_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows

PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint"


def expected_pieces(rows, tokenizer_file: str, window: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path(tokenizer_file))
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = (
            (start, ids[start : start + window]) for start in range(0, len(ids), window)
        )
        expected += [
            (doc_id, start, len(chunk), len(ids), chunk.tobytes())
            for start, chunk in chunks
        ]
    return expected


def compute_packing_efficiency(packed, window: int) -> float:
    """Return the fraction of sequence capacity filled by tokens, asserting there are no gaps or overflows."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(packed, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= window
    )
    return sum(sequence_lengths.values()) / window / len(sequence_lengths)


def test_exact_packings_are_integer_partitions_with_bounded_part_count():
    assert list(enumerate_exact_packings(6, 3, 6)) == [
        (6,),
        (5, 1),
        (4, 2),
        (4, 1, 1),
        (3, 3),
        (3, 2, 1),
        (2, 2, 2),
    ]


@pytest.mark.parametrize("seed", range(5))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    size = 40
    columns = (
        np.array(
            [
                (*parts, size + 1, size + 1)[:3]
                for parts in enumerate_exact_packings(size, 3, size)
            ]
        )
        - 1
    )
    matrix = np.stack(
        [np.bincount(column, minlength=size + 1)[:size] for column in columns], axis=1
    )
    target = np.random.default_rng(seed).pareto(1.0, size).round()
    weights = nnls.solve_nnls(columns, target)
    gradient = matrix.T @ (target - matrix @ weights) / target.max()
    assert weights.min() >= 0 and np.count_nonzero(weights) <= size
    assert gradient.max() < 1e-6 and np.abs(gradient[weights > 0]).max() < 1e-6


def test_nnls_finds_exact_packing_that_best_fit_misses():
    histogram = np.bincount([3, 3, 2, 2, 2, 2], minlength=8)[1:] * 10**9
    assert plan(histogram, depth=3) == {(3, 2, 2): 2 * 10**9}


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**12]), min_size=1, max_size=16),
    st.integers(1, 4),
)
def test_plan_allocates_exactly_one_slot_per_chunk(histogram, depth):
    slots = Counter()
    for sizes, count in plan(np.array(histogram), depth).items():
        assert sum(sizes) <= len(histogram) and count > 0
        for size in sizes:
            slots[size] += count
    assert slots == +Counter(dict(enumerate(histogram, 1)))


def test_edge_case_chunks_match_reference_tokenizer_and_are_all_packed(spark):
    unicode_sample = "".join(
        chr(codepoint)
        for codepoint in range(1, 0x32000, 7)
        if not 0xD800 <= codepoint < 0xE000
    )
    rows = [*make_edge_case_rows(), (60, unicode_sample)]
    tokenizer = load_tokenizer(queries.resolve_tokenizer_path(queries.TOKENIZER_FILE))
    packed = pack(
        tokenize_and_chunk(documents(spark, rows), tokenizer, end_id=1, window=96),
        window=96,
    ).collect()
    assert_rows(
        [chunk[:5] for chunk in packed],
        expected_pieces(rows, queries.TOKENIZER_FILE, 96),
    )
    assert compute_packing_efficiency(packed, 96) > 0.99


def test_other_tokenizer_types_encode_full_texts(spark):
    rows = list(enumerate(EDGE_CASE_TEXTS))
    tokenizer_file = "word_bpe_49k.json"
    chunks = tokenize_and_chunk(
        documents(spark, rows),
        load_tokenizer(queries.resolve_tokenizer_path(tokenizer_file)),
        end_id=1,
        window=8,
    )
    assert_rows(chunks, expected_pieces(rows, tokenizer_file, 8))


def test_query_packs_sample_data_with_little_padding(spark, sample_extracts):
    packed = queries.packed_pieces(spark, sample_extracts).collect()
    chunks = expected_pieces(
        read_document_rows(sample_extracts), queries.TOKENIZER_FILE, 2048
    )
    assert_rows(
        [row[:5] for row in packed],
        [(*chunk, zlib.crc32(ids), num_tokens) for *chunk, num_tokens, ids in chunks],
    )
    assert compute_packing_efficiency(packed, 2048) > 0.99


def test_duplicate_chunks_pack_beyond_plan_depth_and_preserve_columns(spark):
    chunks = create_small_df(spark, [(7, 0, 1)] * 64, PIECES_SCHEMA)
    packed = pack(
        with_conflicting_columns(chunks).withColumns(
            {"start": chunks.doc_id, "length": chunks.doc_id - 6}
        ),
        16,
    )
    assert packed.columns.count("offset") == 1
    assert compute_packing_efficiency(packed.filter("size = 'size'").collect(), 16) == 1


def test_empty_input_returns_no_sequences(spark):
    tokenizer = load_tokenizer(queries.resolve_tokenizer_path(queries.TOKENIZER_FILE))
    assert_rows(
        assemble_sequences(
            pack(tokenize_and_chunk(documents(spark, []), tokenizer, end_id=1)),
            pad_id=0,
        ),
        [],
    )


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 16"):
        pack(create_small_df(spark, [(1, 0, length)], PIECES_SCHEMA), window=16)


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    chunks = [(0, 1, 8, [6, 7]), (0, 0, 9, [5]), (1, 0, 3, [1, 2, 3, 4])]
    rows = [
        (*placement, len(ids), np.array(ids, "<u4").tobytes())
        for *placement, ids in chunks
    ]
    packed = create_small_df(
        spark,
        rows,
        "sequence_id bigint, offset bigint, doc_id bigint, length bigint, ids binary",
    )
    expected = [(0, [9, 8], [1, 2], [5, 6, 7, 0, 0, 0]), (1, [3], [4], [1, 2, 3, 4])]
    assert_rows(assemble_sequences(packed, pad_id=0, window=6), expected)
