"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from tallyhouse.llm import queries
from tallyhouse.llm.text.arrays import Ragged
from tallyhouse.llm.tokens import bpe, merges
from tallyhouse.llm.tokens.splitting import (
    SPLIT_PATTERN,
    character_classes,
    split_words,
)
from tallyhouse.llm.tokens.vocabulary import Vocabulary, read_ranks
from tallyhouse.session import SPARK_ERRORS
from tests import support
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_document_rows,
)
from tests.support import assert_rows, get_executed_plan

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return read_ranks(queries.resolve_tokenizer_path(queries.RANKS_FILE))


@pytest.fixture(scope="module")
def library_ids(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.pieces)}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.text("''  \n\t stremlvdSé漢1٣.<😀\x1c", max_size=12), max_size=4))
def test_split_words_matches_reference_regex(texts):
    words = split_words(
        Ragged.of_binary(pa.array(texts, pa.string())), character_classes()
    )
    matches = [
        match.encode() for text in texts for match in regex.findall(SPLIT_PATTERN, text)
    ]
    assert words.to_binary().to_pylist() == matches


def test_edge_cases_and_long_words_match_tiktoken_and_round_trip(
    spark, vocabulary, library_ids
):
    unicode_sample = "".join(
        chr(codepoint)
        for codepoint in range(1, 0x32000, 7)
        if not 0xD800 <= codepoint < 0xE000
    )
    long_words = [
        "a" * 100_001,
        "ab" * 30_000,
        " " * 20_001 + "x",
        "".join(generate_text(3, 2000).split()),
    ]
    rows = [*make_edge_case_rows(), *enumerate([unicode_sample, *long_words], 60)]
    encoded = bpe.encode(documents(spark, rows), vocabulary)
    actual = encoded.select("*", merges.decode(col("ids"), vocabulary))
    assert_rows(
        actual,
        [
            (doc_id, library_ids(text or ""), (text or "").encode())
            for doc_id, text in rows
        ],
    )


def test_word_cache_eviction_does_not_change_token_ids(spark, vocabulary, library_ids):
    rows = [(seed, generate_text(seed, 30, vocabulary=200)) for seed in range(40)]
    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        encoded = bpe.encode(documents(spark, rows), vocabulary, max_known_words=120)
        assert_rows(encoded, [(doc_id, library_ids(text)) for doc_id, text in rows])


def test_round_trip_query_hashes_every_document_without_shuffle(
    spark, small_extracts, library_ids
):
    def compute_digests(text: str) -> tuple:
        ids = library_ids(text)
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )

    result = queries.bpe_round_trip(spark, small_extracts)
    assert_rows(
        result,
        [
            (doc_id, *compute_digests(text))
            for doc_id, text in read_document_rows(small_extracts)
        ],
    )
    assert not regex.search(r"- Exchange \w+[(,]", get_executed_plan(result))


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert_rows(bpe.encode(documents(spark, []), vocabulary), [])


def test_merges_token_ids_above_16_bit_range(spark):
    pairs = [
        bytes([first, second]) for first in range(255, -1, -1) for second in range(256)
    ]
    large_vocab = Vocabulary([*SINGLE_BYTES, *pairs, b"!!!!"])
    assert_rows(
        bpe.encode(documents(spark, [(1, "!!!!!!")]), large_vocab),
        [(1, [65_792, large_vocab.pieces.index(b"!!")])],
    )


def test_decode_preserves_null_and_rejects_unknown_id(spark):
    def decode_ids(ids_sql: str):
        return (
            spark.range(1)
            .select(
                merges.decode(
                    expr(ids_sql).cast("array<int>"), Vocabulary(SINGLE_BYTES)
                )
            )
            .first()[0]
        )

    assert (decode_ids("NULL"), decode_ids("array(255, 195)")) == (None, b"\xff\xc3")
    with pytest.raises(SPARK_ERRORS, match="not in the vocabulary"):
        decode_ids("array(256)")


@pytest.mark.parametrize("pieces", [SINGLE_BYTES[1:], [*SINGLE_BYTES, b"abc", b"ab"]])
def test_rejects_vocabulary_not_derivable_from_merges(pieces):
    with pytest.raises(ValueError):
        Vocabulary(pieces)
