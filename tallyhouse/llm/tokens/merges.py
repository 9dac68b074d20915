"""BPE merging and decoding, implemented with Spark higher-order functions."""

import base64

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat_ws,
    get,
    raise_error,
    replace,
    split,
    transform,
    when,
)

from tallyhouse.llm.expressions import large_literal
from tallyhouse.llm.tokens.vocabulary import Vocabulary

# Surrogate code points can't be encoded in UTF-8.
_SURROGATES = range(0xD800, 0xE000)


def apply_merges(word: Column, ranks: Column, vocabulary: Vocabulary) -> Column:
    """Apply the merges in ``ranks`` to ``word``, a non-empty array of bytes (0-255), and return its token ids.

    ``ranks`` must be ascending and include every applicable merge; extra ranks are no-ops. The accumulator
    stores one character per piece, so each merge is a single left-to-right ``replace`` regardless of word
    length. Merges are looked up in an array literal because Spark map lookups are linear scans.
    """
    merges_by_rank = [{"pair": "", "merged": ""}] * len(vocabulary.pieces)
    for (left, right), rank in vocabulary.merges.items():
        merges_by_rank[rank] = {
            "pair": _id_to_char(left) + _id_to_char(right),
            "merged": _id_to_char(rank),
        }
    merge_lookup = large_literal(
        merges_by_rank, "array<struct<pair: string, merged: string>>"
    )
    symbol_lookup = large_literal(
        [_id_to_char(byte_id) for byte_id in vocabulary.byte_ids], "array<string>"
    )
    return aggregate(
        transform(ranks, lambda rank: get(merge_lookup, rank)),
        array_join(transform(word, lambda byte: get(symbol_lookup, byte)), ""),
        lambda acc, merge: replace(acc, merge.pair, merge.merged),
        lambda acc: transform(split(acc, ""), _id),
    )


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Null input returns null, and an unknown id raises an error.

    A piece may end partway through a UTF-8 character. Spark concatenates strings bytewise without
    validating them, so ``concat_ws`` can concatenate the binary pieces in linear time.
    """
    base64_pieces = [base64.b64encode(piece).decode() for piece in vocabulary.pieces]
    piece_lookup = large_literal(base64_pieces, "array<binary>").cast("array<string>")
    unknown_id_error = raise_error("An id is not in the vocabulary.")
    pieces = transform(
        token_ids,
        lambda token_id: coalesce(get(piece_lookup, token_id), unknown_id_error),
    )
    return when(token_ids.isNotNull(), concat_ws("", pieces).cast("binary"))


def _id_to_char(token_id: int) -> str:
    return chr(
        token_id if token_id < _SURROGATES.start else token_id + len(_SURROGATES)
    )


def _id(symbol: Column) -> Column:
    code_point = F.ascii(symbol)
    return when(code_point < _SURROGATES.start, code_point).otherwise(
        code_point - len(_SURROGATES)
    )
