"""Byte-level BPE encoding of whole documents."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import zip_with

from tallyhouse.llm.text.arrays import Ragged, run_start_mask
from tallyhouse.llm.text.columns import (
    Columns,
    map_batches,
    iter_text_slices,
    to_valid_utf8_bytes,
)
from tallyhouse.llm.tokens.merges import apply_merges
from tallyhouse.llm.tokens.splitting import (
    BLOCK_BYTES,
    MAX_CACHED_WORDS,
    WordIndex,
    character_classes,
)
from tallyhouse.llm.tokens.vocabulary import Vocabulary

# One row per block of documents, holding the words its task hasn't cached yet and its texts as word ids.
_BLOCK_SCHEMA = """known int, words array<array<smallint>>, ranks array<array<int>>,
    doc_ids array<bigint>, offsets array<bigint>, numbers binary"""


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    max_known_words: int = MAX_CACHED_WORDS,
) -> DataFrame:
    """Tokenize each row of ``documents`` into ``(doc_id, ids)``, without special tokens.

    Each task pre-tokenizes its texts and emits every distinct word once, along with its candidate
    merge ranks. Spark applies those merges to the word's bytes, and the task reassembles the documents
    from the results. All three steps run in a single stage, so there is no shuffle and no word or
    document can become a hot key.

    Null or empty texts produce an empty array. Duplicate rows are preserved, and other columns are dropped.
    """
    char_classes = character_classes()
    trie = _PieceTrie(vocabulary.pieces)

    def pretokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        word_index = WordIndex(char_classes, max_known_words)
        for batch, texts in iter_text_slices(batches, BLOCK_BYTES):
            num_cached, new_words, word_ids = word_index.add(texts)
            arrays = (
                new_words.to_lists(),
                trie.ranks_within(new_words).to_lists(),
                batch["doc_id"],
                word_ids.offsets,
            )
            yield [num_cached], *map(_to_single_row, arrays), [
                word_ids.values.tobytes()
            ]

    blocks = map_batches(
        documents.select("doc_id", to_valid_utf8_bytes("text").alias("text")),
        pretokenize,
        _BLOCK_SCHEMA,
    )
    token_ids = zip_with(
        "words", "ranks", lambda word, ranks: apply_merges(word, ranks, vocabulary)
    )
    encoded = blocks.select(
        "known", token_ids.alias("ids"), "doc_ids", "offsets", "numbers"
    )
    return map_batches(encoded, _assemble_token_ids, "doc_id bigint, ids array<int>")


class _PieceTrie:
    """Trie of vocabulary pieces for finding candidate merges. A merge can only apply if the word contains its piece."""

    def __init__(self, pieces: list[bytes]) -> None:
        transitions: dict[int, int] = {}
        self._rank_of_node = np.full(sum(map(len, pieces)), -1)
        for rank, piece in enumerate(pieces):
            node = -1
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions))
            self._rank_of_node[node] = rank if len(piece) > 1 else -1
        self._edges = pd.Index(list(transitions))

    def ranks_within(self, words: Ragged) -> Ragged:
        """Return the ranks of the multi-byte pieces contained in each word, in ascending order."""
        word_ids = words.owners()
        is_continuation = np.append(~run_start_mask(word_ids), False)
        positions = np.arange(len(word_ids))
        nodes = np.full(len(word_ids), -1)
        pair_chunks = [positions[:0]]
        while len(positions):
            nodes = self._edges.get_indexer(nodes * 256 + words.values[positions])
            ranks = self._rank_of_node[nodes]
            matches = np.flatnonzero((nodes >= 0) & (ranks >= 0))
            pair_chunks.append(word_ids[positions[matches]] << 32 | ranks[matches])
            active = np.flatnonzero((nodes >= 0) & is_continuation[positions + 1])
            positions = positions[active] + 1
            nodes = nodes[active]
        pairs = np.sort(np.concatenate(pair_chunks))
        pairs = pairs[run_start_mask(pairs)]
        return Ragged(
            pairs.astype(np.int32),
            np.searchsorted(pairs, np.arange(len(words) + 1) << 32),
        )


def _to_single_row(values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _assemble_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    token_cache = None
    for batch in batches:
        for num_cached, token_ids, doc_ids, offsets, packed_word_ids in zip(
            *batch.columns, strict=True
        ):
            new_token_ids = Ragged.of_lists(token_ids.values)
            token_cache = (
                token_cache + new_token_ids if num_cached.as_py() else new_token_ids
            )
            word_ids = Ragged(
                np.frombuffer(packed_word_ids.as_buffer(), np.int32),
                offsets.values.to_numpy(),
            )
            yield doc_ids.values, word_ids.expand(token_cache).to_lists()
