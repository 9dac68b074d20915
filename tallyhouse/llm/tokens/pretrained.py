"""Encode text with a pretrained tokenizer in the Hugging Face ``tokenizers`` format."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.text.arrays import Ragged, lengths_to_offsets
from tallyhouse.llm.tokens.splitting import WordIndex, character_classes

# Byte-level vocabularies map these bytes to the same code points, and all others to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class PretrainedTokenizer:
    """A tokenizer that is loaded on the driver and serialized to executors in the task closure."""

    definition: str
    added_tokens: tuple[bytes, ...]
    splits_by_pattern: bool
    classes: np.ndarray

    def encoder(self) -> Callable[[Ragged], Ragged]:
        """Create a per-task function that encodes valid UTF-8 texts as token ids, without truncation or special tokens.

        A plain byte-level tokenizer encodes words independently, so its model is called only once per
        distinct word. Other tokenizers, and texts containing an added token, use the full tokenizer pipeline.
        """
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        word_index = WordIndex(self.classes)
        token_cache = _to_ragged([])
        byte_to_unicode = np.arange(256, dtype="<u2")
        unprintable = np.setdiff1d(byte_to_unicode, _PRINTABLE_BYTES)
        byte_to_unicode[unprintable] = 0x100 + np.arange(len(unprintable))

        def encode_full(texts: Ragged) -> Ragged:
            decoded_texts = (text.decode() for text in texts.to_binary().to_pylist())
            return _to_ragged(
                [
                    tokenizer.encode(text, add_special_tokens=False).ids
                    for text in decoded_texts
                ]
            )

        def encode_cached(texts: Ragged) -> Ragged:
            nonlocal token_cache
            num_cached, new_words, word_ids = word_index.add(texts)
            mapped_text = (
                byte_to_unicode[new_words.values].tobytes().decode("utf-16-le")
            )
            offsets = new_words.offsets.tolist()
            tokenized = map(
                tokenizer.model.tokenize,
                map(mapped_text.__getitem__, map(slice, offsets, offsets[1:])),
            )
            token_cache = token_cache[0:num_cached] + _to_ragged(
                [[token.id for token in word] for word in tokenized]
            )
            return word_ids.expand(token_cache)

        def encode_with_fallback(texts: Ragged) -> Ragged:
            has_added_token = np.zeros(len(texts), bool)
            for token in self.added_tokens:
                has_added_token |= pc.match_substring(
                    texts.to_binary(), token
                ).to_numpy(zero_copy_only=False)
            if not has_added_token.any():
                return encode_cached(texts)
            plain = np.flatnonzero(~has_added_token)
            fallback = np.flatnonzero(has_added_token)
            return (
                encode_cached(texts.take(plain)) + encode_full(texts.take(fallback))
            ).take(np.argsort(np.r_[plain, fallback]))

        return encode_with_fallback if self.splits_by_pattern else encode_full


def load_tokenizer(path: str) -> PretrainedTokenizer:
    """Load a tokenizer from a local JSON file."""
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_by_pattern = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    added_tokens = tuple(token["content"].encode() for token in config["added_tokens"])
    return PretrainedTokenizer(
        definition, added_tokens, splits_by_pattern, character_classes()
    )


def _to_ragged(rows: list[list[int]]) -> Ragged:
    return Ragged(
        np.fromiter(chain.from_iterable(rows), "<u4"),
        lengths_to_offsets(list(map(len, rows))),
    )
