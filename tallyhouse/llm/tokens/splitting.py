"""Pre-tokenization for byte-level BPE: split texts into independently encoded words and deduplicate them."""

from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

from tallyhouse.llm.text.arrays import Ragged, run_start_mask, lengths_to_offsets

# The standard pre-tokenization regex for byte-level BPE. ``split_words`` produces the same matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# To bound memory, a task clears its word cache once it exceeds this size. Evicted words are re-encoded if they recur.
MAX_CACHED_WORDS = 800_000

# Bytes of text to look up in the word cache at a time.
BLOCK_BYTES = 2**22

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)


@cache
def character_classes() -> np.ndarray:
    """Return the character class of every code point, using tiktoken's regex engine to match its Unicode version."""
    code_points = np.r_[0:0xD800, 0xE000:0x110000].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    char_classes = np.full(0x110000, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_BLANK, r"\s"),
    ):
        matcher = tiktoken.Encoding(
            "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        char_classes[_to_code_points(bytes(matcher.encode_ordinary(all_chars)))] = (
            char_class
        )
    return char_classes


def split_words(texts: Ragged, char_classes: np.ndarray) -> Ragged:
    """Split valid UTF-8 texts into one row per ``SPLIT_PATTERN`` match, reusing the input byte buffer.

    A word ends where the character class changes. The last whitespace character before other text is
    split from the preceding whitespace and, if it is a space, becomes the prefix of the next word. An
    apostrophe at the start of a word is grouped with any contraction suffix that follows it.
    """
    byte_offsets = np.append(
        np.flatnonzero(texts.values & 0xC0 != 0x80), len(texts.values)
    )
    text_ends = np.searchsorted(byte_offsets, texts.offsets)
    code_points = _to_code_points(texts.values.tobytes())
    class_ids = char_classes[code_points]

    is_boundary = np.append(run_start_mask(class_ids), True)
    is_last_whitespace = np.append(
        (class_ids[:-1] == _BLANK) & (class_ids[1:] != _BLANK), False
    )
    is_last_whitespace[text_ends[text_ends > 0] - 1] = False
    last_whitespace = np.flatnonzero(is_last_whitespace)
    is_boundary[last_whitespace] = True
    is_boundary[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = False
    is_boundary[text_ends] = True

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    remaining_chars = (
        text_ends[np.searchsorted(text_ends, apostrophes, "right")] - apostrophes - 1
    )
    for suffix in CONTRACTIONS:
        matches = apostrophes[remaining_chars >= len(suffix)]
        for offset, letter in enumerate(suffix, 1):
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
    return Ragged(texts.values, byte_offsets[is_boundary])


class WordIndex:
    """Per-task cache that assigns ids to distinct words so that each is encoded only once."""

    def __init__(
        self, char_classes: np.ndarray, capacity: int = MAX_CACHED_WORDS
    ) -> None:
        self._classes = char_classes
        self._capacity = capacity
        self._words = pa.array([], pa.binary())

    def add(self, texts: Ragged) -> tuple[int, Ragged, Ragged]:
        """Index ``texts`` and return the first new word id, the new words, and each text as word ids.

        Word ids restart at 0 whenever the cache is cleared.
        """
        num_cached = len(self._words) if len(self._words) <= self._capacity else 0
        chunks = [self._words[:num_cached]]
        counts = [np.empty(0, np.int64)]
        for text_slice in texts.slices():
            words = split_words(text_slice, self._classes)
            chunks.append(words.to_binary())
            counts.append(np.diff(np.searchsorted(words.offsets, text_slice.offsets)))
        encoded = pa.concat_arrays(chunks).dictionary_encode()
        self._words = encoded.dictionary
        word_ids = Ragged(
            encoded.indices[num_cached:].to_numpy(),
            lengths_to_offsets(np.concatenate(counts)),
        )
        return num_cached, Ragged.of_binary(self._words[num_cached:]), word_ids


def _to_code_points(utf8_bytes: bytes) -> np.ndarray:
    return np.frombuffer(utf8_bytes.decode().encode("utf-32-le"), "<u4")
