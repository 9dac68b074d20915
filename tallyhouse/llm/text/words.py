"""Whitespace tokenization. A word is a maximal run of bytes containing no ASCII whitespace."""

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.text.arrays import Ragged, lengths_to_offsets, concat_ranges

SPACE = ord(" ")


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


def between(data: np.ndarray, lower: str, upper: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive ASCII range."""
    return (data >= ord(lower)) & (data <= ord(upper))


def window_starts(offsets: np.ndarray, size: int) -> Ragged:
    """Return the start positions of all sliding windows of ``size`` values in each row defined by ``offsets``."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    return Ragged(concat_ranges(offsets[:-1], counts), lengths_to_offsets(counts))


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts, with words indexed consecutively across the batch.

    ``starts`` and ``ends`` hold each word's byte offsets in ``texts.values``. ``starts`` has one row per text.
    """

    texts: Ragged
    starts: Ragged
    ends: np.ndarray

    @classmethod
    def of(cls, texts: Ragged) -> "Words":
        is_word_byte = ~((texts.values == SPACE) | between(texts.values, "\t", "\r"))
        is_boundary = np.zeros(len(is_word_byte) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(is_word_byte[boundaries[:-1]])
        starts = boundaries[word_runs]
        return cls(
            texts,
            Ragged(starts, np.searchsorted(starts, texts.offsets)),
            boundaries[word_runs + 1],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return self.starts.lengths

    @property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return self.starts.offsets

    def spaced(self) -> Ragged:
        """Return one row of bytes per word with a trailing space, so consecutive rows form an n-gram."""
        padded = np.append(self.texts.values, np.uint8(SPACE))
        spaced = Ragged.gather(
            padded, self.starts.values, self.ends - self.starts.values + 1
        )
        spaced.values[spaced.offsets[1:] - 1] = SPACE
        return spaced

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words as integers. Codes are only comparable within this batch."""
        return self.spaced().to_binary().dictionary_encode().indices.to_numpy()
