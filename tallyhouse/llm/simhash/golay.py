"""Fuzzy hashing with the binary Golay code: similar fingerprints are guaranteed to share a blocking key.

The Golay code is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of its
4,096 codewords. Decoding thus acts as a hash that maps the single-bit flips of most words to only six indices.

A fingerprint is split into three segments. If two fingerprints differ in d bits, some segment contains
at least a third of those bits, so the other two together contain at most ``2 * d // 3``. Over those two
segments, there is a midpoint word halfway between the fingerprints. Each fingerprint's keys are the
decoded index pairs of all words within that half distance, so both generate the midpoint's key.

The same argument applies to keys built from all three segments. These produce more keys per fingerprint
but far fewer collisions between unrelated ones, which pays off at a few billion distinct fingerprints or more.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, the generator of the (23, 12) code.
GENERATOR_POLYNOMIAL = 0b110001110101
CODE_BITS, CHECK_BITS = 23, 11
INDEX_BITS = CODE_BITS - CHECK_BITS

# (bit offset, width) of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

KEY_SEGMENTS = 2
MAX_DISTANCE = 7


class GolayDecoder:
    """Syndrome decoder: the remainder modulo the generator polynomial identifies the error pattern."""

    def __init__(self) -> None:
        self._high_syndromes = _compute_syndromes(
            np.arange(2**INDEX_BITS) << CHECK_BITS
        )
        error_patterns = bit_flip_masks(range(CODE_BITS), 3)
        self._errors = error_patterns[np.argsort(_compute_syndromes(error_patterns))]

    def index(self, words: np.ndarray) -> np.ndarray:
        """Return the 12 message bits of the codeword nearest to each word."""
        syndromes = self._high_syndromes[words >> CHECK_BITS] ^ (
            words & (2**CHECK_BITS - 1)
        )
        return (words ^ self._errors[syndromes]) >> CHECK_BITS


def bit_flip_masks(positions: Sequence[int], max_flips: int) -> np.ndarray:
    """Return all bitmasks with at most ``max_flips`` of the bits at ``positions`` set."""
    bit_subsets = (
        bits
        for count in range(max_flips + 1)
        for bits in combinations(positions, count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_subsets], np.uint64
    ).view(np.int64)


class FuzzyKeys:
    """Blocking key generator for a maximum Hamming distance. Each key packs ``key_segments`` codeword indices."""

    def __init__(self, max_distance: int, key_segments: int = KEY_SEGMENTS) -> None:
        if not 0 <= max_distance <= MAX_DISTANCE:
            raise ValueError(
                f"The distance must lie between 0 and {MAX_DISTANCE} bits."
            )
        if not 1 <= key_segments <= len(SEGMENTS):
            raise ValueError(f"A key must have between 1 and {len(SEGMENTS)} segments.")
        self.max_distance = max_distance
        self._decoder = GolayDecoder()
        radius = (key_segments * max_distance // len(SEGMENTS) + 1) // 2
        self._tables = [
            (
                segments,
                bit_flip_masks(
                    [
                        offset + bit
                        for offset, width in segments
                        for bit in range(width)
                    ],
                    radius,
                ),
            )
            for segments in combinations(SEGMENTS, key_segments)
        ]

    def of(self, fingerprints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the distinct ``(key, fingerprint)`` pairs in batches."""
        for table_id, (segments, masks) in enumerate(self._tables):
            for batch in np.array_split(
                fingerprints, 1 + len(fingerprints) * len(masks) // 2**19
            ):
                neighbours = batch[:, None] ^ masks
                keys = table_id
                for segment in segments:
                    keys = keys << INDEX_BITS | self._decoder.index(
                        _extract_segment(neighbours, segment)
                    )
                keys.sort(axis=1)
                distinct_mask = np.diff(keys, axis=1, prepend=-1) != 0
                yield keys[distinct_mask], np.repeat(batch, distinct_mask.sum(axis=1))


def _extract_segment(words: np.ndarray, segment: tuple[int, int]) -> np.ndarray:
    offset, width = segment
    return words >> offset & (2**width - 1)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(CHECK_BITS, CODE_BITS)):
        words = words ^ (words >> bit & 1) * (
            GENERATOR_POLYNOMIAL << (bit - CHECK_BITS)
        )
    return words
