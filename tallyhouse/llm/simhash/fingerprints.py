"""64-bit SimHash fingerprints of word shingles."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from xxhash import xxh64_intdigest

from tallyhouse.llm.text.arrays import Ragged, concat_ranges
from tallyhouse.llm.text.columns import make_text_udf, to_utf8_bytes
from tallyhouse.llm.text.words import Words, between

SHINGLE_WORDS = 4
SEED = 42


def simhash(text: Column | str, shingle_size: int = SHINGLE_WORDS) -> Column:
    """Compute a bigint SimHash, setting each bit that is set in the XXH64 of more than half the text's shingles.

    A shingle is ``shingle_size`` consecutive words, ASCII-lowercased and joined by spaces. Shingles are
    weighted by frequency, and a shorter text forms a single shingle. Nulls and texts without words return 0.
    """
    return make_text_udf(partial(_compute_fingerprints, size=shingle_size), "bigint")(
        to_utf8_bytes(text)
    )


def _compute_fingerprints(texts: Ragged, size: int) -> pa.Array:
    words = Words.of(
        Ragged(
            texts.values | between(texts.values, "A", "Z").view(np.uint8) * 0x20,
            texts.offsets,
        )
    )
    widths = np.minimum(words.counts, size)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    text_ids = np.repeat(np.arange(len(texts)), shingle_counts)
    first_words = concat_ranges(words.offsets[:-1], shingle_counts)

    spaced = words.spaced()
    buffer = spaced.values.tobytes()
    starts = spaced.offsets[first_words].tolist()
    ends = (spaced.offsets[first_words + widths[text_ids]] - 1).tolist()
    shingles = [buffer[start:end] for start, end in zip(starts, ends, strict=True)]
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles)
    )

    # Count set bits one nibble at a time, using a per-text histogram of the 16 nibble values.
    nibble_bits = np.arange(16)[:, None] >> np.arange(4) & 1
    base_bins = text_ids * 16
    signed = hashes.view("<i8")
    histograms = (
        np.bincount(base_bins + (signed >> shift & 15), minlength=16 * len(texts))
        for shift in range(0, 64, 4)
    )
    votes = np.hstack(
        [histogram.reshape(-1, 16) @ nibble_bits for histogram in histograms]
    )
    return pa.array(
        np.packbits(2 * votes > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
