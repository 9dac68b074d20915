"""Additive document fingerprints based on a homomorphic multiset hash of paragraphs.

Each paragraph is hashed to a 128-lane vector, and the fingerprint is the element-wise sum of these
vectors modulo 2^32. It is therefore independent of paragraph order and can be updated incrementally
by hashing only the inserted or deleted paragraphs.

Paragraph lanes are signed 16-bit integers, which leaves headroom before the sums overflow.
Random vectors are nearly orthogonal, so the angle between two fingerprints also estimates their
paragraph overlap. The hash resists accidental collisions but is not cryptographically secure.

Only built-in Spark expressions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    coalesce,
    flatten,
    greatest,
    least,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    split,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.expressions import let

# Each paragraph is hashed once per band, so its vector is derived from 256 bits instead of one 64-bit hash.
BANDS, LANES_PER_BAND = 4, 32
LANES = BANDS * LANES_PER_BAND
PARAGRAPH_BITS, SUM_BITS = 16, 32


def fingerprint(text: Column | str) -> Column:
    """Hash the non-empty lines of ``text``, including duplicates, into an array of ``LANES`` integers.

    Returns all zeros if the text is null or has no non-empty lines.
    """
    paragraphs = array_remove(split(coalesce(text, lit("")), "\n"), "")

    def compute_band_seeds(lines: Column) -> Column:
        return transform(
            _index_array(BANDS),
            lambda band: transform(lines, lambda line: xxhash64(band, line)),
        )

    def compute_lane_sum(seeds: Column, lane: Column) -> Column:
        def add_paragraph_hash(total: Column, seed: Column) -> Column:
            return total + shiftright(
                xxhash64(seed.bitwiseXOR(lane)), 64 - PARAGRAPH_BITS
            )

        return aggregate(
            seeds, lit(0).cast("bigint"), add_paragraph_hash, _wrap_to_int32
        )

    def compute_band_sums(seeds: Column) -> Column:
        return transform(
            _index_array(LANES_PER_BAND), lambda lane: compute_lane_sum(seeds, lane)
        )

    return flatten(transform(let(paragraphs, compute_band_seeds), compute_band_sums))


def insert(base: Column, paragraphs: Column | str) -> Column:
    """Return the fingerprint ``base`` updated for inserting the lines of ``paragraphs`` at any position."""
    return zip_with(
        base,
        fingerprint(paragraphs),
        lambda lane, delta: _wrap_to_int32(lane.cast("bigint") + delta),
    )


def delete(base: Column, paragraphs: Column | str) -> Column:
    """Return the fingerprint ``base`` updated for deleting one occurrence per line of ``paragraphs``."""
    return zip_with(
        base,
        fingerprint(paragraphs),
        lambda lane, delta: _wrap_to_int32(lane.cast("bigint") - delta),
    )


def estimate_cosine_similarity(left: Column, right: Column) -> Column:
    """Estimate the cosine similarity (0 to 1) of two texts' paragraph counts from their fingerprints.

    Returns exactly 1 for equal fingerprints and 0 if only one text is empty. The standard error
    is 0.09 for unrelated texts and decreases as similarity increases.
    """
    cosine = try_divide(_dot(left, right), sqrt(_dot(left, left) * _dot(right, right)))
    return when(left == right, 1.0).otherwise(
        least(greatest(cosine, lit(0.0)), lit(1.0))
    )


def to_hex(lanes: Column) -> Column:
    """Format a fingerprint as a lowercase hex string with eight digits per lane."""
    digits = transform(
        lanes,
        lambda lane: lpad(F.hex(lane.bitwiseAND(2**SUM_BITS - 1)), SUM_BITS // 4, "0"),
    )
    return lower(array_join(digits, ""))


def compute_fingerprints(documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, fingerprint)`` for each row. Duplicate rows are kept and other columns are dropped."""
    return documents.select("doc_id", fingerprint("text").alias("fingerprint"))


def _index_array(count: int) -> Column:
    return sequence(lit(0), lit(count - 1)).cast("array<bigint>")


def _wrap_to_int32(total: Column) -> Column:
    """Reduce a bigint modulo 2^32 to a signed 32-bit integer."""
    return shiftright(shiftleft(total, 64 - SUM_BITS), 64 - SUM_BITS).cast("int")


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda x, y: x.cast("double") * y)
    return aggregate(products, lit(0.0), lambda total, product: total + product)
