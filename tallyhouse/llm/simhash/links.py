"""Similarity join: group fingerprints by blocking key and verify the Hamming distance of candidate pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.llm.groups import partition_and_sort_by, rebatch_by_group
from tallyhouse.llm.scratch import Workspace
from tallyhouse.llm.simhash.golay import FuzzyKeys
from tallyhouse.llm.text.arrays import run_start_mask, runs
from tallyhouse.llm.text.columns import Columns, map_batches

# Keys with more fingerprints than this are split into tiles, so their comparisons can be spread across tasks.
TILE_SIZE = 4096


def find_spanning_edges(
    fingerprints: DataFrame, fuzzy_keys: FuzzyKeys, scratch: Workspace, tile_size: int
) -> DataFrame:
    """Return edges ``(high, low)`` with the same connectivity as all pairs within ``fuzzy_keys.max_distance``.

    The ``fingerprint`` column of ``fingerprints`` must be unique. Every pair that shares a key is
    verified, but each task emits only a spanning forest of its matches rather than every matching pair.
    """

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from fuzzy_keys.of(batch["fingerprint"].to_numpy())

    def verify_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_group(batches, "tile"):
            yield _build_spanning_forest(
                batch["tile"].to_numpy(),
                batch["fingerprint"].to_numpy(),
                fuzzy_keys.max_distance,
            )

    keyed = map_batches(
        fingerprints.select("fingerprint"),
        generate_keys,
        "key bigint, fingerprint bigint",
    )
    hot_keys = scratch.store(
        keyed.groupBy("key").count().filter(col("count") > tile_size)
    )

    # Salt hot keys into buckets. Replicate each fingerprint to one tile per bucket, including its own.
    num_buckets = coalesce(ceil(col("count") / tile_size), lit(1))
    replicated = keyed.join(hot_keys, "key", "left").select(
        "key",
        "fingerprint",
        pmod(xxhash64("fingerprint"), num_buckets).alias("own"),
        explode(sequence(lit(0), num_buckets - 1)).alias("other"),
    )
    tile_id = xxhash64("key", least("own", "other"), greatest("own", "other"))
    tiles = partition_and_sort_by(
        replicated.select(tile_id.alias("tile"), "fingerprint"), "tile"
    )
    return map_batches(tiles, verify_candidates, "high bigint, low bigint")


def _build_spanning_forest(
    tile_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Columns:
    """Compare rows in all tiles at once, one row lag at a time, and union the pairs within ``max_distance``.

    Tiles are sorted by ascending size, so those larger than the current lag form a contiguous slice. Rows
    in adjacent tiles are also compared, which is harmless: any pair within the distance is a valid edge.
    """
    _, sizes = runs(run_start_mask(tile_ids))
    tile_sizes = np.repeat(sizes, sizes)
    order = np.argsort(tile_sizes, kind="stable")
    distinct, nodes = np.unique(fingerprints[order], return_inverse=True)
    bits = fingerprints[order].view(np.uint64)
    roots = np.arange(len(distinct))
    for lag, start in enumerate(
        np.searchsorted(tile_sizes[order], np.arange(1, sizes.max()), "right"), 1
    ):
        matches = start + np.flatnonzero(
            np.bitwise_count(bits[start:-lag] ^ bits[start + lag :]) <= max_distance
        )
        roots = _union_components(roots, nodes[matches], nodes[matches + lag])
    non_roots = np.flatnonzero(roots != np.arange(len(distinct)))
    return distinct[non_roots], distinct[roots[non_roots]]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union ``left`` with ``right`` pairwise and return the smallest node in each node's component."""
    while (roots[left] != roots[right]).any():
        left, right = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
