"""Test SimHash fingerprints, fuzzy keys and clustering against brute-force references."""

import random
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm import queries
from tallyhouse.llm.scratch import workspace
from tallyhouse.llm.simhash.components import find_connected_components
from tallyhouse.llm.simhash.dedup import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicates,
)
from tallyhouse.llm.simhash.golay import MAX_DISTANCE, FuzzyKeys, GolayDecoder
from tallyhouse.session import create_small_df
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_document_rows,
)
from tests.support import assert_rows


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def flip_random_bits(value: int, n_bits: int, rng: random.Random) -> int:
    return to_signed_int64(
        value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))
    )


def reference_connected_components(
    fingerprints: list[int], max_distance: int = 4
) -> list[int]:
    """Return the smallest index in each fingerprint's connected component."""
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels, prev_labels = np.arange(len(values)), None
    while not np.array_equal(labels, prev_labels):
        labels, prev_labels = (
            np.where(adjacency, labels, len(values)).min(axis=1),
            labels,
        )
    return labels.tolist()


def test_golay_code_is_perfect():
    assert set(np.bincount(GolayDecoder().index(np.arange(2**23)))) == {2048}


@pytest.mark.parametrize(
    ("distance", "segments"),
    [*product(range(MAX_DISTANCE + 1), [1, 2]), *product(range(5), [3])],
)
def test_fingerprints_within_hamming_distance_share_a_key(distance, segments):
    rng = random.Random(distance)
    pairs = [
        (value, flip_random_bits(value, distance, rng))
        for value in (to_signed_int64(rng.getrandbits(64)) for _ in range(2000))
    ]
    keys = {value: set() for pair in pairs for value in pair}
    for block in FuzzyKeys(distance, segments).of(np.array(list(keys))):
        for key, value in zip(*(column.tolist() for column in block), strict=True):
            keys[value].add(key)
    assert all(keys[left] & keys[right] for left, right in pairs)


def test_three_segment_keys_reduce_collisions_between_unrelated_fingerprints():
    fingerprints = np.random.default_rng(2).integers(-(2**63), 2**63, 10_000)

    def count_collisions(segments: int) -> int:
        keys = np.concatenate(
            [keys for keys, _ in FuzzyKeys(4, segments).of(fingerprints)]
        )
        bucket_sizes = np.unique(keys, return_counts=True)[1]
        return bucket_sizes @ (bucket_sizes - 1) // 2

    assert 4 * count_collisions(3) < count_collisions(2)


def test_fuzzy_keys_reject_unsupported_distance():
    with pytest.raises(ValueError, match="between 0 and 7"):
        FuzzyKeys(MAX_DISTANCE + 1)


@pytest.mark.parametrize(("tile_size", "key_segments"), [(16, 2), (4096, 2), (64, 3)])
def test_clustering_handles_chains_dense_clusters_and_duplicates(
    spark, tile_size, key_segments
):
    rng = random.Random(4)
    values = [to_signed_int64(rng.getrandbits(64))]
    for _ in range(300):
        values.append(flip_random_bits(values[-1], rng.choice([3, 4, 4, 4, 4, 5]), rng))
    values += [flip_random_bits(-1, rng.randrange(7), rng) for _ in range(500)] + [
        0
    ] * 400
    rng.shuffle(values)
    fingerprints_df = create_small_df(
        spark, enumerate(values), "doc_id bigint, fingerprint bigint"
    )
    clusters_df = cluster_fingerprints(fingerprints_df, 4, tile_size, key_segments)
    assert_rows(
        clusters_df,
        zip(
            range(len(values)),
            values,
            reference_connected_components(values),
            strict=True,
        ),
    )


def test_path_and_star_graphs_each_form_one_component(spark):
    path = random.Random(5).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (999, leaf) for leaf in range(500, 700)
    ]
    with workspace(spark) as scratch:
        roots_df = find_connected_components(
            create_small_df(spark, edges, "high bigint, low bigint"), scratch
        )
        assert_rows(
            roots_df,
            [(node, 0) for node in range(1, 200)]
            + [(node, 500) for node in (*range(501, 700), 999)],
        )


def test_edge_case_rows_get_expected_fingerprints_and_components(spark):
    components = {1: 0, 2: 0, 51: 50}
    expected = [
        (doc_id, to_signed_int64(plain_simhash(text)), components.get(doc_id, doc_id))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows(find_near_duplicates(documents(spark, make_edge_case_rows())), expected)
    assert_rows(find_near_duplicates(documents(spark, [])), [])


def test_simhash_job_matches_brute_force(spark, sample_extracts):
    doc_ids, texts = zip(*sorted(read_document_rows(sample_extracts)), strict=True)
    fingerprints = list(map(plain_simhash, texts))
    components = [
        doc_ids[root] for root in reference_connected_components(fingerprints)
    ]
    expected = zip(
        doc_ids, map("{:016x}".format, fingerprints), components, strict=True
    )
    assert_rows(queries.simhash_components(spark, sample_extracts), expected)


def test_dedup_keeps_one_document_per_cluster_and_all_columns(spark):
    text = generate_text(6, 5000)
    docs_df = documents(
        spark,
        [
            (3, text),
            (2, f"{text} more"),
            (4, text.upper()),
            (5, generate_text(7, 50)),
            (None, text),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id", "fingerprint"),
        [(doc_id, "fingerprint") for doc_id in (2, 5, None)],
    )
