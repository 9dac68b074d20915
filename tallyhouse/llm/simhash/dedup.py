"""Cluster and deduplicate documents whose fingerprints are similar, directly or transitively."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tallyhouse.llm.scratch import materialize, workspace
from tallyhouse.llm.simhash.components import find_connected_components
from tallyhouse.llm.simhash.fingerprints import SHINGLE_WORDS, simhash
from tallyhouse.llm.simhash.golay import KEY_SEGMENTS, FuzzyKeys
from tallyhouse.llm.simhash.links import TILE_SIZE, find_spanning_edges
from tallyhouse.operators.joins import lookup_join

MAX_DISTANCE = 4


def find_near_duplicates(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key_segments: int = KEY_SEGMENTS,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` per row, labelling each connected component by its smallest id.

    All fingerprints within Hamming distance ``max_distance`` are connected, with no false negatives.
    Null texts and texts without words have fingerprint 0, which is matched like any other. Duplicate rows
    are preserved, ``component_id`` is null only if all ids in the component are, and other columns are dropped.

    ``key_segments`` affects performance only, never the result. Use 3 for billions of documents: it
    shuffles more keys but compares far fewer unrelated fingerprints.
    """
    fingerprints = materialize(
        documents.select("doc_id", simhash("text", shingle_size).alias("fingerprint"))
    )
    return cluster_fingerprints(fingerprints, max_distance, key_segments=key_segments)


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
    key_segments: int = KEY_SEGMENTS,
) -> DataFrame:
    """Cluster a materialized ``(doc_id, fingerprint)`` table as described in ``find_near_duplicates``.

    Fingerprints are deduplicated before the search.
    """
    fuzzy_keys = FuzzyKeys(max_distance, key_segments)
    with workspace(fingerprints.sparkSession) as scratch:
        distinct = scratch.store(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        )
        roots = find_connected_components(
            find_spanning_edges(distinct, fuzzy_keys, scratch, tile_size), scratch
        )
        with_roots = distinct.join(
            roots.toDF("fingerprint", "root"), "fingerprint", "left"
        )
        with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
        component_ids = with_roots.groupBy("root").agg(
            F.min("first_id").alias("component_id")
        )
        components = materialize(
            lookup_join(with_roots, component_ids, "root").select(
                "fingerprint", "component_id"
            )
        )
    return fingerprints.join(components, "fingerprint").select(
        "doc_id", "fingerprint", components.component_id
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    key_segments: int = KEY_SEGMENTS,
) -> DataFrame:
    """Keep rows whose id is null or the smallest in its component. All columns and duplicate rows are preserved."""
    duplicates = find_near_duplicates(
        documents, shingle_size, max_distance, key_segments
    ).filter("doc_id != component_id")
    return documents.join(
        duplicates, documents.doc_id == duplicates.doc_id, "left_anti"
    )
