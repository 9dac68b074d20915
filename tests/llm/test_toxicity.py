"""Test the block-max index against a full scan, and toxicity scores against held-out labels."""

import pickle

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit

from tallyhouse.llm import queries
from tallyhouse.llm.examples import is_held_out
from tallyhouse.llm.text.arrays import Ragged, lengths_to_offsets
from tallyhouse.llm.toxicity.calibration import fit_calibration
from tallyhouse.llm.toxicity.index import BlockMaxIndex
from tallyhouse.llm.toxicity.scoring import (
    THRESHOLD,
    fit_model,
    filter_non_toxic,
    score,
)
from tallyhouse.llm.toxicity.terms import Vectors, fit_idf
from tallyhouse.session import create_small_df
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Synthetic toxic words for testing.
TOXIC_WORDS = ("snorgle", "wumpus", "zorblax")


def to_sparse_vectors(dense: np.ndarray) -> Vectors:
    rows, terms = np.nonzero(dense)
    return Vectors(
        Ragged(terms, lengths_to_offsets(np.count_nonzero(dense, axis=1))),
        dense[rows, terms],
    )


def generate_unit_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(count)
    dense = rng.integers(1, 3, (count, 40)) * (rng.random((count, 40)) < 0.06) * 3.0
    dense[:, 0] = 1
    return dense / np.linalg.norm(dense, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def model(spark):
    toxic = [
        (
            seed,
            f"{TOXIC_WORDS[seed % 3]} {generate_text(seed, 80)} {TOXIC_WORDS[seed % 2]}",
        )
        for seed in range(30)
    ]
    clean = [(seed, generate_text(seed, 80)) for seed in range(30, 200)]
    labels = [
        *((doc_id, int(doc_id < 30)) for doc_id in range(201)),
        (0, 1),
        (None, 1),
        (300, None),
    ]
    return fit_model(
        documents(spark, [*toxic, *clean, (200, None)]),
        create_small_df(spark, labels, LABELS_SCHEMA),
    )


@pytest.mark.parametrize("k", [1, 5, 3000])
def test_index_matches_full_scan_including_ties(k):
    examples = generate_unit_vectors(2000)
    query_vectors = generate_unit_vectors(60)
    index = BlockMaxIndex(to_sparse_vectors(examples), 40, block_size=16)
    for row, query in enumerate(query_vectors):
        similarities = (examples @ query).round(9)
        top_k = np.lexsort((np.arange(len(examples)), -similarities))[:k]
        rows, actual_similarities = index.nearest(
            *to_sparse_vectors(query_vectors)[row], k
        )
        assert rows.tolist() == top_k.tolist() and np.allclose(
            actual_similarities, similarities[top_k]
        )


def test_search_prunes_most_blocks(monkeypatch):
    index = BlockMaxIndex(
        to_sparse_vectors(generate_unit_vectors(4000)), 40, block_size=8
    )
    query_vectors = to_sparse_vectors(generate_unit_vectors(50))
    visited_blocks, original_score = [], index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda *args: visited_blocks.extend(args[2]) or original_score(*args),
    )
    for row in range(50):
        index.nearest(*query_vectors[row], 5)
    assert len(visited_blocks) < 0.3 * 50 * 500


def test_index_size_scales_with_postings_not_terms_times_blocks():
    count = 10_000
    vectors = Vectors(Ragged(np.arange(count), np.arange(count + 1)), np.ones(count))
    index = BlockMaxIndex(vectors, count + 1)
    assert len(pickle.dumps(index)) < 100 * count
    rows, similarities = index.nearest(
        np.array([0, count - 1, count]), np.array([0.48, 0.64, 0.6]), 5
    )
    assert rows.tolist() == [count - 1, 0] and similarities.tolist() == [0.64, 0.48]


def test_every_discriminative_term_gets_a_dimension_regardless_of_rank(spark):
    # Synthetic toxic words, too short to produce stems.
    common_terms = [f"{number:03x}" for number in range(3000)]
    rare_term = "zug"
    toxic = [
        (seed, " ".join([*(common_terms if seed < 10 else [rare_term]), f"#{seed}"]))
        for seed in range(16)
    ]
    clean = [(seed, f"fine #{seed}") for seed in range(16, 100)]
    labels_df = create_small_df(
        spark, [(doc_id, int(doc_id < 16)) for doc_id in range(100)], LABELS_SCHEMA
    )
    model = fit_model(documents(spark, [*toxic, *clean]), labels_df)
    assert model.space.terms.to_pylist() == [*common_terms, rare_term]
    (prediction,) = score(documents(spark, [(1, f"you {rare_term}")]), model).collect()
    assert prediction.terms == [rare_term] and prediction.score > 0.7


def test_term_selection_counts_duplicate_texts_once(spark):
    toxic = [(seed, f"{TOXIC_WORDS[0]} {generate_text(seed, 5)}") for seed in range(5)]
    clean = [(seed, generate_text(seed, 5)) for seed in range(5, 50)]
    duplicates = [
        *((doc_id, toxic[0][1]) for doc_id in range(50, 350)),
        *[toxic[1]] * 50,
    ]
    labels_df = create_small_df(
        spark,
        [(doc_id, int(not 5 <= doc_id < 50)) for doc_id in range(350)],
        LABELS_SCHEMA,
    )
    model = fit_model(documents(spark, [*toxic, *clean, *duplicates]), labels_df)
    assert model.space.terms.to_pylist() == ["snor-", "snorgl-", "snorgle"]


def test_vectors_use_tf_idf_weights_for_words_and_stems(spark):
    texts = ["“Wumpus,” WUMPUS! wumping and so on", "and", "and so", None]
    vectorizer = fit_idf(
        documents(spark, enumerate(texts)), pa.array(["wumpus", "wump-"])
    )
    terms, weights = vectorizer.vectors(Ragged.of_binary(pa.array(texts[:1])))[0]
    term_freqs = np.array([3, 2, 3])
    doc_freqs = np.array([3, 1, 1])
    raw_weights = np.sqrt(term_freqs) * (1 + np.log(5 / (1 + doc_freqs))) * [0.5, 1, 1]
    assert terms.tolist() == [0, 1, 2] and np.allclose(
        weights, raw_weights / np.linalg.norm(raw_weights)
    )


def test_calibration_recovers_logistic_parameters():
    rng = np.random.default_rng(3)
    raw_scores = rng.random(20_000)
    calibration = fit_calibration(
        raw_scores, rng.random(20_000) < 1 / (1 + np.exp(4 - 6 * raw_scores))
    )
    assert (calibration.slope, calibration.intercept) == pytest.approx((6, -4), abs=0.3)


def test_detects_toxic_words_at_end_of_long_text_with_evidence(spark, model):
    (prediction,) = score(
        documents(spark, [(1, generate_text(900, 3000) + " Zorblax, wumpus!" * 30)]),
        model,
    ).collect()
    assert prediction.score > 0.7 and {"zorblax", "wumpus"} <= set(prediction.terms)
    assert prediction.evidence[0].doc_id < 30 and prediction.evidence[0].toxic == 1


def test_edge_case_rows_score_low_and_duplicates_score_equally(spark, model):
    predictions = score(documents(spark, make_edge_case_rows()), model).collect()
    assert len(predictions) == len(make_edge_case_rows()) and all(
        0 < row.score < 0.1 for row in predictions
    )
    assert len({row.score for row in predictions if row.doc_id in (50, 51)}) == 1
    assert [row.evidence for row in predictions if row.doc_id in (0, 1, 2)] == [
        [],
        [],
        [],
    ]


def test_filter_preserves_non_toxic_rows_and_all_columns(spark, model):
    docs_df = documents(
        spark,
        [(1, "snorgle wumpus"), (2, None), (None, "fine"), (3, "fine"), (3, "fine")],
    )
    filtered_df = filter_non_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_rows(
        filtered_df.select("doc_id", "verdict"),
        [(doc_id, "verdict") for doc_id in (2, None, 3, 3)],
    )
    assert_rows(score(documents(spark, []), model), [])


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], 0.5), ([(1, 0), (2, 0)], 0.25), ([(1, 1), (2, 1)], 0.75)],
)
def test_score_is_smoothed_base_rate_when_a_class_is_missing(spark, labels, expected):
    docs_df = documents(spark, [(1, "one text"), (2, "another")])
    predictions = score(
        docs_df, fit_model(docs_df, create_small_df(spark, labels, LABELS_SCHEMA))
    ).collect()
    assert [row.score for row in predictions] == pytest.approx([expected] * 2, abs=0.01)


def test_calibration_respects_example_limit(spark):
    docs_df = documents(spark, [(1, "one text"), (2, "another")])
    labels_df = create_small_df(spark, [(1, 0), (2, 0)], LABELS_SCHEMA)
    predictions = score(
        docs_df, fit_model(docs_df, labels_df, calibration_examples=1)
    ).collect()
    assert [row.score for row in predictions] == pytest.approx([1 / 3] * 2, abs=0.01)


def test_model_generalizes_to_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labelled_df = queries.toxicity_scores(spark, data_dir).join(
        queries.table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        labelled_df.filter("held_out").groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rates[1] > 0.88 and positive_rates[0] < 0.005


def test_duplicates_of_long_toxic_document_do_not_degrade_held_out_accuracy(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    docs_df = queries.table(spark, data_dir, "documents").select("doc_id", "text")
    # A long synthetic toxic document.
    text = lit(f"{generate_text(0, 5000)} {' '.join(TOXIC_WORDS)}")
    duplicates_df = spark.range(-300, 0).select(
        col("id").alias("doc_id"), text.alias("text"), lit(1).alias("toxic")
    )
    labels_df = queries.load_training_labels(spark, data_dir).select("doc_id", "toxic")
    model = fit_model(
        docs_df.union(duplicates_df.drop("toxic")),
        labels_df.union(duplicates_df.drop("text")),
    )

    held_out_df = queries.table(spark, data_dir, "labels").filter(
        is_held_out(col("doc_id"))
    )
    labelled_df = score(docs_df, model).join(held_out_df, "doc_id")
    positive_rates = dict(
        labelled_df.groupBy("toxic")
        .agg(avg((labelled_df.score >= THRESHOLD).cast("int")))
        .collect()
    )
    assert positive_rates[1] > 0.88 and positive_rates[0] < 0.005
