"""Test k-means demand segmentation, whose results cannot be expressed as a SQL spec."""

import logging
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tallyhouse.segments import queries
from tallyhouse.segments.model import COORDINATES, DEFAULT_CENTRES, DemandModel, Scaling
from tallyhouse.segments.profiles import cluster_profiles
from tallyhouse.segments.table import (
    SLOW_MOVING,
    build_slow_moving,
    flag_and_cluster,
    summarize_segments,
)
from tallyhouse.session import create_small_df
from tallyhouse.silver.movement import FEATURE_SCHEMA
from tallyhouse.stock.slow_moving import DEFAULT_RULE, SlowMovingRule
from tests.plain_kmeans import (
    compute_best_cost,
    run_lloyd,
    compute_assignment_agreement,
)
from tests.support import assert_rows, list_data_files, expected_rows, month


@pytest.fixture(params=["sample", "hostile"])
def extracts(request) -> str:
    return request.getfixturevalue(f"{request.param}_extracts")


def make_features_df(spark, *sales: tuple[int, float | None]):
    """Build a DataFrame with one feature row per ``(frequency, quantity per sale)`` pair."""
    rows = [
        (
            product_id,
            month("2025-01"),
            frequency,
            quantity and frequency * quantity,
            quantity,
            quantity,
            1,
        )
        for product_id, (frequency, quantity) in enumerate(sales)
    ]
    return create_small_df(spark, rows, FEATURE_SCHEMA)


def expected_scaled_features(extracts) -> np.ndarray:
    return np.array(
        [row[2:] for row in sorted(expected_rows("segment_feature_scaling", extracts))]
    )


def test_slow_moving_table_has_flags_metrics_and_converged_clusters(
    spark, extracts, warehouse
):
    slow_moving_df = queries.silver_slow_moving_bulanan(spark, extracts, warehouse)
    rows = sorted(
        slow_moving_df.collect(), key=lambda row: (row.id_produk, row.periode_bulan)
    )
    assert_rows(
        [(row[1], row[0], *row[6:], *row[4:6]) for row in rows],
        expected_rows("stream_slow_moving", extracts),
    )

    assignments = np.array([row.cluster_id for row in rows])
    assert set(assignments) == {0, 1, 2}
    assert (
        compute_assignment_agreement(expected_scaled_features(extracts), assignments)
        >= 0.99
    )

    summary_rows = queries.segment_summary(spark, extracts).collect()
    cluster_sizes = Counter((row.cluster_id, row.demand_segment) for row in rows)
    assert {
        (row.cluster_id, row.demand_segment): row.product_months for row in summary_rows
    } == cluster_sizes
    assert sum(row.slow_months for row in summary_rows) == sum(
        row.is_slow_moving_kpi for row in rows
    )

    files = sorted(list_data_files(warehouse.silver.path(SLOW_MOVING)))
    keys = [
        row[:2] for path in files for row in spark.read.parquet(str(path)).collect()
    ]
    assert keys == sorted(keys)


def test_well_separated_clusters_are_labelled_and_logged(spark, warehouse, caplog):
    features_df = make_features_df(
        spark, (40, 1.0), (42, 1.0), (1, 90.0), (1, 95.0), (8, 8.0), (9, 8.0)
    )
    with caplog.at_level(logging.INFO, "tallyhouse"):
        slow_moving_df = build_slow_moving(
            features_df, SlowMovingRule(min_quantity=41), warehouse.silver
        )
    segments = ["frequent_small"] * 2 + ["rare_bulk"] * 2 + ["balanced_regular"] * 2
    expected = [
        (product_id, segment, int(product_id == 0))
        for product_id, segment in enumerate(segments)
    ]
    assert_rows(
        slow_moving_df.select("id_produk", "demand_segment", "is_slow_moving_kpi"),
        expected,
    )
    assert "Rows per flag: 1 slow moving, 5 not" in caplog.text
    assert (
        "Rows per segment: 2 balanced_regular, 2 frequent_small, 2 rare_bulk"
        in caplog.text
    )


@pytest.mark.parametrize(
    ("clusters", "names"),
    [
        ([(5, 5.0)], ["frequent_small"]),
        ([(5, 1.0), (5, 9.0)], ["frequent_small", "rare_bulk"]),
        ([(9, 9.0), (1, 1.0)], ["balanced_regular", "balanced_regular"]),
        ([(9, None), (1, 4.0)], ["balanced_regular", "rare_bulk"]),
    ],
)
def test_cluster_profile_extremes_include_ties_and_exclude_null_means(
    spark, clusters, names
):
    clustered_df = make_features_df(spark, *clusters).withColumnRenamed(
        "id_produk", "cluster_id"
    )
    assert_rows(
        cluster_profiles(clustered_df).select("cluster_id", "demand_segment"),
        enumerate(names),
    )


def test_clustering_is_skipped_with_only_two_rows(spark):
    summary_df = summarize_segments(
        flag_and_cluster(make_features_df(spark, (1, 2.0), (3, 8.0)), DEFAULT_RULE)
    )
    assert_rows(summary_df, [(-1, "unknown", 2, 1, 2.0, 13.0, 5.0, 5.0)])


def test_identical_rows_form_one_cluster_with_constant_features(spark):
    features_df = make_features_df(spark, *[(3, 0.1)] * 50).repartition(7)
    assigned_df = DemandModel.fit(features_df).assign(features_df)
    assert_rows(
        assigned_df.select("cluster_id", *COORDINATES).distinct(),
        [(0, 0.0, 0.0, 0.0, 0.0)],
    )


def test_fit_handles_total_quantity_overflow(spark):
    features_df = make_features_df(spark, (2, 1e308), (20, 1.0), (40, 2.0))
    assert_rows(
        DemandModel.fit(features_df)
        .assign(features_df)
        .select("id_produk", "cluster_id"),
        [(0, 0), (1, 1), (2, 2)],
    )


def test_empty_features_skip_table_write(spark, empty_extracts, warehouse, caplog):
    assert queries.silver_slow_moving_bulanan(
        spark, empty_extracts, warehouse
    ).isEmpty()
    assert SLOW_MOVING not in warehouse.silver
    assert "there are no movement features" in caplog.text


def test_empty_features_skip_k_selection_and_leave_centres_unchanged(
    spark, empty_extracts
):
    assert queries.segment_choose_k(spark, empty_extracts).isEmpty()
    expected = [
        (cluster_id, 0, *centre, 0.0)
        for cluster_id, centre in enumerate(DEFAULT_CENTRES)
    ]
    assert_rows(queries.segment_refine_centres(spark, empty_extracts), expected)


def test_refined_centres_match_reference_lloyd_implementation(spark, extracts):
    points = expected_scaled_features(extracts)
    centres, assignments = run_lloyd(points, DEFAULT_CENTRES, max_passes=50)
    expected = [
        (
            cluster_id,
            (assignments == cluster_id).sum(),
            *centre,
            round(((points[assignments == cluster_id] - centre) ** 2).sum(), 6),
        )
        for cluster_id, centre in enumerate(centres)
    ]
    assert_rows(queries.segment_refine_centres(spark, extracts), expected)


def test_cost_is_non_increasing_in_k_and_near_optimal(spark, extracts):
    points = expected_scaled_features(extracts)
    rows = sorted(queries.segment_choose_k(spark, extracts).collect())
    assert [(row.k, row.points) for row in rows] == [
        (k, len(points)) for k in range(1, 7)
    ]
    assert rows[0].cost == pytest.approx(4 * len(points))
    assert all(current.cost <= previous.cost for previous, current in pairwise(rows))
    for row in rows:
        assert row.cost <= 1.1 * compute_best_cost(points, row.k)
        assert row.explained == pytest.approx(1 - row.cost / rows[0].cost)


def test_holdout_months_are_scored_by_model_trained_on_earlier_months(
    spark, extracts, warehouse
):
    scored_rows = sorted(
        queries.segment_score_new_months(spark, extracts, warehouse).collect()
    )
    feature_rows = sorted(
        expected_rows("silver_fitur_movement_bulanan", extracts),
        key=lambda row: row[:2],
    )
    assert [row[:3] for row in scored_rows] == [
        (*row[:2], row[1] >= month("2025-10")) for row in feature_rows
    ]

    train_mask = np.array([not row.is_new for row in scored_rows])
    values = np.array(
        [[value or 0 for value in row[2:6]] for row in feature_rows], float
    )
    points = (values - values[train_mask].mean(axis=0)) / values[train_mask].std(axis=0)
    assert np.allclose([row[3:7] for row in scored_rows], points)
    assert (
        compute_assignment_agreement(
            points, np.array([row.cluster_id for row in scored_rows]), train_mask
        )
        >= 0.99
    )

    train_df = create_small_df(
        spark,
        [row for row, is_train in zip(feature_rows, train_mask) if is_train],
        FEATURE_SCHEMA,
    )
    assert np.allclose(
        DemandModel.load(warehouse.gold).centres, DemandModel.fit(train_df).centres
    )


def test_model_without_centres_can_be_saved_and_loaded(spark, warehouse):
    DemandModel(Scaling(2), []).save(warehouse.gold)
    scored_df = DemandModel.load(warehouse.gold).assign(
        make_features_df(spark, (4, 4.0))
    )
    assert_rows(
        scored_df.select("cluster_id", *COORDINATES), [(-1, 0.0, 0.0, 0.0, 0.0)]
    )
