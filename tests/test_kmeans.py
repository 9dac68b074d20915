"""Tests for k-means against a NumPy reference implementation and Spark ML."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler

from tallyhouse.operators.kmeans import KMeansConfig, WeightedPoints, nearest_centre
from tallyhouse.operators.seeding import sample_initial_centres
from tallyhouse.session import create_small_df
from tests.plain_kmeans import (
    compute_best_cost,
    run_lloyd,
    compute_assignment_agreement,
    squared_distances,
)

FEATURE_COLUMNS = ["x", "y"]


def make_points_df(spark, points):
    return create_small_df(
        spark, np.asarray(points, float).tolist(), "x double, y double"
    )


def standardize(points):
    return (points - points.mean(axis=0)) / points.std(axis=0)


def generate_point_datasets():
    rng = np.random.default_rng(5)
    blobs = np.vstack(
        [
            rng.normal(centre, 0.3, (size, 2))
            for centre, size in [(0, 900), (4, 90), (9, 9)]
        ]
    )
    outliers = np.array([[1e5, 0], [1e5 + 1, 0], [0, 1e5], [5e4, 5e4]])
    return {
        "uneven_blobs": blobs,
        "heavy_tails": rng.pareto(1.2, (3000, 2)),
        "no_structure": rng.random((3000, 2)),
        "one_hot_point": np.vstack([np.zeros((1000, 2)), rng.poisson(3, (2000, 2))]),
        "dwarfed_by_outliers": np.vstack([rng.normal(0, 20, (2000, 2)), outliers]),
    }


@pytest.mark.parametrize("shape", generate_point_datasets())
def test_fit_converges_near_best_reference_cost(spark, shape):
    points = standardize(generate_point_datasets()[shape])
    fits = WeightedPoints(make_points_df(spark, points), FEATURE_COLUMNS).fit(
        range(1, 7), seed=42
    )
    assert list(fits) == [1, 2, 3, 4, 5, 6]
    assert all(
        next_fit.cost <= prev_fit.cost for prev_fit, next_fit in pairwise(fits.values())
    )
    for k, fit in fits.items():
        distances = squared_distances(points, np.array(fit.centres))
        assert len(set(distances.argmin(axis=1))) == k
        assert fit.cost == pytest.approx(distances.min(axis=1).sum())
        assert fit.cost <= 1.15 * compute_best_cost(points, k)
        assert compute_assignment_agreement(points, distances.argmin(axis=1)) >= 0.99


def test_fit_is_as_good_as_spark_ml_and_independent_of_partitioning(spark):
    points_df = make_points_df(
        spark, standardize(generate_point_datasets()["heavy_tails"])
    )
    vectors_df = VectorAssembler(
        inputCols=FEATURE_COLUMNS, outputCol="features"
    ).transform(points_df)
    baseline_fit, repartitioned_fit = (
        WeightedPoints(df, FEATURE_COLUMNS).fit([3], seed=42)[3]
        for df in (points_df, points_df.repartition(7))
    )
    assert (
        baseline_fit.cost
        <= 1.001 * KMeans(k=3, seed=42).fit(vectors_df).summary.trainingCost
    )
    assert np.allclose(baseline_fit.centres, repartitioned_fit.centres)


def test_k_is_capped_at_number_of_distinct_points(spark):
    fits = WeightedPoints(
        make_points_df(spark, [(0, 0), (0, 0), (1e-9, 0)]), FEATURE_COLUMNS
    ).fit(range(1, 7), seed=1)
    sizes = {
        k: sorted(cluster.size for cluster in fit.clusters) for k, fit in fits.items()
    }
    assert sizes == {1: [3], 2: [1, 2]}
    assert (
        WeightedPoints(make_points_df(spark, []), FEATURE_COLUMNS).fit([3], seed=1)
        == {}
    )


def test_settle_reinitializes_empty_clusters(spark):
    points = WeightedPoints(
        make_points_df(spark, [(0, 0), (0, 1), (5, 5), (9, 0)]), FEATURE_COLUMNS
    )
    fit = points.settle([[(0, 0), (0, 0), (-50, -50)]])[3]
    assert sorted(cluster.size for cluster in fit.clusters) == [1, 1, 2]
    assert fit.cost == pytest.approx(0.5)


@pytest.mark.parametrize("max_passes", [1, 3, 50])
def test_refine_matches_lloyd_reference_and_preserves_empty_cluster_centre(
    spark, max_passes
):
    points = np.random.default_rng(8).poisson(3, (300, 2)).astype(float)
    initial_centres = np.array([[0.0, 0.0], [1.0, 0.5], [-40.0, -40.0]])
    centres, labels = run_lloyd(points, initial_centres, max_passes)
    refined = WeightedPoints(make_points_df(spark, points), FEATURE_COLUMNS).refine(
        initial_centres.tolist(), max_passes
    )
    assert np.allclose(refined.means, centres)
    for cluster_id, cluster in enumerate(refined.clusters):
        cluster_points = points[labels == cluster_id]
        assert cluster.size == len(cluster_points)
        assert cluster.cost_at_mean == pytest.approx(
            ((cluster_points - centres[cluster_id]) ** 2).sum()
        )


def test_nearest_centre_breaks_ties_by_lowest_cluster_id(spark):
    (nearest,) = (
        make_points_df(spark, [(0, 0)])
        .select(nearest_centre(FEATURE_COLUMNS, [(5, 5), (0, -2), (2, 0)]))
        .first()
    )
    assert (nearest.cluster_id, nearest.distance_squared) == (1, 4.0)


def test_refits_from_smaller_k_when_cost_increases(spark, monkeypatch):
    grid_points = [(x, y) for x in (0, 100) for y in (0, 1, 2)]
    original_settle = WeightedPoints.settle
    forced_inits = [[[[0, 1], [100, 1]], [[50, 0], [50, 1], [50, 2]]]]
    monkeypatch.setattr(
        WeightedPoints,
        "settle",
        lambda self, inits, _: original_settle(
            self, forced_inits.pop() if forced_inits else inits
        ),
    )
    fits = WeightedPoints(make_points_df(spark, grid_points), FEATURE_COLUMNS).fit(
        [2, 3], seed=1
    )
    assert [fit.cost for fit in fits.values()] == [4.0, 2.5]


def test_fit_converges_on_large_heavy_tailed_4d_dataset(spark):
    rng = np.random.default_rng(6)
    sales = rng.pareto(2.5, 200_000) + 1
    sizes = rng.lognormal(1, 1, 200_000)
    points = standardize(
        np.array([sales, sales * sizes, sizes, sizes * (1 + rng.random(200_000))]).T
    )
    feature_cols = ["a", "b", "c", "d"]
    points_df = spark.createDataFrame(pa.table(list(points.T), feature_cols))
    for k, fit in WeightedPoints(points_df, feature_cols).fit([3, 6], seed=42).items():
        assert fit.settled and fit.size == len(points)
        assert fit.cost <= 1.15 * compute_best_cost(points, k, runs=3)
        assert (
            compute_assignment_agreement(
                points, squared_distances(points, fit.centres).argmin(axis=1)
            )
            >= 0.99
        )


def test_initial_centres_are_sampled_by_weight_and_squared_distance(spark):
    points_df = create_small_df(
        spark, [(0.0, 10**9), (1.0, 4), (-2.0, 3)], "x double, weight bigint"
    )
    initial_centres = sample_initial_centres(
        points_df, ["x"], count=2, restarts=2000, seed=1
    )
    assert {first for (first,), _ in initial_centres} == {0.0}
    assert np.mean(
        [second == -2.0 for _, (second,) in initial_centres]
    ) == pytest.approx(12 / 16, abs=0.04)


def test_fit_reports_non_convergence_at_max_passes(spark, caplog):
    points = WeightedPoints(
        make_points_df(spark, generate_point_datasets()["no_structure"]),
        FEATURE_COLUMNS,
    )
    assert not points.fit([5], seed=1, effort=KMeansConfig(max_passes=2))[5].settled
    assert "had not settled after 2 passes" in caplog.text
