"""Demand model tuning: refining centres on current data and choosing the number of clusters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.centres import Centres
from tallyhouse.operators.kmeans import DEFAULT_KMEANS_CONFIG, KMeansConfig
from tallyhouse.segments.model import COORDINATES, Scaling
from tallyhouse.session import create_small_df


def refine_centres(
    features: DataFrame, centres: Centres, max_iterations: int
) -> DataFrame:
    """Warm-start k-means from ``centres`` on the current data. Unlike a new fit, this preserves cluster ids."""
    clustering = Scaling.fit(features).points(features).refine(centres, max_iterations)
    rows = [
        (cluster_id, cluster.size, *cluster.mean, cluster.cost_at_mean)
        for cluster_id, cluster in enumerate(clustering.clusters)
    ]
    centre_columns = ", ".join(f"{name} double" for name in COORDINATES)
    schema = f"cluster_id int, product_months bigint, {centre_columns}, cost double"
    return create_small_df(features.sparkSession, rows, schema).withColumn(
        "cost", F.round("cost", 6)
    )


def cost_by_cluster_count(
    features: DataFrame,
    max_k: int,
    seed: int,
    kmeans_config: KMeansConfig = DEFAULT_KMEANS_CONFIG,
) -> DataFrame:
    """Return the k-means cost and explained variance ratio for 1 to ``max_k`` clusters."""
    fits = (
        Scaling.fit(features)
        .points(features)
        .fit(range(1, max_k + 1), seed, kmeans_config)
    )
    rows = [
        (k, fit.size, fit.cost, 1 - fit.cost / fits[1].cost if fits[1].cost else None)
        for k, fit in fits.items()
    ]
    return create_small_df(
        features.sparkSession,
        rows,
        "k int, points bigint, cost double, explained double",
    )
