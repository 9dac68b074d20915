"""Demand segmentation from a warehouse or a folder of extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.defaults import AS_OF
from tallyhouse.inputs import load_materialized_features
from tallyhouse.operators.centres import Centres
from tallyhouse.operators.kmeans import DEFAULT_KMEANS_CONFIG, KMeansConfig
from tallyhouse.segments import profiles, table, tuning
from tallyhouse.segments.model import (
    COORDINATES,
    SEED,
    DEFAULT_CENTRES,
    DemandModel,
    Scaling,
)
from tallyhouse.silver.movement import PRODUCT_MONTH
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.stock.slow_moving import DEFAULT_RULE, SlowMovingRule


def _assign_clusters(spark: SparkSession, data_dir: str, centres: Centres) -> DataFrame:
    features = load_materialized_features(spark, data_dir)
    return DemandModel(Scaling.fit(features), centres).assign(features)


def silver_slow_moving_bulanan(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    rule: SlowMovingRule = DEFAULT_RULE,
    kmeans_config: KMeansConfig = DEFAULT_KMEANS_CONFIG,
) -> DataFrame:
    """Write each product-month's metrics, slow-moving flag and fitted demand segment to the silver layer."""
    features = load_materialized_features(spark, data_dir)
    return table.build_slow_moving(
        features, rule, (warehouse or Warehouse.scratch(spark)).silver, kmeans_config
    )


def segment_summary(
    spark: SparkSession, data_dir: str, rule: SlowMovingRule = DEFAULT_RULE
) -> DataFrame:
    """Return the size, feature means and slow-moving month count of each fitted demand segment."""
    return table.summarize_segments(
        table.flag_and_cluster(load_materialized_features(spark, data_dir), rule)
    )


def segment_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product-month's four movement features, standardized to zero mean and unit variance."""
    features = load_materialized_features(spark, data_dir)
    return Scaling.fit(features).apply(features).select(*PRODUCT_MONTH, *COORDINATES)


def segment_assign_fixed(
    spark: SparkSession, data_dir: str, centres: Centres = DEFAULT_CENTRES
) -> DataFrame:
    """Assign each product-month to the nearest of the given centres, and include the squared distance."""
    return _assign_clusters(spark, data_dir, centres).select(
        *PRODUCT_MONTH, "cluster_id", "distance_squared"
    )


def segment_profile(
    spark: SparkSession, data_dir: str, centres: Centres = DEFAULT_CENTRES
) -> DataFrame:
    """Return the feature means and segment label of each cluster defined by the given centres."""
    return profiles.cluster_profiles(_assign_clusters(spark, data_dir, centres))


def segment_transitions(
    spark: SparkSession,
    data_dir: str,
    centres: Centres = DEFAULT_CENTRES,
    as_of: date = AS_OF,
) -> DataFrame:
    """Count month-to-month product transitions between the clusters defined by the given centres."""
    return profiles.cluster_transitions(
        _assign_clusters(spark, data_dir, centres), as_of
    )


def segment_refine_centres(
    spark: SparkSession,
    data_dir: str,
    centres: Centres = DEFAULT_CENTRES,
    max_iterations: int = 50,
) -> DataFrame:
    """Refine the given centres on the current data until convergence or ``max_iterations``, preserving cluster ids."""
    return tuning.refine_centres(
        load_materialized_features(spark, data_dir), centres, max_iterations
    )


def segment_choose_k(
    spark: SparkSession,
    data_dir: str,
    max_segments: int = 6,
    seed: int = SEED,
    kmeans_config: KMeansConfig = DEFAULT_KMEANS_CONFIG,
) -> DataFrame:
    """Return the explained variance for 1 to ``max_segments`` segments, to evaluate the default of three."""
    return tuning.cost_by_cluster_count(
        load_materialized_features(spark, data_dir), max_segments, seed, kmeans_config
    )


def segment_score_new_months(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff_date: date = date(2025, 10, 1),
) -> DataFrame:
    """Fit and save the demand model on months before ``cutoff_date``, then score all months with the saved model."""
    gold = (warehouse or Warehouse.scratch(spark)).gold
    features = load_materialized_features(spark, data_dir).withColumn(
        "is_new", col("periode_bulan") >= cutoff_date
    )
    DemandModel.fit(features.filter("NOT is_new")).save(gold)
    return (
        DemandModel.load(gold)
        .assign(features)
        .select(*PRODUCT_MONTH, "is_new", *COORDINATES, "cluster_id")
    )
