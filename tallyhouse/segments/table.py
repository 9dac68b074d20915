"""The monthly table that holds both the slow-moving flag and the demand segment."""

import logging
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyhouse.operators.kmeans import DEFAULT_KMEANS_CONFIG, KMeansConfig
from tallyhouse.segments.model import SCALED_FEATURES, DemandModel, Scaling
from tallyhouse.segments.profiles import UNKNOWN_SEGMENT, cluster_profiles
from tallyhouse.silver.movement import IDLE_DAYS
from tallyhouse.sources.warehouse import Layer
from tallyhouse.stock.slow_moving import IS_SLOW, SlowMovingRule

log = logging.getLogger(__name__)

SLOW_MOVING = "silver_slow_moving_bulanan"


def flag_and_cluster(
    features: DataFrame,
    rule: SlowMovingRule,
    kmeans_config: KMeansConfig = DEFAULT_KMEANS_CONFIG,
) -> DataFrame:
    """Fit a new model and add the slow-moving flag and cluster id. ``features`` should be stored or materialized."""
    return DemandModel.fit(features, effort=kmeans_config).assign(rule.flag(features))


def summarize_segments(clustered: DataFrame) -> DataFrame:
    """Return the profile and slow-moving month count of each cluster from :func:`flag_and_cluster`."""
    profiles = cluster_profiles(clustered, F.sum(IS_SLOW).alias("slow_months"))
    leading_columns = ["cluster_id", "demand_segment"]
    return profiles.select(*leading_columns, *profiles.drop(*leading_columns).columns)


def compute_slow_moving(
    features: DataFrame,
    rule: SlowMovingRule,
    kmeans_config: KMeansConfig = DEFAULT_KMEANS_CONFIG,
) -> DataFrame:
    """Compute the slow-moving table and log the row counts per flag and per segment."""
    clustered = flag_and_cluster(features, rule, kmeans_config)
    clusters = summarize_segments(clustered).collect()
    _log_counts(clusters)
    return _with_segments(clustered, clusters)


def store_slow_moving(df: DataFrame, silver: Layer) -> DataFrame:
    """Overwrite the table, sorted by month and product to enable data skipping when filtering by month."""
    return silver.replace(SLOW_MOVING, df.orderBy("periode_bulan", "id_produk"))


def build_slow_moving(
    features: DataFrame,
    rule: SlowMovingRule,
    silver: Layer,
    kmeans_config: KMeansConfig = DEFAULT_KMEANS_CONFIG,
) -> DataFrame:
    """Compute and write the table. If ``features`` is empty, log a warning and skip the write."""
    if features.isEmpty():
        log.warning(
            "%s was not written: there are no movement features. Load and build silver first.",
            SLOW_MOVING,
        )
        return _with_segments(
            DemandModel(Scaling(), []).assign(rule.flag(features)), []
        )
    return store_slow_moving(compute_slow_moving(features, rule, kmeans_config), silver)


def _with_segments(clustered: DataFrame, clusters: Sequence[Row]) -> DataFrame:
    segment = lit(UNKNOWN_SEGMENT)
    for cluster in clusters:
        segment = when(
            col("cluster_id") == cluster.cluster_id, cluster.demand_segment
        ).otherwise(segment)
    return clustered.select(
        "periode_bulan",
        "id_produk",
        "cluster_id",
        segment.alias("demand_segment"),
        IS_SLOW,
        "kpi_reason",
        *(col(name).cast("double") for name in SCALED_FEATURES.values()),
        IDLE_DAYS,
    )


def _log_counts(clusters: Sequence[Row]) -> None:
    segment_counts = Counter()
    for cluster in clusters:
        segment_counts[cluster.demand_segment] += cluster.product_months
    slow_count = sum(cluster.slow_months for cluster in clusters)
    log.info(
        "Rows per flag: %d slow moving, %d not",
        slow_count,
        segment_counts.total() - slow_count,
    )
    log.info(
        "Rows per segment: %s",
        ", ".join(f"{count} {name}" for name, count in sorted(segment_counts.items())),
    )
