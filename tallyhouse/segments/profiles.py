"""Cluster profiles and month-to-month product transitions between clusters."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, avg, col, count, lead, when

from tallyhouse.functions.measures import ratio
from tallyhouse.segments.model import UNCLUSTERED
from tallyhouse.silver.movement import FREQUENCY, MAX_QTY, MEAN_QTY, TOTAL_QTY

_AVERAGES = {
    "avg_frequency": FREQUENCY,
    "avg_total": TOTAL_QTY,
    "avg_mean": MEAN_QTY,
    "avg_max": MAX_QTY,
}

UNKNOWN_SEGMENT = "unknown"

# Sentinel to_cluster value for a product with no sales in the next month.
NO_SALES = -1


def cluster_profiles(clustered: DataFrame, *extra_aggregations: Column) -> DataFrame:
    """Return each cluster's size, unscaled feature means and demand segment label.

    ``frequent_small`` is the retail pattern: the highest sales frequency and lowest mean quantity.
    ``rare_bulk`` is the opposite, wholesale pattern. Other clusters are ``balanced_regular``.
    """
    profiles = clustered.groupBy("cluster_id").agg(
        count("*").alias("product_months"),
        *extra_aggregations,
        *(avg(feature).alias(name) for name, feature in _AVERAGES.items()),
    )
    segment = (
        when(col("cluster_id") == UNCLUSTERED, UNKNOWN_SEGMENT)
        .when(
            _has_max_and_min(highest="avg_frequency", lowest="avg_mean"),
            "frequent_small",
        )
        .when(_has_max_and_min(highest="avg_mean", lowest="avg_frequency"), "rare_bulk")
        .otherwise("balanced_regular")
    )
    return profiles.withColumn("demand_segment", segment)


def cluster_transitions(clustered: DataFrame, as_of: date) -> DataFrame:
    """Count product transitions from each cluster to the next calendar month's cluster, or to ``NO_SALES``.

    Transitions starting in or after the month of ``as_of`` are excluded, since their next month isn't known yet.
    """
    product_window = Window.partitionBy("id_produk").orderBy("periode_bulan")
    sold_next_month = lead("periode_bulan").over(product_window) == add_months(
        "periode_bulan", 1
    )
    next_cluster = when(
        sold_next_month, lead("cluster_id").over(product_window)
    ).otherwise(NO_SALES)
    counts = (
        clustered.withColumn("to_cluster", next_cluster)
        .filter(col("periode_bulan") < as_of.replace(day=1))
        .groupBy(col("cluster_id").alias("from_cluster"), "to_cluster")
        .agg(count("*").alias("product_months"))
    )
    from_cluster_total = F.sum("product_months").over(
        Window.partitionBy("from_cluster")
    )
    return counts.withColumn("share", ratio("product_months", from_cluster_total))


def _has_max_and_min(highest: str, lowest: str) -> Column:
    global_window = Window.partitionBy()
    return (col(highest) == F.max(highest).over(global_window)) & (
        col(lowest) == F.min(lowest).over(global_window)
    )
