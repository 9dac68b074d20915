"""Vendor delivery reliability metrics, computed from the table of purchase orders and their receipts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, percentile_approx, when

from tallyhouse.functions.measures import ratio
from tallyhouse.functions.periods import days_between, truncate_to_month
from tallyhouse.kpi.goals import GOALS

DELAY_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}

# The rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY of the month's delivery count.
QUANTILE_ACCURACY = 2_000


def compute_on_time_by_month(orders: DataFrame) -> DataFrame:
    """Compute the share of deliveries completed by the promised time, grouped by promised month."""
    return _aggregate_on_time(orders, _promised_month())


def compute_on_time_by_vendor(orders: DataFrame) -> DataFrame:
    """Compute each vendor's on-time rate, outstanding delivery count and average delay of late deliveries."""
    vendor_metrics = _aggregate_on_time(
        orders,
        col("id_vendor"),
        count_if(col("receipt_done_max").isNull()).alias("not_received"),
        avg(when(~_is_on_time(), _delay_days())).alias("avg_days_late"),
    )
    return vendor_metrics.select(
        "id_vendor",
        "deliveries",
        "on_time",
        "not_received",
        "ratio",
        "goal_met",
        "avg_days_late",
    )


def estimate_delay_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median and tail percentiles of each month's delays, using mergeable sketches to avoid a sort."""
    quantiles = percentile_approx(
        _delay_days(), list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    monthly_delays = (
        orders.dropna(subset=["receipt_done_max"])
        .groupBy(_promised_month())
        .agg(count("*").alias("deliveries"), quantiles.alias("quantiles"))
    )
    quantile_cols = (
        col("quantiles")[index].alias(name)
        for index, name in enumerate(DELAY_QUANTILES)
    )
    return monthly_delays.select("periode_bulan", "deliveries", *quantile_cols)


def _aggregate_on_time(
    orders: DataFrame, group_key: Column, *extra_measures: Column
) -> DataFrame:
    """Compute the on-time rate per group for orders with a receipt document. Unreceived orders count as not on time."""
    counts = (
        orders.filter(col("receipt_docs_count") > 0)
        .groupBy(group_key)
        .agg(
            count("*").alias("deliveries"),
            count_if(_is_on_time()).alias("on_time"),
            *extra_measures,
        )
    )
    return GOALS["vendor_on_time"].assess(counts, ratio("on_time", "deliveries"))


def _is_on_time() -> Column:
    return col("receipt_done_max") <= col("po_date_planned")


def _delay_days() -> Column:
    return days_between("po_date_planned", "receipt_done_max")


def _promised_month() -> Column:
    return truncate_to_month("po_date_planned").alias("periode_bulan")
