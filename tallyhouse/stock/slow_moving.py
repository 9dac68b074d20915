"""The slow-moving rule and the reports built on it."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from tallyhouse.functions.measures import ratio, total
from tallyhouse.functions.periods import days_to_next_month
from tallyhouse.operators.months import forward_fill_months, with_streak_id
from tallyhouse.silver.movement import (
    IDLE_DAYS,
    PRODUCT_MONTH,
    TOTAL_QTY,
    last_movement_date,
)

IS_SLOW = "is_slow_moving_kpi"


@dataclass(frozen=True)
class SlowMovingRule:
    """Thresholds for classifying a product-month as slow moving.

    A product is slow moving if it has had no sales for at least ``recency_days`` at month end, or
    sold less than ``min_quantity`` that month. The thresholds are deliberately absolute: unlike a
    demand segment, the flag is auditable and doesn't depend on how other products sell.
    """

    recency_days: int = 30
    min_quantity: float = 10

    def flag(
        self, df: DataFrame, idle_days: str = IDLE_DAYS, quantity: str = TOTAL_QTY
    ) -> DataFrame:
        """Add the 0/1 slow-moving flag and ``kpi_reason``. A null quantity does not count as below the minimum."""
        is_idle = col(idle_days) >= self.recency_days
        is_low_qty = col(quantity) < self.min_quantity
        reason = (
            when(is_idle & is_low_qty, "recency_and_qty")
            .when(is_idle, "recency")
            .when(is_low_qty, "qty")
            .otherwise("none")
        )
        return df.withColumns(
            {IS_SLOW: when(is_idle | is_low_qty, 1).otherwise(0), "kpi_reason": reason}
        )


DEFAULT_RULE = SlowMovingRule()


def summarize_reasons(flagged: DataFrame) -> DataFrame:
    """Count product-months and distinct products by reason, with each reason's share of all product-months."""
    reason_counts = flagged.groupBy("kpi_reason", IS_SLOW).agg(
        count("*").alias("product_months"),
        count_distinct("id_produk").alias("products"),
    )
    return reason_counts.withColumn(
        "share",
        ratio("product_months", F.sum("product_months").over(Window.partitionBy())),
    )


def flag_all_months(
    features: DataFrame, rule: SlowMovingRule, start_date: date, as_of: date
) -> DataFrame:
    """Apply the rule to every month from each product's first sale onward.

    The feature table has no rows for months without sales, so on its own it never flags a product
    that stopped selling. Missing months are filled with a quantity of 0 and the last known sale date.
    """
    sales = features.select(
        *PRODUCT_MONTH, TOTAL_QTY, last_movement_date().alias("last_sale_date")
    )
    dense_months = forward_fill_months(sales, "id_produk", start_date, as_of).select(
        *PRODUCT_MONTH,
        when(col("observed"), col(TOTAL_QTY)).otherwise(0.0).alias("total_qty"),
        "last_sale_date",
        days_to_next_month("last_sale_date", "periode_bulan").alias("days_since_sale"),
    )
    return rule.flag(dense_months, idle_days="days_since_sale", quantity="total_qty")


def find_slow_streaks(monthly_flags: DataFrame, as_of: date) -> DataFrame:
    """Find streaks of consecutive slow-moving months in the output of :func:`flag_all_months`.

    A streak is ongoing if it reaches the ``as_of`` month.
    """
    return (
        with_streak_id(monthly_flags.filter(col(IS_SLOW) == 1), "id_produk")
        .groupBy("id_produk", "run")
        .agg(
            F.min("periode_bulan").alias("first_month"),
            F.max("periode_bulan").alias("last_month"),
            count("*").cast("int").alias("months"),
            total("total_qty").alias("total_qty"),
        )
        .withColumn("ongoing", col("last_month") == as_of.replace(day=1))
        .drop("run")
    )


def summarize_slow_stock(
    stock_value: DataFrame,
    flagged: DataFrame,
    group_cols: Sequence[str],
    unsold_is_slow: bool = False,
) -> DataFrame:
    """Aggregate total and slow-moving product counts and stock value by ``group_cols``.

    Product-months without sales have no flag and default to ``unsold_is_slow``.
    """
    is_slow = coalesce(col(IS_SLOW) == 1, lit(unsold_is_slow))
    return (
        stock_value.join(flagged.select(*PRODUCT_MONTH, IS_SLOW), PRODUCT_MONTH, "left")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("products"),
            total("nilai_stok").alias("stock_value"),
            count_if(is_slow).alias("slow_products"),
            total(when(is_slow, col("nilai_stok"))).alias("slow_value"),
        )
        .withColumn("ratio", ratio("slow_value", "stock_value"))
    )


def slow_stock_by_category(
    stock_value: DataFrame, flagged: DataFrame, products: DataFrame
) -> DataFrame:
    """Apply :func:`summarize_slow_stock` by month and category, using each product's lowest category ID."""
    categories = products.groupBy("id_produk").agg(
        F.min("id_kategori").alias("id_kategori")
    )
    return summarize_slow_stock(
        stock_value.join(categories, "id_produk", "left"),
        flagged,
        ["periode_bulan", "id_kategori"],
    )
