"""Stock on hand and months of cover."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, lit, when

from tallyhouse.functions.cells import integer, is_non_empty, lenient_integer, number
from tallyhouse.functions.periods import days_to_next_month
from tallyhouse.operators.reading import ColumnSpecs, parse_columns
from tallyhouse.silver.movement import TOTAL_QTY, last_movement_date

_QUANT_COLUMNS: ColumnSpecs = {
    "product_id": (integer, "product_id"),
    "location_id": (integer, "location_id"),
    "lot_id": (lenient_integer, "lot_id"),
    "quantity": (number, "quantity"),
    "reserved_quantity": (number, "reserved_quantity"),
}


def internal_stock(quants: DataFrame) -> DataFrame:
    """Return typed quants in internal locations, dropping rows whose quantity cannot be parsed."""
    internal_quants = quants.filter(
        is_non_empty("id") & (col("location_usage") == "internal")
    )
    return parse_columns(internal_quants, _QUANT_COLUMNS, required=["quantity"])


def months_of_cover(
    stock: DataFrame, features: DataFrame, as_of: date, months: int, idle_days: int
) -> DataFrame:
    """Compute cover for each product in :func:`internal_stock` from average sales over the last ``months`` months.

    A product is idle if it never sold, or had no sales for at least ``idle_days`` at the end of the ``as_of`` month.
    """
    as_of_month = lit(as_of.replace(day=1))
    on_hand = (
        stock.groupBy(col("product_id").alias("id_produk"))
        .agg(F.sum("quantity").alias("on_hand"))
        .filter("id_produk IS NOT NULL AND on_hand > 0")
    )
    is_recent = col("periode_bulan") > add_months(as_of_month, -months)
    sales = (
        features.filter(col("periode_bulan") <= as_of_month)
        .groupBy("id_produk")
        .agg(
            F.sum(when(is_recent, col(TOTAL_QTY))).alias("recent_qty"),
            days_to_next_month(F.max(last_movement_date()), as_of_month).alias(
                "days_since_sale"
            ),
        )
    )
    avg_monthly_qty = col("recent_qty") / months
    return (
        on_hand.join(sales, "id_produk", "left")
        .fillna({"recent_qty": 0.0})
        .withColumn(
            "months_of_cover",
            when(avg_monthly_qty > 0, col("on_hand") / avg_monthly_qty),
        )
        .withColumn("idle", coalesce(col("days_since_sale") >= idle_days, lit(True)))
    )
