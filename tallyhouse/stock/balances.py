"""Month-end stock balances and turnover from the valuation layers."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lag, lit, when

from tallyhouse.functions.cells import date_of_time, integer, is_non_empty, number
from tallyhouse.functions.measures import rounded_sum, total
from tallyhouse.functions.periods import truncate_to_month
from tallyhouse.operators.months import forward_fill_months
from tallyhouse.operators.reading import ColumnSpecs, parse_columns
from tallyhouse.silver.movement import PRODUCT_MONTH

_LAYER_COLUMNS: ColumnSpecs = {
    "id_produk": (integer, "product_id"),
    "id_kategori": (integer, "categ_id"),
    "created_on": (date_of_time, "create_date"),
    "quantity": (number, "quantity"),
    "value": (number, "value"),
}


def month_end_balances(layers: DataFrame, start_date: date, as_of: date) -> DataFrame:
    """Return each product's closing quantity and value for every month from its first layer to ``as_of``."""
    return _compute_running_balances(layers, "id_produk", start_date, as_of).selectExpr(
        *PRODUCT_MONTH,
        "IF(observed, layers, 0) AS layers",
        "closing_qty",
        "closing_value"
    )


def as_stock_value(balances: DataFrame) -> DataFrame:
    """Convert month-end balances to the monthly stock value schema, clamping negative values to zero."""
    return balances.select(
        *PRODUCT_MONTH, greatest("closing_value", lit(0.0)).alias("nilai_stok")
    )


def turnover_by_category(layers: DataFrame, start_date: date, as_of: date) -> DataFrame:
    """Compute turnover per category and month: issued value divided by the average of opening and closing value.

    Turnover is null when that average is not positive.
    """
    monthly_balances = _compute_running_balances(
        layers, "id_kategori", start_date, as_of
    ).selectExpr(
        "id_kategori",
        "periode_bulan",
        "IF(observed, opening_value, closing_value) AS opening_value",
        "IF(observed, issued_value, 0) AS issued_value",
        "closing_value",
    )
    avg_value = (col("opening_value") + col("closing_value")) / 2
    return monthly_balances.withColumn(
        "turnover", when(avg_value > 0, col("issued_value") / avg_value)
    )


def _compute_running_balances(
    layers: DataFrame, key: str, start_date: date, as_of: date
) -> DataFrame:
    """Compute running balances, pre-aggregating layers so the window processes one row per ``key`` and month."""
    monthly_changes = (
        parse_columns(
            layers.filter(is_non_empty("id")),
            _LAYER_COLUMNS,
            required=["id_produk", "created_on"],
        )
        .filter(col("created_on") <= as_of)
        .groupBy(key, truncate_to_month("created_on").alias("periode_bulan"))
        .agg(
            count("*").alias("layers"),
            total("quantity").alias("quantity"),
            total("value").alias("value"),
            rounded_sum(when(col("quantity") < 0, -col("value"))).alias("issued_value"),
        )
    )
    running_window = Window.partitionBy(key).orderBy("periode_bulan")
    balances = monthly_changes.withColumns(
        {
            "closing_qty": F.round(F.sum("quantity").over(running_window), 2),
            "closing_value": F.round(F.sum("value").over(running_window), 2),
        }
    ).withColumn(
        "opening_value", lag("closing_value", default=0.0).over(running_window)
    )
    return forward_fill_months(balances, key, start_date, as_of)
