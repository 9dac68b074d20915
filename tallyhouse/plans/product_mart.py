"""Gold data mart for drilling down from the slow-moving KPI to individual products in a BI tool."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tallyhouse.silver.movement import FREQUENCY, PRODUCT_MONTH, TOTAL_QTY
from tallyhouse.silver.products import build_product_catalog
from tallyhouse.sources.warehouse import Layer
from tallyhouse.stock.slow_moving import IS_SLOW

PRODUCTS_TABLE = "product"
METRICS_TABLE = "product_month"


def build_mart(
    slow_moving: DataFrame, stock_value: DataFrame, products: DataFrame, gold: Layer
) -> DataFrame:
    """Overwrite the monthly metrics table and the product dimension, and return their join.

    Products found only in the metrics also get a dimension row, so inner joins in a BI tool drop no facts.
    """
    metrics = gold.replace(
        METRICS_TABLE,
        _build_monthly_metrics(slow_moving, stock_value),
        ["periode_bulan"],
    )
    known_products = build_product_catalog(products).withColumn(
        "known_product", lit(True)
    )
    all_products = known_products.join(
        metrics.select("id_produk").distinct(), "id_produk", "full"
    ).fillna({"known_product": False})
    catalog = gold.replace(PRODUCTS_TABLE, all_products)
    detail_cols = [
        name
        for table in (catalog, metrics)
        for name in table.columns
        if name not in PRODUCT_MONTH
    ]
    return metrics.join(catalog, "id_produk").select(*PRODUCT_MONTH, *detail_cols)


def _build_monthly_metrics(slow_moving: DataFrame, stock_value: DataFrame) -> DataFrame:
    """Full-join sales and stock value by product-month. Rows without sales get zero totals and aren't flagged as slow."""
    has_sales = col(FREQUENCY).isNotNull()
    return slow_moving.join(stock_value, PRODUCT_MONTH, "full").select(
        *PRODUCT_MONTH,
        when(has_sales, col(FREQUENCY).cast("bigint")).otherwise(0).alias(FREQUENCY),
        when(has_sales, col(TOTAL_QTY)).otherwise(0.0).alias(TOTAL_QTY),
        when(has_sales, col(IS_SLOW)).otherwise(0).alias(IS_SLOW),
        "kpi_reason",
        "demand_segment",
        "nilai_stok",
    )
