"""Jobs that build silver tables directly from a directory of extracts.

Each ``silver_`` job overwrites its table in ``warehouse`` (a scratch warehouse by default) and returns the stored table.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.inputs import load_bronze_tables, load_silver_tables
from tallyhouse.silver import movement, products
from tallyhouse.silver.models import (
    FEATURES,
    MODELS,
    SilverViews,
    build_silver,
    profile_tables,
)
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.warehouse import Warehouse


def _rebuild(
    model_name: str, spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> DataFrame:
    df = SilverViews(Extracts(spark, data_dir))[model_name]
    return (warehouse or Warehouse.scratch(spark)).silver.replace(
        model_name, df, MODELS[model_name].partition_by
    )


def silver_build_all(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild all fourteen silver tables and report the row count and null count of each."""
    warehouse = warehouse or Warehouse.scratch(spark)
    stored_tables = build_silver(Extracts(spark, data_dir), warehouse.silver)
    return warehouse.audit.replace("build_report", profile_tables(spark, stored_tables))


def silver_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the typed table of quotations and sales orders that have an id and a parseable order date."""
    return _rebuild("silver_sales", spark, data_dir, warehouse)


def silver_purchase(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the typed table of purchase requests and orders that have an id and a parseable order date."""
    return _rebuild("silver_purchase", spark, data_dir, warehouse)


def silver_inventory(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the typed table of stock per product and location, keeping rows with a parseable quantity."""
    return _rebuild("silver_inventory", spark, data_dir, warehouse)


def silver_stock_picking(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the typed table of transfers: deliveries, receipts, returns and internal moves."""
    return _rebuild("silver_stock_picking", spark, data_dir, warehouse)


def silver_stock_picking_type(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the typed table of transfer types."""
    return _rebuild("silver_stock_picking_type", spark, data_dir, warehouse)


def silver_stock_move(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the typed table of stock moves, each covering one product within a transfer."""
    return _rebuild("silver_stock_move", spark, data_dir, warehouse)


def silver_stock_move_line(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the typed table of move lines: the quantities picked for a move, by lot."""
    return _rebuild("silver_stock_move_line", spark, data_dir, warehouse)


def silver_stock_valuation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the typed table of valuation layers that have a product id and a remaining value."""
    return _rebuild("silver_stock_valuation", spark, data_dir, warehouse)


def silver_target_penjualan(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the typed table of monthly sales targets."""
    return _rebuild("silver_target_penjualan", spark, data_dir, warehouse)


def silver_alokasi_anggaran(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the typed table of monthly purchase budgets."""
    return _rebuild("silver_alokasi_anggaran", spark, data_dir, warehouse)


def silver_products(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the product dimension: every variant with the attributes of its template."""
    return _rebuild("silver_products", spark, data_dir, warehouse)


def silver_purchase_on_time(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the table of purchase orders with their planned date, receipt dates and receipt count."""
    return _rebuild("silver_purchase_on_time", spark, data_dir, warehouse)


def silver_stock_value(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the monthly stock value snapshot from each product's latest valuation layer in the month."""
    return _rebuild("silver_stock_value", spark, data_dir, warehouse)


def silver_fitur_movement_bulanan(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the monthly outgoing movement features per product: frequency, quantity and recency."""
    return _rebuild(FEATURES, spark, data_dir, warehouse)


def outgoing_movement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the move lines that feed the monthly features; a weight above 1 shows where duplicates inflate them."""
    bronze = load_bronze_tables(spark, data_dir)
    return movement.get_outgoing_lines(
        bronze["stock_move_line"], movement.delivered_moves_from_bronze(bronze)
    )


def product_labels(
    spark: SparkSession, data_dir: str, language: str = "en_US"
) -> DataFrame:
    """Return product display names and labels, extracted from the ERP's translation maps."""
    return products.build_product_labels(
        load_silver_tables(spark, data_dir)["silver_products"], language
    )
