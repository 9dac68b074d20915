"""Jobs that run load plans on a directory of extracts. Output goes to a scratch warehouse unless one is given."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from tallyhouse.dashboards import pages
from tallyhouse.dashboards.filters import NO_LINE_FILTERS, LineFilters
from tallyhouse.dashboards.queries import CORE_MARKETS, MONTH_DAYS, QUARTER_DAYS
from tallyhouse.defaults import LAST_QUARTER_END
from tallyhouse.functions.periods import Period
from tallyhouse.inputs import load_report_lines, load_silver_with_segments
from tallyhouse.plans.current_sales import CurrentSales
from tallyhouse.plans.dashboards import DASHBOARDS, publish_dashboards, load_inputs
from tallyhouse.plans.monthly_features import MonthlyFeatures
from tallyhouse.plans.product_mart import build_mart
from tallyhouse.plans.refresh import KPI_TABLE, refresh
from tallyhouse.segments.table import SLOW_MOVING
from tallyhouse.silver.report_lines import (
    REPORT_LINES,
    compute_control_totals,
    store_report_lines,
)
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.stock.slow_moving import DEFAULT_RULE, SlowMovingRule

# Default filters for the product dashboard.
CORE_RANGE = LineFilters(category=("Desks", "Chairs", "Lamps", "Café sets"))


def warehouse_report_lines(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write typed report lines by model and month, so dashboards don't need the extracts, and return control totals."""
    warehouse = warehouse or Warehouse.scratch(spark)
    store_report_lines(
        Extracts(spark, data_dir, all_columns=True)[REPORT_LINES], warehouse.silver
    )
    return compute_control_totals(load_report_lines(spark, warehouse.root))


def gold_product_month(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the product mart with product names, monthly sales, slow-moving flags, segments and stock values."""
    silver = load_silver_with_segments(spark, data_dir)
    gold = (warehouse or Warehouse.scratch(spark)).gold
    return build_mart(
        silver[SLOW_MOVING],
        silver["silver_stock_value"],
        silver["silver_products"],
        gold,
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date | None = None,
    dashboards: Sequence[str] = tuple(DASHBOARDS),
    days: int | None = None,
    filters: LineFilters = NO_LINE_FILTERS,
) -> DataFrame:
    """Materialize each dashboard query as a gold table and return the row counts.

    ``as_of``, ``days`` and ``filters`` apply to every query that accepts them. If ``as_of`` or
    ``days`` is None, each query uses its own default.
    """
    gold = (warehouse or Warehouse.scratch(spark)).gold
    return publish_dashboards(data_dir, gold, dashboards, as_of, days, filters)


def sales_dashboard(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date = LAST_QUARTER_END,
    days: int = QUARTER_DAYS,
    filters: LineFilters = CORE_MARKETS,
) -> DataFrame:
    """Write the sales dashboard as a single gold table, using a shared period and filters."""
    warehouse = warehouse or Warehouse.scratch(spark)
    inputs = load_inputs(data_dir, warehouse, ["sale_order"])
    return warehouse.gold.replace(
        "sales_dashboard", pages.build_sales_page(*inputs, Period(as_of, days), filters)
    )


def product_dashboard(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date = LAST_QUARTER_END,
    days: int = MONTH_DAYS,
    filters: LineFilters = CORE_RANGE,
) -> DataFrame:
    """Write the product dashboard as a single gold table with product names, using a shared period and filters."""
    warehouse = warehouse or Warehouse.scratch(spark)
    inputs = load_inputs(data_dir, warehouse, pages.PRODUCT_TABLES)
    return warehouse.gold.replace(
        "product_dashboard",
        pages.build_product_page(*inputs, Period(as_of, days), filters),
    )


def sales_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    since: date = date(2025, 7, 1),
) -> DataFrame:
    """Upsert sales orders from new files into the current orders table and return it.

    If the table doesn't exist, it is initialized with the versions updated before ``since``.
    """
    sales = CurrentSales((warehouse or Warehouse.scratch(spark)).live)
    sales.update(Extracts(spark, data_dir), since)
    return sales.read()


def movement_features_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    since: date = date(2025, 10, 1),
) -> DataFrame:
    """Refresh the monthly feature partitions affected by new lines, moves and transfers, and return the table.

    If the table doesn't exist, it is initialized from the lines created before ``since``.
    """
    features = MonthlyFeatures((warehouse or Warehouse.scratch(spark)).live)
    features.update(Extracts(spark, data_dir), since)
    return features.table.read()
