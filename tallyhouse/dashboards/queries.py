"""Dashboard queries over a warehouse or a directory of extracts.

``as_of`` and ``days`` define the reporting period. If ``days`` is None, the full history is used,
up to ``as_of`` if provided. ``filters`` holds the filters selected on the dashboard.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.dashboards import (
    estimates,
    inventory,
    invoicing,
    products,
    purchasing,
    sales,
    widgets,
)
from tallyhouse.dashboards.filters import (
    NO_LINE_FILTERS,
    NO_STOCK_FILTERS,
    LineFilters,
    StockFilters,
)
from tallyhouse.defaults import AS_OF
from tallyhouse.functions.periods import Period, start_of_day
from tallyhouse.inputs import load_bronze_tables, load_report_lines
from tallyhouse.stock.on_hand import internal_stock

QUARTER_DAYS = 90
MONTH_DAYS = 30

# Default saved filter for the customer ranking.
CORE_MARKETS = LineFilters(
    country=("Arvenia", "Belmoor", "Île Varne"),
    category=("Desks", "Chairs", "Cabinets", "Café sets"),
)


def _lines(
    spark: SparkSession, data_dir: str, period: Period, filters: LineFilters
) -> tuple[DataFrame, Period]:
    """Return the filtered report lines covering the current and previous periods, along with ``period``."""
    return (
        filters.apply(load_report_lines(spark, data_dir, period.with_previous())),
        period,
    )


def _load_line_history(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None,
    days: int | None,
    filters: LineFilters,
) -> DataFrame:
    if days is not None:
        period = Period(as_of or AS_OF, days)
        return filters.apply(load_report_lines(spark, data_dir, period)).filter(
            period.holds("doc_date")
        )
    lines = filters.apply(load_report_lines(spark, data_dir))
    return (
        lines.filter(lines.doc_date < start_of_day(as_of + timedelta(days=1)))
        if as_of
        else lines
    )


def _load_sale_orders(
    spark: SparkSession, data_dir: str, filters: LineFilters
) -> DataFrame:
    orders = load_bronze_tables(spark, data_dir)["sale_order"]
    if not filters.conditions():
        return orders
    return filters.apply_to_documents(
        orders, sales.filter_sales_lines(load_report_lines(spark, data_dir))
    )


def _load_purchase_documents(
    spark: SparkSession,
    data_dir: str,
    filters: LineFilters,
    table: str = "purchase_order",
    join_key: str = "name",
) -> DataFrame:
    documents = load_bronze_tables(spark, data_dir)[table]
    if not filters.conditions():
        return documents
    return filters.apply_to_documents(
        documents,
        purchasing.filter_purchase_lines(load_report_lines(spark, data_dir)),
        join_key,
    )


def _load_stock(spark: SparkSession, data_dir: str, filters: StockFilters) -> DataFrame:
    return filters.apply(
        internal_stock(load_bronze_tables(spark, data_dir)["stock_quant"])
    )


def sales_rankings(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = QUARTER_DAYS,
    filters: LineFilters = NO_LINE_FILTERS,
) -> DataFrame:
    """Return the top ten categories, customers, countries, products, teams, salespeople, sources and media by revenue."""
    return sales.rankings(*_lines(spark, data_dir, Period(as_of, days), filters))


def sales_filtered_customers(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    days: int | None = None,
    filters: LineFilters = CORE_MARKETS,
) -> DataFrame:
    """Return the top ten customers by revenue from lines matching the filters."""
    return sales.get_top_customers(
        _load_line_history(spark, data_dir, as_of, days, filters)
    )


def sales_scorecard(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = QUARTER_DAYS,
    filters: LineFilters = NO_LINE_FILTERS,
) -> DataFrame:
    """Compare quotations, orders, revenue and average order value with the previous period."""
    return sales.scorecard(*_lines(spark, data_dir, Period(as_of, days), filters))


def sales_monthly_series(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    days: int | None = None,
    filters: LineFilters = NO_LINE_FILTERS,
) -> DataFrame:
    """Aggregate confirmed sales revenue by month."""
    lines = _load_line_history(spark, data_dir, as_of, days, filters)
    return widgets.aggregate_monthly_amounts(
        sales.filter_confirmed_lines(lines), "revenue"
    )


def sales_top_quotations(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = QUARTER_DAYS,
    filters: LineFilters = NO_LINE_FILTERS,
) -> DataFrame:
    """Return the ten largest open quotations."""
    return sales.top_quotations(
        _load_sale_orders(spark, data_dir, filters), Period(as_of, days)
    )


def sales_top_orders(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = QUARTER_DAYS,
    filters: LineFilters = NO_LINE_FILTERS,
) -> DataFrame:
    """Return the ten largest confirmed sales orders."""
    return sales.top_orders(
        _load_sale_orders(spark, data_dir, filters), Period(as_of, days)
    )


def sales_orders_with_category(
    spark: SparkSession, data_dir: str, categories: Sequence[str] = ("Desks", "Lamps")
) -> DataFrame:
    """Return confirmed sales orders with at least one line in any of the given categories."""
    return sales.get_confirmed_orders(
        _load_sale_orders(spark, data_dir, LineFilters(category=categories))
    )


def approx_monthly_reach(
    spark: SparkSession, data_dir: str, filters: LineFilters = NO_LINE_FILTERS
) -> DataFrame:
    """Estimate distinct counts of orders, customers and products sold, per month and overall."""
    return estimates.estimate_monthly_distinct_counts(
        filters.apply(load_report_lines(spark, data_dir))
    )


def product_rankings(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = MONTH_DAYS,
    filters: LineFilters = NO_LINE_FILTERS,
) -> DataFrame:
    """Return the top ten products and categories by revenue, with units sold and line counts."""
    return products.rankings(*_lines(spark, data_dir, Period(as_of, days), filters))


def product_best_sellers(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    days: int | None = None,
    filters: LineFilters = NO_LINE_FILTERS,
) -> DataFrame:
    """Return the best-selling product and category for each month."""
    return products.get_monthly_best_sellers(
        _load_line_history(spark, data_dir, as_of, days, filters)
    )


def product_sales_bars(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    days: int | None = None,
    filters: LineFilters = NO_LINE_FILTERS,
) -> DataFrame:
    """Rank all products by revenue and by units sold."""
    return products.aggregate_sales_by_product(
        _load_line_history(spark, data_dir, as_of, days, filters)
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent products in completed stock movements, with approximate line counts."""
    return estimates.estimate_frequent_products(
        load_bronze_tables(spark, data_dir)["stock_move_line"]
    )


def purchase_rankings(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = QUARTER_DAYS,
    filters: LineFilters = NO_LINE_FILTERS,
) -> DataFrame:
    """Return the top ten countries, vendors, categories, products and buyers by spend."""
    return purchasing.rankings(*_lines(spark, data_dir, Period(as_of, days), filters))


def purchase_scorecard(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = QUARTER_DAYS,
    filters: LineFilters = NO_LINE_FILTERS,
) -> DataFrame:
    """Compare spend, orders, lines, quantity and lead times with the previous period."""
    return purchasing.scorecard(*_lines(spark, data_dir, Period(as_of, days), filters))


def purchase_monthly_series(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    days: int | None = None,
    filters: LineFilters = NO_LINE_FILTERS,
) -> DataFrame:
    """Aggregate purchase spend by month, including orders pending approval."""
    lines = _load_line_history(spark, data_dir, as_of, days, filters)
    return widgets.aggregate_monthly_amounts(
        purchasing.filter_committed_lines(lines), "untaxed_total"
    )


def purchase_spend_by_vendor(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    days: int | None = None,
    filters: LineFilters = NO_LINE_FILTERS,
) -> DataFrame:
    """Rank all vendors by total order amount, regardless of order state."""
    return purchasing.aggregate_spend_by_vendor(
        _load_line_history(spark, data_dir, as_of, days, filters)
    )


def purchase_top_requests(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = QUARTER_DAYS,
    filters: LineFilters = NO_LINE_FILTERS,
) -> DataFrame:
    """Return the ten largest open requests for quotation."""
    return purchasing.get_top_rfqs(
        _load_purchase_documents(spark, data_dir, filters), Period(as_of, days)
    )


def purchase_top_orders(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = QUARTER_DAYS,
    filters: LineFilters = NO_LINE_FILTERS,
) -> DataFrame:
    """Return the forty largest confirmed purchase orders."""
    return purchasing.top_orders(
        _load_purchase_documents(spark, data_dir, filters), Period(as_of, days)
    )


def purchase_late_receipts(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = QUARTER_DAYS,
    filters: LineFilters = NO_LINE_FILTERS,
) -> DataFrame:
    """Return the ten oldest open receipts that are overdue or have a deadline issue. Filters apply to their orders."""
    pickings = _load_purchase_documents(
        spark, data_dir, filters, "stock_picking", "origin"
    )
    return purchasing.get_late_receipts(
        pickings,
        load_bronze_tables(spark, data_dir)["stock_picking_type"],
        Period(as_of, days),
    )


def invoice_rankings(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = QUARTER_DAYS,
    filters: LineFilters = NO_LINE_FILTERS,
) -> DataFrame:
    """Return the top ten categories, countries, products and salespeople by invoiced revenue."""
    return invoicing.rankings(*_lines(spark, data_dir, Period(as_of, days), filters))


def invoice_scorecard(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = QUARTER_DAYS,
    filters: LineFilters = NO_LINE_FILTERS,
) -> DataFrame:
    """Compute the invoiced amount, invoice count, average invoice value and unpaid amount."""
    return invoicing.scorecard(*_lines(spark, data_dir, Period(as_of, days), filters))


def invoice_monthly_series(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    days: int | None = None,
    filters: LineFilters = NO_LINE_FILTERS,
) -> DataFrame:
    """Aggregate invoiced revenue by month, net of refunds."""
    lines = _load_line_history(spark, data_dir, as_of, days, filters)
    return widgets.aggregate_monthly_amounts(
        invoicing.filter_invoiced_lines(lines), "revenue"
    )


def invoice_top_list(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = QUARTER_DAYS,
    filters: LineFilters = NO_LINE_FILTERS,
) -> DataFrame:
    """Return the ten largest customer invoices."""
    return invoicing.get_top_invoices(
        *_lines(spark, data_dir, Period(as_of, days), NO_LINE_FILTERS), filters
    )


def days_sales_outstanding(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute days sales outstanding for the year of ``as_of``, with the underlying ledger balances."""
    return invoicing.days_sales_outstanding(
        load_report_lines(spark, data_dir), as_of.year
    )


def inventory_rankings(
    spark: SparkSession, data_dir: str, filters: StockFilters = NO_STOCK_FILTERS
) -> DataFrame:
    """Return the top internal locations, products and lots by quantity on hand, with reserved quantities."""
    return inventory.compute_rankings(_load_stock(spark, data_dir, filters))


def inventory_by_location(
    spark: SparkSession, data_dir: str, filters: StockFilters = NO_STOCK_FILTERS
) -> DataFrame:
    """Aggregate stock on hand by internal location."""
    return inventory.aggregate_stock_by_location(_load_stock(spark, data_dir, filters))


def inventory_value(
    spark: SparkSession,
    data_dir: str,
    product_ids: Sequence[int] = (),
    location_ids: Sequence[int] = (),
    lot_names: Sequence[str] = (),
) -> DataFrame:
    """Compute the total value of stockable products across all valuation layers."""
    return inventory.total_value(
        load_bronze_tables(spark, data_dir), product_ids, location_ids, lot_names
    )


def inventory_value_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inventory value for each individual product, location or lot filter value."""
    return inventory.aggregate_value_by_dimension(load_bronze_tables(spark, data_dir))
