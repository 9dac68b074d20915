"""Storing the dashboards' figures, so that a BI tool reads finished tables and never scans the facts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.dashboards import queries as figures
from tallyhouse.dashboards.filters import LineFilters, StockFilters
from tallyhouse.dashboards.pages import with_labels
from tallyhouse.inputs import load_bronze_tables
from tallyhouse.jobs import Job, accepts_parameter
from tallyhouse.session import run_concurrently, create_small_df
from tallyhouse.silver.report_lines import REPORT_LINES, store_report_lines
from tallyhouse.sources import Tables
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.warehouse import Layer, Warehouse

DASHBOARDS: dict[str, Sequence[Job]] = {
    "sales": (
        figures.sales_scorecard,
        figures.sales_monthly_series,
        figures.sales_rankings,
        figures.sales_top_quotations,
        figures.sales_top_orders,
    ),
    "product": (
        figures.product_best_sellers,
        figures.product_sales_bars,
        figures.product_rankings,
    ),
    "purchase": (
        figures.purchase_scorecard,
        figures.purchase_monthly_series,
        figures.purchase_rankings,
        figures.purchase_top_requests,
        figures.purchase_top_orders,
        figures.purchase_late_receipts,
    ),
    "vendor": (
        figures.purchase_scorecard,
        figures.purchase_spend_by_vendor,
        figures.purchase_rankings,
        figures.purchase_top_orders,
    ),
    "invoicing": (
        figures.invoice_scorecard,
        figures.days_sales_outstanding,
        figures.invoice_monthly_series,
        figures.invoice_rankings,
        figures.invoice_top_list,
    ),
    "inventory": (
        figures.inventory_value,
        figures.inventory_by_location,
        figures.inventory_rankings,
    ),
}


def publish_dashboards(
    data_dir: str,
    gold: Layer,
    dashboards: Sequence[str],
    as_of: date | None,
    days: int | None,
    filters: LineFilters,
) -> DataFrame:
    """Replace one table per figure of ``dashboards``, and report their rows. A shared figure is computed once.

    Rankings and figures by product get a ``label``. Stock has no dates, and of the filters only the product's.
    """
    if unknown := set(dashboards) - set(DASHBOARDS):
        raise ValueError(
            f"Unknown dashboards {sorted(unknown)}; choose from {tuple(DASHBOARDS)}."
        )
    of_lines = {"as_of": as_of, "days": days, "filters": filters}
    of_stock = {
        "filters": StockFilters(product_id=filters.product_id),
        "product_ids": filters.product_id,
    }

    def store(figure: Job) -> int:
        settings = of_stock if figure in DASHBOARDS["inventory"] else of_lines
        chosen = {
            name: value
            for name, value in settings.items()
            if value is not None and accepts_parameter(figure, name)
        }
        rows = with_labels(
            figure(gold.spark, data_dir, **chosen),
            load_bronze_tables(gold.spark, data_dir),
        )
        return gold.replace(figure.__name__, rows).count()

    shown = [
        (dashboard, figure)
        for dashboard in dashboards
        for figure in DASHBOARDS[dashboard]
    ]
    distinct = list(dict.fromkeys(figure for _, figure in shown))
    row_counts = dict(zip(distinct, run_concurrently(gold.spark, store, distinct)))
    report = [
        (dashboard, figure.__name__, row_counts[figure]) for dashboard, figure in shown
    ]
    return create_small_df(
        gold.spark, report, "dashboard string, table_name string, row_count bigint"
    )


def load_inputs(
    data_dir: str, warehouse: Warehouse, tables: Sequence[str]
) -> tuple[Layer, Tables]:
    """The layer with the report lines, and the ERP's ``tables``, as a warehouse holds them.

    That is the warehouse in ``data_dir``, if there is one. Extracts are first copied to ``warehouse``
    as they are, beside the report lines: unlike bronze, that keeps null apart from the empty string.
    """
    if found := Warehouse.find(warehouse.spark, data_dir):
        return found.silver, {
            name: (found.bronze if name in found.bronze else found.silver)[name]
            for name in tables
        }
    extracts = Extracts(warehouse.spark, data_dir, all_columns=True)
    silver = warehouse.silver

    def load(name: str) -> None:
        if name == REPORT_LINES:
            store_report_lines(extracts[name], silver)
        else:
            silver.replace(name, extracts[name])

    run_concurrently(warehouse.spark, load, [REPORT_LINES, *tables])
    return silver, silver
