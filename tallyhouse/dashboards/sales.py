"""Metrics and rankings for the sales dashboard."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from tallyhouse.dashboards import widgets
from tallyhouse.dashboards.widgets import (
    ORDER_DETAIL_COLUMNS,
    ORDER_NAME_COLUMNS,
    TOP_N,
    PeriodTotal,
)
from tallyhouse.functions.cells import is_non_empty, number, raw, time
from tallyhouse.functions.measures import ratio, total
from tallyhouse.functions.periods import Period
from tallyhouse.operators.ranking import descending_sort_keys, top_n
from tallyhouse.operators.reading import parse_columns

# ERP sales order states excluded from revenue: open quotations and cancelled orders.
QUOTATION_STATES = ("draft", "sent")
UNCONFIRMED_STATES = (*QUOTATION_STATES, "cancel")

# Maps each ranking dimension to its report line column.
DIMENSIONS = {
    "category": "category",
    "customer": "partner_id",
    "country": "country",
    "product": "product_id",
    "team": "team",
    "salesperson": "user_id",
    "source": "utm_source",
    "medium": "utm_medium",
}


def filter_sales_lines(lines: DataFrame) -> DataFrame:
    """Return the report lines for quotations and sales orders."""
    return lines.filter(col("model") == "sale")


def filter_confirmed_lines(lines: DataFrame) -> DataFrame:
    """Return the confirmed sales lines, which count toward revenue."""
    return filter_sales_lines(lines).filter(~col("state").isin(*UNCONFIRMED_STATES))


def rankings(lines: DataFrame, period: Period) -> DataFrame:
    """Return the top members of each sales dimension by revenue."""
    unpivoted = widgets.unpivot_dimensions(
        filter_confirmed_lines(lines).filter(period.holds("doc_date")), DIMENSIONS
    )
    measures = {
        "orders": count_distinct("doc_name"),
        "revenue": total("price_subtotal"),
    }
    return widgets.rank_top_members(unpivoted, measures, by="revenue")


def get_top_customers(lines: DataFrame) -> DataFrame:
    """Return the top customers by revenue."""
    customer_totals = (
        filter_confirmed_lines(lines)
        .filter(col("partner_id").isNotNull())
        .groupBy("partner_id")
        .agg(
            count_distinct("doc_name").alias("orders"),
            total("price_subtotal").alias("revenue"),
        )
    )
    return top_n(customer_totals, descending_sort_keys("revenue", "partner_id"), TOP_N)


def scorecard(lines: DataFrame, period: Period) -> DataFrame:
    """Compare quotations, orders, revenue and average order value with the previous period.

    The scorecard tracks active business, so orders in the ``done`` state are excluded.
    """
    is_order = col("state") == "sale"
    documents = (
        widgets.filter_current_and_previous_period(filter_sales_lines(lines), period)
        .filter(col("state").isin(*QUOTATION_STATES, "sale"))
        .groupBy("is_current", "state", "doc_name")
        .agg(F.sum(when(is_order, col("price_subtotal"))).alias("revenue"))
        .withColumns(
            {"orders": is_order.cast("int"), "quotations": (~is_order).cast("int")}
        )
    )
    return widgets.scorecard(documents, _build_metrics)


def top_quotations(orders: DataFrame, period: Period) -> DataFrame:
    """Return the largest open quotations from the raw ``orders``."""
    quotations = orders.filter(col("state").isin(*QUOTATION_STATES))
    parsed = widgets.parse_orders_in_period(
        quotations, period, {**ORDER_NAME_COLUMNS, **ORDER_DETAIL_COLUMNS}
    )
    return top_n(
        parsed,
        descending_sort_keys(
            "amount_untaxed", "order_id", "name", "partner_id", "user_id"
        ),
        TOP_N,
    )


def top_orders(orders: DataFrame, period: Period) -> DataFrame:
    """Return the largest confirmed orders from the raw ``orders``."""
    columns = {
        **ORDER_NAME_COLUMNS,
        **ORDER_DETAIL_COLUMNS,
        "invoice_status": (raw, "invoice_status"),
    }
    sort_keys = descending_sort_keys(
        "amount_untaxed", "invoice_status", "order_id", "name", "partner_id", "user_id"
    )
    return top_n(
        widgets.parse_orders_in_period(orders.filter(_is_confirmed()), period, columns),
        sort_keys,
        TOP_N,
    )


def get_confirmed_orders(orders: DataFrame) -> DataFrame:
    """Return all confirmed orders from the raw ``orders``, with order date and total untaxed amount."""
    columns = {
        **ORDER_NAME_COLUMNS,
        "date_order": (time, "date_order"),
        "amount_untaxed": (number, "amount_untaxed"),
    }
    return parse_columns(orders.filter(is_non_empty("id") & _is_confirmed()), columns)


def _is_confirmed() -> Column:
    return is_non_empty("state") & ~col("state").isin(*UNCONFIRMED_STATES)


def _build_metrics(total_of: PeriodTotal) -> Mapping[str, Column]:
    orders = total_of("orders")
    revenue = total_of("revenue")
    return {
        "quotations": total_of("quotations"),
        "orders": orders,
        "revenue": revenue,
        "average_order": ratio(revenue, orders),
    }
