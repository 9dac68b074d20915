"""Metrics for the purchase and vendor dashboards."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    count_distinct,
    lit,
    signum,
    try_divide,
    when,
)

from tallyhouse.dashboards import widgets
from tallyhouse.dashboards.widgets import (
    ORDER_DETAIL_COLUMNS,
    ORDER_NAME_COLUMNS,
    TOP_N,
    PeriodTotal,
)
from tallyhouse.functions.cells import integer, is_non_empty, lenient_integer, raw, time
from tallyhouse.functions.measures import ratio, total
from tallyhouse.functions.periods import (
    SECONDS_PER_DAY,
    Period,
    start_of_day,
    seconds_between,
)
from tallyhouse.operators.joins import semi_join
from tallyhouse.operators.ranking import (
    ascending,
    descending_sort_keys,
    top_n,
    with_row_number,
)
from tallyhouse.operators.reading import ColumnSpecs, parse_columns

# ERP purchase order and transfer states, grouped for the dashboard metrics.
CONFIRMED_STATES = ("purchase", "done")
RFQ_STATES = ("draft", "sent", "to approve")
UNCOMMITTED_STATES = ("draft", "sent", "cancel")
OPEN_TRANSFER_STATES = ("assigned", "waiting", "confirmed")

TOP_ORDERS = 40

# Maps each ranking dimension to its report line column.
DIMENSIONS = {
    "country": "country",
    "vendor": "partner_id",
    "category": "category",
    "product": "product_id",
    "buyer": "user_id",
}

_LEAD_TIME_COLUMNS = ("days_to_receive", "days_to_confirm")

_RECEIPT_COLUMNS: ColumnSpecs = {
    "id_picking": (integer, "id"),
    "name": (raw, "name"),
    "picking_date": (time, "date"),
    "scheduled_at": (time, "scheduled_date"),
    "partner_id": (lenient_integer, "partner_id"),
    "user_id": (lenient_integer, "user_id"),
}


def filter_purchase_lines(lines: DataFrame) -> DataFrame:
    """Filter report lines to requests for quotation and purchase orders."""
    return lines.filter(col("model") == "purchase")


def filter_confirmed_lines(lines: DataFrame) -> DataFrame:
    """Filter report lines to confirmed purchase orders."""
    return filter_purchase_lines(lines).filter(col("state").isin(*CONFIRMED_STATES))


def filter_committed_lines(lines: DataFrame) -> DataFrame:
    """Filter report lines to committed orders for the spend chart, including orders awaiting approval."""
    return filter_purchase_lines(lines).filter(~col("state").isin(*UNCOMMITTED_STATES))


def rankings(lines: DataFrame, period: Period) -> DataFrame:
    """Rank the top members of each purchasing dimension by spend."""
    members = widgets.unpivot_dimensions(
        filter_confirmed_lines(lines).filter(period.holds("doc_date")),
        DIMENSIONS,
        ["vendor"],
    )
    measures = {
        "orders": count_distinct("doc_name"),
        "qty_ordered": total("quantity"),
        "untaxed_total": total("price_subtotal"),
    }
    return widgets.rank_top_members(members, measures, by="untaxed_total")


def aggregate_spend_by_vendor(lines: DataFrame) -> DataFrame:
    """Return each vendor's untaxed total and rank, including orders in any state."""
    vendor_totals = (
        filter_purchase_lines(lines)
        .groupBy("partner_id")
        .agg(total("price_subtotal").alias("untaxed_total"))
    )
    return with_row_number(
        vendor_totals, descending_sort_keys("untaxed_total", "partner_id")
    )


def scorecard(lines: DataFrame, period: Period) -> DataFrame:
    """Compare spend, volume and lead times with the previous period. Lead times get a label such as '19 days'."""
    seconds_to_receive = seconds_between("doc_date", "date_planned")
    seconds_to_confirm = seconds_between("doc_date", "date_approve")
    order_totals = (
        widgets.filter_current_and_previous_period(
            filter_confirmed_lines(lines), period
        )
        .groupBy("is_current", "doc_name")
        .agg(
            lit(1).alias("orders"),
            count("*").alias("lines"),
            F.sum("price_subtotal").alias("amount"),
            F.sum("quantity").alias("quantity"),
            F.sum(seconds_to_receive).alias("seconds_to_receive"),
            count("date_planned").alias("planned_lines"),
            F.sum(seconds_to_confirm).alias("seconds_to_confirm"),
            count("date_approve").alias("approved_lines"),
        )
    )
    label = concat(col("current_value").cast("bigint"), lit(" days"))
    return widgets.scorecard(order_totals, _build_metrics).withColumn(
        "label", when(col("metric").isin(*_LEAD_TIME_COLUMNS), label)
    )


def get_top_rfqs(orders: DataFrame, period: Period) -> DataFrame:
    """Return the top open requests for quotation by untaxed amount from the raw ``orders``."""
    columns = {
        **ORDER_NAME_COLUMNS,
        "create_date": (time, "create_date"),
        **ORDER_DETAIL_COLUMNS,
    }
    rfqs = widgets.parse_orders_in_period(
        orders.filter(col("state").isin(*RFQ_STATES)), period, columns
    )
    sort_keys = descending_sort_keys(
        "amount_untaxed", "order_id", "name", "partner_id", "user_id", "create_date"
    )
    return top_n(rfqs, sort_keys, TOP_N)


def top_orders(orders: DataFrame, period: Period) -> DataFrame:
    """Return the top confirmed orders by untaxed amount from the raw ``orders``."""
    columns = {
        **ORDER_NAME_COLUMNS,
        "date_approve": (time, "date_approve"),
        "origin": (raw, "origin"),
        **ORDER_DETAIL_COLUMNS,
    }
    confirmed_orders = widgets.parse_orders_in_period(
        orders.filter(col("state").isin(*CONFIRMED_STATES)), period, columns
    )
    sort_keys = descending_sort_keys(
        "amount_untaxed",
        "order_id",
        "name",
        "partner_id",
        "user_id",
        "date_approve",
        "origin",
    )
    return top_n(confirmed_orders, sort_keys, TOP_ORDERS)


def get_late_receipts(
    pickings: DataFrame, picking_types: DataFrame, period: Period
) -> DataFrame:
    """Return the oldest open receipts in ``period`` that were due before its last day or have a deadline issue flag."""
    cutoff = start_of_day(period.as_of)
    is_late = (
        (col("has_deadline_issue") == "True")
        | (time("scheduled_date") < cutoff)
        | (time("date_deadline") < cutoff)
    )
    is_open = col("state").isin(*OPEN_TRANSFER_STATES)
    late_pickings = pickings.filter(
        is_non_empty("id") & is_open & period.holds_text("scheduled_date") & is_late
    )
    transfers = parse_columns(
        late_pickings, {"type_id": (integer, "picking_type_id"), **_RECEIPT_COLUMNS}
    )
    incoming_types = picking_types.filter(col("code") == "incoming").select(
        integer("id").alias("type_id")
    )
    sort_keys = ascending(
        "picking_date", "id_picking", "name", "scheduled_at", "partner_id", "user_id"
    )
    return top_n(
        semi_join(transfers, incoming_types, "type_id").drop("type_id"),
        sort_keys,
        TOP_N,
    )


def _build_metrics(total_of: PeriodTotal) -> Mapping[str, Column]:
    amount = total_of("amount")
    order_count = total_of("orders")
    return {
        "amount": amount,
        "orders": order_count,
        "average_order": ratio(amount, order_count),
        "quantity": total_of("quantity"),
        "lines": total_of("lines"),
        "days_to_receive": _mean_days_rounded_up(
            total_of("seconds_to_receive"), total_of("planned_lines")
        ),
        "days_to_confirm": _mean_days_rounded_up(
            total_of("seconds_to_confirm"), total_of("approved_lines")
        ),
    }


def _mean_days_rounded_up(total_seconds: Column, line_count: Column) -> Column:
    """Return the mean in whole days, rounded away from zero. Decimals keep exactly n days from rounding to n + 1."""
    days = try_divide(total_seconds, line_count * SECONDS_PER_DAY)
    return signum(days) * ceil(F.abs(days))
