"""Reconciliation of orders against report lines, and of actuals against targets and budgets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tallyhouse.functions.cells import integer, is_non_empty, number, raw, text, time
from tallyhouse.functions.measures import total
from tallyhouse.functions.periods import truncate_to_month
from tallyhouse.kpi.monthly import (
    CONFIRMED_PURCHASE_STATES,
    CONFIRMED_SALE_STATES,
    sum_confirmed_by_month,
)
from tallyhouse.operators.reading import ColumnSpecs, parse_columns
from tallyhouse.operators.versions import max_per_key
from tallyhouse.quality.rules import plan_amounts
from tallyhouse.sources import Tables

# Maps a report line's model to its order table.
ORDER_TABLES = {"sale": "sale_order", "purchase": "purchase_order"}

AMOUNT_TOLERANCE = 0.005

# Ordering columns used to select the latest version of an order.
_VERSION_COLUMNS: ColumnSpecs = {
    "updated_at": (time, "write_date"),
    "order_amount": (number, "amount_untaxed"),
    "doc_name": (text, "name"),
}


def find_order_mismatches(bronze: Tables, report_lines: DataFrame) -> DataFrame:
    """Return order numbers whose latest untaxed amount doesn't match the sum of their report lines.

    KPIs read the orders and dashboards read the lines, so these mismatches explain discrepancies between them.
    Orders are deduplicated by id, but lines can only be joined on the order number. A number shared by
    several orders can't be reconciled, so it is reported as ``shared_name`` with the sum of those orders.
    """
    join_keys = ["model", "doc_name"]
    sales, purchases = (
        _get_latest_orders(bronze[table]).withColumn("model", lit(model))
        for model, table in ORDER_TABLES.items()
    )
    order_totals = (
        sales.unionByName(purchases)
        .groupBy(*join_keys)
        .agg(count("*").alias("orders"), F.sum("order_amount").alias("order_amount"))
    )
    line_totals = (
        report_lines.filter(col("model").isin(*ORDER_TABLES))
        .groupBy(*join_keys)
        .agg(total("price_subtotal").cast("double").alias("lines_amount"))
    )
    problem = (
        when(col("orders").isNull(), "no_order")
        .when(col("orders") > 1, "shared_name")
        .when(col("lines_amount").isNull(), "no_lines")
        .when(col("order_amount").isNull(), "unreadable_amount")
        .when(
            F.abs(col("order_amount") - col("lines_amount")) > AMOUNT_TOLERANCE,
            "amounts_differ",
        )
    )
    return (
        order_totals.join(line_totals, join_keys, "full")
        .select(*join_keys, problem.alias("problem"), "order_amount", "lines_amount")
        .dropna(subset=["problem"])
    )


def _get_latest_orders(orders: DataFrame) -> DataFrame:
    """Return each order's latest version, if it has an order number. Unparseable ids fall back to their raw value."""
    versions = parse_columns(
        orders.filter(is_non_empty("id")),
        {"cell": (raw, "id"), "id": (integer, "id"), **_VERSION_COLUMNS},
    )
    keyed = versions.withColumn("id", coalesce(col("id").cast("string"), "cell"))
    return max_per_key(keyed, ["id"], list(_VERSION_COLUMNS)).dropna(
        subset=["doc_name"]
    )


def find_plan_gaps(silver: Tables) -> DataFrame:
    """Return months with confirmed orders whose target or budget is missing, unusable or conflicting.

    The KPIs omit months with a missing plan, show no ratio for an unusable one, and use the largest
    of any conflicting amounts.
    """
    sales = sum_confirmed_by_month(
        silver["silver_sales"], CONFIRMED_SALE_STATES, "actual"
    )
    purchases = sum_confirmed_by_month(
        silver["silver_purchase"], CONFIRMED_PURCHASE_STATES, "actual"
    )
    actuals = sales.withColumn("plan", lit("target_penjualan")).unionByName(
        purchases.withColumn("plan", lit("alokasi_anggaran"))
    )
    planned = (
        plan_amounts(silver)
        .groupBy(
            col("metric").alias("plan"),
            truncate_to_month("periode_bulan").alias("periode_bulan"),
        )
        .agg(
            count("*").alias("entries"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
    )
    problem = (
        when(col("entries").isNull(), "missing")
        .when(coalesce("highest", lit(0.0)) <= 0, "unusable")
        .when(col("lowest") < col("highest"), "conflicting")
    )
    return (
        actuals.join(planned, ["plan", "periode_bulan"], "left")
        .select(
            "plan",
            "periode_bulan",
            problem.alias("problem"),
            "lowest",
            "highest",
            "actual",
        )
        .dropna(subset=["problem"])
    )
