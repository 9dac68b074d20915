"""Purchase orders joined to their receipts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tallyhouse.functions.cells import integer, is_non_empty, text, time
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.reading import ColumnSpecs, parse_columns

_ORDER_COLUMNS: ColumnSpecs = {
    "id_purchase": (integer, "id"),
    "nomor_po": (text, "name"),
    "id_vendor": (integer, "partner_id"),
    "status_po": (text, "state"),
    "po_date_order": (time, "date_order"),
    "po_date_planned": (time, "date_planned"),
}


def orders_with_receipts(purchase_orders: DataFrame, pickings: DataFrame) -> DataFrame:
    """Return each distinct purchase order with its receipts' earliest scheduled date, latest completion date and count.

    A receipt is any transfer whose ``origin`` exactly matches the order's name. The count covers every
    matching pair of order and transfer rows, including duplicates. To avoid join fan-out, both sides
    are pre-aggregated and their counts multiplied.
    """
    orders = (
        parse_columns(
            purchase_orders.filter(is_non_empty("id")),
            _ORDER_COLUMNS,
            required=["po_date_order", "po_date_planned"],
        )
        .groupBy(*_ORDER_COLUMNS)
        .agg(count("*").alias("copies"))
    )
    receipts = (
        pickings.filter(is_non_empty("origin"))
        .groupBy(col("origin").alias("nomor_po"))
        .agg(
            F.min(time("scheduled_date")).alias("receipt_scheduled_min"),
            F.max(time("date_done")).alias("receipt_done_max"),
            count_if(is_non_empty("id")).alias("documents"),
        )
    )
    return lookup_join(orders, receipts, "nomor_po", "left").selectExpr(
        *_ORDER_COLUMNS,
        "receipt_scheduled_min",
        "receipt_done_max",
        "copies * coalesce(documents, 0) AS receipt_docs_count"
    )
