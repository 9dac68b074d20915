"""Projected stock levels from stock on hand and open receipts and deliveries."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, lit, when

from tallyhouse.functions.cells import (
    date_of_time,
    integer,
    equals_ignore_case,
    lenient_integer,
    number,
    raw,
    time,
)
from tallyhouse.functions.measures import total
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.reading import ColumnSpecs, parse_columns
from tallyhouse.operators.versions import max_per_key

# ERP states for moves that are planned but not yet done.
OPEN_STATES = ("assigned", "waiting", "confirmed")

_DIRECTIONS = ("incoming", "outgoing")

# Deduplicate by latest update time. The raw columns act as deterministic tie-breakers.
_VERSION_COLUMNS: ColumnSpecs = {
    "move_id": (integer, "id"),
    "updated_at": (time, "write_date"),
    **{
        name: (raw, name)
        for name in ("state", "date", "product_id", "picking_type_id", "product_qty")
    },
}
_MOVE_COLUMNS: ColumnSpecs = {
    "id_produk": (integer, "product_id"),
    "quantity": (number, "product_qty"),
    "planned_on": (date_of_time, "date"),
    "type_id": (lenient_integer, "picking_type_id"),
}


def get_open_moves(raw_moves: DataFrame, picking_types: DataFrame) -> DataFrame:
    """Return the moves whose latest version is open, typed and flagged as ``incoming`` or ``outgoing``."""
    key, *order_cols = _VERSION_COLUMNS
    latest_moves = max_per_key(
        parse_columns(raw_moves, _VERSION_COLUMNS, required=[key]), [key], order_cols
    )
    open_moves = latest_moves.filter(
        reduce(or_, (equals_ignore_case("state", state) for state in OPEN_STATES))
    )
    type_flags = picking_types.groupBy(integer("id").alias("type_id")).agg(
        *(
            bool_or(equals_ignore_case("code", direction)).alias(direction)
            for direction in _DIRECTIONS
        )
    )
    return lookup_join(
        parse_columns(open_moves, _MOVE_COLUMNS, list(_MOVE_COLUMNS)),
        type_flags.filter("incoming OR outgoing"),
        "type_id",
    )


def project_stock(
    stock: DataFrame, open_moves: DataFrame, first_day: date
) -> DataFrame:
    """Project each product's closing stock for every day with moves from :func:`get_open_moves`.

    Overdue moves are assigned to ``first_day``. Moves are pre-aggregated so the running total
    processes one row per product and day.
    """
    daily_totals = open_moves.groupBy(
        "id_produk", greatest("planned_on", lit(first_day)).alias("due_date")
    ).agg(
        *(
            total(when(col(direction), col("quantity"))).alias(f"{direction}_qty")
            for direction in _DIRECTIONS
        )
    )
    on_hand = stock.groupBy(col("product_id").alias("id_produk")).agg(
        F.sum("quantity").alias("on_hand")
    )
    running_window = Window.partitionBy("id_produk").orderBy("due_date")
    projected_qty = col("on_hand") + F.sum(
        col("incoming_qty") - col("outgoing_qty")
    ).over(running_window)
    quantity_cols = ("on_hand", "incoming_qty", "outgoing_qty", "projected_qty")
    return (
        daily_totals.join(on_hand, "id_produk", "left")
        .fillna({"on_hand": 0.0})
        .withColumn("projected_qty", projected_qty)
        .select(
            "id_produk",
            "due_date",
            *(F.round(name, 2).alias(name) for name in quantity_cols),
        )
        .withColumn("is_short", col("projected_qty") < 0)
    )
