"""Monthly features of each product's outgoing movements.

A move line is a sale if it is done and its move belongs to a done transfer of an outgoing type.
The extracts contain duplicate rows and ids, and a line counts once per join match across those four
tables. A direct join would fan out on the duplicates, so transfers and moves are pre-aggregated to one
row per id with a match count, which is used as the weight when aggregating lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, date_sub, expr, try_divide

from tallyhouse.functions.cells import (
    date_of_time,
    is_non_empty,
    equals_ignore_case,
    lenient_integer,
    number,
    padded_integer,
)
from tallyhouse.functions.periods import days_to_next_month, truncate_to_month
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.reading import ColumnSpecs, drop_nulls, parse_columns
from tallyhouse.sources import Tables

PRODUCT_MONTH = ["id_produk", "periode_bulan"]

FREQUENCY = "frekuensi_transaksi"
TOTAL_QTY = "total_qty_terjual_keluar"
MEAN_QTY = "rata2_qty_per_transaksi"
MAX_QTY = "max_qty_per_transaksi"
IDLE_DAYS = "jeda_hari_dari_transaksi_terakhir"
METRICS = (FREQUENCY, TOTAL_QTY, MEAN_QTY, MAX_QTY, IDLE_DAYS)
FEATURE_SCHEMA = (
    f"id_produk bigint, periode_bulan date, {FREQUENCY} bigint, {TOTAL_QTY} double, {MEAN_QTY} double, "
    f"{MAX_QTY} double, {IDLE_DAYS} int"
)

# Tables used to determine whether a move is a delivery.
DELIVERY_TABLES = ("stock_move", "stock_picking", "stock_picking_type")

# Sentinel for a move's missing or unparseable transfer id.
NO_PICKING = -1

_PICKING_TYPE_COLUMNS: ColumnSpecs = {"type_id": (padded_integer, "id")}
_PICKING_COLUMNS: ColumnSpecs = {
    "picking_id": (padded_integer, "id"),
    "type_id": (padded_integer, "picking_type_id"),
}
_MOVE_COLUMNS: ColumnSpecs = {
    "move_id": (padded_integer, "id"),
    "picking_id": (lenient_integer, "picking_id"),
}
_LINE_COLUMNS: ColumnSpecs = {
    "move_id": (padded_integer, "move_id"),
    "id_produk": (padded_integer, "product_id"),
    "moved_on": (date_of_time, "date"),
    "quantity": (number, "quantity"),
}


def movement_features(
    lines: DataFrame, moves: DataFrame, pickings: DataFrame, picking_types: DataFrame
) -> DataFrame:
    """Compute frequency, quantity and recency features for each product and month with a sale."""
    return totals_to_features(
        aggregate_monthly_totals(
            get_outgoing_lines(lines, delivered_moves(moves, pickings, picking_types))
        )
    )


def delivered_moves(
    moves: DataFrame, pickings: DataFrame, picking_types: DataFrame
) -> DataFrame:
    """Return ``(move_id, weight)`` for each move of a completed delivery; the weight is its join match count."""
    # Moves without a transfer share one join key and would skew the join, so keep them only if a transfer has the sentinel id.
    negative_id_candidates = pickings.filter(col("id").contains("-"))
    sentinel_pickings = parse_columns(negative_id_candidates, _PICKING_COLUMNS).filter(
        col("picking_id") == NO_PICKING
    )
    links = move_links(moves).filter(
        (col("picking_id") != NO_PICKING) | sentinel_pickings.exists()
    )
    return sum_move_weights(
        lookup_join(
            links, get_completed_deliveries(pickings, picking_types), "picking_id"
        )
    )


def move_links(moves: DataFrame) -> DataFrame:
    """Return ``(move_id, picking_id)`` for each raw move with a parseable id."""
    links = parse_columns(moves, _MOVE_COLUMNS).fillna({"picking_id": NO_PICKING})
    return drop_nulls(links, list(_MOVE_COLUMNS))


def get_completed_deliveries(
    pickings: DataFrame, picking_types: DataFrame
) -> DataFrame:
    """Return ``(picking_id, weight)`` for each done transfer of an outgoing type."""
    outgoing_types = parse_columns(
        picking_types.filter(equals_ignore_case("code", "outgoing")),
        _PICKING_TYPE_COLUMNS,
    )
    done_pickings = parse_columns(
        pickings.filter(equals_ignore_case("state", "done")),
        _PICKING_COLUMNS,
        required=list(_PICKING_COLUMNS),
    )
    return (
        done_pickings.join(outgoing_types, "type_id")
        .groupBy("picking_id")
        .agg(count("*").alias("weight"))
    )


def sum_move_weights(weighted_moves: DataFrame) -> DataFrame:
    """Sum ``weight`` by ``move_id``."""
    return weighted_moves.groupBy("move_id").agg(F.sum("weight").alias("weight"))


def delivered_moves_from_bronze(bronze: Tables) -> DataFrame:
    """Apply :func:`delivered_moves` to the bronze tables named in ``DELIVERY_TABLES``."""
    return delivered_moves(*(bronze[name] for name in DELIVERY_TABLES))


def get_outgoing_lines(lines: DataFrame, move_weights: DataFrame) -> DataFrame:
    """Parse raw move lines and return those that count as sales, each with its weight."""
    return join_delivered_moves(parse_done_lines(lines), move_weights)


def parse_done_lines(lines: DataFrame) -> DataFrame:
    """Parse raw move lines, keeping those that are done and have a move, a product and a date."""
    done_lines = lines.filter(is_non_empty("id") & equals_ignore_case("state", "done"))
    return parse_columns(
        done_lines, _LINE_COLUMNS, required=["move_id", "id_produk", "moved_on"]
    )


def join_delivered_moves(
    done_lines: DataFrame, move_weights: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join the output of :func:`parse_done_lines` to delivered moves, adding the month and the move's weight."""
    return lookup_join(done_lines, move_weights, "move_id").select(
        "id_produk",
        truncate_to_month("moved_on").alias("periode_bulan"),
        "move_id",
        "moved_on",
        "quantity",
        "weight",
        *extra_columns,
    )


def aggregate_monthly_totals(
    outgoing_lines: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Compute sums and maxima per product and month. Use :func:`merge_totals_exprs` to merge totals across batches."""
    return outgoing_lines.groupBy(*PRODUCT_MONTH).agg(
        F.sum("weight").alias("lines"),
        expr("sum(IF(quantity IS NULL, 0, weight)) AS measured_lines"),
        expr("sum(quantity * weight) AS quantity"),
        F.max("quantity").alias("max_quantity"),
        F.max("moved_on").alias("last_moved_on"),
        *extra_aggs,
    )


def merge_totals_exprs() -> list[Column]:
    """Return the aggregate expressions that merge partial results of :func:`aggregate_monthly_totals`."""
    return [
        *(F.sum(name).alias(name) for name in ("lines", "measured_lines", "quantity")),
        *(F.max(name).alias(name) for name in ("max_quantity", "last_moved_on")),
    ]


def totals_to_features(totals: DataFrame, *extra_columns: str) -> DataFrame:
    """Derive features from :func:`aggregate_monthly_totals`. Lines with a null quantity count toward frequency, not quantity metrics."""
    return totals.select(
        *PRODUCT_MONTH,
        col("lines").alias(FREQUENCY),
        col("quantity").alias(TOTAL_QTY),
        try_divide("quantity", "measured_lines").alias(MEAN_QTY),
        col("max_quantity").alias(MAX_QTY),
        days_to_next_month("last_moved_on", "periode_bulan").alias(IDLE_DAYS),
        *extra_columns,
    )


def features_to_totals(features: DataFrame, *extra_columns: str) -> DataFrame:
    """Invert :func:`totals_to_features`. The input must include the ``measured_lines`` column."""
    return features.select(
        *PRODUCT_MONTH,
        col(FREQUENCY).alias("lines"),
        "measured_lines",
        col(TOTAL_QTY).alias("quantity"),
        col(MAX_QTY).alias("max_quantity"),
        last_movement_date().alias("last_moved_on"),
        *extra_columns,
    )


def last_movement_date() -> Column:
    """Derive the date of the latest movement from a feature row."""
    return date_sub(add_months("periode_bulan", 1), col(IDLE_DAYS))
