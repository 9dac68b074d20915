"""Metrics for the inventory dashboard."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse.dashboards import widgets
from tallyhouse.functions.cells import (
    integer,
    is_non_empty,
    lenient_integer,
    number,
    raw,
)
from tallyhouse.functions.measures import rounded_sum, ratio, total
from tallyhouse.operators.joins import semi_join, lookup_join
from tallyhouse.operators.ranking import descending_sort_keys, with_row_number
from tallyhouse.operators.reading import ColumnSpecs, drop_nulls, parse_columns
from tallyhouse.sources import Tables

DIMENSIONS = {"location": "location_id", "product": "product_id", "lot": "lot_id"}
TOP_LOTS = 9

_VARIANT_COLUMNS: ColumnSpecs = {
    "product_id": (integer, "id"),
    "template_id": (integer, "product_tmpl_id"),
}
_VALUATION_LAYER_COLUMNS: ColumnSpecs = {
    "product_id": (integer, "product_id"),
    "move_id": (lenient_integer, "stock_move_id"),
    "value": (number, "value"),
}
_MOVE_LOCATION_COLUMNS: ColumnSpecs = {
    "move_id": (integer, "id"),
    "member": (integer, "location_dest_id"),
}
_MOVE_LOT_COLUMNS: ColumnSpecs = {
    "move_id": (integer, "move_id"),
    "member": (raw, "lot_name"),
}


def compute_rankings(stock: DataFrame) -> DataFrame:
    """Rank the top locations, products and lots by quantity on hand. The lot ranking excludes null lots."""
    members = widgets.unpivot_dimensions(
        stock, DIMENSIONS, null_members=["location", "product"]
    )
    measures = {name: rounded_sum(name) for name in ("quantity", "reserved_quantity")}
    top_members = widgets.rank_top_members(members, measures, by="quantity")
    return top_members.filter(
        (col("dimension") != "lot") | (col("position") <= TOP_LOTS)
    )


def aggregate_stock_by_location(stock: DataFrame) -> DataFrame:
    """Return each location's quantity on hand, share of the total and rank."""
    quantities = stock.groupBy(col("location_id").alias("id_lokasi")).agg(
        rounded_sum("quantity").alias("quantity")
    )
    locations = with_row_number(
        quantities, descending_sort_keys("quantity", "id_lokasi")
    )
    total_quantity = locations.select(rounded_sum("quantity")).scalar()
    return locations.select(
        "id_lokasi",
        "quantity",
        ratio("quantity", total_quantity).alias("share"),
        col("position").cast("int"),
    )


def total_value(
    bronze: Tables,
    products: Sequence[int] = (),
    locations: Sequence[int] = (),
    lots: Sequence[str] = (),
) -> DataFrame:
    """Return the count and total value of valuation layers for stockable products. Empty filters are ignored."""
    layers = _layers(bronze)
    if products:
        layers = layers.filter(col("product_id").isin(*products))
    if locations:
        layers = semi_join(
            layers,
            _parse_move_locations(bronze).filter(col("member").isin(*locations)),
            "move_id",
        )
    if lots:
        layers = semi_join(
            layers,
            _parse_move_lots(bronze).filter(col("member").isin(*lots)),
            "move_id",
        )
    return _filter_stockable(bronze, _aggregate_layers(layers, "product_id")).agg(
        *_valuation_aggregates()
    )


def aggregate_value_by_dimension(bronze: Tables) -> DataFrame:
    """Compute :func:`total_value` for each product, location and lot.

    A valuation layer counts once for each distinct location and lot of its move. Layers are pre-aggregated
    per move to avoid join fan-out when a move has many layers and many lots.
    """
    layers = _layers(bronze)
    product_totals = _filter_stockable(bronze, _aggregate_layers(layers, "product_id"))
    move_totals = _aggregate_layers(
        _filter_stockable(bronze, drop_nulls(layers, ["move_id"])), "move_id"
    )
    move_dimensions = (
        _parse_move_locations(bronze)
        .select("move_id", *_dimension_columns("location", "member"))
        .unionByName(
            _parse_move_lots(bronze).select(
                "move_id", *_dimension_columns("lot", "member")
            )
        )
        .distinct()
    )
    return (
        product_totals.select(
            *_dimension_columns("product", "product_id"), "layers", "value"
        )
        .unionByName(
            lookup_join(move_dimensions, move_totals, "move_id").drop("move_id")
        )
        .groupBy("dimension", "member")
        .agg(*_valuation_aggregates())
    )


def _layers(bronze: Tables) -> DataFrame:
    return parse_columns(
        bronze["stock_valuation_layer"].filter(is_non_empty("id")),
        _VALUATION_LAYER_COLUMNS,
        required=["product_id"],
    )


def _aggregate_layers(layers: DataFrame, group_key: str) -> DataFrame:
    return layers.groupBy(group_key).agg(
        count("*").alias("layers"), F.sum("value").alias("value")
    )


def _filter_stockable(bronze: Tables, df: DataFrame) -> DataFrame:
    """Filter ``df`` to stockable products, excluding consumables and services."""
    templates = (
        bronze["product_template"]
        .filter(col("type") == "product")
        .select(integer("id").alias("template_id"))
    )
    variants = parse_columns(
        bronze["product_product"], _VARIANT_COLUMNS, required=list(_VARIANT_COLUMNS)
    )
    return semi_join(df, semi_join(variants, templates, "template_id"), "product_id")


def _valuation_aggregates() -> list[Column]:
    return [total("layers").alias("layers"), rounded_sum("value").alias("total_value")]


def _dimension_columns(dimension: str, column: str) -> list[Column]:
    return [
        lit(dimension).alias("dimension"),
        col(column).cast("string").alias("member"),
    ]


def _parse_move_locations(bronze: Tables) -> DataFrame:
    return parse_columns(
        bronze["stock_move"],
        _MOVE_LOCATION_COLUMNS,
        required=list(_MOVE_LOCATION_COLUMNS),
    )


def _parse_move_lots(bronze: Tables) -> DataFrame:
    return parse_columns(
        bronze["stock_move_line"].filter(is_non_empty("lot_name")),
        _MOVE_LOT_COLUMNS,
        required=["move_id"],
    )
