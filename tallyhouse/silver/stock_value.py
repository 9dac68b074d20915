"""The monthly snapshot of each product's stock value."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, lit

from tallyhouse.functions.periods import truncate_to_month
from tallyhouse.operators.reading import drop_nulls
from tallyhouse.operators.versions import max_per_key

VALUE_COLUMNS = ("periode_bulan", "id_produk", "nilai_stok")

# Layers can have the same millisecond timestamp; break ties by highest id, then highest value.
_PRECEDENCE = ("created_at", "id_valuation_layer", "remaining_value")


def monthly_stock_value(valuation: DataFrame) -> DataFrame:
    """Return the remaining value of the latest layer per product and month, floored at zero."""
    return get_latest_layers(get_dated_layers(valuation)).select(*VALUE_COLUMNS)


def get_dated_layers(valuation: DataFrame) -> DataFrame:
    """Return the typed valuation layers that have a product and a creation timestamp, adding their month."""
    return drop_nulls(valuation, ["id_produk", "created_at"]).select(
        "id_produk",
        truncate_to_month("created_at").alias("periode_bulan"),
        *_PRECEDENCE
    )


def get_latest_layers(layers: DataFrame) -> DataFrame:
    """Return the latest row of :func:`get_dated_layers` per product and month, adding its stock value."""
    latest_layers = max_per_key(layers, ["id_produk", "periode_bulan"], _PRECEDENCE)
    return latest_layers.withColumn("nilai_stok", greatest("remaining_value", lit(0.0)))
