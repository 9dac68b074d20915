"""Inventory aging: remaining stock by time since receipt."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit, to_date, when

from tallyhouse.functions.cells import text
from tallyhouse.functions.measures import rounded_sum, ratio
from tallyhouse.operators.reading import parse_columns
from tallyhouse.operators.versions import max_per_key
from tallyhouse.silver.typed import VALUATION

# Lower bound in days of each age band after the first, which starts at 0.
AGE_BANDS = (30, 90, 180, 365)

# The deduplication key, followed by the ordering columns that determine a layer's latest version.
_VERSION_COLUMNS = (
    "id_valuation_layer",
    "updated_at",
    "created_at",
    "remaining_value",
    "remaining_qty",
    "id_kategori",
)


def value_by_age(raw_layers: DataFrame, as_of: date, bands: Sequence[int]) -> DataFrame:
    """Aggregate stock remaining on ``as_of`` by category and age band, with each band's share of category value.

    ``raw_layers`` is deduplicated to the latest version of each valuation layer written by that date;
    a null ``updated_at`` sorts as oldest. Remaining stock is filtered only after deduplication, because
    the version that depletes a layer often has a null remaining value.
    """
    key, *order_cols = _VERSION_COLUMNS
    column_specs = {name: VALUATION.columns[name] for name in _VERSION_COLUMNS} | {
        "product": (text, "product_id")
    }
    versions = parse_columns(raw_layers, column_specs, required=[key]).filter(
        col("updated_at").isNull() | (to_date("updated_at") <= as_of)
    )
    latest_layers = max_per_key(versions, [key], [*order_cols, "product"]).filter(
        "product IS NOT NULL"
    )
    age_days = datediff(lit(as_of), "created_at")
    band = coalesce(
        *(when(age_days >= start, start) for start in sorted({0, *bands}, reverse=True))
    )
    band_totals = (
        latest_layers.filter((col("remaining_qty") > 0) & (age_days >= 0))
        .groupBy("id_kategori", band.alias("min_age_days"))
        .agg(
            count("*").alias("layers"),
            rounded_sum("remaining_qty").alias("quantity"),
            rounded_sum("remaining_value").alias("value"),
        )
    )
    return band_totals.withColumn(
        "share", ratio("value", F.sum("value").over(Window.partitionBy("id_kategori")))
    )
