"""The fourteen silver models: their inputs, and helpers to compute and write them."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import run_concurrently, create_small_df
from tallyhouse.silver import typed
from tallyhouse.silver.movement import DELIVERY_TABLES, movement_features
from tallyhouse.silver.products import product_dimension
from tallyhouse.silver.receipts import orders_with_receipts
from tallyhouse.silver.stock_value import monthly_stock_value
from tallyhouse.sources import Tables
from tallyhouse.sources.warehouse import Layer

FEATURES = "silver_fitur_movement_bulanan"

_MONTH_PARTITION_COLUMNS = ("periode_bulan",)


@dataclass(frozen=True)
class Model:
    """A transformation and its inputs: either bronze tables or a single silver table."""

    transform: Callable[..., DataFrame]
    bronze_inputs: Sequence[str] = ()
    silver_input: str | None = None
    partition_by: Sequence[str] = ()

    def compute(self, bronze: Tables, silver: Tables) -> DataFrame:
        inputs = (
            [silver[self.silver_input]]
            if self.silver_input
            else [bronze[name] for name in self.bronze_inputs]
        )
        return self.transform(*inputs)


def _build_typed_model(table: typed.TypedTable) -> Model:
    return Model(table.clean, [table.source])


# The most expensive models come first, so that they don't become stragglers in a concurrent build.
MODELS = {
    FEATURES: Model(
        movement_features,
        ["stock_move_line", *DELIVERY_TABLES],
        partition_by=_MONTH_PARTITION_COLUMNS,
    ),
    "silver_stock_move_line": _build_typed_model(typed.MOVE_LINES),
    "silver_stock_move": _build_typed_model(typed.MOVES),
    "silver_stock_valuation": _build_typed_model(typed.VALUATION),
    "silver_stock_value": Model(
        monthly_stock_value,
        silver_input="silver_stock_valuation",
        partition_by=_MONTH_PARTITION_COLUMNS,
    ),
    "silver_stock_picking": _build_typed_model(typed.PICKINGS),
    "silver_purchase_on_time": Model(
        orders_with_receipts, ["purchase_order", "stock_picking"]
    ),
    "silver_sales": _build_typed_model(typed.SALES),
    "silver_products": Model(
        product_dimension, ["product_product", "product_template"]
    ),
    "silver_inventory": _build_typed_model(typed.INVENTORY),
    "silver_purchase": _build_typed_model(typed.PURCHASES),
    "silver_stock_picking_type": _build_typed_model(typed.PICKING_TYPES),
    "silver_target_penjualan": _build_typed_model(typed.TARGETS),
    "silver_alokasi_anggaran": _build_typed_model(typed.BUDGETS),
}


class SilverViews(dict[str, DataFrame]):
    """Silver models computed lazily from ``bronze``, so that a report reads only the columns it uses."""

    def __init__(self, bronze: Tables) -> None:
        super().__init__()
        self._bronze = bronze

    def __missing__(self, name: str) -> DataFrame:
        self[name] = MODELS[name].compute(self._bronze, self)
        return self[name]


def build_silver(bronze: Tables, silver: Layer) -> dict[str, DataFrame]:
    """Rebuild each silver table as soon as its upstream silver table is written, and return the stored tables."""
    stored_tables: dict[str, DataFrame] = {}

    def build_model(name: str) -> None:
        stored_tables[name] = silver.replace(
            name, MODELS[name].compute(bronze, stored_tables), MODELS[name].partition_by
        )
        build_dependents(name)

    def build_dependents(upstream: str | None) -> None:
        run_concurrently(
            silver.spark,
            build_model,
            [name for name, model in MODELS.items() if model.silver_input == upstream],
        )

    build_dependents(None)
    return stored_tables


def profile_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and total null count of each table."""

    def profile_table(name: str) -> tuple[str, int, int]:
        df = tables[name]
        row_count, *non_null_counts = df.selectExpr(
            "count(*)", *(f"count({column})" for column in df.columns)
        ).first()
        return name, row_count, row_count * len(non_null_counts) - sum(non_null_counts)

    profiles = run_concurrently(spark, profile_table, tables)
    return create_small_df(
        spark, profiles, "model string, row_count bigint, null_cells bigint"
    )
