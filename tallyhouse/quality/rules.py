"""The 62 data quality checks for the silver layer."""

from pyspark.sql import DataFrame

from tallyhouse.quality.checks import (
    accepted_values,
    non_negative,
    not_null,
    relationship,
    unique,
    unique_key,
)
from tallyhouse.segments.table import SLOW_MOVING
from tallyhouse.silver.models import FEATURES
from tallyhouse.silver.movement import (
    FREQUENCY,
    IDLE_DAYS,
    METRICS,
    PRODUCT_MONTH,
    TOTAL_QTY,
)
from tallyhouse.sources import Tables


def plan_amounts(silver: Tables) -> DataFrame:
    """Union sales targets and budgets, with a ``metric`` column identifying the plan type."""
    targets = silver["silver_target_penjualan"].selectExpr(
        "periode_bulan", "target_penjualan AS value", "'target_penjualan' AS metric"
    )
    budgets = silver["silver_alokasi_anggaran"].selectExpr(
        "periode_bulan", "jumlah_anggaran AS value", "'alokasi_anggaran' AS metric"
    )
    return targets.unionByName(budgets)


NOT_NULL = (
    *not_null(
        "silver_sales",
        "id_penjualan",
        "tanggal_transaksi",
        "total_belanja",
        "status_transaksi",
    ),
    *not_null(
        "silver_purchase",
        "id_pembelian",
        "tanggal_transaksi",
        "total_belanja",
        "status_transaksi",
    ),
    *not_null(
        "silver_purchase_on_time", "id_purchase", "po_date_order", "po_date_planned"
    ),
    *not_null("silver_target_penjualan", "periode_bulan", "target_penjualan"),
    *not_null("silver_alokasi_anggaran", "periode_bulan", "jumlah_anggaran"),
    *not_null("silver_products", "id_produk"),
    *not_null("silver_inventory", "id_stok", "id_produk", "jumlah_stok"),
    *not_null("silver_stock_picking_type", "id_tipe_picking"),
    *not_null("silver_stock_picking", "id_picking"),
    *not_null("silver_stock_move", "id_move"),
    *not_null("silver_stock_move_line", "id_move_line"),
    *not_null(
        "silver_stock_valuation",
        "id_valuation_layer",
        "id_produk",
        "created_at",
        "remaining_value",
    ),
    *not_null("silver_stock_value", *PRODUCT_MONTH, "nilai_stok"),
    *not_null(FEATURES, *PRODUCT_MONTH, FREQUENCY, TOTAL_QTY, IDLE_DAYS),
)

UNIQUE = (
    unique("silver_sales", "id_penjualan"),
    unique("silver_purchase", "id_pembelian"),
    unique("silver_purchase_on_time", "id_purchase"),
    unique("silver_target_penjualan", "periode_bulan"),
    unique("silver_alokasi_anggaran", "periode_bulan"),
    unique("silver_products", "id_produk"),
    unique("silver_inventory", "id_stok"),
    unique("silver_stock_picking_type", "id_tipe_picking"),
    unique("silver_stock_picking", "id_picking"),
    unique("silver_stock_move", "id_move"),
    unique("silver_stock_move_line", "id_move_line"),
    unique("silver_stock_valuation", "id_valuation_layer"),
)

# The order states and transfer types that the KPIs were designed for.
ACCEPTED_VALUES = (
    accepted_values(
        "silver_sales", "status_transaksi", ["draft", "sent", "sale", "done", "cancel"]
    ),
    accepted_values(
        "silver_purchase", "status_transaksi", ["draft", "purchase", "done", "cancel"]
    ),
    accepted_values(
        "silver_stock_picking_type",
        "kode_tipe_picking",
        ["incoming", "outgoing", "internal"],
    ),
)

RELATIONSHIPS = tuple(
    relationship(model, "id_produk", parent="silver_products")
    for model in (
        "silver_inventory",
        "silver_stock_move",
        "silver_stock_move_line",
        "silver_stock_valuation",
        "silver_stock_value",
        FEATURES,
    )
)

NON_NEGATIVE_FEATURES = non_negative(
    "non_negative_movement_features", FEATURES, METRICS
)
NON_NEGATIVE_PLANS = non_negative(
    "non_negative_targets_budget", plan_amounts, ["value"]
)

MONTHLY_ASSERTIONS = (
    unique_key("unique_movement_bulanan", FEATURES, PRODUCT_MONTH),
    unique_key("unique_stock_value", "silver_stock_value", PRODUCT_MONTH),
    unique_key("unique_slow_moving", SLOW_MOVING, PRODUCT_MONTH),
    NON_NEGATIVE_FEATURES,
    non_negative("non_negative_stock_value", "silver_stock_value", ["nilai_stok"]),
    NON_NEGATIVE_PLANS,
)

# The most expensive tables come first so that they don't become stragglers in a concurrent run.
ALL_CHECKS = (*MONTHLY_ASSERTIONS, *RELATIONSHIPS, *UNIQUE, *NOT_NULL, *ACCEPTED_VALUES)
