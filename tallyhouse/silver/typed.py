"""Silver tables built from a single bronze table by parsing its columns and dropping invalid rows.

Each is a single scan without a shuffle. Duplicate rows and ids are kept, and an unparseable optional
value becomes null without dropping the row: detecting these is left to the data quality tests.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from tallyhouse.functions.cells import (
    day,
    integer,
    is_non_empty,
    number,
    raw,
    text,
    time,
    time_millis,
)
from tallyhouse.operators.reading import ColumnSpecs, parse_columns


class RejectionRule(NamedTuple):
    """A rule for rejecting bronze rows: the reason, the column checked, and a predicate matching rejected rows."""

    reason: str
    column: str
    applies: Column


@dataclass(frozen=True)
class TypedTable:
    """The specification of a typed table, for both batch and streaming DataFrames.

    A row is kept if its ``filled`` bronze columns are non-empty and its ``required`` typed columns parse successfully.
    """

    source: str
    columns: ColumnSpecs
    filled: Sequence[str] = ("id",)
    required: Sequence[str] = ()

    def clean(self, bronze: DataFrame) -> DataFrame:
        return parse_columns(
            bronze.filter(is_non_empty(*self.filled)), self.columns, self.required
        )

    def faults(self) -> list[RejectionRule]:
        """Return a rejection rule for each condition under which :meth:`clean` drops a row."""
        required_specs = (self.columns[name] for name in self.required)
        return [
            *(
                RejectionRule(f"missing_{column}", column, ~is_non_empty(column))
                for column in self.filled
            ),
            *(
                RejectionRule(f"bad_{column}", column, parser(column).isNull())
                for parser, column in required_specs
            ),
        ]


# Each table's columns in schema order: silver name -> (parser, ERP column).
SALES = TypedTable(
    "sale_order",
    {
        "id_penjualan": (integer, "id"),
        "nomor_nota": (raw, "name"),
        "tanggal_transaksi": (time, "date_order"),
        "total_belanja": (number, "amount_total"),
        "status_transaksi": (raw, "state"),
    },
    required=["tanggal_transaksi"],
)

PURCHASES = TypedTable(
    "purchase_order",
    {
        "id_pembelian": (integer, "id"),
        "nomor_nota_beli": (raw, "name"),
        "tanggal_transaksi": (time, "date_order"),
        "total_belanja": (number, "amount_total"),
        "status_transaksi": (raw, "state"),
    },
    required=["tanggal_transaksi"],
)

INVENTORY = TypedTable(
    "stock_quant",
    {
        "id_stok": (integer, "id"),
        "id_produk": (integer, "product_id"),
        "id_lokasi": (integer, "location_id"),
        "jumlah_stok": (number, "quantity"),
    },
    required=["jumlah_stok"],
)

PICKINGS = TypedTable(
    "stock_picking",
    {
        "id_picking": (integer, "id"),
        "id_picking_type": (integer, "picking_type_id"),
        "id_partner": (integer, "partner_id"),
        "id_company": (integer, "company_id"),
        "id_lokasi_asal": (integer, "location_id"),
        "id_lokasi_tujuan": (integer, "location_dest_id"),
        "nomor_picking": (text, "name"),
        "origin_ref": (text, "origin"),
        "status_picking": (text, "state"),
        "move_type": (text, "move_type"),
        "scheduled_at": (time, "scheduled_date"),
        "deadline_at": (time, "date_deadline"),
        "done_at": (time, "date_done"),
        "picking_date": (time, "date"),
        "has_deadline_issue_raw": (raw, "has_deadline_issue"),
        "is_locked_raw": (raw, "is_locked"),
        "printed_raw": (raw, "printed"),
        "note": (text, "note"),
        "id_sale": (integer, "sale_id"),
        "created_at": (time, "create_date"),
        "updated_at": (time, "write_date"),
    },
)

PICKING_TYPES = TypedTable(
    "stock_picking_type",
    {
        "id_tipe_picking": (integer, "id"),
        "nama_tipe_picking": (text, "name"),
        "kode_tipe_picking": (text, "code"),
        "id_warehouse": (integer, "warehouse_id"),
        "id_company": (integer, "company_id"),
        "aktif_raw": (text, "active"),
        "dibuat_pada": (time, "create_date"),
        "diubah_pada": (time, "write_date"),
    },
)

MOVES = TypedTable(
    "stock_move",
    {
        "id_move": (integer, "id"),
        "id_picking": (integer, "picking_id"),
        "id_produk": (integer, "product_id"),
        "id_company": (integer, "company_id"),
        "id_partner": (integer, "partner_id"),
        "id_lokasi_asal": (integer, "location_id"),
        "id_lokasi_tujuan": (integer, "location_dest_id"),
        "id_picking_type": (integer, "picking_type_id"),
        "deskripsi_move": (text, "name"),
        "reference": (text, "reference"),
        "origin_ref": (text, "origin"),
        "status_move": (text, "state"),
        "product_qty": (number, "product_qty"),
        "product_uom_qty": (number, "product_uom_qty"),
        "quantity": (number, "quantity"),
        "move_date": (time, "date"),
        "deadline_at": (time, "date_deadline"),
        "price_unit": (number, "price_unit"),
        "id_sale_line": (integer, "sale_line_id"),
        "id_purchase_line": (integer, "purchase_line_id"),
        "created_at": (time, "create_date"),
        "updated_at": (time, "write_date"),
    },
)

MOVE_LINES = TypedTable(
    "stock_move_line",
    {
        "id_move_line": (integer, "id"),
        "id_picking": (integer, "picking_id"),
        "id_move": (integer, "move_id"),
        "id_produk": (integer, "product_id"),
        "id_company": (integer, "company_id"),
        "id_lokasi_asal": (integer, "location_id"),
        "id_lokasi_tujuan": (integer, "location_dest_id"),
        "status_move_line": (text, "state"),
        "reference": (text, "reference"),
        "description_picking": (text, "description_picking"),
        "lot_name": (text, "lot_name"),
        "quantity": (number, "quantity"),
        "quantity_product_uom": (number, "quantity_product_uom"),
        "move_line_date": (time, "date"),
        "created_at": (time, "create_date"),
        "updated_at": (time, "write_date"),
    },
)

VALUATION = TypedTable(
    "stock_valuation_layer",
    {
        "id_valuation_layer": (integer, "id"),
        "id_produk": (integer, "product_id"),
        "id_company": (integer, "company_id"),
        "id_kategori": (integer, "categ_id"),
        "id_stock_move": (integer, "stock_move_id"),
        "id_account_move": (integer, "account_move_id"),
        "description": (text, "description"),
        "quantity": (number, "quantity"),
        "unit_cost": (number, "unit_cost"),
        "value": (number, "value"),
        "remaining_qty": (number, "remaining_qty"),
        "remaining_value": (number, "remaining_value"),
        "price_diff_value": (number, "price_diff_value"),
        "created_at": (time_millis, "create_date"),
        "updated_at": (time_millis, "write_date"),
    },
    filled=["id", "product_id"],
    required=["remaining_value"],
)

TARGETS = TypedTable(
    "target_penjualan",
    {"periode_bulan": (day, "month"), "target_penjualan": (number, "target_sales")},
    filled=["month"],
)

BUDGETS = TypedTable(
    "alokasi_anggaran",
    {"periode_bulan": (day, "month"), "jumlah_anggaran": (number, "budget")},
    filled=["month"],
)
