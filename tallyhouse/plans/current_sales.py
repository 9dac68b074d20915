"""Maintain the latest version of each sales order with incremental upserts."""

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.cells import time
from tallyhouse.functions.periods import is_time_before
from tallyhouse.operators.reading import parse_columns
from tallyhouse.operators.versions import max_per_key
from tallyhouse.silver.typed import SALES
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.intake import IngestionBatch
from tallyhouse.sources.partitioned import PartitionedTable, id_block
from tallyhouse.sources.warehouse import Layer

TABLE = "sales_current"
_SCHEMA = (
    "id_penjualan bigint, nomor_nota string, tanggal_transaksi timestamp_ntz, total_belanja double, "
    "status_transaksi string, updated_at timestamp_ntz, id_block int"
)

# Keep the latest update. The other columns only break ties, so the result is independent of arrival order.
_PRECEDENCE = (
    "updated_at",
    "status_transaksi",
    "total_belanja",
    "tanggal_transaksi",
    "nomor_nota",
)


def parse_order_versions(orders: DataFrame) -> DataFrame:
    """Parse raw sales orders and their update timestamps, dropping rows without a valid id or order date."""
    column_specs = {**SALES.columns, "updated_at": (time, "write_date")}
    return parse_columns(
        orders, column_specs, required=["id_penjualan", "tanggal_transaksi"]
    )


class CurrentSales:
    """Current sales orders, partitioned by id block rather than month because an update can change the order date."""

    def __init__(self, layer: Layer, name: str = TABLE) -> None:
        self.table = PartitionedTable(layer, name, _SCHEMA, "id_block")
        self._layer, self._name = layer, name

    def update(self, extracts: Extracts, since: date) -> None:
        """Upsert order versions from all new or modified files, regardless of their update timestamps.

        The first run loads the versions updated before ``since``, then merges the rest.
        """
        batch = IngestionBatch(self._layer, self._name, extracts, ["sale_order"])
        orders = batch.new_rows("sale_order")
        if batch.is_first:
            is_before_cutoff = is_time_before("write_date", since)
            self.merge(parse_order_versions(orders.filter(is_before_cutoff)))
            orders = orders.filter(~is_before_cutoff)
        self.merge(parse_order_versions(orders))
        batch.record()

    def merge(self, versions: DataFrame) -> list[int]:
        """Upsert orders and return the id blocks that were rewritten.

        A lower-precedence version never replaces a stored one, so batches can be replayed or arrive out of order.
        """
        return self.table.merge(
            versions.select("*", id_block("id_penjualan")), _merge_latest
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("id_block")


def _merge_latest(stored: DataFrame, batch: DataFrame) -> DataFrame:
    return max_per_key(
        stored.unionByName(batch), ["id_block", "id_penjualan"], _PRECEDENCE
    )
