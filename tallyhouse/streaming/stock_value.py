"""Incrementally update each product's monthly stock value from a stream of valuation layers."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.silver.stock_value import (
    VALUE_COLUMNS,
    get_dated_layers,
    get_latest_layers,
)
from tallyhouse.silver.typed import VALUATION
from tallyhouse.sources.partitioned import PartitionedTable
from tallyhouse.sources.warehouse import Warehouse

TABLE = "silver_stock_value"

# The last three columns describe the latest layer so far, against which incoming layers are compared.
_COLUMNS = (
    "periode_bulan date, id_produk bigint, nilai_stok double, "
    "created_at timestamp_ntz, id_valuation_layer bigint, remaining_value double"
)


class StockValueUpdates:
    """Streaming job that upserts the product-months affected by each micro-batch of valuation layers.

    Months are never finalized, so a state store could never evict a key; the target table holds the
    latest layer per key instead. Late-arriving older layers and replayed batches have no effect.
    """

    def __init__(self, layers: DataFrame, warehouse: Warehouse) -> None:
        self._layers = get_dated_layers(VALUATION.clean(layers))
        self._table = PartitionedTable(warehouse.live, TABLE, _COLUMNS, "periode_bulan")
        self._checkpoint = warehouse.stream_checkpoint(TABLE)

    def writer(self) -> DataStreamWriter:
        return self._layers.writeStream.option(
            "checkpointLocation", self._checkpoint
        ).foreachBatch(self._upsert)

    def read(self) -> DataFrame:
        return self._table.read().select(*VALUE_COLUMNS)

    def _upsert(self, layers: DataFrame, _batch_id: int) -> None:
        self._table.merge(
            get_latest_layers(layers),
            lambda stored, batch: get_latest_layers(stored.unionByName(batch)),
        )
