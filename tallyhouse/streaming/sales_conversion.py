"""Incrementally update monthly sales conversion and revenue from a stream of order changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.measures import rounded_sum, ratio
from tallyhouse.functions.periods import truncate_to_month
from tallyhouse.kpi.monthly import CONFIRMED_SALE_STATES
from tallyhouse.plans.current_sales import CurrentSales, parse_order_versions
from tallyhouse.sources.partitioned import PartitionedTable
from tallyhouse.sources.warehouse import Warehouse

TABLE = "sales_conversion"
_SUBTOTAL_COLUMNS = (
    "periode_bulan date, quotations bigint, orders bigint, revenue double, id_block int"
)


class SalesConversionUpdates:
    """Streaming job that aggregates the latest version of each order by month.

    Each micro-batch is upserted into a table of current orders. Monthly subtotals are then
    recomputed for the affected ``id_block`` partitions, which drops the contribution of superseded
    versions, and summed into the monthly table. All three steps are idempotent.
    """

    def __init__(self, orders: DataFrame, warehouse: Warehouse) -> None:
        self._versions = parse_order_versions(orders)
        self._warehouse = warehouse
        self._orders = CurrentSales(warehouse.live, f"{TABLE}_orders")
        self._subtotals = PartitionedTable(
            warehouse.live, f"{TABLE}_subtotals", _SUBTOTAL_COLUMNS, "id_block"
        )

    def writer(self) -> DataStreamWriter:
        writer = self._versions.writeStream.foreachBatch(self._add_batch)
        return writer.option(
            "checkpointLocation", self._warehouse.stream_checkpoint(TABLE)
        )

    def read(self) -> DataFrame:
        """Return the stored monthly table, or an empty DataFrame before the first micro-batch."""
        return (
            self._warehouse.live[TABLE]
            if TABLE in self._warehouse.live
            else self._months()
        )

    def _add_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        affected_blocks = self._orders.merge(batch_df)
        self._subtotals.overwrite_partitions(
            _subtotals(self._orders.table.read(affected_blocks))
        )
        self._warehouse.live.replace(TABLE, self._months())

    def _months(self) -> DataFrame:
        return (
            self._subtotals.read()
            .groupBy("periode_bulan")
            .agg(
                F.sum("quotations").alias("quotations"),
                F.sum("orders").alias("orders"),
                rounded_sum("revenue").alias("revenue"),
            )
            .withColumn("ratio", ratio("orders", "quotations"))
        )


def _subtotals(orders: DataFrame) -> DataFrame:
    is_confirmed = col("status_transaksi").isin(*CONFIRMED_SALE_STATES)
    return orders.groupBy(
        "id_block", truncate_to_month("tanggal_transaksi").alias("periode_bulan")
    ).agg(
        count("*").alias("quotations"),
        count_if(is_confirmed).alias("orders"),
        F.sum(when(is_confirmed, col("total_belanja"))).alias("revenue"),
    )
