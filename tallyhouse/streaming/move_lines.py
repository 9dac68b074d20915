"""Streaming job that cleans move lines as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.silver.typed import MOVE_LINES
from tallyhouse.sources.warehouse import Warehouse

TABLE = "silver_stock_move_line"


class MoveLineCleaning:
    """Appends typed move lines. The file sink's metadata log guarantees exactly-once output."""

    def __init__(self, lines: DataFrame, warehouse: Warehouse) -> None:
        self._cleaned = MOVE_LINES.clean(lines)
        self._warehouse = warehouse
        warehouse.live.declare(TABLE, self._cleaned.schema.toDDL())

    def writer(self) -> DataStreamWriter:
        return self._cleaned.writeStream.format("parquet").options(
            path=self._warehouse.live.path(TABLE),
            checkpointLocation=self._warehouse.stream_checkpoint(TABLE),
        )

    def read(self) -> DataFrame:
        return self._warehouse.spark.read.schema(self._cleaned.schema).parquet(
            self._warehouse.live.path(TABLE)
        )
