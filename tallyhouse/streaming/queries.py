"""Entry points that run a streaming job over all available extract files and return its output table.

When rerun with the same ``warehouse``, a job resumes from its checkpoint and processes only new files.
"""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.sources.extracts import FILES_PER_BATCH, Extracts
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.stock.slow_moving import DEFAULT_RULE, SlowMovingRule
from tallyhouse.streaming.move_lines import MoveLineCleaning
from tallyhouse.streaming.sales_conversion import SalesConversionUpdates
from tallyhouse.streaming.slow_moving import SlowMovingUpdates
from tallyhouse.streaming.stock_value import StockValueUpdates


class StreamingJob(Protocol):
    def writer(self) -> DataStreamWriter: ...

    def read(self) -> DataFrame: ...


def _read_job_output(job: StreamingJob) -> DataFrame:
    job.writer().trigger(availableNow=True).start().awaitTermination()
    return job.read()


def stream_move_line_cleaning(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Parse new move lines into typed rows and append each exactly once."""
    lines = Extracts(spark, data_dir).stream("stock_move_line", files_per_batch)
    return _read_job_output(
        MoveLineCleaning(lines, warehouse or Warehouse.scratch(spark))
    )


def stream_stock_value(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update each product's monthly stock value from valuation layers that may arrive out of order."""
    layers = Extracts(spark, data_dir).stream("stock_valuation_layer", files_per_batch)
    return _read_job_output(
        StockValueUpdates(layers, warehouse or Warehouse.scratch(spark))
    )


def stream_slow_moving(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    rule: SlowMovingRule = DEFAULT_RULE,
) -> DataFrame:
    """Update monthly movement features and slow-moving flags from newly arrived move lines, moves and transfers."""
    extracts = Extracts(spark, data_dir)
    lines = extracts.stream("stock_move_line", files_per_batch)
    warehouse = warehouse or Warehouse.scratch(spark)
    return _read_job_output(SlowMovingUpdates(lines, extracts, warehouse, rule))


def stream_sales_conversion(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update monthly quotations, orders and revenue using the latest version of each order."""
    orders = Extracts(spark, data_dir).stream("sale_order", files_per_batch)
    return _read_job_output(
        SalesConversionUpdates(orders, warehouse or Warehouse.scratch(spark))
    )
