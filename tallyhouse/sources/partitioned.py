"""A Parquet table that supports partition-level overwrites and merges."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from tallyhouse.session import cached
from tallyhouse.sources.files import StoragePath, write_partitioned
from tallyhouse.sources.warehouse import Layer

IDS_PER_BLOCK = 1_000_000
ID_BLOCKS = 4096


def id_block(name: str) -> Column:
    """Return a partition column that groups consecutive ids into blocks.

    The ERP assigns ids sequentially and mostly updates recent records, so a batch affects few
    blocks. Block numbers wrap around to keep the partition count bounded.
    """
    return expr(f"CAST(pmod({name} DIV {IDS_PER_BLOCK}, {ID_BLOCKS}) AS INT)").alias(
        "id_block"
    )


def get_partition_values(df: DataFrame, partition_column: Column | str) -> list:
    """Collect the distinct values of a partition column. These are months or id blocks, so the list is bounded."""
    return [value for (value,) in df.select(partition_column).distinct().collect()]


class PartitionedTable:
    """A table in ``layer`` with a single non-null partition column. Concurrent writers are not supported."""

    def __init__(
        self,
        layer: Layer,
        name: str,
        columns: str,
        partition_column: str,
        sort_by: Sequence[str] = (),
    ) -> None:
        self._spark = layer.spark
        self._schema = StructType.fromDDL(columns)
        self._partition = partition_column
        self._sort_by = sort_by
        self._path = layer.path(name)
        self._catalog_name = layer.catalog_name(name)
        self._staging_path = f"{layer.location}/_staging/{name}"
        self._pending = StoragePath(self._spark, f"{self._staging_path}.pending")
        layer.declare(name, columns, partition_column)

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        """Read the table, optionally restricted to the given partitions."""
        df = self._read(self._path)
        return (
            df
            if partitions is None
            else df.filter(col(self._partition).isin(list(partitions)))
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``. If interrupted, this must be retried before any other operation."""
        self._pending.write_text("")
        self._write(df, "static")

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving the files of all others untouched."""
        self._write(df, "dynamic")

    def finish_merge(self) -> None:
        """Publish the staged partitions of an interrupted merge, if one is pending."""
        if self._pending.size():
            self._publish_staged()

    def merge(
        self, batch: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> list:
        """Overwrite the partitions affected by ``batch`` with ``merge_fn(existing, batch)``, and return their values.

        Spark's multi-partition overwrite isn't atomic, so an interruption could permanently lose
        existing rows. The new partitions are therefore fully staged and marked as pending before
        the overwrite, and the next merge first completes any pending overwrite. Retrying an
        interrupted merge is safe as long as ``merge_fn`` is idempotent.
        """
        self.finish_merge()
        with cached(batch):
            affected_partitions = get_partition_values(batch, self._partition)
            if affected_partitions:
                existing = self.read(affected_partitions)
                write_fn = (
                    self.overwrite_partitions
                    if existing.isEmpty()
                    else self._stage_and_publish
                )
                write_fn(merge_fn(existing, batch))
        return affected_partitions

    def _stage_and_publish(self, df: DataFrame) -> None:
        df.to(self._schema).write.parquet(self._staging_path, mode="overwrite")
        self._pending.write_text("pending")
        self._publish_staged()

    def _publish_staged(self) -> None:
        self.overwrite_partitions(self._read(self._staging_path))
        self._pending.write_text("")

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        write_partitioned(
            df.to(self._schema),
            self._path,
            [self._partition],
            overwrite_mode,
            self._sort_by,
        )
        self._spark.sql(f"REPAIR TABLE {self._catalog_name} SYNC PARTITIONS")

    def _read(self, path: str) -> DataFrame:
        return (
            self._spark.read.schema(self._schema)
            .parquet(path)
            .select(*self._schema.names)
        )
