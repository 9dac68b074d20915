"""Warehouse layers of Parquet tables registered in the Spark catalog."""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.functions.cells import quoted
from tallyhouse.session import generate_scratch_name, ensure_checkpoint_dir
from tallyhouse.sources.files import StoragePath, write_partitioned

log = logging.getLogger(__name__)

DEFAULT_NAME = "erp"

_SLOTS = ("even", "odd")
_VERSION_MARKERS = "_version"
_SCHEMA_FILE = "_schema.json"


class TableNotBuilt(LookupError):
    """Raised when a table has no committed version."""


@dataclass(frozen=True)
class Layer:
    """A catalog namespace with one directory per table under ``location``.

    Full overwrites alternate between two slots in the table directory. A new version is written to the
    inactive slot and committed by creating its version marker, so a failed write leaves the table unchanged
    and in-flight reads of the previous version can finish. Concurrent writes to a table are not supported.
    """

    spark: SparkSession
    namespace: str
    location: str

    def path(self, table: str) -> str:
        """Return the directory containing the table's current data files."""
        version = self.version(table)
        return self._slot(table, version) if version else self._folder(table)

    def version(self, table: str) -> int:
        """Return the table's latest committed version number, or 0 if there is none."""
        markers = StoragePath(self.spark, self._folder(table)).names_matching(
            f"{{{','.join(_SLOTS)}}}/{_VERSION_MARKERS}/*"
        )
        return max(map(int, markers), default=0)

    def catalog_name(self, table: str) -> str:
        return f"{quoted(self.namespace)}.{quoted(table)}"

    def create(self) -> None:
        """Create the namespace if it does not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.namespace)} LOCATION ?",
            [self.location],
        )

    def declare(self, table: str, schema_ddl: str, *partition_by: str) -> None:
        """Register the table at its current path if it is not in the catalog. A job may manage the files itself."""
        self.create()
        path = self.path(table)
        StoragePath(self.spark, path).make_folder()
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        definition = f"{self.catalog_name(table)} ({schema_ddl}) USING parquet {partition_clause}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {definition} LOCATION ?", [path])

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite ``table`` with ``df``, committing once the write completes, and return the stored table."""
        version = self.version(table) + 1
        slot_path = self._slot(table, version)
        if partition_by:
            write_partitioned(df, slot_path, partition_by, "static")
        else:
            df.write.parquet(slot_path, mode="overwrite")
        StoragePath(self.spark, f"{slot_path}/{_SCHEMA_FILE}").write_text(
            df.schema.json()
        )
        StoragePath(
            self.spark, f"{slot_path}/{_VERSION_MARKERS}/{version}"
        ).make_folder()
        log.info("Replaced %s", slot_path)

        stored_df = self._read(slot_path, df.schema)
        self._point_catalog_at(slot_path, table, stored_df, partition_by)
        return stored_df

    def __contains__(self, table: str) -> bool:
        return self.version(table) > 0

    def __getitem__(self, table: str) -> DataFrame:
        """Read the table's latest committed version, whether written by this run or an earlier one."""
        if not (version := self.version(table)):
            raise TableNotBuilt(
                f"{self._folder(table)} is missing or incomplete; run the job that writes it."
            )
        slot_path = self._slot(table, version)
        schema = json.loads(
            StoragePath(self.spark, f"{slot_path}/{_SCHEMA_FILE}").read_text()
        )
        return self._read(slot_path, StructType.fromJson(schema))

    def _point_catalog_at(
        self,
        slot_path: str,
        table: str,
        stored_df: DataFrame,
        partition_by: Sequence[str],
    ) -> None:
        """Update the table's location in the catalog.

        The update is atomic unless the table is partitioned or its schema changed. In those cases the
        entry is dropped and recreated, so it is briefly unavailable.
        """
        name = self.catalog_name(table)
        describe_rows = (
            self.spark.sql(f"DESCRIBE TABLE {name}").collect()
            if self.spark.catalog.tableExists(name)
            else []
        )
        if not partition_by and [row[:2] for row in describe_rows] == stored_df.dtypes:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION ?", [slot_path])
            return
        if describe_rows:
            self.spark.sql(f"DROP TABLE {name}")
        self.declare(table, stored_df.schema.toDDL(), *partition_by)
        if partition_by:
            self.spark.catalog.recoverPartitions(name)

    def _read(self, slot_path: str, schema: StructType) -> DataFrame:
        """Read with the stored schema to skip schema inference and restore the position of partition columns."""
        return (
            self.spark.read.schema(schema)
            .parquet(slot_path)
            .selectExpr(*map(quoted, schema.names))
        )

    def _slot(self, table: str, version: int) -> str:
        return f"{self._folder(table)}/{_SLOTS[version % len(_SLOTS)]}"

    def _folder(self, table: str) -> str:
        """Return the table directory. The name must be a plain identifier to prevent path traversal."""
        if not table.isidentifier():
            raise ValueError(f"{table!r} is not a table name.")
        return f"{self.location}/{table}"


class Warehouse:
    """The layers under ``root``, exposed in SQL as ``<name>_bronze``, ``<name>_silver`` and so on.

    bronze  raw source data as strings
    silver  typed and derived tables, rebuilt in full
    gold    monthly KPIs, the product mart, dashboard metrics and the fitted demand model
    audit   load reports, test reports and rejected rows
    live    tables maintained by incremental and streaming jobs
    """

    def __init__(
        self, spark: SparkSession, root: str, name: str = DEFAULT_NAME
    ) -> None:
        self.spark = spark
        self.root = StoragePath(spark, root).absolute()
        self.bronze, self.silver, self.gold, self.audit, self.live = (
            Layer(spark, f"{name}_{layer}", f"{self.root}/{layer}")
            for layer in ("bronze", "silver", "gold", "audit", "live")
        )

    @classmethod
    def find(cls, spark: SparkSession, root: str) -> "Warehouse | None":
        """Return the warehouse at ``root``, or None if no silver layer exists there."""
        warehouse = cls(spark, root)
        return (
            warehouse
            if StoragePath(spark, warehouse.silver.location).exists()
            else None
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared checkpoint directory, for jobs run without one."""
        name = generate_scratch_name()
        return cls(spark, f"{ensure_checkpoint_dir(spark)}/{name}", name)

    def stream_checkpoint(self, job_name: str) -> str:
        """Return a streaming job's checkpoint location. Checkpoints and live tables must be moved together."""
        return f"{self.live.location}/_checkpoints/{job_name}"
