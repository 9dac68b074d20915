"""Track which extract files a job has ingested, so that late-arriving rows are never missed."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.session import create_small_df
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.warehouse import Layer

_MANIFEST_SCHEMA = "extract string, path string, length bigint, modified bigint"


class IngestionBatch:
    """A snapshot of the files in ``tables``, compared with the manifest that ``job`` last recorded.

    A job records the manifest after all its writes, so an interrupted job reprocesses the same files
    under the same batch ``number``. Only the file listing is collected to the driver, as when Spark plans a scan.
    """

    def __init__(
        self, layer: Layer, job: str, extracts: Extracts, tables: Sequence[str]
    ) -> None:
        self._layer = layer
        self._ledger = f"{job}_intake"
        self._extracts = extracts
        listings = (extracts.files(table).select(lit(table), "*") for table in tables)
        self._present = set(map(tuple, reduce(DataFrame.union, listings).collect()))
        self.number = layer.version(self._ledger) + 1
        self._recorded = (
            set() if self.is_first else set(map(tuple, layer[self._ledger].collect()))
        )

    @property
    def is_first(self) -> bool:
        return self.number == 1

    @property
    def is_rewritten(self) -> bool:
        """Whether an ingested file was modified or deleted, so that an incremental load isn't enough."""
        return not self._recorded <= self._present

    @property
    def has_news(self) -> bool:
        return self.is_first or self._recorded != self._present

    def has_new_files(self, table: str) -> bool:
        return bool(self._paths(table, self._present - self._recorded))

    def new_rows(self, table: str) -> DataFrame:
        """Read the table's new and modified files."""
        return self._extracts.read_files(
            table, self._paths(table, self._present - self._recorded)
        )

    def __getitem__(self, table: str) -> DataFrame:
        """Read all of the table's files in this snapshot; files that arrive later are left to the next run."""
        return self._extracts.read_files(table, self._paths(table, self._present))

    def record(self) -> None:
        if self.has_news:
            self._layer.replace(
                self._ledger,
                create_small_df(
                    self._layer.spark, sorted(self._present), _MANIFEST_SCHEMA
                ),
            )

    @staticmethod
    def _paths(table: str, files: set[tuple]) -> list[str]:
        return sorted(path for extract, path, *_ in files if extract == table)
