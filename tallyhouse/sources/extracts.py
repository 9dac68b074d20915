"""Reader for a directory of ERP extracts, with one ``<table>.parquet`` file or directory per table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_millis

from tallyhouse.sources.schemas import EXTRACTS, PLAN_AMOUNTS

# Maximum files per micro-batch, which limits the work lost if processing a large backlog is interrupted.
FILES_PER_BATCH = 10_000

# By default, a file stream skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Extracts:
    """Reader for the extracts in ``folder``. The two plan sheets are exposed as separate tables.

    Tables are read with their declared schema, which avoids a schema inference job. With
    ``all_columns``, the schema is inferred from the files instead.
    """

    spark: SparkSession
    folder: str
    all_columns: bool = False

    def __getitem__(self, name: str) -> DataFrame:
        if name in PLAN_AMOUNTS:
            return (
                self["plan_sheet"]
                .filter(col("sheet") == name)
                .select("month", PLAN_AMOUNTS[name])
            )
        reader = (
            self.spark.read
            if self.all_columns
            else self.spark.read.schema(EXTRACTS[name])
        )
        return reader.parquet(self._path(name))

    def files(self, name: str) -> DataFrame:
        """List the table's files as ``(path, length, modified)`` without reading their content."""
        listing = self.spark.read.format("binaryFile").load(self._path(name))
        return listing.select(
            "path", "length", unix_millis("modificationTime").alias("modified")
        )

    def read_files(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read the given files with the table's declared schema."""
        return self.spark.read.schema(EXTRACTS[name]).parquet(*paths)

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Stream the table's existing and newly arriving files with its declared schema."""
        reader = self.spark.readStream.schema(EXTRACTS[name])
        reader = reader.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
        )
        # A file stream requires a plain path to be a directory; a glob pattern can also match a single file.
        return reader.parquet(self._path(f"{{{name}}}"))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
