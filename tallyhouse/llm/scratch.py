"""Intermediate tables in shared cluster storage, used to truncate lineage and survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import generate_scratch_name, setting, ensure_checkpoint_dir
from tallyhouse.sources.files import StoragePath

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/{generate_scratch_name()}"


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new directory as compressed Parquet and read it back.

    Upstream shuffle files are cleaned up immediately, so a multi-step job only needs enough disk
    space for its largest step rather than for all steps combined.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    with setting(spark, _SHUFFLE_CLEANUP_CONF, True):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


class Workspace:
    """Scratch directory for intermediate tables that are private to one operator."""

    def __init__(self, spark: SparkSession) -> None:
        self.folder = new_scratch_path(spark)
        self._tables: dict[DataFrame, str] = {}

    def store(self, df: DataFrame, replaces: DataFrame | None = None) -> DataFrame:
        """Materialize ``df``, then delete the table ``replaces`` if it belongs to this workspace."""
        path = f"{self.folder}/{generate_scratch_name()}"
        table = materialize(df, path)
        self._tables[table] = path
        if replaces in self._tables:
            StoragePath(df.sparkSession, self._tables.pop(replaces)).remove()
        return table


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a temporary workspace and delete it, along with its tables, on exit."""
    scratch = Workspace(spark)
    try:
        yield scratch
    finally:
        StoragePath(spark, scratch.folder).remove()
