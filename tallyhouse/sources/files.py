"""Partitioned writes, and file operations missing from the DataFrame API, for any Hadoop file system."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import setting


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    overwrite_mode: str,
    sort_by: Sequence[str] = (),
) -> None:
    """Write Parquet with one file for a small partition and several for a large one.

    Opening a file can cost more than writing its rows, so even a small table is written in parallel across available cores.
    """
    rebalanced = df.hint("rebalance", *partition_by).sortWithinPartitions(
        *partition_by, *sort_by
    )
    writer = rebalanced.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", overwrite_mode
    )
    with setting(
        df.sparkSession, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k"
    ):
        writer.parquet(path, mode="overwrite")


class StoragePath:
    """A file or directory accessed through Spark's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the total size of the file or directory tree in bytes, or 0 if it doesn't exist."""
        return (
            self._files.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def names_matching(self, pattern: str) -> list[str]:
        """Return the names of the files and directories under this path that match a glob pattern."""
        matches = self._files.globStatus(self._path.suffix(f"/{pattern}"))
        return [match.getPath().getName() for match in matches or ()]

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        """Recursively delete the file or directory. Use only on paths that the caller created in this run."""
        self._files.delete(self._path, True)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, content: str) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
