"""Spark session configuration, shared checkpoint storage, and job execution helpers."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_JOBS = 8

# This much Parquet input, summed over all extracts, yields about four million narrow rows per task in the largest join.
INPUT_BYTES_PER_PARTITION = 512 * 2**20

# Exceptions raised when a read, query plan or job fails.
SPARK_ERRORS = (PySparkException, Py4JJavaError)

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Listing a few years of monthly partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Recording the Python call site of every Column costs more than planning a small report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_checkpoint_dir_lock = threading.Lock()
_settings_lock = threading.Lock()

# (session, config key) -> (original value, number of active overrides).
_changed_settings: dict[tuple[SparkSession, str], tuple[str, int]] = {}


def session_builder(app_name: str = "tallyhouse") -> SparkSession.Builder:
    """Return a session builder with the recommended settings; master and sizing are left to the cluster."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def tune_shuffle_partitions(
    spark: SparkSession, input_bytes: int, bytes_per_partition: int | None = None
) -> None:
    """Increase the shuffle partition count to fit the input size. Adaptive execution coalesces small partitions."""
    num_partitions = input_bytes // (bytes_per_partition or INPUT_BYTES_PER_PARTITION)
    if num_partitions > int(spark.conf.get(PARTITIONS_SETTING)):
        spark.conf.set(PARTITIONS_SETTING, num_partitions)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Set up the checkpoint directory shared by all executors, if needed, and return its path.

    The path comes from ``spark.checkpoint.dir``. It falls back to a temporary directory only when
    that setting is absent and Spark runs in local mode.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    with _checkpoint_dir_lock:
        if context.getCheckpointDir() is None:
            if not configured_dir and not context.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
                )
            context.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="tallyhouse-")
            )
    return configured_dir or context.getCheckpointDir()


def generate_scratch_name() -> str:
    """Generate a unique name for a scratch directory or namespace."""
    return f"scratch_{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage, so that it survives executor loss."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[None]:
    """Cache ``frame`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    frame.persist()
    try:
        yield
    finally:
        frame.unpersist()


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int | bool) -> Iterator[None]:
    """Override a Spark setting until the last overlapping context exits. The setting must not affect results."""
    with _settings_lock:
        original_value, ref_count = _changed_settings.get((spark, key)) or (
            spark.conf.get(key),
            0,
        )
        _changed_settings[spark, key] = original_value, ref_count + 1
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            original_value, ref_count = _changed_settings.pop((spark, key))
            if ref_count > 1:
                _changed_settings[spark, key] = original_value, ref_count - 1
            else:
                spark.conf.set(key, original_value)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so that small tables don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows, coalesced to write as one file. Uses Arrow to avoid Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)
