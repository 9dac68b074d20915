"""Process many small groups per batch to avoid one Python call per group."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import PARTITIONS_SETTING


def average_partition_size(spark: SparkSession, total_size: int) -> int:
    """Return the mean shuffle partition size. Larger groups cause straggler tasks even if they fit in memory."""
    return total_size // int(spark.conf.get(PARTITIONS_SETTING))


def partition_and_sort_by(df: DataFrame, key: str) -> DataFrame:
    """Repartition and sort by the numeric column ``key`` so each group is contiguous within one partition."""
    return df.repartition(key).sortWithinPartitions(key)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch ``partition_and_sort_by`` output so no group spans batches. Callers must bound the group size."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[-1]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
