"""Deduplicate versioned records to one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def max_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the lexicographic maximum of ``order_cols`` for each key, with nulls sorting lowest.

    Using an aggregation shuffles only one row per key from each task, supports streaming, and gives
    the same result regardless of input order or duplicates.
    """
    max_df = df.groupBy(*keys).agg(F.max(struct(*order_cols)).alias("winner"))
    return max_df.select(*keys, "winner.*")
