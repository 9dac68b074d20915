"""Top-N and global ranking operators that avoid sorting a whole table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc_nulls_last,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tallyhouse.session import materialize


def ascending(*cols: str) -> list[Column]:
    """Return ascending sort keys with nulls last."""
    return [asc_nulls_last(name) for name in cols]


def descending_sort_keys(measure: str, *tie_breakers: str) -> list[Column]:
    """Return sort keys for ``measure`` descending, then the tie breakers ascending, all with nulls last."""
    return [desc_nulls_last(measure), *ascending(*tie_breakers)]


def top_n(df: DataFrame, sort_keys: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows, with a 1-based ``position`` as the first column.

    Each task keeps only its local top rows, so the window processes at most ``n`` rows.
    """
    position = row_number().over(Window.orderBy(*sort_keys))
    return df.orderBy(*sort_keys).limit(n).select(position.alias("position"), "*")


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], sort_keys: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based ``position``.

    Spark applies the limit in each task before the shuffle, so large groups don't cause skew.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*sort_keys))
    other_cols = [name for name in df.columns if name not in group_cols]
    return df.select(*group_cols, position.alias("position"), *other_cols).filter(
        col("position") <= n
    )


def with_row_number(
    df: DataFrame, sort_keys: Sequence[Column], output_col: str = "position"
) -> DataFrame:
    """Add a consecutive, 1-based global row number ordered by ``sort_keys``.

    Rows are range-partitioned, numbered within each partition, then offset by cumulative partition
    sizes. The sort is materialized because its range bounds are sampled, and both sides of the join
    must see the same bounds. The broadcast offset table has one row per partition.
    """
    id_cols = {"_range": spark_partition_id(), "_slot": monotonically_increasing_id()}
    sorted_df = materialize(df.orderBy(*sort_keys).withColumns(id_cols))
    partition_stats = sorted_df.groupBy("_range").agg(
        count("*").alias("_rows"), F.max("_slot").alias("_last_slot")
    )
    last_position = F.sum("_rows").over(Window.orderBy("_range"))
    offsets = partition_stats.select(
        "_range", (last_position - col("_last_slot")).alias("_shift")
    )
    position = col("_slot") + col("_shift")
    return sorted_df.join(broadcast(offsets), "_range").select(
        *df.columns, position.alias(output_col)
    )
