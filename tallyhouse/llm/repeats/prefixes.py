"""Partition suffixes by variable-length prefixes into subtrees that fit in memory."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, substring_index, when, xxhash64

from tallyhouse.llm.scratch import Workspace


def with_prefix_hash(
    suffixes: DataFrame, max_depth: int, capacity: int, scratch: Workspace
) -> DataFrame:
    """Add ``prefix``, a hash of enough leading words of ``text`` that at most ``capacity`` suffixes share it.

    Suffixes are first counted by their first word. Only prefixes over capacity are doubled in length
    and recounted. The added ``crowded`` flag marks groups that are still over capacity at
    ``max_depth`` words; each forms a single node and needs no subtree.
    """
    current = suffixes.withColumns({"prefix": lit(0), "crowded": lit(True)})
    prefix_length = 0
    while prefix_length < max_depth:
        prefix_length = min(max(1, 2 * prefix_length), max_depth)
        prefix_hash = xxhash64(
            substring_index(col("text").cast("string"), " ", prefix_length)
        )
        extended = current.withColumn(
            "prefix", when(col("crowded"), prefix_hash).otherwise(col("prefix"))
        )
        counts = extended.filter("crowded").groupBy("prefix").count()
        hot_prefixes = scratch.store(counts.filter(col("count") > capacity))
        if hot_prefixes.isEmpty():
            return extended.withColumn("crowded", lit(False))
        current = (
            extended.join(hot_prefixes, "prefix", "left")
            .withColumn("crowded", isnotnull("count"))
            .drop("count")
        )
    return current
