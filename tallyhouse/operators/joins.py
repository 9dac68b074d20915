"""Skew-tolerant joins between a fact table and a pre-aggregated lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest


def lookup_join(
    facts: DataFrame, lookup: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` table that has been aggregated to one row per ``join_key``.

    Spark broadcasts the lookup if its measured size is small enough. Otherwise, adaptive query execution
    splits a skewed key in ``facts`` across several tasks, but only if both sides come directly from a
    shuffle introduced for the join. A lookup produced by ``groupBy(join_key)`` would reuse its existing
    partitioning instead, leaving the skewed key in a single task. ``greatest(join_key, join_key)`` hides
    that partitioning from the planner, at the cost of one extra shuffle of the already aggregated lookup.
    """
    return facts.join(
        lookup.withColumn(join_key, greatest(join_key, join_key)), join_key, how
    )


def semi_join(facts: DataFrame, keys: DataFrame, join_key: str) -> DataFrame:
    """Return the rows of ``facts`` whose ``join_key`` appears in ``keys``. Either side may have duplicate keys."""
    return lookup_join(facts, keys.select(join_key).distinct(), join_key, "left_semi")
