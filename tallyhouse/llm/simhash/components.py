"""Distributed connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from tallyhouse.llm.scratch import Workspace
from tallyhouse.operators.joins import lookup_join


def find_connected_components(edges: DataFrame, scratch: Workspace) -> DataFrame:
    """Return ``(node, root)`` for edges ``(high, low)`` with high > low. The root is the component's smallest node.

    Roots have no row of their own. In each iteration, every node picks its smallest neighbour as its
    parent, parent edges are redirected to the grandparent, and all other edges are redirected to the
    parents of their endpoints. These connect, shortcut and alter steps (Liu and Tarjan, 2019) converge
    to a star forest in a number of iterations logarithmic in component size, regardless of diameter.
    The edge count never grows, and high-degree nodes only go through partial aggregations and joins
    that Spark can split to handle skew.
    """
    edges = scratch.store(_deduplicate_edges(edges.withColumn("moved", lit(True))))
    while not edges.filter("moved").isEmpty():
        parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
        joined = lookup_join(
            lookup_join(edges, parents, "high"),
            parents.toDF("low", "low_parent"),
            "low",
            "left",
        )
        is_parent_edge = col("low") == col("parent")
        src = when(is_parent_edge, col("high")).otherwise(col("parent"))
        dst = coalesce("low_parent", "low")
        updated_edges = joined.filter(src != dst).select(
            greatest(src, dst).alias("high"),
            least(src, dst).alias("low"),
            (~is_parent_edge | col("low_parent").isNotNull()).alias("moved"),
        )
        edges = scratch.store(_deduplicate_edges(updated_edges), replaces=edges)
    return edges.selectExpr("high AS node", "low AS root")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))
