"""Find the root of each node in a forest by pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import materialize


def find_roots(edges: DataFrame) -> DataFrame:
    """Resolve ``(node, parent)`` edges, one per node, to ``(node, root, depth)``.

    A parent with no outgoing edge is a root. Root and depth are null for nodes that are part of a
    cycle or lead into one.

    Each iteration doubles the distance a pointer spans, so a chain of length n takes about log2(n)
    iterations. Depths in a forest are contiguous, so once an iteration resolves no new nodes, the
    remaining nodes can never reach a root.
    """
    pointers = materialize(
        edges.select(
            "node",
            col("parent").alias("ancestor"),
            lit(1).cast("bigint").alias("depth"),
            lit(False).alias("rooted"),
        )
    )
    prev_unresolved_count = None
    while True:
        pointers = materialize(_jump_pointers(pointers))
        unresolved_count = pointers.filter("NOT rooted").count()
        if unresolved_count in (0, prev_unresolved_count):
            break
        prev_unresolved_count = unresolved_count
    is_rooted = col("rooted")
    return pointers.select(
        "node",
        when(is_rooted, col("ancestor")).alias("root"),
        when(is_rooted, col("depth")).alias("depth"),
    )


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    """Advance each unresolved pointer to its ancestor's current target."""
    hops = pointers.select(
        col("node").alias("ancestor"),
        struct("ancestor", "depth", "rooted").alias("hop"),
    )
    advanced = lookup_join(
        pointers.filter("NOT rooted"), hops, "ancestor", "left"
    ).selectExpr(
        "node",
        "coalesce(hop.ancestor, ancestor) AS ancestor",
        "depth + coalesce(hop.depth, 0) AS depth",
        "coalesce(hop.rooted, true) AS rooted",
    )
    return pointers.filter("rooted").unionByName(advanced)
