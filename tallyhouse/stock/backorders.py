"""Backorder chains: a transfer's unshipped quantity moves to a backorder, which can be backordered in turn."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, when

from tallyhouse.functions.cells import (
    integer,
    is_non_empty,
    equals_ignore_case,
    lenient_integer,
    raw,
    time,
)
from tallyhouse.functions.periods import days_between
from tallyhouse.operators.forest import find_roots
from tallyhouse.operators.joins import semi_join, lookup_join
from tallyhouse.operators.reading import ColumnSpecs, parse_columns

_LINK_COLUMNS: ColumnSpecs = {
    "node": (integer, "id"),
    "parent": (lenient_integer, "backorder_id"),
}
_PROGRESS_COLUMNS: ColumnSpecs = {
    "node": (integer, "id"),
    "state": (raw, "state"),
    "scheduled_at": (time, "scheduled_date"),
    "done_at": (time, "date_done"),
}


def find_chain_roots(pickings: DataFrame) -> DataFrame:
    """Return the root transfer, depth and chain size for each transfer.

    All three are null for transfers whose backorder links lead to a cycle. Only transfers with a
    parent, usually a small fraction, take part in the iterative traversal.
    """
    transfers = _parse_transfer_ids(pickings, "node").distinct()
    backorders = _resolve_backorder_roots(pickings)
    backorder_counts = backorders.groupBy(col("root").alias("root_id")).agg(
        count("*").alias("backorders")
    )
    return lookup_join(
        _with_root(transfers, backorders), backorder_counts, "root_id", "left"
    ).selectExpr(
        "node AS id_picking",
        "root_id",
        "depth",
        "IF(root_id IS NULL, NULL, 1 + coalesce(backorders, 0)) AS chain_size",
    )


def summarize_split_deliveries(pickings: DataFrame) -> DataFrame:
    """Return one row per multi-transfer chain, measuring its delay against the root's scheduled time.

    A chain is complete once all of its transfers are done or cancelled. ``days_late`` is null until
    then, and negative if the last transfer finished early.
    """
    transfers = (
        parse_columns(pickings, _PROGRESS_COLUMNS, required=["node"])
        .groupBy("node")
        .agg(
            F.min("scheduled_at").alias("scheduled_at"),
            F.max("done_at").alias("done_at"),
            (
                count_if(
                    equals_ignore_case("state", "done")
                    | equals_ignore_case("state", "cancel")
                )
                == 0
            ).alias("is_open"),
        )
    )
    return (
        _with_root(transfers, _resolve_backorder_roots(pickings))
        .groupBy("root_id")
        .agg(
            count("*").alias("transfers"),
            count_if("is_open").alias("open_transfers"),
            expr("min(IF(depth = 0, scheduled_at, NULL)) AS promised_at"),
            F.max("done_at").alias("last_done_at"),
        )
        .filter("root_id IS NOT NULL AND transfers > 1")
        .withColumn(
            "days_late",
            when(
                col("open_transfers") == 0, days_between("promised_at", "last_done_at")
            ),
        )
    )


def _resolve_backorder_roots(pickings: DataFrame) -> DataFrame:
    """Find the root of each transfer whose parent exists. If row versions conflict, use the lowest parent ID."""
    edges = parse_columns(
        pickings.filter(is_non_empty("backorder_id")),
        _LINK_COLUMNS,
        required=list(_LINK_COLUMNS),
    )
    valid_edges = semi_join(edges, _parse_transfer_ids(pickings, "parent"), "parent")
    return find_roots(valid_edges.groupBy("node").agg(F.min("parent").alias("parent")))


def _parse_transfer_ids(pickings: DataFrame, output_col: str) -> DataFrame:
    return parse_columns(pickings, {output_col: (integer, "id")}, required=[output_col])


def _with_root(transfers: DataFrame, backorders: DataFrame) -> DataFrame:
    root_lookup = backorders.select("node", struct("root", "depth").alias("trace"))
    return transfers.join(root_lookup, "node", "left").selectExpr(
        *transfers.columns,
        "IF(trace IS NULL, node, trace.root) AS root_id",
        "CAST(IF(trace IS NULL, 0, trace.depth) AS INT) AS depth",
    )
