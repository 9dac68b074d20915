"""State tables for moves, transfers and move lines, so incremental jobs avoid joining the full history."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, last_day, lit

from tallyhouse.functions.periods import truncate_to_month
from tallyhouse.operators.joins import semi_join, lookup_join
from tallyhouse.session import cached, materialize, run_concurrently
from tallyhouse.silver.movement import (
    DELIVERY_TABLES,
    get_completed_deliveries,
    move_links,
    sum_move_weights,
    join_delivered_moves,
)
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.intake import IngestionBatch
from tallyhouse.sources.partitioned import (
    PartitionedTable,
    id_block,
    get_partition_values,
)
from tallyhouse.sources.warehouse import Layer

MOVES_TABLE = "delivered_moves"

_LINKS_SCHEMA = (
    "move_id bigint, picking_id bigint, copies bigint, intake int, id_block int"
)
_DELIVERIES_SCHEMA = "picking_id bigint, weight bigint, intake int, id_block int"
_PATHS_SCHEMA = "move_id bigint, picking_id bigint, weight bigint, id_block int"


def requires_full_refresh(batch: IngestionBatch) -> bool:
    """Return whether the batch rewrites history or adds transfer types, either of which can affect every move."""
    return batch.is_rewritten or batch.has_new_files("stock_picking_type")


class DeliveredMoves:
    """Moves of completed deliveries and their weights, partitioned by id block.

    Both join inputs are also persisted, partitioned by transfer id block, so late-arriving rows on
    either side can be joined by reading only the matching partitions.
    """

    def __init__(self, layer: Layer) -> None:
        self._layer = layer
        self._links = PartitionedTable(layer, "move_links", _LINKS_SCHEMA, "id_block")
        self._deliveries = PartitionedTable(
            layer, "deliveries", _DELIVERIES_SCHEMA, "id_block"
        )
        self._paths = PartitionedTable(layer, MOVES_TABLE, _PATHS_SCHEMA, "id_block")

    def update(self, extracts: Extracts) -> None:
        """Ingest new moves and transfers. Nothing is written if there are no new files."""
        batch = IngestionBatch(self._layer, MOVES_TABLE, extracts, DELIVERY_TABLES)
        if batch.is_first or requires_full_refresh(batch):
            join_inputs = self._sides(
                batch, batch["stock_move"], batch["stock_picking"]
            )
            run_concurrently(
                self._layer.spark,
                lambda table: table.replace(join_inputs[table]),
                join_inputs,
            )
            self._paths.replace(_paths(self._links.read(), self._deliveries.read()))
        elif batch.has_news:
            join_inputs = self._sides(
                batch, batch.new_rows("stock_move"), batch.new_rows("stock_picking")
            )
            merge_batch = partial(_replace_batch_rows, batch.number)
            blocks = sorted(
                {
                    block
                    for table, df in join_inputs.items()
                    for block in table.merge(df, merge_batch)
                }
            )
            links = self._links.read(blocks)
            deliveries = self._deliveries.read(blocks)
            picking_batches = links.select("picking_id", "intake").union(
                deliveries.select("picking_id", "intake")
            )
            affected_deliveries = semi_join(
                deliveries,
                picking_batches.filter(picking_batches.intake == batch.number),
                "picking_id",
            )
            self._paths.merge(_paths(links, affected_deliveries), _merge_max_weights)
        batch.record()

    def weigh(self, lines: DataFrame, *extra_cols: str) -> DataFrame:
        """Filter parsed done ``lines`` to sales and add their weights, reading only the matching id blocks."""
        delivered_moves = self._paths.read(
            get_partition_values(lines, id_block("move_id"))
        )
        return join_delivered_moves(
            lines, sum_move_weights(delivered_moves), *extra_cols
        )

    def affected_by(self, batch: IngestionBatch) -> DataFrame:
        """Return the delivered moves whose weight may have increased due to the batch's new moves and transfers."""
        deliveries = get_completed_deliveries(
            batch.new_rows("stock_picking"), batch["stock_picking_type"]
        )
        links = self._links.read(
            get_partition_values(deliveries, id_block("picking_id"))
        )
        new_delivery_move_ids = semi_join(links, deliveries, "picking_id").select(
            "move_id"
        )
        move_ids = materialize(
            new_delivery_move_ids.union(
                move_links(batch.new_rows("stock_move")).select("move_id")
            )
        )
        return semi_join(
            self._paths.read(get_partition_values(move_ids, id_block("move_id"))),
            move_ids,
            "move_id",
        )

    def _sides(
        self, batch: IngestionBatch, moves: DataFrame, pickings: DataFrame
    ) -> dict[PartitionedTable, DataFrame]:
        metadata_cols = lit(batch.number).alias("intake"), id_block("picking_id")
        links = (
            move_links(moves)
            .groupBy("move_id", "picking_id")
            .agg(count("*").alias("copies"))
        )
        deliveries = get_completed_deliveries(pickings, batch["stock_picking_type"])
        return {
            self._links: links.select("*", *metadata_cols),
            self._deliveries: deliveries.select("*", *metadata_cols),
        }


class DoneLineStore:
    """Parsed done lines ingested by a job, including those whose move is not yet delivered.

    The table is partitioned by batch, so adding a batch never rewrites another. Each partition is
    sorted by date, so queries for specific months or recent moves skip most row groups.
    """

    def __init__(self, layer: Layer, job_name: str) -> None:
        schema = "move_id bigint, id_produk bigint, moved_on date, quantity double, id_block int, batch_id bigint"
        self._table = PartitionedTable(
            layer, f"{job_name}_lines", schema, "batch_id", sort_by=["moved_on"]
        )

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any output from a previous attempt at the same batch."""
        self._table.overwrite_partitions(self._tagged(lines, batch_id))

    def replace(self, lines: DataFrame, batch_id: int) -> None:
        """Overwrite the entire table with this batch."""
        self._table.replace(self._tagged(lines, batch_id))

    def of_batch(self, batch_id: int) -> DataFrame:
        return self._table.read([batch_id])

    def in_months(self, months: Sequence[date] | None) -> DataFrame:
        """Return the lines in ``months``, or all lines if ``months`` is None."""
        lines = self._table.read()
        if months is None:
            return lines
        in_range = col("moved_on").between(min(months), last_day(lit(max(months))))
        return lines.filter(in_range & truncate_to_month("moved_on").isin(list(months)))

    def months_of(self, moves: DataFrame) -> list[date]:
        """Return the months containing lines for any ``move_id`` in ``moves``."""
        with cached(moves):
            candidate_lines = self._table.read().filter(
                col("id_block").isin(get_partition_values(moves, id_block("move_id")))
            )
            return get_partition_values(
                semi_join(candidate_lines, moves, "move_id"),
                truncate_to_month("moved_on"),
            )

    @staticmethod
    def _tagged(lines: DataFrame, batch_id: int) -> DataFrame:
        return lines.select("*", id_block("move_id"), lit(batch_id).alias("batch_id"))


def _paths(links: DataFrame, deliveries: DataFrame) -> DataFrame:
    weights = deliveries.groupBy("picking_id").agg(F.sum("weight").alias("weight"))
    grouped_links = lookup_join(links, weights, "picking_id").groupBy(
        "move_id", "picking_id"
    )
    return grouped_links.agg(expr("sum(copies * weight) AS weight")).select(
        "*", id_block("move_id")
    )


def _replace_batch_rows(number: int, stored: DataFrame, rows: DataFrame) -> DataFrame:
    return stored.filter(stored.intake != number).unionByName(rows)


def _merge_max_weights(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Keep the maximum weight per move and transfer. New rows only increase weights, so the maximum is the latest."""
    versions = stored.unionByName(recomputed)
    return versions.groupBy("id_block", "move_id", "picking_id").agg(
        F.max("weight").alias("weight")
    )
