"""Incrementally update movement features and slow-moving flags from a stream of move lines."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.plans.delivered_moves import (
    DeliveredMoves,
    DoneLineStore,
    requires_full_refresh,
)
from tallyhouse.silver import movement
from tallyhouse.silver.movement import DELIVERY_TABLES, FEATURE_SCHEMA, PRODUCT_MONTH
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.intake import IngestionBatch
from tallyhouse.sources.partitioned import PartitionedTable
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.stock.slow_moving import IS_SLOW, SlowMovingRule

TABLE = "slow_moving_current"

# The last two columns support incremental merges: the denominator of the mean and the last batch ID applied.
_COLUMNS = f"{FEATURE_SCHEMA}, {IS_SLOW} int, kpi_reason string, measured_lines bigint, batch_id bigint"


class SlowMovingUpdates:
    """Streaming job that merges move lines into product-month aggregates and recomputes their flags.

    State lives in the target table, so the join with delivered moves runs as a batch query that can
    split skewed move keys and read only the ID blocks referenced by the micro-batch. Each row records
    the last batch ID applied to it, so a batch replayed after a restart is not double-counted.

    All done lines are also persisted. If a line's move or completed transfer arrives late, its month
    is recomputed, so results do not depend on arrival order.
    """

    def __init__(
        self,
        lines: DataFrame,
        extracts: Extracts,
        warehouse: Warehouse,
        rule: SlowMovingRule,
    ) -> None:
        self._lines = lines
        self._extracts = extracts
        self._warehouse = warehouse
        self._rule = rule
        self._table = PartitionedTable(warehouse.live, TABLE, _COLUMNS, "periode_bulan")
        self._delivered = DeliveredMoves(warehouse.live)
        self._kept = DoneLineStore(warehouse.live, TABLE)

    def writer(self) -> DataStreamWriter:
        """Return the stream writer. New moves and transfers are ingested now and before each micro-batch."""
        self._take_in_moves()
        writer = movement.parse_done_lines(self._lines).writeStream.foreachBatch(
            self._add_batch
        )
        return writer.option(
            "checkpointLocation", self._warehouse.stream_checkpoint(TABLE)
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("measured_lines", "batch_id")

    def _take_in_moves(self) -> None:
        ingestion_batch = IngestionBatch(
            self._warehouse.live, TABLE, self._extracts, DELIVERY_TABLES
        )
        if not ingestion_batch.has_news:
            return
        self._delivered.update(self._extracts)
        self._table.finish_merge()
        if not ingestion_batch.is_first:
            self._reweigh(ingestion_batch)
        ingestion_batch.record()

    def _reweigh(self, ingestion_batch: IngestionBatch) -> None:
        if requires_full_refresh(ingestion_batch):
            self._table.replace(self._recomputed(self._kept.in_months(None)))
        elif affected_months := self._kept.months_of(
            self._delivered.affected_by(ingestion_batch)
        ):
            self._table.overwrite_partitions(
                self._recomputed(self._kept.in_months(affected_months))
            )

    def _recomputed(self, lines: DataFrame) -> DataFrame:
        delivered_lines = self._delivered.weigh(lines, "batch_id")
        return self._flagged(
            movement.aggregate_monthly_totals(
                delivered_lines, F.max("batch_id").alias("batch_id")
            )
        )

    def _add_batch(self, lines: DataFrame, batch_id: int) -> None:
        self._take_in_moves()
        self._kept.add(lines, batch_id)
        batch_totals = movement.aggregate_monthly_totals(
            self._delivered.weigh(self._kept.of_batch(batch_id))
        )
        self._table.merge(batch_totals, partial(self._add_totals, batch_id))

    def _add_totals(
        self, batch_id: int, stored: DataFrame, batch_totals: DataFrame
    ) -> DataFrame:
        unapplied_totals = batch_totals.join(
            stored.filter(col("batch_id") == batch_id), PRODUCT_MONTH, "left_anti"
        )
        merged_totals = (
            movement.features_to_totals(stored, "batch_id")
            .unionByName(unapplied_totals.withColumn("batch_id", lit(batch_id)))
            .groupBy(*PRODUCT_MONTH)
            .agg(*movement.merge_totals_exprs(), F.max("batch_id").alias("batch_id"))
        )
        return self._flagged(merged_totals)

    def _flagged(self, totals: DataFrame) -> DataFrame:
        return self._rule.flag(
            movement.totals_to_features(totals, "measured_lines", "batch_id")
        )
