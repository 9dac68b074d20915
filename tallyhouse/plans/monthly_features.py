"""Incrementally refresh the movement feature table by monthly partition."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.functions.periods import is_time_from
from tallyhouse.plans.delivered_moves import (
    DeliveredMoves,
    DoneLineStore,
    requires_full_refresh,
)
from tallyhouse.silver.models import FEATURES
from tallyhouse.silver.movement import (
    DELIVERY_TABLES,
    FEATURE_SCHEMA,
    parse_done_lines,
    totals_to_features,
    aggregate_monthly_totals,
)
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.intake import IngestionBatch
from tallyhouse.sources.partitioned import PartitionedTable, get_partition_values
from tallyhouse.sources.warehouse import Layer

_MOVE_LINES_TABLE = "stock_move_line"


class MonthlyFeatures:
    """Movement features, partitioned by month. ``refreshed`` marks months rewritten since the initial load."""

    def __init__(self, layer: Layer) -> None:
        self.table = PartitionedTable(
            layer, FEATURES, f"{FEATURE_SCHEMA}, refreshed boolean", "periode_bulan"
        )
        self._layer = layer
        self._delivered = DeliveredMoves(layer)
        self._lines = DoneLineStore(layer, FEATURES)

    def update(self, extracts: Extracts, since: date) -> None:
        """Ingest new files and recompute the affected months, with no lookback limit.

        The first run loads lines created before ``since`` and processes the rest as an increment.
        Months are rebuilt from the persisted lines rather than existing aggregates, so an interrupted run
        is safe to retry. Rewritten files trigger a full refresh. Nothing is written if there are no new files.
        """
        batch = IngestionBatch(
            self._layer, FEATURES, extracts, [_MOVE_LINES_TABLE, *DELIVERY_TABLES]
        )
        if not batch.has_news:
            return
        self._delivered.update(extracts)
        if batch.is_first:
            is_new = is_time_from("create_date", since)
            self._load(batch[_MOVE_LINES_TABLE].filter(~is_new), refreshed=False)
            self._refresh(batch[_MOVE_LINES_TABLE].filter(is_new), batch.number, [])
        elif requires_full_refresh(batch):
            self._load(batch[_MOVE_LINES_TABLE], refreshed=True)
        else:
            reweighted_months = self._lines.months_of(
                self._delivered.affected_by(batch)
            )
            self._refresh(
                batch.new_rows(_MOVE_LINES_TABLE), batch.number, reweighted_months
            )
        batch.record()

    def _load(self, lines: DataFrame, refreshed: bool) -> None:
        self._lines.replace(parse_done_lines(lines), batch_id=0)
        self.table.replace(self._features(self._lines.of_batch(0), refreshed))

    def _refresh(
        self, new_lines: DataFrame, batch_id: int, reweighted_months: list[date]
    ) -> None:
        self._lines.add(parse_done_lines(new_lines), batch_id)
        sales_lines = self._delivered.weigh(self._lines.of_batch(batch_id))
        if affected_months := sorted(
            {*get_partition_values(sales_lines, "periode_bulan"), *reweighted_months}
        ):
            self.table.overwrite_partitions(
                self._features(self._lines.in_months(affected_months), refreshed=True)
            )

    def _features(self, lines: DataFrame, refreshed: bool) -> DataFrame:
        return totals_to_features(
            aggregate_monthly_totals(self._delivered.weigh(lines))
        ).withColumn("refreshed", lit(refreshed))
