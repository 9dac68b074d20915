"""User-selectable dashboard filters. An empty filter matches every value, including null."""

from collections.abc import Sequence
from dataclasses import dataclass, fields
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col

from tallyhouse.operators.joins import lookup_join


@dataclass(frozen=True)
class _BaseFilters:
    """Base class for filters. Each field is named after a column and lists its allowed values."""

    def conditions(self) -> list[Column]:
        allowed_by_column = {
            field.name: getattr(self, field.name) for field in fields(self)
        }
        return [
            col(name).isin(*allowed)
            for name, allowed in allowed_by_column.items()
            if allowed
        ]

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the rows that match all filters."""
        return reduce(
            lambda acc, condition: acc.filter(condition), self.conditions(), df
        )


@dataclass(frozen=True)
class LineFilters(_BaseFilters):
    """Filters on report lines. ``partner_id`` is the customer or vendor; ``user_id`` is the salesperson or buyer."""

    country: Sequence[str] = ()
    category: Sequence[str] = ()
    product_id: Sequence[int] = ()
    partner_id: Sequence[int] = ()
    user_id: Sequence[int] = ()
    team: Sequence[str] = ()
    utm_source: Sequence[str] = ()
    utm_medium: Sequence[str] = ()

    def apply_to_documents(
        self, documents: DataFrame, lines: DataFrame, join_key: str = "name"
    ) -> DataFrame:
        """Return the documents where each filter matches at least one line, not necessarily the same one."""
        conditions = self.conditions()
        if not conditions:
            return documents
        matches = (
            lines.filter(reduce(or_, conditions) & (col("doc_name") != ""))
            .groupBy(col("doc_name").alias(join_key))
            .agg(reduce(and_, map(bool_or, conditions)).alias("passes"))
            .filter("passes")
        )
        return lookup_join(documents, matches, join_key, "left_semi").select(
            *documents.columns
        )


@dataclass(frozen=True)
class StockFilters(_BaseFilters):
    """Filters on the stock on hand."""

    product_id: Sequence[int] = ()
    location_id: Sequence[int] = ()
    lot_id: Sequence[int] = ()


NO_LINE_FILTERS = LineFilters()
NO_STOCK_FILTERS = StockFilters()
