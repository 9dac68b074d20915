"""Shared dashboard widgets: rankings, scorecards, monthly series and order lists."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tallyhouse.functions.cells import (
    integer,
    is_non_empty,
    lenient_integer,
    number,
    raw,
)
from tallyhouse.functions.measures import ratio, total
from tallyhouse.functions.periods import Period, truncate_to_month
from tallyhouse.operators.ranking import descending_sort_keys, top_n_per_group
from tallyhouse.operators.reading import ColumnSpecs, parse_columns

TOP_N = 10

# Sums the named column over either the current or the previous period.
PeriodTotal = Callable[[str], Column]

ORDER_NAME_COLUMNS: ColumnSpecs = {"order_id": (integer, "id"), "name": (raw, "name")}
ORDER_DETAIL_COLUMNS: ColumnSpecs = {
    "partner_id": (lenient_integer, "partner_id"),
    "user_id": (lenient_integer, "user_id"),
    "amount_untaxed": (number, "amount_untaxed"),
}


def unpivot_dimensions(
    df: DataFrame, dimensions: Mapping[str, str], null_members: Sequence[str] = ()
) -> DataFrame:
    """Unpivot each row into one row per ``dimension``, with its value cast to string in ``member``.

    This allows a single scan and aggregation for all dimensions. Null members are dropped
    unless their dimension is listed in ``null_members``.
    """
    structs_sql = ", ".join(
        f"struct('{dimension}' AS dimension, string({column}) AS member)"
        for dimension, column in dimensions.items()
    )
    is_included = col("member").isNotNull() | col("dimension").isin(*null_members)
    return df.selectExpr("*", f"inline(array({structs_sql}))").filter(is_included)


def rank_top_members(
    unpivoted: DataFrame,
    measures: Mapping[str, Column],
    by: str,
    count: int = TOP_N,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``count`` members per dimension of :func:`unpivot_dimensions` output, ranked on measure ``by``."""
    group_keys = [*within, "dimension"]
    totals = unpivoted.groupBy(*group_keys, "member").agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    return top_n_per_group(
        totals, group_keys, descending_sort_keys(by, "member"), count
    )


def aggregate_monthly_amounts(lines: DataFrame, output_col: str) -> DataFrame:
    """Sum the untaxed amount by month. Months without lines are omitted."""
    by_month = lines.filter(col("doc_date").isNotNull()).groupBy(
        truncate_to_month("doc_date").alias("periode_bulan")
    )
    return by_month.agg(total("price_subtotal").alias(output_col))


def filter_current_and_previous_period(lines: DataFrame, period: Period) -> DataFrame:
    """Filter lines to ``period`` and the previous period, and add an ``is_current`` flag."""
    return lines.filter(period.with_previous().holds("doc_date")).withColumn(
        "is_current", period.holds("doc_date")
    )


def scorecard(
    df: DataFrame, build_metrics: Callable[[PeriodTotal], Mapping[str, Column]]
) -> DataFrame:
    """Return one row per metric with its current value, previous value and relative change, even for empty input.

    ``df`` must have an ``is_current`` column. ``build_metrics`` is called once per period to build its aggregates.
    """

    def build_period_metrics(in_period: Column) -> Mapping[str, Column]:
        return build_metrics(lambda name: total(when(in_period, col(name))))

    current = build_period_metrics(col("is_current"))
    previous = build_period_metrics(~col("is_current"))
    comparisons = (
        struct(
            lit(metric).alias("metric"),
            current[metric].cast("double").alias("current_value"),
            previous[metric].cast("double").alias("previous_value"),
        )
        for metric in current
    )
    change = ratio(
        col("current_value") - col("previous_value"), F.abs("previous_value")
    )
    return (
        df.agg(array(*comparisons).alias("metrics"))
        .select(inline("metrics"))
        .withColumn("change", change)
    )


def parse_orders_in_period(
    orders: DataFrame, period: Period, columns: ColumnSpecs
) -> DataFrame:
    """Filter raw sales or purchase orders to ``period`` and parse ``columns`` for an order list."""
    return parse_columns(
        orders.filter(is_non_empty("id") & period.holds_text("date_order")), columns
    )
