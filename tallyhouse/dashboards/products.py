"""Sales metrics for the product dashboard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from tallyhouse.dashboards import widgets
from tallyhouse.dashboards.sales import filter_confirmed_lines
from tallyhouse.functions.measures import total
from tallyhouse.functions.periods import Period, truncate_to_month
from tallyhouse.operators.ranking import descending_sort_keys, with_row_number

DIMENSIONS = {"product": "product_id", "category": "category"}


def rankings(lines: DataFrame, period: Period) -> DataFrame:
    """Rank the top products and categories by revenue. Free-text lines are ranked together as a null member."""
    period_lines = filter_confirmed_lines(lines).filter(period.holds("doc_date"))
    measures = {
        "units": total("quantity"),
        "line_count": count("*"),
        "revenue": total("price_subtotal"),
    }
    return widgets.rank_top_members(
        widgets.unpivot_dimensions(period_lines, DIMENSIONS, list(DIMENSIONS)),
        measures,
        by="revenue",
    )


def get_monthly_best_sellers(lines: DataFrame) -> DataFrame:
    """Return the product and the category with the highest revenue in each month."""
    dated_lines = filter_confirmed_lines(lines).filter(col("doc_date").isNotNull())
    members = widgets.unpivot_dimensions(
        dated_lines.withColumn("periode_bulan", truncate_to_month("doc_date")),
        DIMENSIONS,
    )
    measures = {"units": total("quantity"), "revenue": total("price_subtotal")}
    return widgets.rank_top_members(
        members, measures, by="revenue", count=1, within=["periode_bulan"]
    ).drop("position")


def aggregate_sales_by_product(
    lines: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Compute revenue, units and ``extra_aggregates`` per product, with separate ranks by revenue and by units."""
    product_totals = (
        filter_confirmed_lines(lines)
        .groupBy("product_id")
        .agg(
            total("price_subtotal").alias("revenue"),
            total("quantity").alias("units"),
            *extra_aggregates
        )
    )
    ranked_by_revenue = with_row_number(
        product_totals,
        descending_sort_keys("revenue", "product_id"),
        "revenue_position",
    )
    return with_row_number(
        ranked_by_revenue, descending_sort_keys("units", "product_id"), "units_position"
    )
