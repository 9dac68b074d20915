"""Dashboard pages, each built as a single DataFrame with the same period and filters applied to every widget."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lit,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.dashboards import products, sales, widgets
from tallyhouse.dashboards.filters import LineFilters
from tallyhouse.functions.periods import Period
from tallyhouse.silver.products import build_product_catalog, product_dimension
from tallyhouse.silver.report_lines import read_report_lines
from tallyhouse.sources import Tables
from tallyhouse.sources.warehouse import Layer

PRODUCT_TABLES = ("product_product", "product_template")

_SALES_PAGE_SCHEMA = "widget string, position int, member string, value double, previous_value double, orders bigint"
_PRODUCT_PAGE_SCHEMA = (
    "widget string, position bigint, member string, label string, "
    "units decimal(26, 2), line_count bigint, revenue decimal(26, 2)"
)


def build_sales_page(
    silver: Layer, erp: Tables, period: Period, filters: LineFilters
) -> DataFrame:
    """Build the sales dashboard: scorecard, monthly chart, eight rankings, top quotations and top orders."""
    comparison_lines = filters.apply(read_report_lines(silver, period.with_previous()))
    current_lines = filters.apply(read_report_lines(silver, period)).filter(
        period.holds("doc_date")
    )
    all_sales_lines = sales.filter_sales_lines(read_report_lines(silver))
    orders = filters.apply_to_documents(erp["sale_order"], all_sales_lines)
    order_list_exprs = ["position", "name AS member", "amount_untaxed AS value"]
    return _union_widgets(
        _SALES_PAGE_SCHEMA,
        sales.scorecard(comparison_lines, period).selectExpr(
            "'scorecard' AS widget",
            "metric AS member",
            "current_value AS value",
            "previous_value",
        ),
        widgets.aggregate_monthly_amounts(
            sales.filter_confirmed_lines(current_lines), "value"
        ).selectExpr("'series' AS widget", "string(periode_bulan) AS member", "value"),
        sales.rankings(current_lines, period).withColumnsRenamed(
            {"dimension": "widget", "revenue": "value"}
        ),
        sales.top_quotations(orders, period).selectExpr(
            "'top_quotations' AS widget", *order_list_exprs
        ),
        sales.top_orders(orders, period).selectExpr(
            "'top_orders' AS widget", *order_list_exprs
        ),
    )


def build_product_page(
    silver: Layer, erp: Tables, period: Period, filters: LineFilters
) -> DataFrame:
    """Build the labeled product dashboard: two rankings, best seller and best category cards, and two bar charts."""
    lines = filters.apply(read_report_lines(silver, period)).filter(
        period.holds("doc_date")
    )
    ranked = with_labels(products.rankings(lines, period), erp)
    card_name = when(col("dimension") == "product", "best_seller").otherwise(
        "best_category"
    )
    widget_names = array_compact(
        array("dimension", when(col("position") == 1, card_name))
    )
    product_sales = with_labels(
        products.aggregate_sales_by_product(lines, count("*").alias("line_count")), erp
    )
    unpivot_expr = "stack(2, 'revenue_bars', revenue_position, 'units_bars', units_position) AS (widget, position)"
    return _union_widgets(
        _PRODUCT_PAGE_SCHEMA,
        ranked.withColumn("widget", explode(widget_names)),
        product_sales.selectExpr("*", "string(product_id) AS member", unpivot_expr),
    )


def with_labels(df: DataFrame, erp: Tables) -> DataFrame:
    """Add ``label`` to a ranking or per-product result: the name for products, otherwise the member value.

    Unknown or unnamed products get a null label. Any other DataFrame is returned unchanged.
    """
    if {"dimension", "member"} <= set(df.columns):
        is_product = df.dimension == "product"
        product_id = when(is_product, df.member.try_cast("bigint"))
        member_label = when(~is_product, df.member)
    elif "product_id" in df.columns:
        product_id = df.product_id
        member_label = lit(None)
    else:
        return df
    catalog = build_product_catalog(
        product_dimension(*(erp[table] for table in PRODUCT_TABLES))
    )
    joined = df.join(catalog, product_id == catalog.id_produk, "left")
    return joined.select(
        df["*"], coalesce(member_label, catalog.product_name).alias("label")
    )


def _union_widgets(schema_ddl: str, *widget_dfs: DataFrame) -> DataFrame:
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), widget_dfs
    )
    return combined.select(
        [
            col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(schema_ddl)
        ]
    )
