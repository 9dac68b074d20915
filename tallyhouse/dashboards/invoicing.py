"""Metrics for the invoicing dashboard."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, try_divide, when

from tallyhouse.dashboards import widgets
from tallyhouse.dashboards.filters import LineFilters
from tallyhouse.functions.measures import ratio, total
from tallyhouse.functions.periods import Period, start_of_day
from tallyhouse.operators.ranking import descending_sort_keys, top_n

DIMENSIONS = {
    "category": "category",
    "country": "country",
    "product": "product_id",
    "salesperson": "user_id",
}

# Ledger account types for receivables, operating income and cost of goods sold.
RECEIVABLE = "asset_receivable"
INCOME = "income"
COST_OF_SALES = "expense_direct_cost"
DAYS_PER_YEAR = 365


def filter_invoiced_lines(
    lines: DataFrame, move_types: Sequence[str] = ("out_invoice", "out_refund")
) -> DataFrame:
    """Filter report lines to issued customer invoices and refunds. Refunds have negative amounts."""
    return lines.filter(
        (col("model") == "invoice")
        & col("move_type").isin(*move_types)
        & ~col("state").isin("draft", "cancel")
    )


def rankings(lines: DataFrame, period: Period) -> DataFrame:
    """Rank the top members of each invoicing dimension by revenue net of refunds."""
    members = widgets.unpivot_dimensions(
        filter_invoiced_lines(lines).filter(period.holds("doc_date")), DIMENSIONS
    )
    return widgets.rank_top_members(
        members, {"revenue": total("price_subtotal")}, by="revenue"
    )


def scorecard(lines: DataFrame, period: Period) -> DataFrame:
    """Compute the invoiced amount, invoice count, average invoice amount and total of fully unpaid invoices."""
    invoiced_amount = total("price_subtotal")
    invoice_count = count_distinct("doc_name")
    return (
        filter_invoiced_lines(lines)
        .filter(period.holds("doc_date"))
        .agg(
            invoiced_amount.alias("invoiced"),
            invoice_count.alias("invoices"),
            ratio(invoiced_amount, invoice_count).alias("average_invoice"),
            total(
                when(col("payment_state") == "not_paid", col("price_subtotal"))
            ).alias("unpaid"),
        )
    )


def get_top_invoices(
    lines: DataFrame, period: Period, filters: LineFilters
) -> DataFrame:
    """Return the top invoices by total including tax. Filters select whole invoices, not individual lines."""
    period_lines = filter_invoiced_lines(lines, ["out_invoice"]).filter(
        period.holds("doc_date")
    )
    invoices = period_lines.groupBy("doc_name").agg(
        F.min("doc_date").cast("date").alias("invoice_date"),
        *(
            F.min(name).alias(name)
            for name in ("partner_id", "user_id", "payment_state")
        ),
        total("price_subtotal").alias("amount_untaxed"),
        total("price_total").alias("amount_total"),
    )
    filtered_invoices = filters.apply_to_documents(invoices, period_lines, "doc_name")
    return top_n(
        filtered_invoices,
        descending_sort_keys("amount_total", "doc_name"),
        widgets.TOP_N,
    )


def days_sales_outstanding(lines: DataFrame, year: int) -> DataFrame:
    """Compute DSO as the receivables at the end of ``year`` divided by that year's average daily gross profit."""
    in_year = col("doc_date") >= start_of_day(date(year, 1, 1))
    posted_lines = lines.filter(
        (col("model") == "ledger")
        & (col("state") == "posted")
        & col("account_type").isin(RECEIVABLE, INCOME, COST_OF_SALES)
        & (col("doc_date") < start_of_day(date(year + 1, 1, 1)))
    )
    balances = posted_lines.agg(
        lit(year).alias("fiscal_year"),
        total(_balance_for_account_type(RECEIVABLE)).alias("receivable"),
        (-total(when(in_year, _balance_for_account_type(INCOME)))).alias("income"),
        total(when(in_year, _balance_for_account_type(COST_OF_SALES))).alias("cogs"),
    )
    days = try_divide(col("receivable") * DAYS_PER_YEAR, col("income") - col("cogs"))
    return balances.withColumn("dso_days", F.round(days).cast("bigint"))


def _balance_for_account_type(account_type: str) -> Column:
    return when(col("account_type") == account_type, col("balance"))
