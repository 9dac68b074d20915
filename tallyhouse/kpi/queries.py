"""KPI queries over a warehouse or a directory of extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import AS_OF, HISTORY_START
from tallyhouse.inputs import load_bronze_tables, load_silver_tables
from tallyhouse.kpi import monthly, vendors
from tallyhouse.silver.models import FEATURES
from tallyhouse.stock.balances import as_stock_value, month_end_balances
from tallyhouse.stock.slow_moving import DEFAULT_RULE, SlowMovingRule


def kpi_sales_achievement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly confirmed sales with the target; the goal is at least 100%."""
    silver = load_silver_tables(spark, data_dir)
    return monthly.sales_achievement(
        silver["silver_sales"], silver["silver_target_penjualan"]
    )


def kpi_sales_conversion(
    spark: SparkSession, data_dir: str, count_cancelled: bool = True
) -> DataFrame:
    """Compute the monthly quotation-to-order conversion rate; the goal is at least 70%."""
    return monthly.sales_conversion(
        load_silver_tables(spark, data_dir)["silver_sales"], count_cancelled
    )


def kpi_vendor_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly on-time delivery rate for purchase orders; the goal is at least 90%."""
    return vendors.compute_on_time_by_month(
        load_silver_tables(spark, data_dir)["silver_purchase_on_time"]
    )


def kpi_vendor_on_time_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's on-time delivery rate and average days late over the full history."""
    return vendors.compute_on_time_by_vendor(
        load_silver_tables(spark, data_dir)["silver_purchase_on_time"]
    )


def approx_receipt_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each month's delivery delays, in days."""
    return vendors.estimate_delay_quantiles(
        load_silver_tables(spark, data_dir)["silver_purchase_on_time"]
    )


def kpi_budget_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly confirmed purchases with the budget; the goal is at most 90%."""
    silver = load_silver_tables(spark, data_dir)
    return monthly.budget_adherence(
        silver["silver_purchase"], silver["silver_alokasi_anggaran"]
    )


def kpi_slow_moving_share(
    spark: SparkSession, data_dir: str, rule: SlowMovingRule = DEFAULT_RULE
) -> DataFrame:
    """Compute the monthly share of stock value held in slow-moving products; the goal is at most 25%."""
    silver = load_silver_tables(spark, data_dir)
    return monthly.slow_moving_share(
        silver["silver_stock_value"], rule.flag(silver[FEATURES])
    )


def kpi_slow_moving_share_month_end(
    spark: SparkSession,
    data_dir: str,
    rule: SlowMovingRule = DEFAULT_RULE,
    since: date = HISTORY_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute the slow-moving share of month-end balances, treating stock with no sales as slow-moving."""
    stock = as_stock_value(
        month_end_balances(
            load_bronze_tables(spark, data_dir)["stock_valuation_layer"], since, as_of
        )
    )
    return monthly.slow_moving_share(
        stock,
        rule.flag(load_silver_tables(spark, data_dir)[FEATURES]),
        unsold_is_slow=True,
    )


def kpi_overview(
    spark: SparkSession, data_dir: str, rule: SlowMovingRule = DEFAULT_RULE
) -> DataFrame:
    """Return all five monthly KPIs with their goals, without writing any tables."""
    silver = load_silver_tables(spark, data_dir)
    return monthly.build_kpi_overview(silver, rule.flag(silver[FEATURES]))


def kpi_month_over_month(
    spark: SparkSession, data_dir: str, rule: SlowMovingRule = DEFAULT_RULE
) -> DataFrame:
    """Compute each KPI's month-over-month change and the number of consecutive months it has missed its goal."""
    return monthly.compute_month_over_month(kpi_overview(spark, data_dir, rule))
