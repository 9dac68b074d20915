"""Stock reports from a warehouse or a directory of extracts."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import AS_OF, HISTORY_START
from tallyhouse.inputs import load_bronze_tables, load_silver_tables
from tallyhouse.silver.models import FEATURES
from tallyhouse.silver.movement import IDLE_DAYS, PRODUCT_MONTH, TOTAL_QTY
from tallyhouse.stock import (
    aging,
    backorders,
    balances,
    on_hand,
    projection,
    slow_moving,
)
from tallyhouse.stock.slow_moving import DEFAULT_RULE, SlowMovingRule


def slow_moving_kpi(
    spark: SparkSession, data_dir: str, rule: SlowMovingRule = DEFAULT_RULE
) -> DataFrame:
    """Return the slow-moving flag and reason for each product-month with a sale."""
    return rule.flag(
        load_silver_tables(spark, data_dir)[FEATURES].select(
            *PRODUCT_MONTH, TOTAL_QTY, IDLE_DAYS
        )
    )


def slow_moving_summary(
    spark: SparkSession, data_dir: str, rule: SlowMovingRule = DEFAULT_RULE
) -> DataFrame:
    """Count product-months and distinct products by slow-moving reason."""
    return slow_moving.summarize_reasons(slow_moving_kpi(spark, data_dir, rule))


def slow_moving_dense(
    spark: SparkSession,
    data_dir: str,
    rule: SlowMovingRule = DEFAULT_RULE,
    since: date = HISTORY_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return slow-moving flags for every month since a product's first sale, including months without sales."""
    return slow_moving.flag_all_months(
        load_silver_tables(spark, data_dir)[FEATURES], rule, since, as_of
    )


def slow_moving_streaks(
    spark: SparkSession,
    data_dir: str,
    rule: SlowMovingRule = DEFAULT_RULE,
    since: date = HISTORY_START,
    as_of: date = AS_OF,
) -> DataFrame:
    """Find each product's streaks of consecutive slow-moving months."""
    return slow_moving.find_slow_streaks(
        slow_moving_dense(spark, data_dir, rule, since, as_of), as_of
    )


def slow_stock_by_category(
    spark: SparkSession, data_dir: str, rule: SlowMovingRule = DEFAULT_RULE
) -> DataFrame:
    """Return total and slow-moving stock value by month and product category."""
    silver = load_silver_tables(spark, data_dir)
    flagged = rule.flag(silver[FEATURES])
    return slow_moving.slow_stock_by_category(
        silver["silver_stock_value"], flagged, silver["silver_products"]
    )


def stock_cover(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    months: int = 3,
    idle_days: int = DEFAULT_RULE.recency_days,
) -> DataFrame:
    """Return months of cover and days since the last sale for each product in stock."""
    stock = on_hand.internal_stock(load_bronze_tables(spark, data_dir)["stock_quant"])
    return on_hand.months_of_cover(
        stock, load_silver_tables(spark, data_dir)[FEATURES], as_of, months, idle_days
    )


def stock_projection(
    spark: SparkSession, data_dir: str, first_day: date = AS_OF + timedelta(days=1)
) -> DataFrame:
    """Project each product's stock from its open receipts and deliveries, flagging days with a shortage."""
    bronze = load_bronze_tables(spark, data_dir)
    open_moves = projection.get_open_moves(
        bronze["stock_move"], bronze["stock_picking_type"]
    )
    return projection.project_stock(
        on_hand.internal_stock(bronze["stock_quant"]), open_moves, first_day
    )


def inventory_value_month_end(
    spark: SparkSession, data_dir: str, since: date = HISTORY_START, as_of: date = AS_OF
) -> DataFrame:
    """Return each product's month-end quantity and value, rolled forward from its valuation layers."""
    return balances.month_end_balances(
        load_bronze_tables(spark, data_dir)["stock_valuation_layer"], since, as_of
    )


def inventory_turnover(
    spark: SparkSession, data_dir: str, since: date = HISTORY_START, as_of: date = AS_OF
) -> DataFrame:
    """Return monthly inventory turnover by category."""
    return balances.turnover_by_category(
        load_bronze_tables(spark, data_dir)["stock_valuation_layer"], since, as_of
    )


def stock_aging(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    bands: Sequence[int] = aging.AGE_BANDS,
) -> DataFrame:
    """Return remaining stock by category and age since receipt."""
    return aging.value_by_age(
        load_bronze_tables(spark, data_dir)["stock_valuation_layer"], as_of, bands
    )


def backorder_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each transfer to the root of its backorder chain."""
    return backorders.find_chain_roots(
        load_bronze_tables(spark, data_dir)["stock_picking"]
    )


def backorder_split_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completion status and overall delay of each transfer that was split into backorders."""
    return backorders.summarize_split_deliveries(
        load_bronze_tables(spark, data_dir)["stock_picking"]
    )
