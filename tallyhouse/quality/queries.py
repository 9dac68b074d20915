"""Data tests and audits of a warehouse or a folder of extracts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.inputs import (
    load_bronze_tables,
    load_report_lines,
    load_silver_tables,
    load_silver_with_segments,
)
from tallyhouse.quality import audits, reconciliation, rules
from tallyhouse.quality.checks import (
    find_failing_values,
    evaluate_checks,
    find_failing_rows,
)
from tallyhouse.quality.suite import run_suite
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import Warehouse

_STOCK_TABLES = (
    "stock_picking",
    "stock_move",
    "stock_move_line",
    "stock_valuation_layer",
)
_TRANSACTION_TABLES = tuple(table.source for table in audits.TRANSACTION_TABLES)


def _load_tables(
    spark: SparkSession, data_dir: str, table_names: Sequence[str]
) -> dict[str, DataFrame]:
    bronze = load_bronze_tables(spark, data_dir, all_columns=True)
    return dict(
        zip(
            table_names, run_concurrently(spark, lambda name: bronze[name], table_names)
        )
    )


def dq_test_suite(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run all 62 silver layer tests, then write and return a report of failure counts per test.

    For the overall outcome, pass the report to ``suite.all_passed``. With ``strict``, any failing
    test raises ``DataTestsFailed`` after the full report is written.
    """
    result = run_suite(
        load_silver_with_segments(spark, data_dir),
        (warehouse or Warehouse.scratch(spark)).audit,
    )
    if strict:
        result.require_passed()
    return result.report


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required silver column."""
    return evaluate_checks(rules.NOT_NULL, load_silver_tables(spark, data_dir)).drop(
        "test"
    )


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ids and plan months with their row counts."""
    return find_failing_values(rules.UNIQUE, load_silver_tables(spark, data_dir)).drop(
        "test"
    )


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order states and transfer types outside the accepted values, with their row counts."""
    return find_failing_values(
        rules.ACCEPTED_VALUES, load_silver_tables(spark, data_dir)
    ).drop("test")


def dq_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product ids in silver tables that are missing from the product dimension, with their row counts."""
    orphans = find_failing_values(
        rules.RELATIONSHIPS, load_silver_tables(spark, data_dir)
    )
    return orphans.selectExpr("model", "bigint(value) AS id_produk", "row_count")


def dq_monthly_assertions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the six assertions on the monthly tables: unique product-month keys and non-negative values."""
    return evaluate_checks(
        rules.MONTHLY_ASSERTIONS, load_silver_with_segments(spark, data_dir)
    ).drop("model", "column_name")


def dq_non_negative_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly feature rows with a negative metric, e.g. when corrections exceed sales."""
    return find_failing_rows(
        rules.NON_NEGATIVE_FEATURES, load_silver_tables(spark, data_dir)
    )


def dq_non_negative_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return negative sales targets and purchase budgets."""
    return find_failing_rows(
        rules.NON_NEGATIVE_PLANS, load_silver_tables(spark, data_dir)
    )


def dq_rejected_rows(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine the full raw rows rejected by the silver layer, and list each with its rejection reason."""
    rejected = audits.rejected_rows(_load_tables(spark, data_dir, _TRANSACTION_TABLES))
    return (
        (warehouse or Warehouse.scratch(spark))
        .audit.replace(audits.QUARANTINE_TABLE, rejected)
        .drop("cells")
    )


def dq_parse_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ids in the stock tables that fail strict parsing, and those that lenient parsing would recover."""
    return audits.audit_parse_loss(_load_tables(spark, data_dir, _STOCK_TABLES))


def dq_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates and additional versions per transaction table to explain uniqueness failures."""
    return audits.audit_duplicates(_load_tables(spark, data_dir, _TRANSACTION_TABLES))


def dq_order_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that differ between the KPI source and the dashboard source, with the mismatch reason."""
    return reconciliation.find_order_mismatches(
        load_bronze_tables(spark, data_dir), load_report_lines(spark, data_dir)
    )


def dq_plan_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return months with confirmed orders whose sales target or budget is missing, unusable or conflicting."""
    return reconciliation.find_plan_gaps(load_silver_tables(spark, data_dir))
