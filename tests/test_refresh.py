"""Test the full refresh's output tables and failure recovery."""

import re
from datetime import datetime

import pytest
from tallyhouse.plans.refresh import refresh
from tallyhouse.session import SPARK_ERRORS
from tallyhouse.silver.report_lines import (
    REPORT_LINES,
    store_report_lines,
    read_report_lines,
)
from tallyhouse.sql_specs import build_statement
from tests.support import assert_rows, make_raw_table, settings


def test_rejects_unknown_stage(warehouse):
    with pytest.raises(ValueError, match="platinum"):
        refresh({}, warehouse, stages=["platinum"])


@pytest.mark.parametrize("name", ["", "..", "../gold"])
def test_replace_rejects_empty_table_name_and_path_traversal(spark, warehouse, name):
    with pytest.raises(ValueError, match="not a table name"):
        warehouse.silver.replace(name, spark.range(1))


@pytest.mark.parametrize("partition_by", [[], ["half"]])
def test_table_is_unchanged_until_replacement_is_fully_written(
    spark, warehouse, partition_by
):
    def replace_table(df):
        return warehouse.silver.replace(
            "numbers", df.selectExpr("id", "id % 2 AS half"), partition_by
        )

    def get_row_counts() -> set[int]:
        path_df = spark.read.parquet(warehouse.silver.path("numbers"))
        catalog_df = spark.table(warehouse.silver.catalog_name("numbers"))
        return {df.count() for df in (warehouse.silver["numbers"], path_df, catalog_df)}

    for row_count in (3, 5):
        replace_table(spark.range(row_count))
        with pytest.raises(SPARK_ERRORS):
            replace_table(
                spark.range(80).selectExpr("IF(id = 79, raise_error('lost'), id) AS id")
            )
        assert get_row_counts() == {row_count}
    replace_table(warehouse.silver["numbers"].filter("id = 0"))
    assert get_row_counts() == {1}


def test_replace_preserves_catalog_entry_unless_schema_or_partitioning_changes(
    spark, warehouse
):
    table_name = warehouse.gold.catalog_name("numbers")
    numbers_df = spark.range(2).selectExpr("id", "1 AS one")
    warehouse.gold.replace("numbers", spark.range(1))
    spark.sql(f"ALTER TABLE {table_name} SET TBLPROPERTIES ('team' = 'finance')")
    assert_rows(spark.table(table_name), [(0,)])
    warehouse.gold.replace("numbers", spark.range(5, 6))
    assert_rows(spark.table(table_name), [(5,)])
    assert_rows(spark.sql(f"SHOW TBLPROPERTIES {table_name}"), [("team", "finance")])
    for partition_by in ([], ["one"], []):
        warehouse.gold.replace("numbers", numbers_df, partition_by)
        assert_rows(spark.table(table_name), [(0, 1), (1, 1)])


def test_report_lines_round_trip_and_stale_partitions_are_removed(spark, warehouse):
    rows = [
        ("sale", datetime(2024, 1, 31, 23)),
        ("Sale", None),
        (" a/b=%", datetime(2024, 2, 1)),
        ("", None),
    ]
    lines_df = make_raw_table(
        spark,
        REPORT_LINES,
        *({"model": model, "doc_date": doc_date} for model, doc_date in rows),
    )
    for source_df in (lines_df, lines_df.filter("doc_date IS NULL")):
        store_report_lines(source_df, warehouse.silver)
        assert read_report_lines(warehouse.silver).dtypes == source_df.dtypes
        assert_rows(read_report_lines(warehouse.silver), source_df.collect())
