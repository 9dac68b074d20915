"""Test the query plan properties needed to scale to large and skewed data."""

import pytest

from tallyhouse.dashboards import queries as dashboards
from tallyhouse.inputs import load_silver_tables
from tallyhouse.kpi import queries as kpi
from tallyhouse.quality import checks, rules
from tallyhouse.silver.models import FEATURES
from tallyhouse.silver.movement import delivered_moves, movement_features
from tallyhouse.silver.receipts import orders_with_receipts
from tests.support import (
    assert_rows,
    get_executed_plan,
    month,
    make_raw_table,
    settings,
)

# Simulate large inputs: disable automatic broadcast joins and treat partitions of a few kilobytes as large.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.shuffle.partitions": 64,
}


def find_file_scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line]


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": 10_000,
            "spark.sql.debug.maxToStringFields": 1000,
        },
    ):
        yield


def test_skewed_move_id_triggers_skew_join(spark):
    lines_df = spark.range(120_000, numPartitions=8).selectExpr(
        "string(id) AS id",
        "'done' AS state",
        "string(IF(id % 3 = 0, 0, id DIV 3)) AS move_id",
        "'1' AS product_id",
        "'2024-01-31 12:00:00' AS date",
        "string(id) AS quantity",
    )
    moves_df = spark.range(40_000).selectExpr(
        "string(id) AS id", "string(id) AS picking_id"
    )
    pickings_df = spark.range(40_000).selectExpr(
        "string(id) AS id", "'1' AS picking_type_id", "'done' AS state"
    )
    picking_types_df = spark.sql("SELECT '1' AS id, 'outgoing' AS code")
    with settings(spark, LARGE_SCALE_CONF):
        features_df = movement_features(
            lines_df, moves_df, pickings_df, picking_types_df
        )
        assert "SortMergeJoin(skew=true) [move_id" in get_executed_plan(features_df)
        assert_rows(
            features_df,
            [(1, month("2024-01"), 120_000, 7_199_940_000.0, 59_999.5, 119_999.0, 1)],
        )


def test_duplicate_join_keys_are_counted_without_row_explosion(spark):
    num_copies = 50_000

    def make_duplicates(**column_values: str):
        return spark.range(num_copies).selectExpr(
            *(f"'{value}' AS {name}" for name, value in column_values.items())
        )

    timestamp = "2024-01-31 12:00:00"
    pickings_df = make_duplicates(
        id="1",
        picking_type_id="1",
        state="done",
        origin="P",
        scheduled_date=timestamp,
        date_done=timestamp,
    )
    lines_df = make_duplicates(
        id="1", state="done", move_id="1", product_id="1", date=timestamp, quantity="2"
    )
    picking_types_df = spark.sql("SELECT '1' AS id, 'outgoing' AS code")
    features_df = movement_features(
        lines_df, make_duplicates(id="1", picking_id="1"), pickings_df, picking_types_df
    )
    assert_rows(
        features_df,
        [(1, month("2024-01"), num_copies**3, 2.0 * num_copies**3, 2.0, 2.0, 1)],
    )

    orders_df = make_duplicates(
        id="1",
        name="P",
        partner_id="1",
        state="done",
        date_order=timestamp,
        date_planned=timestamp,
    )
    assert_rows(
        orders_with_receipts(orders_df, pickings_df).select("receipt_docs_count"),
        [(num_copies**2,)],
    )


def test_kpi_plan_has_no_python_cartesian_broadcast_or_single_partition_nodes(
    spark, small_extracts
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_executed_plan(kpi.kpi_overview(spark, small_extracts))
    assert not [
        node
        for node in ("Python", "Cartesian", "Broadcast", "SinglePartition")
        if node in plan
    ]


def test_each_move_line_key_is_parsed_once(spark, small_extracts):
    plan = get_executed_plan(load_silver_tables(spark, small_extracts)[FEATURES])
    assert [
        plan.count(f"RLIKE({operand}#")
        for operand in ("trim(move_id", "trim(product_id", "date")
    ] == [1, 1, 1]


def test_reports_use_column_pruning_and_predicate_pushdown(spark, small_extracts):
    (scan,) = find_file_scans(
        get_executed_plan(kpi.kpi_sales_conversion(spark, small_extracts))
    )
    assert "ReadSchema: struct<id:string,date_order:string,state:string>" in scan
    (scan,) = find_file_scans(
        get_executed_plan(dashboards.sales_top_quotations(spark, small_extracts))
    )
    assert (
        "In(state, [draft,sent])" in scan
        and "GreaterThanOrEqual(date_order,2025-10-03)" in scan
    )


def test_sales_rankings_use_single_scan_and_partial_group_limit(spark, small_extracts):
    plan = get_executed_plan(dashboards.sales_rankings(spark, small_extracts))
    (scan,) = find_file_scans(plan)
    assert (
        "EqualTo(model,sale)" in scan
        and "GreaterThanOrEqual(doc_date,2025-10-03T00:00)" in scan
    )
    assert "row_number(), 10, Partial" in plan


def test_checks_on_same_table_share_one_scan(spark, small_extracts):
    table_checks = checks.group_by_source(rules.ALL_CHECKS)["silver_sales"]
    assert len(table_checks) == 6
    assert (
        len(
            find_file_scans(
                get_executed_plan(
                    checks.evaluate_checks(
                        table_checks, load_silver_tables(spark, small_extracts)
                    )
                )
            )
        )
        == 1
    )


def get_max_generated_rows(df) -> int:
    """Execute ``df`` and return the largest output row count of any Generate node in its plan."""
    df.collect()
    max_rows = 0
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Generate":
            max_rows = max(max_rows, node.metrics().apply("numOutputRows").value())
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        nodes += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    return max_rows


def test_not_null_and_non_negative_checks_do_not_explode_rows(spark):
    tables = {
        "facts": spark.range(1000).selectExpr(
            "id", "IF(id = 7, NULL, id) AS a", "id - 1 AS b"
        )
    }
    row_checks = [
        *checks.not_null("facts", "id", "a", "b"),
        checks.non_negative("signs", "facts", ["a", "b"]),
    ]
    assert get_max_generated_rows(checks.evaluate_checks(row_checks, tables)) == len(
        row_checks
    )
    assert get_max_generated_rows(
        checks.evaluate_checks([checks.unique("facts", "id"), *row_checks], tables)
    ) == 1000 + 2 * len(row_checks)


def test_relationship_checks_and_kpis_scan_shared_tables_once(spark, small_extracts):
    plan = get_executed_plan(
        checks.evaluate_checks(
            rules.RELATIONSHIPS, load_silver_tables(spark, small_extracts)
        )
    )
    assert sum("product_product.parquet" in scan for scan in find_file_scans(plan)) == 1
    plan = get_executed_plan(kpi.kpi_overview(spark, small_extracts))
    assert sum("sale_order.parquet" in scan for scan in find_file_scans(plan)) == 1


@pytest.mark.parametrize(
    ("transfer", "delivered"), [("1", [(1, 1)]), (" -01", [(2, 1), (3, 1)])]
)
def test_moves_without_valid_picking_id_match_only_sentinel_id(
    spark, transfer, delivered
):
    moves_df = make_raw_table(
        spark,
        "stock_move",
        {"id": "1", "picking_id": "1"},
        {"id": "2"},
        {"id": "3", "picking_id": "?"},
    )
    pickings_df = make_raw_table(
        spark,
        "stock_picking",
        {"id": transfer, "picking_type_id": "1", "state": "done"},
    )
    assert_rows(
        delivered_moves(
            moves_df, pickings_df, spark.sql("SELECT '1' AS id, 'outgoing' AS code")
        ),
        delivered,
    )
