"""Tests that incremental loads rewrite only changed partitions and are safe to rerun after any interruption."""

from datetime import date

import pytest

from tallyhouse.plans.current_sales import TABLE, CurrentSales, parse_order_versions
from tallyhouse.plans.delivered_moves import MOVES_TABLE
from tallyhouse.plans.queries import (
    movement_features_incremental,
    sales_incremental_merge,
)
from tallyhouse.silver.models import FEATURES
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.files import StoragePath
from tallyhouse.sources.partitioned import IDS_PER_BLOCK, PartitionedTable
from tallyhouse.sql_specs import build_statement
from tallyhouse.streaming.queries import stream_slow_moving
from tests.hostile_data import generate_adversarial_tables
from tests.stops import stopping
from tests.support import (
    add_extract_file,
    assert_matches_sql,
    assert_rows,
    list_data_files,
    deliveries,
    month,
    make_move_line,
    make_raw_table,
    write_extracts,
)

DISTANT_BLOCK_ID = 3 * IDS_PER_BLOCK


def versions(spark, *changes: tuple[int, str, int]):
    """Build a DataFrame with one order version per ``(id, state, update day)`` tuple."""
    base_order = {"date_order": "2024-01-01 00:00:00"}
    rows = (
        {
            "id": str(order_id),
            "state": state,
            "write_date": f"2024-02-{day:02} 00:00:00",
            **base_order,
        }
        for order_id, state, day in changes
    )
    return parse_order_versions(make_raw_table(spark, "sale_order", *rows))


def read_order_statuses(sales: CurrentSales):
    return sales.read().select("id_penjualan", "status_transaksi")


def test_merge_does_not_rewrite_unaffected_partitions(spark, warehouse):
    sales = CurrentSales(warehouse.live)
    sales.merge(
        versions(spark, (1, "draft", 1), (2, "sale", 5), (DISTANT_BLOCK_ID, "done", 1))
    )
    unaffected_files = list_data_files(f"{warehouse.live.path(TABLE)}/id_block=3")
    assert sales.merge(
        versions(spark, (1, "sale", 2), (2, "draft", 4), (3, "sent", 1))
    ) == [0]
    assert sales.merge(versions(spark)) == []
    assert unaffected_files and unaffected_files <= list_data_files(
        warehouse.live.path(TABLE)
    )
    assert_rows(
        read_order_statuses(sales),
        [(1, "sale"), (2, "sale"), (3, "sent"), (DISTANT_BLOCK_ID, "done")],
    )
    assert spark.table(warehouse.live.catalog_name(TABLE)).count() == 4


def test_merge_breaks_same_second_ties_by_state_amount_date_and_name(spark, warehouse):
    columns = ("id", "state", "amount_total", "date_order", "name")
    early = "2024-01-01 00:00:00"
    late = "2024-01-02 00:00:00"
    retained_rows = [
        ("1", "sent", "1", early, "A"),
        ("2", "sale", "10", early, "B"),
        ("3", "sale", "1", late, "C"),
    ]
    superseded_rows = [
        ("1", "sale", "9", late, "Z"),
        ("2", "sale", "9", late, "Z"),
        ("3", "sale", "1", early, "Z"),
    ]
    rows = [
        {**dict(zip(columns, row)), "write_date": f"{late}.{i}"}
        for i, row in enumerate(retained_rows + superseded_rows)
    ]
    sales = CurrentSales(warehouse.live)
    sales.merge(parse_order_versions(make_raw_table(spark, "sale_order", *rows)))
    assert_rows(
        sales.read().select("id_penjualan", "nomor_nota"),
        [(1, "A"), (2, "B"), (3, "C")],
    )


def test_merge_handles_duplicate_and_out_of_order_batches(
    spark, hostile_extracts, warehouse
):
    sales = CurrentSales(warehouse.live)
    versions_df = parse_order_versions(Extracts(spark, hostile_extracts)["sale_order"])
    recent_df = versions_df.filter("year(updated_at) >= 2025")
    for batch_df in (recent_df, versions_df.exceptAll(recent_df), recent_df):
        sales.merge(batch_df)
    assert_matches_sql(
        sales.read(), build_statement("sales_incremental_merge"), hostile_extracts
    )


def test_merge_recovers_from_interrupted_partition_swap(spark, warehouse):
    CurrentSales(warehouse.live).merge(versions(spark, (1, "draft", 1), (2, "sale", 1)))
    with stopping(StoragePath, "write_text"):
        CurrentSales(warehouse.live).merge(versions(spark, (1, "sale", 2)))
    # Simulate the worst case: the old files are deleted but the new ones are not yet in place.
    for path in list_data_files(warehouse.live.path(TABLE)):
        path.unlink()

    restarted = CurrentSales(warehouse.live)
    restarted.merge(versions(spark, (DISTANT_BLOCK_ID, "done", 1)))
    assert_rows(
        read_order_statuses(restarted),
        [(1, "sale"), (2, "sale"), (DISTANT_BLOCK_ID, "done")],
    )


@pytest.mark.parametrize(
    "job", [sales_incremental_merge, movement_features_incremental]
)
def test_rerun_recovers_from_interrupted_initial_load(
    spark, hostile_extracts, warehouse, job
):
    with stopping(PartitionedTable, "overwrite_partitions"):
        job(spark, hostile_extracts, warehouse)
    for _ in range(2):
        assert_matches_sql(
            job(spark, hostile_extracts, warehouse),
            build_statement(job.__name__),
            hostile_extracts,
        )


def test_backdated_line_refreshes_only_its_month_partition(spark, tmp_path, warehouse):
    old_lines = [
        make_move_line("2024-01-10", "4"),
        make_move_line("2024-01-11", "1", product="2"),
        make_move_line("2024-02-10", "5"),
    ]
    extracts = write_extracts(
        tmp_path / "extracts", stock_move_line=old_lines, **deliveries("1")
    )
    movement_features_incremental(spark, extracts, warehouse, since=date(2024, 6, 1))
    february_files = list_data_files(
        f"{warehouse.live.path(FEATURES)}/periode_bulan=2024-02-01"
    )

    audit_fields = {"create_date": "2024-06-01 00:00:00"}
    new_lines = [
        make_move_line("2024-01-20", "3", **audit_fields),
        make_move_line("2024-02-20", "9", move="undelivered", **audit_fields),
    ]
    add_extract_file(extracts, "stock_move_line", new_lines)
    features_df = movement_features_incremental(
        spark, extracts, warehouse, since=date(2024, 6, 1)
    )
    assert february_files and february_files <= list_data_files(
        warehouse.live.path(FEATURES)
    )
    assert_rows(
        features_df.select(
            "id_produk", "periode_bulan", "total_qty_terjual_keluar", "refreshed"
        ),
        [
            (1, month("2024-01"), 7.0, True),
            (2, month("2024-01"), 1.0, True),
            (1, month("2024-02"), 5.0, False),
        ],
    )


def test_merges_late_arriving_order_with_old_update_timestamp(
    spark, tmp_path, warehouse
):
    order = {
        "id": "1",
        "state": "draft",
        "date_order": "2024-01-01 00:00:00",
        "write_date": "2024-01-01 00:00:00",
    }
    extracts = write_extracts(tmp_path / "extracts", sale_order=[order])
    sales_incremental_merge(spark, extracts, warehouse)
    add_extract_file(
        extracts, "sale_order", [{**order, "id": "2"}, {**order, "state": "sale"}]
    )
    merged_df = sales_incremental_merge(spark, extracts, warehouse)
    assert_rows(
        merged_df.select("id_penjualan", "status_transaksi"),
        [(1, "sale"), (2, "draft")],
    )

    files_before = list_data_files(warehouse.root)
    sales_incremental_merge(spark, extracts, warehouse)
    assert list_data_files(warehouse.root) == files_before


@pytest.mark.parametrize("job", [movement_features_incremental, stream_slow_moving])
def test_handles_out_of_order_lines_moves_and_transfers(
    spark, tmp_path, warehouse, job
):
    def run_job():
        return job(spark, extracts, warehouse).select(
            "periode_bulan", "total_qty_terjual_keluar"
        )

    distant_id = str(DISTANT_BLOCK_ID)
    january = month("2024-01")
    february = month("2024-02")
    lines = [
        make_move_line("2024-01-20", "3"),
        make_move_line("2024-01-21", "20", move=distant_id),
    ]
    extracts = write_extracts(
        tmp_path / "some extracts", stock_move_line=lines, **deliveries("1")
    )
    add_extract_file(
        extracts, "stock_move", [{"id": distant_id, "picking_id": distant_id}]
    )
    assert_rows(run_job(), [(january, 3.0)])

    files_before = list_data_files(warehouse.root)
    assert_rows(run_job(), [(january, 3.0)])
    assert list_data_files(warehouse.root) == files_before

    unaffected_files = list_data_files(f"{warehouse.live.path(MOVES_TABLE)}/id_block=0")
    transfer_file = add_extract_file(
        extracts,
        "stock_picking",
        [{"id": distant_id, "picking_type_id": "1", "state": "done"}],
    )
    assert_rows(run_job(), [(january, 23.0)])

    add_extract_file(
        extracts, "stock_move", [{"id": distant_id, "picking_id": distant_id}]
    )
    add_extract_file(
        extracts,
        "stock_move_line",
        [
            make_move_line(
                "2024-02-01", "1", move=distant_id, create_date="2020-01-01 00:00:00"
            )
        ],
    )
    with stopping(PartitionedTable, "merge"):
        run_job()
    assert_rows(run_job(), [(january, 43.0), (february, 2.0)])
    assert unaffected_files and unaffected_files <= list_data_files(warehouse.root)

    transfer_file.unlink()
    assert_rows(run_job(), [(january, 3.0)])


@pytest.mark.parametrize("job", [movement_features_incremental, stream_slow_moving])
def test_two_incremental_loads_match_batch_result(spark, tmp_path, warehouse, job):
    tables = generate_adversarial_tables(seed=5)
    incremental_tables = ("stock_move_line", "stock_move", "stock_picking")
    extracts = write_extracts(
        tmp_path / "extracts",
        **tables | {name: tables[name][0::2] for name in incremental_tables},
    )
    job(spark, extracts, warehouse)
    for name in incremental_tables:
        add_extract_file(extracts, name, tables[name][1::2])
    features_df = job(spark, extracts, warehouse).drop(
        "refreshed", "is_slow_moving_kpi", "kpi_reason"
    )
    assert_matches_sql(features_df, build_statement(FEATURES), extracts)
