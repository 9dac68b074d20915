"""Test that streaming jobs match the batch result regardless of micro-batch boundaries and restarts."""

import os
import time

import pytest

from tallyhouse.sources.partitioned import PartitionedTable
from tallyhouse.sql_specs import build_statement
from tallyhouse.streaming import queries
from tests.hostile_data import generate_adversarial_tables
from tests.stops import stopping
from tests.support import (
    add_extract_file,
    assert_matches_sql,
    assert_rows,
    deliveries,
    to_local_path,
    month,
    make_move_line,
    write_extracts,
)

STREAMED_TABLES = {
    queries.stream_move_line_cleaning: "stock_move_line",
    queries.stream_stock_value: "stock_valuation_layer",
    queries.stream_slow_moving: "stock_move_line",
    queries.stream_sales_conversion: "sale_order",
}


def delete_last_checkpoint_commit(warehouse) -> None:
    """Simulate a crash after a micro-batch is written but before it is committed to the checkpoint."""
    (commits_dir,) = to_local_path(warehouse.stream_checkpoint("")).glob("*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_matches_batch_result_after_restarts_and_replay(
    spark, tmp_path, warehouse, job
):
    tables = generate_adversarial_tables(seed=11)
    source_table = STREAMED_TABLES[job]
    rows = tables[source_table]
    extracts = write_extracts(
        tmp_path / "extracts", **{**tables, source_table: rows[0::3]}
    )
    add_extract_file(extracts, source_table, rows[1::3])
    job(spark, extracts, warehouse, files_per_batch=1)

    delete_last_checkpoint_commit(warehouse)
    add_extract_file(extracts, source_table, rows[2::3])
    for _ in range(2):
        assert_matches_sql(
            job(spark, extracts, warehouse), build_statement(job.__name__), extracts
        )


def test_new_file_with_old_modification_time_is_not_skipped(spark, tmp_path, warehouse):
    extracts = write_extracts(tmp_path / "extracts", stock_move_line=[{"id": "1"}])
    queries.stream_move_line_cleaning(spark, extracts, warehouse)
    one_year_ago = time.time() - 365 * 86_400
    os.utime(
        add_extract_file(extracts, "stock_move_line", [{"id": "2"}]),
        (one_year_ago, one_year_ago),
    )
    queries.stream_move_line_cleaning(spark, extracts, warehouse)
    assert_rows(
        spark.table(warehouse.live.catalog_name("silver_stock_move_line")).select(
            "id_move_line"
        ),
        [(1,), (2,)],
    )


def test_late_move_line_is_counted_once_and_clears_slow_moving_flag(
    spark, tmp_path, warehouse
):
    extracts = write_extracts(
        tmp_path / "extracts",
        stock_move_line=[make_move_line("2020-01-01", "4")],
        **deliveries("1"),
    )
    initial_df = queries.stream_slow_moving(spark, extracts, warehouse)
    assert_rows(
        initial_df, [(1, month("2020-01"), 1, 4.0, 4.0, 4.0, 31, 1, "recency_and_qty")]
    )

    add_extract_file(
        extracts,
        "stock_move_line",
        [make_move_line("2020-01-30", "8"), make_move_line("2020-01-02", None)],
    )
    with stopping(PartitionedTable, "overwrite_partitions"):
        queries.stream_slow_moving(spark, extracts, warehouse)
    resumed_df = queries.stream_slow_moving(spark, extracts, warehouse)
    assert_rows(resumed_df, [(1, month("2020-01"), 3, 12.0, 6.0, 8.0, 2, 0, "none")])


def test_newer_version_removes_order_from_previous_month(spark, tmp_path, warehouse):
    draft = {
        "id": "1",
        "state": "draft",
        "date_order": "2024-01-05 00:00:00",
        "write_date": "2024-01-05 00:00:00",
    }
    extracts = write_extracts(tmp_path / "extracts", sale_order=[draft])
    assert_rows(
        queries.stream_sales_conversion(spark, extracts, warehouse),
        [(month("2024-01"), 1, 0, 0.0, 0.0)],
    )

    february = "2024-02-01 00:00:00"
    confirmed = {
        **draft,
        "state": "sale",
        "amount_total": "9.5",
        "date_order": february,
        "write_date": february,
    }
    add_extract_file(extracts, "sale_order", [confirmed, draft])
    assert_rows(
        queries.stream_sales_conversion(spark, extracts, warehouse),
        [(month("2024-02"), 1, 1, 9.5, 1.0)],
    )
