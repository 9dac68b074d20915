"""Test individual silver models against hand-calculated results, plus the full silver build."""

from datetime import date, datetime

from pyspark.sql.functions import lit

from tallyhouse.silver import typed
from tallyhouse.silver.models import MODELS
from tallyhouse.silver.movement import movement_features
from tallyhouse.silver.products import product_dimension, build_product_labels
from tallyhouse.silver.queries import silver_build_all
from tallyhouse.silver.receipts import orders_with_receipts
from tallyhouse.silver.stock_value import monthly_stock_value
from tallyhouse.sources.warehouse import Layer
from tallyhouse.sql_specs import build_statement
from tests.stops import stopping
from tests.support import (
    assert_matches_sql,
    assert_rows,
    expected_rows,
    month,
    make_move_line,
    make_raw_table,
)


def test_order_requires_only_id_and_date(spark):
    orders_df = make_raw_table(
        spark,
        "sale_order",
        {
            "id": "5000000000",
            "name": "",
            "date_order": "2024-01-31 10:00:00.9",
            "amount_total": "1e3",
            "state": " X",
        },
        {"id": "5.0", "date_order": "2024-01-31 10:00:00", "amount_total": "1,5"},
        {"id": "", "date_order": "2024-01-31 10:00:00"},
        {"id": "7", "date_order": "2024-01-31"},
    )
    ordered_at = datetime(2024, 1, 31, 10)
    cleaned_df = typed.SALES.clean(orders_df.withColumn("further_column", lit("x")))
    assert_rows(
        cleaned_df,
        [
            (5_000_000_000, "", ordered_at, 1000.0, " X"),
            (None, None, ordered_at, None, None),
        ],
    )


def test_movement_features_count_every_join_match_to_completed_delivery(spark):
    picking_types_df = make_raw_table(
        spark,
        "stock_picking_type",
        {"id": " 1", "code": "OUTGOING "},
        {"id": "2", "code": "incoming"},
    )
    pickings_df = make_raw_table(
        spark,
        "stock_picking",
        {"id": "10", "picking_type_id": "1", "state": "Done"},
        {"id": "11", "picking_type_id": "1", "state": "done"},
        {"id": "11", "picking_type_id": "1", "state": "done"},
        {"id": "12", "picking_type_id": "2", "state": "done"},
        {"id": "13", "picking_type_id": "1", "state": "draft"},
    )
    move_rows = [
        ("1", "10.0"),
        ("2", "11"),
        ("2", "11.7"),
        ("3", "12"),
        ("4", "13"),
        ("5", ""),
    ]
    moves_df = make_raw_table(
        spark,
        "stock_move",
        *(
            {"id": move_id, "picking_id": picking_id}
            for move_id, picking_id in move_rows
        ),
    )
    lines_df = make_raw_table(
        spark,
        "stock_move_line",
        make_move_line("2024-01-01", "10"),
        make_move_line("2024-01-31", "n/a", product=" 1 "),
        make_move_line("2024-01-02", "2.5", move="2"),
        make_move_line("2024-02-01", None),
        *(make_move_line("2024-01-05", "99", move=move_id) for move_id in "3456"),
        make_move_line("2024-01-05", "99", state="cancel"),
        make_move_line("2024-01-05", "99", product="1.0"),
        make_move_line("2024-01-05", "99", id=""),
    )
    assert_rows(
        movement_features(lines_df, moves_df, pickings_df, picking_types_df),
        [
            (1, month("2024-01"), 6, 20.0, 4.0, 10.0, 1),
            (1, month("2024-02"), 1, None, None, None, 29),
        ],
    )


def test_unparseable_picking_id_defaults_to_minus_one(spark):
    features_df = movement_features(
        make_raw_table(spark, "stock_move_line", make_move_line("2024-01-31", "3")),
        make_raw_table(spark, "stock_move", {"id": "1", "picking_id": "n/a"}),
        make_raw_table(
            spark,
            "stock_picking",
            {"id": "-1", "picking_type_id": "1", "state": "done"},
        ),
        make_raw_table(spark, "stock_picking_type", {"id": "1", "code": "outgoing"}),
    )
    assert_rows(features_df, [(1, month("2024-01"), 1, 3.0, 3.0, 3.0, 1)])


def test_receipts_join_on_exact_name_and_duplicate_orders_multiply_count(spark):
    dates = {"date_order": "2024-01-01 00:00:00", "date_planned": "2024-01-09 00:00:00"}
    named_order = {"id": "1", "name": "P1", **dates}
    unnamed_order = {"id": "2", "name": "", **dates}
    pickings_df = make_raw_table(
        spark,
        "stock_picking",
        {
            "id": "1",
            "origin": "P1",
            "scheduled_date": "2024-01-08 00:00:00",
            "date_done": "",
        },
        {"id": "2", "origin": "P1", "date_done": "2024-01-10 00:00:00"},
        {"id": "", "origin": "P1", "date_done": "2024-01-11 00:00:00"},
        *(
            {"id": "3", "origin": origin, "date_done": "2024-02-01 00:00:00"}
            for origin in ("p1", "P1 ", "", None)
        ),
    )
    result_df = orders_with_receipts(
        make_raw_table(
            spark, "purchase_order", named_order, named_order, unnamed_order
        ),
        pickings_df,
    )
    assert_rows(
        result_df.select(
            "nomor_po",
            "receipt_scheduled_min",
            "receipt_done_max",
            "receipt_docs_count",
        ),
        [("P1", datetime(2024, 1, 8), datetime(2024, 1, 11), 4), (None, None, None, 0)],
    )


def test_stock_value_uses_latest_valuation_layer_by_millisecond_then_id(spark):
    columns = ("id", "product_id", "create_date", "remaining_value")
    valuation_layers = [
        ("9", "1", "2024-01-31 10:00:00.123999", "1"),
        ("10", "1", "2024-01-31 10:00:00.123001", "2"),
        ("11", "1", "2024-01-31 10:00:00.122", "3"),
        ("12", "1", "2024-01-31 11:00:00", ""),
        ("13", "2", "2024-01-01 10:00:00", "5"),
        ("14", "2", "2024-01-01 11:00:00", "-3"),
    ]
    bronze_df = make_raw_table(
        spark,
        "stock_valuation_layer",
        *(dict(zip(columns, row)) for row in valuation_layers),
    )
    valuation_df = typed.VALUATION.clean(bronze_df)
    assert_rows(
        monthly_stock_value(valuation_df),
        [(date(2024, 1, 1), 1, 2.0), (date(2024, 1, 1), 2, 0.0)],
    )


def test_empty_product_strings_become_null_except_in_raw_flags(spark):
    variants_df = make_raw_table(
        spark, "product_product", {"id": "1", "product_tmpl_id": "7", "barcode": ""}
    )
    empty_fields = dict.fromkeys(["name", "sale_ok", "purchase_ok", "active"], "")
    product = product_dimension(
        variants_df,
        make_raw_table(spark, "product_template", {"id": "7", **empty_fields}),
    ).first()
    assert (product.barcode, product.nama_produk) == (None, None)
    assert (product.boleh_dijual_raw, product.boleh_dibeli_raw, product.aktif_raw) == (
        "",
        "",
        "",
    )


def test_product_labels_combine_code_and_translated_name(spark):
    variants_df = make_raw_table(
        spark,
        "product_product",
        {"id": "1", "product_tmpl_id": "7", "default_code": "D-1"},
        {"id": "2", "product_tmpl_id": "7", "default_code": ""},
        {"id": "3", "product_tmpl_id": "7.0"},
        {"id": "x", "product_tmpl_id": "7"},
    )
    templates_df = make_raw_table(
        spark,
        "product_template",
        {"id": "7", "name": "{'en_US': 'Desk', 'id_ID': 'Meja'}"},
    )
    labels_df = build_product_labels(
        product_dimension(variants_df, templates_df), "id_ID"
    )
    assert_rows(
        labels_df,
        [
            (1, "D-1", "Meja", "[D-1] Meja"),
            (2, None, "Meja", "Meja"),
            (3, None, None, None),
        ],
    )


def test_rebuild_after_interrupted_build_replaces_all_tables(
    spark, small_extracts, hostile_extracts, warehouse
):
    with stopping(
        Layer, "replace", when=lambda _, table, *args: table == "silver_stock_valuation"
    ):
        silver_build_all(spark, small_extracts, warehouse)
    assert "silver_stock_value" not in warehouse.silver

    report_df = silver_build_all(spark, hostile_extracts, warehouse)
    expected_by_model = {
        model: expected_rows(model, hostile_extracts) for model in MODELS
    }
    assert len(expected_by_model) == 14
    assert_rows(
        report_df,
        [
            (model, len(rows), sum(row.count(None) for row in rows))
            for model, rows in expected_by_model.items()
        ],
    )
    for model in MODELS:
        # Restore the column order, since the catalog lists partition columns last.
        catalog_df = spark.table(warehouse.silver.catalog_name(model)).select(
            warehouse.silver[model].columns
        )
        assert_matches_sql(catalog_df, build_statement(model), hostile_extracts)
