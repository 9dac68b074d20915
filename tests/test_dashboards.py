"""Tests for dashboard periods, filters and output tables. Default views are validated against SQL elsewhere."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse.dashboards import purchasing, queries
from tallyhouse.dashboards.filters import LineFilters, StockFilters
from tallyhouse.functions.periods import Period
from tallyhouse.plans.queries import dashboard_refresh
from tallyhouse.sql_specs import build_statement
from tests.support import (
    assert_rows,
    expected_rows,
    month,
    make_raw_table,
    write_extracts,
)

LAST_DAY = date(2024, 3, 10)


def make_report_line(model: str, name: str, day: int, amount: int, **fields) -> dict:
    """Build a confirmed report line for the given day of March 2024."""
    amounts = dict.fromkeys(["price_subtotal", "price_total"], Decimal(amount))
    state = (
        {"state": "posted", "move_type": "out_invoice"}
        if model == "invoice"
        else {"state": model}
    )
    return {
        "model": model,
        "doc_name": name,
        "doc_date": datetime(2024, 3, day, 23),
        **amounts,
        **state,
        **fields,
    }


@pytest.fixture(scope="module")
def extracts(tmp_path_factory) -> str:
    documents = [
        ("A", 10, 30, {"category": "Desks", "product_id": 1, "partner_id": 7}),
        ("A", 10, 10, {"category": "Lamps", "product_id": 2, "partner_id": 7}),
        ("B", 6, 20, {"category": "Lamps", "product_id": 2, "partner_id": 8}),
        ("C", 5, 15, {"category": None, "product_id": None, "partner_id": 8}),
        ("D", 11, 99, {"category": "Desks", "product_id": 1, "partner_id": 9}),
    ]
    lines = [
        make_report_line(model, *args, **fields)
        for model in ("sale", "invoice")
        for *args, fields in documents
    ]
    for *args, fields in documents:
        po_line = make_report_line("purchase", *args, **fields)
        lead_times = {
            "date_planned": timedelta(days=19),
            "date_approve": timedelta(hours=-1),
        }
        lines.append(
            {
                **po_line,
                **{
                    name: po_line["doc_date"] + offset
                    for name, offset in lead_times.items()
                },
            }
        )
    order = {
        "state": "sale",
        "date_order": "2024-03-09 00:00:00",
        "amount_untaxed": "40",
    }
    receipt = {
        "state": "assigned",
        "picking_type_id": "1",
        "scheduled_date": "2024-03-09 00:00:00",
    }
    return write_extracts(
        tmp_path_factory.mktemp("dashboards"),
        report_line=lines,
        sale_order=[
            {"id": "1", "name": "A", **order},
            {"id": "2", "name": "B", **order},
        ],
        stock_picking=[
            {"id": "1", "origin": "A", **receipt},
            {"id": "2", "origin": "B", **receipt},
        ],
        stock_picking_type=[{"id": "1", "code": "incoming"}],
        product_product=[{"id": "2", "product_tmpl_id": "1"}],
        product_template=[{"id": "1", "name": "{'en_US': 'Lamp'}"}],
    )


def test_scorecard_compares_current_and_previous_periods(spark, extracts):
    assert_rows(
        queries.sales_scorecard(spark, extracts, LAST_DAY, days=5),
        [
            ("quotations", 0.0, 0.0, None),
            ("orders", 2.0, 1.0, 1.0),
            ("revenue", 60.0, 15.0, 3.0),
            ("average_order", 30.0, 15.0, 1.0),
        ],
    )


def test_lead_times_round_away_from_zero_to_whole_days(spark, extracts):
    scorecard_df = queries.purchase_scorecard(spark, extracts, LAST_DAY, days=5).filter(
        "label IS NOT NULL"
    )
    assert_rows(
        scorecard_df.select("metric", "label"),
        [("days_to_receive", "19 days"), ("days_to_confirm", "-1 days")],
    )


@pytest.mark.parametrize(
    "chart",
    [
        queries.sales_monthly_series,
        queries.purchase_monthly_series,
        queries.invoice_monthly_series,
    ],
)
def test_monthly_series_covers_full_history_unless_filtered(spark, extracts, chart):
    assert_rows(chart(spark, extracts), [(month("2024-03"), 174)])
    assert_rows(chart(spark, extracts, LAST_DAY, days=5), [(month("2024-03"), 60)])
    assert_rows(
        chart(spark, extracts, LAST_DAY, 5, LineFilters(category=["Lamps"])),
        [(month("2024-03"), 30)],
    )


def test_bar_charts_filter_by_period(spark, extracts):
    assert_rows(
        queries.purchase_spend_by_vendor(spark, extracts, LAST_DAY, days=6),
        [(7, 40, 1), (8, 35, 2)],
    )
    bars_df = queries.product_sales_bars(spark, extracts, LAST_DAY, days=6)
    assert_rows(
        bars_df.select("product_id", "revenue", "revenue_position"),
        [(1, 30, 1), (2, 30, 2), (None, 15, 3)],
    )


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        (LineFilters(), [(1, 9, 1, 99), (2, 7, 1, 40), (3, 8, 2, 35)]),
        (LineFilters(category=["Lamps", "Beds"]), [(1, 8, 1, 20), (2, 7, 1, 10)]),
        (LineFilters(category=["Lamps"], product_id=[1]), []),
    ],
)
def test_lines_must_match_all_filters_and_nulls_match_only_empty_filters(
    spark, extracts, filters, expected
):
    assert_rows(
        queries.sales_filtered_customers(spark, extracts, filters=filters), expected
    )


def test_lists_include_full_document_when_filters_match_different_lines(
    spark, extracts
):
    params = {
        "as_of": LAST_DAY,
        "filters": LineFilters(category=["Lamps"], product_id=[1]),
    }
    assert_rows(
        queries.sales_top_orders(spark, extracts, **params).select(
            "name", "amount_untaxed"
        ),
        [("A", 40.0)],
    )
    assert_rows(
        queries.invoice_top_list(spark, extracts, **params).select(
            "doc_name", "amount_total"
        ),
        [("A", 40)],
    )
    assert_rows(
        queries.purchase_late_receipts(spark, extracts, **params).select("id_picking"),
        [(1,)],
    )


def test_purchase_rankings_keep_nulls_only_for_vendor_dimension(spark):
    lines_df = make_raw_table(
        spark, "report_line", make_report_line("purchase", "A", 10, 30)
    )
    assert_rows(
        purchasing.rankings(lines_df, Period(LAST_DAY, 1)),
        [("vendor", 1, None, 1, 0, 30)],
    )


def test_receipt_due_today_is_late_only_if_past_deadline_or_flagged(spark):
    due_today = {
        "state": "waiting",
        "picking_type_id": "1",
        "scheduled_date": "2024-03-10 00:00:00",
    }
    pickings_df = make_raw_table(
        spark,
        "stock_picking",
        {**due_today, "id": "1", "date_deadline": "2024-03-09 23:59:59"},
        {**due_today, "id": "2", "date_deadline": "2024-03-10 00:00:00"},
        {**due_today, "id": "3", "has_deadline_issue": "True"},
        {**due_today, "id": "4", "has_deadline_issue": "true"},
    )
    picking_types_df = make_raw_table(
        spark, "stock_picking_type", {"id": "1", "code": "incoming"}
    )
    assert_rows(
        purchasing.get_late_receipts(
            pickings_df, picking_types_df, Period(LAST_DAY, 5)
        ).select("id_picking"),
        [(1,), (3,)],
    )


def test_inventory_by_location_applies_stock_filters(spark, hostile_extracts):
    filters = StockFilters(product_id=[1], location_id=[1, 2])
    quantities = {1: 0.0, 2: 0.0}
    for product, location, _, quantity, _ in expected_rows(
        "internal_stock", hostile_extracts
    ):
        if product == 1 and location in quantities:
            quantities[location] += quantity
    inventory_df = queries.inventory_by_location(spark, hostile_extracts, filters)
    assert_rows(
        inventory_df.select("id_lokasi", "quantity"),
        [item for item in quantities.items() if item[1]],
    )


@pytest.mark.parametrize(
    ("dimension", "parameter", "member"),
    [
        ("product", "product_ids", 1),
        ("location", "location_ids", 1),
        ("lot", "lot_names", "West "),
    ],
)
def test_inventory_value_with_single_filter_matches_reference(
    spark, hostile_extracts, dimension, parameter, member
):
    expected_by_filter = {
        row[:2]: row[2:]
        for row in expected_rows("inventory_value_by_filter", hostile_extracts)
    }
    value_df = queries.inventory_value(spark, hostile_extracts, **{parameter: [member]})
    assert_rows(value_df, [expected_by_filter[dimension, str(member)]])


def test_refresh_writes_only_selected_dashboard_as_of_date(spark, extracts, warehouse):
    dashboard_refresh(spark, extracts, warehouse, LAST_DAY, ["invoicing"])
    assert_rows(warehouse.gold["invoice_scorecard"], [(75, 3, 25.0, 0)])
    assert_rows(warehouse.gold["invoice_monthly_series"], [(month("2024-03"), 75)])
    assert "sales_scorecard" not in warehouse.gold
    with pytest.raises(ValueError, match="payroll"):
        dashboard_refresh(spark, extracts, warehouse, dashboards=["payroll"])


def test_refresh_applies_same_period_and_filters_to_all_tables(
    spark, extracts, warehouse
):
    dashboard_refresh(
        spark,
        extracts,
        warehouse,
        LAST_DAY,
        ["sales", "product"],
        5,
        LineFilters(category=["Lamps"]),
    )
    gold = warehouse.gold
    assert_rows(gold["sales_monthly_series"], [(month("2024-03"), 30)])
    assert_rows(
        gold["sales_scorecard"].filter("metric = 'revenue'").select("current_value"),
        [(30.0,)],
    )
    assert_rows(
        gold["product_sales_bars"].select("product_id", "revenue", "label"),
        [(2, 30, "Lamp")],
    )
    for table in ("product_rankings", "product_best_sellers"):
        assert_rows(
            gold[table].select("member", "revenue", "label"),
            [("2", 30, "Lamp"), ("Lamps", 30, "Lamps")],
        )
