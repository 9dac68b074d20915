"""Tests for dashboard metrics against manually calculated results."""

from datetime import date, datetime
from decimal import Decimal

from tallyhouse.dashboards import queries
from tallyhouse.dashboards.filters import LineFilters
from tallyhouse.plans.queries import product_dashboard, sales_dashboard
from tests.support import assert_rows, month, write_extracts


def make_report_line(
    model: str, state: str, timestamp: str | None, **fields: object
) -> dict:
    amounts = {
        name: Decimal(fields[name])
        for name in ("quantity", "price_subtotal", "balance")
        if name in fields
    }
    timestamp = timestamp and datetime.fromisoformat(timestamp)
    return {
        "model": model,
        "state": state,
        "doc_name": "A",
        "doc_date": timestamp,
        **fields,
        **amounts,
    }


def test_days_sales_outstanding_uses_cumulative_receivables_and_current_year_profit(
    spark, tmp_path
):
    postings = [
        ("2022-05-01", "asset_receivable", 4),
        ("2024-12-31 23:59:59", "asset_receivable", 1),
        ("2025-01-01", "asset_receivable", 99),
        ("2023-12-31", "income", -99),
        ("2024-01-01", "income", -400),
        ("2024-01-01", "income", -400),
        ("2024-02-01", "income_other", -99),
        ("2024-03-01", "expense_direct_cost", 70),
        (None, "income", -99),
    ]
    lines = [
        make_report_line(
            "ledger", "posted", day, account_type=account_type, balance=amount
        )
        for day, account_type, amount in postings
    ]
    lines += [
        make_report_line(
            "ledger", "draft", "2024-01-01", account_type="income", balance=-99
        )
    ]
    extracts = write_extracts(tmp_path, report_line=lines)
    assert_rows(
        queries.days_sales_outstanding(spark, extracts, date(2024, 6, 1)),
        [(2024, 5, 800, 70, 3)],
    )
    assert_rows(
        queries.days_sales_outstanding(spark, extracts, date(2022, 6, 1)),
        [(2022, 4, 0, 0, None)],
    )


def test_best_sellers_rank_by_revenue_and_break_ties_lexicographically(spark, tmp_path):
    lines = [
        make_report_line(
            "sale",
            "sale",
            "2024-01-05",
            product_id=9,
            category="desks",
            quantity=1,
            price_subtotal=10,
        ),
        *[
            make_report_line(
                "sale",
                "done",
                "2024-01-06",
                product_id=10,
                category="Lamps",
                price_subtotal=5,
            )
        ]
        * 2,
        make_report_line(
            "sale", "sale", "2024-01-07", product_id=11, quantity=50, price_subtotal=9
        ),
        make_report_line("sale", "sale", "2024-01-08", price_subtotal=99),
        make_report_line(
            "sale", "sent", "2024-01-09", product_id=12, price_subtotal=99
        ),
        make_report_line("sale", "sale", None, product_id=12, price_subtotal=99),
        make_report_line("sale", "sale", "2024-02-01", product_id=9, quantity=2),
    ]
    extracts = write_extracts(tmp_path, report_line=lines)
    january_rows = [
        (month("2024-01"), "product", "10", 0, 10),
        (month("2024-01"), "category", "Lamps", 0, 10),
    ]
    assert_rows(
        queries.product_best_sellers(spark, extracts),
        [*january_rows, (month("2024-02"), "product", "9", 2, 0)],
    )
    assert_rows(
        queries.product_best_sellers(spark, extracts, as_of=date(2024, 1, 31)),
        january_rows,
    )


def test_invoice_rankings_are_net_of_refunds_and_exclude_nulls_per_dimension(
    spark, tmp_path
):
    def make_invoice_line(
        timestamp: str,
        amount: int,
        move_type: str = "out_invoice",
        state: str = "posted",
        **fields,
    ) -> dict:
        return make_report_line(
            "invoice",
            state,
            timestamp,
            price_subtotal=amount,
            move_type=move_type,
            **fields,
        )

    lines = [
        make_invoice_line("2024-03-09", 30, product_id=9, country="Arvenia"),
        make_invoice_line("2024-03-10 23:59:59", -10, "out_refund", product_id=9),
        *[make_invoice_line("2024-03-10", 10, product_id=10, user_id=3)] * 2,
        make_invoice_line("2024-03-08 23:59:59", 99, product_id=9),
        make_invoice_line("2024-03-10", 99, "in_invoice", product_id=9),
        make_invoice_line("2024-03-10", 99, state="draft", product_id=9),
    ]
    assert_rows(
        queries.invoice_rankings(
            spark,
            write_extracts(tmp_path, report_line=lines),
            date(2024, 3, 10),
            days=2,
        ),
        [
            ("product", 1, "10", 20),
            ("product", 2, "9", 20),
            ("country", 1, "Arvenia", 30),
            ("salesperson", 1, "3", 20),
        ],
    )


def test_inventory_rankings_return_top_nine_lots_and_sort_null_location_last_on_ties(
    spark, tmp_path
):
    base_row = {"id": "1", "location_usage": "internal", "product_id": "1"}
    lot_rows = [
        {**base_row, "location_id": "5", "lot_id": f"{lot}.0", "quantity": "1"}
        for lot in range(1, 11)
    ]
    bad_location_row = {
        **base_row,
        "location_id": "5.0",
        "quantity": "5.001",
        "reserved_quantity": "2",
    }
    ignored_rows = [
        {**bad_location_row, "location_usage": "Internal"},
        {**bad_location_row, "id": ""},
        {**bad_location_row, "quantity": "nan"},
    ]
    extracts = write_extracts(
        tmp_path,
        stock_quant=[*lot_rows, bad_location_row, bad_location_row, *ignored_rows],
    )
    by_lot = [
        ("lot", rank, lot, 1.0, 0.0)
        for rank, lot in enumerate(["1", "10", *"2345678"], 1)
    ]
    by_location = [("location", 1, "5", 10.0, 0.0), ("location", 2, None, 10.0, 4.0)]
    assert_rows(
        queries.inventory_rankings(spark, extracts),
        [*by_lot, *by_location, ("product", 1, "1", 20.0, 4.0)],
    )


def test_dashboards_apply_same_period_and_filters_to_all_widgets(
    spark, tmp_path, warehouse
):
    desk = {"category": "Desks", "product_id": 1}
    lines = [
        make_report_line(
            "sale", "sale", "2024-03-01", **desk, quantity=1, price_subtotal=30
        ),
        make_report_line(
            "sale",
            "sale",
            "2024-03-02",
            category="Desks",
            quantity=4,
            price_subtotal=10,
        ),
        make_report_line(
            "sale", "sale", "2024-02-29", **desk, price_subtotal=8, doc_name="B"
        ),
        make_report_line("sale", "sale", "2024-03-03", **desk, price_subtotal=99),
        make_report_line(
            "sale",
            "sale",
            "2024-03-01",
            category="Lamps",
            price_subtotal=99,
            doc_name="C",
        ),
    ]
    order = {
        "id": "1",
        "state": "sale",
        "date_order": "2024-03-01 00:00:00",
        "amount_untaxed": "70",
    }
    extracts = write_extracts(
        tmp_path / "extracts",
        report_line=lines,
        sale_order=[
            {**order, "name": "A"},
            {**order, "name": "B", "state": "sent"},
            {**order, "name": "C"},
        ],
        product_product=[{"id": "1", "product_tmpl_id": "1"}],
        product_template=[{"id": "1", "name": "{'en_US': 'Desk'}"}],
    )
    dashboard_args = date(2024, 3, 2), 2, LineFilters(category=["Desks"])
    metrics = [
        ("quotations", 0.0, 0.0),
        ("orders", 1.0, 1.0),
        ("revenue", 40.0, 8.0),
        ("average_order", 40.0, 8.0),
    ]
    assert_rows(
        sales_dashboard(spark, extracts, warehouse, *dashboard_args),
        [
            *(("scorecard", None, *metric, None) for metric in metrics),
            ("series", None, "2024-03-01", 40.0, None, None),
            ("category", 1, "Desks", 40.0, None, 1),
            ("product", 1, "1", 30.0, None, 1),
            ("top_quotations", 1, "B", 70.0, None, None),
            ("top_orders", 1, "A", 70.0, None, None),
        ],
    )

    product_row = ("1", "Desk", 1, 1, 30)
    null_product_row = (None, None, 4, 1, 10)
    category_row = ("Desks", "Desks", 5, 2, 40)
    widgets = {
        "product": [product_row, null_product_row],
        "category": [category_row],
        "best_seller": [product_row],
        "best_category": [category_row],
        "revenue_bars": [product_row, null_product_row],
        "units_bars": [null_product_row, product_row],
    }
    expected = [
        (widget, rank, *row)
        for widget, rows in widgets.items()
        for rank, row in enumerate(rows, 1)
    ]
    for source_dir in (extracts, warehouse.root):
        assert_rows(
            product_dashboard(spark, source_dir, warehouse, *dashboard_args), expected
        )
