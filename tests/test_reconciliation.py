"""Test reconciliation of orders with their lines and actuals with plans, using hand-calculated results."""

from decimal import Decimal

from tallyhouse.quality.queries import dq_order_mismatches, dq_plan_gaps
from tests.support import assert_rows, month, write_extracts


def make_order(order_id: str, name: str, amount: str, changed_on: int = 1) -> dict:
    return {
        "id": order_id,
        "name": name,
        "amount_untaxed": amount,
        "write_date": f"2024-01-0{changed_on} 00:00:00",
    }


def lines(model: str, **amounts: int) -> list[dict]:
    return [
        {"model": model, "doc_name": name, "price_subtotal": Decimal(amount)}
        for name, amount in amounts.items()
    ]


def test_distinct_orders_with_same_name_are_not_deduplicated(spark, tmp_path):
    orders = [make_order("1", "P", "999"), make_order("2", "P", "10", changed_on=2)]
    extracts = write_extracts(
        tmp_path, purchase_order=orders, report_line=lines("purchase", P=10)
    )
    assert_rows(
        dq_order_mismatches(spark, extracts),
        [("purchase", "P", "shared_name", 1009.0, 10.0)],
    )


def test_only_latest_order_version_is_reconciled_with_lines(spark, tmp_path):
    order_versions = [
        make_order("1", "Draft", "5"),
        make_order("+01", "A", "10.004", changed_on=2),
        make_order("1", "A", "99"),
    ]
    invalid_orders = [
        *[make_order("2", "B", "7")] * 2,
        make_order("3", "C", "1,5"),
        make_order("4", "D", "3"),
        make_order("", "E", "2"),
    ]
    extracts = write_extracts(
        tmp_path,
        sale_order=order_versions + invalid_orders,
        report_line=lines("sale", A=10, B=8, C=1, E=2),
    )
    assert_rows(
        dq_order_mismatches(spark, extracts).drop("model"),
        [
            ("B", "amounts_differ", 7.0, 8.0),
            ("C", "unreadable_amount", None, 1.0),
            ("D", "no_lines", 3.0, None),
            ("E", "no_order", None, 2.0),
        ],
    )


def test_month_with_actuals_requires_one_distinct_positive_plan_amount(spark, tmp_path):
    def make_order_in_month(month_number: int, state: str) -> dict:
        return {
            "id": "1",
            "state": state,
            "date_order": f"2024-0{month_number}-15 00:00:00",
            "amount_total": "10",
        }

    plan_entries = [
        ("01-01", "5"),
        ("01-20", "5"),
        ("03-01", "0"),
        ("04-01", "1,000"),
        ("05-01", "5"),
        ("05-09", "6"),
    ]
    extracts = write_extracts(
        tmp_path,
        sale_order=[
            *(
                make_order_in_month(month_number, "sale")
                for month_number in range(1, 6)
            ),
            make_order_in_month(2, "done"),
            make_order_in_month(6, "draft"),
        ],
        purchase_order=[make_order_in_month(1, "purchase")],
        plan_sheet=[
            {
                "sheet": "target_penjualan",
                "month": f"2024-{month_day}",
                "target_sales": target,
            }
            for month_day, target in plan_entries
        ],
    )
    assert_rows(
        dq_plan_gaps(spark, extracts),
        [
            ("alokasi_anggaran", month("2024-01"), "missing", None, None, 10.0),
            ("target_penjualan", month("2024-02"), "missing", None, None, 20.0),
            ("target_penjualan", month("2024-03"), "unusable", 0.0, 0.0, 10.0),
            ("target_penjualan", month("2024-04"), "unusable", None, None, 10.0),
            ("target_penjualan", month("2024-05"), "conflicting", 5.0, 6.0, 10.0),
        ],
    )
