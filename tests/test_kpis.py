"""Boundary tests for the KPIs and the slow-moving rule, with hand-calculated expected results."""

from datetime import datetime

import pytest

from tallyhouse.kpi import monthly, vendors
from tallyhouse.session import create_small_df
from tallyhouse.silver.movement import IDLE_DAYS, TOTAL_QTY
from tallyhouse.stock.slow_moving import (
    DEFAULT_RULE,
    SlowMovingRule,
    flag_all_months,
    find_slow_streaks,
)
from tests.support import assert_rows, month


def orders(spark, *rows: tuple[str, float | None, str | None]):
    dated_rows = [
        (datetime.fromisoformat(f"{period}-15"), amount, state)
        for period, amount, state in rows
    ]
    return create_small_df(
        spark,
        dated_rows,
        "tanggal_transaksi timestamp_ntz, total_belanja double, status_transaksi string",
    )


def test_sales_achievement_uses_max_monthly_target_and_ratio_requires_positive_target(
    spark,
):
    ignored_orders = [("2024-01", 9, "Sale"), ("2024-05", 9, "sale")]
    sales_df = orders(
        spark, ("2024-01", 60, "sale"), ("2024-01", 40, "done"), *ignored_orders
    )
    valid_targets = [
        (month("2024-01"), 80),
        (month("2024-01").replace(day=15), 100),
        (month("2024-02"), 50),
    ]
    invalid_targets = [(month("2024-03"), 0), (None, 5)]
    targets_df = create_small_df(
        spark,
        valid_targets + invalid_targets,
        "periode_bulan date, target_penjualan double",
    )
    assert_rows(
        monthly.sales_achievement(sales_df, targets_df),
        [
            (month("2024-01"), 100.0, 100.0, 1.0, True),
            (month("2024-02"), 50.0, 0.0, 0.0, False),
            (month("2024-03"), 0.0, 0.0, None, None),
        ],
    )


def test_budget_goal_is_upper_bound(spark):
    purchases_df = orders(
        spark,
        ("2024-01", 90, "purchase"),
        ("2024-02", 91, "done"),
        ("2024-01", 9, "to approve"),
    )
    budget_rows = [(month("2024-01"), 100), (month("2024-02"), 100)]
    budgets_df = create_small_df(
        spark, budget_rows, "periode_bulan date, jumlah_anggaran double"
    )
    adherence_df = monthly.budget_adherence(purchases_df, budgets_df)
    assert_rows(adherence_df.select("ratio", "goal_met"), [(0.9, True), (0.91, False)])


@pytest.mark.parametrize(
    ("count_cancelled", "expected"),
    [(True, (14, 7, 0.5, False)), (False, (10, 7, 0.7, True))],
)
def test_conversion_with_and_without_cancelled_quotations(
    spark, count_cancelled, expected
):
    states = ["sale"] * 7 + ["draft", "", None] + ["cancel"] * 4
    sales_df = orders(spark, *(("2024-01", None, state) for state in states))
    assert_rows(
        monthly.sales_conversion(sales_df, count_cancelled),
        [(month("2024-01"), *expected)],
    )


def test_delivery_at_planned_timestamp_is_on_time(spark):
    planned_at = datetime(2024, 1, 10)
    receipts = [
        (planned_at, 1),
        (datetime(2024, 1, 11, 12), 2),
        (None, 1),
        (planned_at, 0),
    ]
    schema = "id_vendor int, po_date_planned timestamp_ntz, receipt_done_max timestamp_ntz, receipt_docs_count int"
    purchases_df = create_small_df(
        spark, [(None, planned_at, *receipt) for receipt in receipts], schema
    )
    assert_rows(
        vendors.compute_on_time_by_vendor(purchases_df),
        [(None, 3, 1, 1, 1 / 3, False, 1.5)],
    )


def test_missing_month_or_null_ratio_resets_missed_goal_streak(spark):
    history = {
        "2023-12": 0.5,
        "2024-01": 0.6,
        "2024-03": 0.4,
        "2024-04": None,
        "2024-05": 0.2,
        "2024-06": 0.9,
    }
    rows = [
        ("kpi", month(period), ratio, ratio and ratio >= 0.7)
        for period, ratio in history.items()
    ]
    overview_df = create_small_df(
        spark, rows, "kpi string, periode_bulan date, ratio double, goal_met boolean"
    )
    trend_df = monthly.compute_month_over_month(overview_df)
    assert [
        tuple(row)
        for row in trend_df.orderBy("periode_bulan")
        .select("change", "months_missed")
        .collect()
    ] == [
        (None, 1),
        (0.1, 2),
        (None, 1),
        (None, 0),
        (None, 1),
        (0.7, 0),
    ]


@pytest.mark.parametrize(
    ("rule", "reasons"),
    [
        (
            DEFAULT_RULE,
            ["recency_and_qty", "recency", "qty", "none", "recency", "none"],
        ),
        (
            SlowMovingRule(recency_days=31, min_quantity=10.5),
            ["qty", "qty", "qty", "qty", "recency", "none"],
        ),
    ],
)
def test_slow_moving_rule_at_thresholds(spark, rule, reasons):
    rows = [(30, 9.75), (30, 10), (29, -1), (29, 10), (31, None), (1, None)]
    flagged_df = rule.flag(
        create_small_df(spark, rows, f"{IDLE_DAYS} int, {TOTAL_QTY} double")
    )
    assert_rows(
        flagged_df,
        [(*row, int(reason != "none"), reason) for row, reason in zip(rows, reasons)],
    )


def test_product_without_sales_stays_slow_moving_until_next_sale(spark):
    sales_rows = [
        (1, month("2024-01"), 50, 1),
        (1, month("2024-04"), 50, 1),
        (1, month("2024-05"), 3, 1),
    ]
    features_df = create_small_df(
        spark,
        sales_rows,
        f"id_produk bigint, periode_bulan date, {TOTAL_QTY} double, {IDLE_DAYS} int",
    )
    dense_df = flag_all_months(
        features_df, DEFAULT_RULE, month("2023-01"), month("2024-06")
    )
    assert [
        row.days_since_sale for row in dense_df.orderBy("periode_bulan").collect()
    ] == [1, 30, 61, 1, 1, 31]
    assert_rows(
        find_slow_streaks(dense_df, month("2024-06")),
        [
            (1, month("2024-02"), month("2024-03"), 2, 0.0, False),
            (1, month("2024-05"), month("2024-06"), 2, 3.0, True),
        ],
    )
