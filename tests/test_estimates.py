"""Tests that approximate aggregations stay within their error bounds, even when the sketches become lossy."""

from bisect import bisect_left, bisect_right

import pytest

from tallyhouse.dashboards import estimates
from tallyhouse.dashboards.queries import approx_frequent_products, approx_monthly_reach
from tallyhouse.kpi.queries import approx_receipt_delay_quantiles
from tallyhouse.kpi.vendors import DELAY_QUANTILES, estimate_delay_quantiles
from tests.support import expected_rows, month


def assert_distinct_counts(result_df, exact):
    actual = {row.period: row[1:] for row in result_df.collect()}
    assert actual.keys() == {period for period, *_ in exact}
    for period, line_count, *distinct_counts in exact:
        assert actual[period][0] == line_count
        assert actual[period][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def assert_frequent_items(result_df, exact_counts):
    total = sum(exact_counts.values())
    rows = result_df.collect()
    reported_ids = {row.id_produk for row in rows}
    assert len(reported_ids) == len(rows)
    assert reported_ids >= {
        product_id
        for product_id, count in exact_counts.items()
        if count >= 0.002 * total
    }
    for row in rows:
        assert row.total_lines == total
        assert exact_counts[row.id_produk] >= 0.001 * total
        assert abs(row.estimated_lines - exact_counts[row.id_produk]) <= 0.001 * total


def assert_quantiles(result_df, delays_by_month):
    rows = result_df.collect()
    assert sorted(row.periode_bulan for row in rows) == sorted(delays_by_month)
    for row in rows:
        delays = delays_by_month[row.periode_bulan]
        rank_tolerance = 0.005 * len(delays) + 1
        assert row.deliveries == len(delays)
        assert row.p50_days <= row.p90_days <= row.p99_days
        for col_name, quantile in DELAY_QUANTILES.items():
            first_rank = bisect_left(delays, row[col_name]) + 1
            last_rank = bisect_right(delays, row[col_name])
            assert first_rank <= last_rank
            assert (
                first_rank - rank_tolerance
                <= quantile * len(delays)
                <= last_rank + rank_tolerance
            )


def test_monthly_reach(spark, any_extracts):
    assert_distinct_counts(
        approx_monthly_reach(spark, any_extracts),
        expected_rows("exact_monthly_reach", any_extracts),
    )


def test_overall_distinct_counts_deduplicate_across_months(spark):
    lines_df = spark.range(300_000).selectExpr(
        "'sale' AS model",
        "'done' AS state",
        "make_timestamp_ntz(2025, int(id % 2) + 1, 1, 0, 0, 0) AS doc_date",
        "concat('SO', id) AS doc_name",
        "id % 50001 AS partner_id",
        "bigint(NULL) AS product_id",
    )
    monthly_counts = [
        (period, 150_000, 150_000, 50_001, 0) for period in ("2025-01", "2025-02")
    ]
    assert_distinct_counts(
        estimates.estimate_monthly_distinct_counts(lines_df),
        [*monthly_counts, ("all", 300_000, 300_000, 50_001, 0)],
    )


def test_frequent_products(spark, any_extracts):
    exact_counts = dict(expected_rows("done_lines_per_product", any_extracts))
    assert_frequent_items(approx_frequent_products(spark, any_extracts), exact_counts)


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1001 = 0 THEN -2 WHEN id % 3 = 0 THEN -3 ELSE id END"
    lines_df = spark.range(400_000).selectExpr(
        "'1' AS id", "'done' AS state", f"string({product_expr}) AS product_id"
    )
    exact_counts = {
        int(product_id): count
        for product_id, count in lines_df.groupBy("product_id")
        .count()
        .toPandas()
        .values
    }
    assert_frequent_items(estimates.estimate_frequent_products(lines_df), exact_counts)


def test_delay_quantiles(spark, any_extracts):
    delays_by_month = dict(expected_rows("receipt_delays", any_extracts))
    assert_quantiles(
        approx_receipt_delay_quantiles(spark, any_extracts), delays_by_month
    )


def test_delay_quantiles_for_high_volume_month(spark):
    orders_df = spark.range(200_000).selectExpr(
        "TIMESTAMP_NTZ '2025-03-01 00:00:00' AS po_date_planned",
        "po_date_planned + make_dt_interval(0, 0, int(id * 7919 % 200000) - 1000) AS receipt_done_max",
    )
    delays = [(minutes - 1000) * 60 / 86_400 for minutes in range(200_000)]
    assert_quantiles(estimate_delay_quantiles(orders_df), {month("2025-03"): delays})
