WITH features AS (
    SELECT count(*) AS copies FROM silver_fitur_movement_bulanan GROUP BY id_produk, periode_bulan
),
stock AS (
    SELECT count(*) AS copies FROM silver_stock_value GROUP BY id_produk, periode_bulan
),
flags AS (
    SELECT count(*) AS copies FROM slow_moving_kpi GROUP BY id_produk, periode_bulan
),
outcomes (test, rows_checked, failures) AS (
    SELECT 'unique_movement_bulanan', sum(copies), count(*) FILTER (copies > 1) FROM features
    UNION ALL SELECT 'unique_stock_value', sum(copies), count(*) FILTER (copies > 1) FROM stock
    UNION ALL SELECT 'unique_slow_moving', sum(copies), count(*) FILTER (copies > 1) FROM flags
    UNION ALL
    SELECT 'non_negative_movement_features', count(*), (SELECT count(*) FROM dq_non_negative_features)
    FROM silver_fitur_movement_bulanan
    UNION ALL SELECT 'non_negative_stock_value', count(*), count(*) FILTER (nilai_stok < 0) FROM silver_stock_value
    UNION ALL SELECT 'non_negative_targets_budget', count(*), count(*) FILTER (value < 0) FROM plan_amounts
)
SELECT test, coalesce(rows_checked, 0)::BIGINT AS rows_checked, failures
FROM outcomes
