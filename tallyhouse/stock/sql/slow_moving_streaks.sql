WITH numbered AS (
    SELECT *, sum(1 - is_slow_moving_kpi) OVER (PARTITION BY id_produk ORDER BY periode_bulan) AS good_months_so_far
    FROM slow_moving_dense
)
SELECT
    id_produk,
    min(periode_bulan) AS first_month,
    max(periode_bulan) AS last_month,
    count(*)::INT AS months,
    coalesce(sum(total_qty), 0) AS total_qty,
    max(periode_bulan) = DATE '2025-12-01' AS ongoing
FROM numbered
WHERE is_slow_moving_kpi = 1
GROUP BY id_produk, good_months_so_far
