WITH plan AS (
    SELECT date_trunc('month', periode_bulan)::DATE AS month_start, max(target_penjualan) AS target
    FROM silver_target_penjualan
    WHERE periode_bulan IS NOT NULL
    GROUP BY ALL
)
SELECT
    month_start AS periode_bulan,
    target,
    coalesce(sum(total_belanja) FILTER (status_transaksi IN ('sale', 'done')), 0) AS actual,
    CASE WHEN target > 0 THEN actual / target END AS ratio,
    ratio >= 1 AS goal_met
FROM plan
LEFT JOIN silver_sales ON date_trunc('month', tanggal_transaksi) = month_start
GROUP BY month_start, target
