SELECT
    date_trunc('month', tanggal_transaksi)::DATE AS periode_bulan,
    count(*) AS quotations,
    count(*) FILTER (status_transaksi IN ('sale', 'done')) AS orders,
    orders / quotations AS ratio,
    ratio >= 0.7 AS goal_met
FROM silver_sales
GROUP BY periode_bulan
