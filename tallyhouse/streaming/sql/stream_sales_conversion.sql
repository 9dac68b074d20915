SELECT
    date_trunc('month', tanggal_transaksi)::DATE AS periode_bulan,
    count(*) AS quotations,
    count(*) FILTER (status_transaksi IN ('sale', 'done')) AS orders,
    round(coalesce(sum(total_belanja) FILTER (status_transaksi IN ('sale', 'done')), 0), 2) AS revenue,
    orders / quotations AS ratio
FROM sales_incremental_merge
GROUP BY periode_bulan
