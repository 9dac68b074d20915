WITH confirmed AS (
    SELECT 'target_penjualan' AS plan, tanggal_transaksi, total_belanja
    FROM silver_sales
    WHERE status_transaksi IN ('sale', 'done')
    UNION ALL
    SELECT 'alokasi_anggaran', tanggal_transaksi, total_belanja
    FROM silver_purchase
    WHERE status_transaksi IN ('purchase', 'done')
),
actuals AS (
    SELECT plan, date_trunc('month', tanggal_transaksi)::DATE AS month_start, sum(total_belanja) AS actual
    FROM confirmed
    GROUP BY ALL
)
SELECT
    plan,
    month_start AS periode_bulan,
    CASE
        WHEN count(metric) = 0 THEN 'missing'
        WHEN count(*) FILTER (value > 0) = 0 THEN 'unusable'
        WHEN count(DISTINCT value) > 1 THEN 'conflicting'
    END AS problem,
    min(value) AS lowest,
    max(value) AS highest,
    actual
FROM actuals
LEFT JOIN plan_amounts ON metric = plan AND date_trunc('month', plan_amounts.periode_bulan) = month_start
GROUP BY plan, month_start, actual
HAVING problem IS NOT NULL
