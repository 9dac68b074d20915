WITH plan AS (
    SELECT date_trunc('month', periode_bulan)::DATE AS month_start, max(jumlah_anggaran) AS budget
    FROM silver_alokasi_anggaran
    WHERE periode_bulan IS NOT NULL
    GROUP BY ALL
)
SELECT
    month_start AS periode_bulan,
    budget,
    coalesce(sum(total_belanja) FILTER (status_transaksi IN ('purchase', 'done')), 0) AS spend,
    CASE WHEN budget > 0 THEN spend / budget END AS ratio,
    ratio <= 0.9 AS goal_met
FROM plan
LEFT JOIN silver_purchase ON date_trunc('month', tanggal_transaksi) = month_start
GROUP BY month_start, budget
