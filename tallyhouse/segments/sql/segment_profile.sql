WITH profiles AS (
    SELECT
        cluster_id,
        count(*) AS product_months,
        avg(frekuensi_transaksi) AS avg_frequency,
        avg(total_qty_terjual_keluar) AS avg_total,
        avg(rata2_qty_per_transaksi) AS avg_mean,
        avg(max_qty_per_transaksi) AS avg_max
    FROM silver_fitur_movement_bulanan
    JOIN segment_assign_fixed USING (id_produk, periode_bulan)
    GROUP BY cluster_id
)
SELECT
    *,
    CASE
        WHEN avg_frequency = max(avg_frequency) OVER () AND avg_mean = min(avg_mean) OVER () THEN 'frequent_small'
        WHEN avg_frequency = min(avg_frequency) OVER () AND avg_mean = max(avg_mean) OVER () THEN 'rare_bulk'
        ELSE 'balanced_regular'
    END AS demand_segment
FROM profiles
