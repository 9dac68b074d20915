WITH filled AS (
    SELECT
        id_produk,
        periode_bulan,
        frekuensi_transaksi AS frequency,
        coalesce(total_qty_terjual_keluar, 0) AS total,
        coalesce(rata2_qty_per_transaksi, 0) AS mean,
        coalesce(max_qty_per_transaksi, 0) AS largest
    FROM silver_fitur_movement_bulanan
)
SELECT
    id_produk,
    periode_bulan,
    coalesce((frequency - avg(frequency) OVER ()) / nullif(stddev_pop(frequency) OVER (), 0), 0) AS z_frequency,
    coalesce((total - avg(total) OVER ()) / nullif(stddev_pop(total) OVER (), 0), 0) AS z_total,
    coalesce((mean - avg(mean) OVER ()) / nullif(stddev_pop(mean) OVER (), 0), 0) AS z_mean,
    coalesce((largest - avg(largest) OVER ()) / nullif(stddev_pop(largest) OVER (), 0), 0) AS z_max
FROM filled
