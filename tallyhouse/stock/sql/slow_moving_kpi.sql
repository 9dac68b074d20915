SELECT
    id_produk,
    periode_bulan,
    total_qty_terjual_keluar,
    jeda_hari_dari_transaksi_terakhir,
    (stale OR scarce)::INT AS is_slow_moving_kpi,
    CASE WHEN stale AND scarce THEN 'recency_and_qty' WHEN stale THEN 'recency' WHEN scarce THEN 'qty' ELSE 'none' END
        AS kpi_reason
FROM (
    SELECT *, jeda_hari_dari_transaksi_terakhir >= 30 AS stale, (total_qty_terjual_keluar < 10) IS TRUE AS scarce
    FROM silver_fitur_movement_bulanan
)
