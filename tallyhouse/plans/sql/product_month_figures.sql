SELECT
    id_produk,
    periode_bulan,
    product_name,
    id_kategori,
    product_catalog.id_produk IS NOT NULL AS known_product,
    coalesce(frekuensi_transaksi, 0) AS frekuensi_transaksi,
    CASE WHEN kpi_reason IS NULL THEN 0 ELSE slow_moving_kpi.total_qty_terjual_keluar END AS total_qty_terjual_keluar,
    coalesce(is_slow_moving_kpi, 0) AS is_slow_moving_kpi,
    kpi_reason,
    nilai_stok
FROM slow_moving_kpi
JOIN silver_fitur_movement_bulanan USING (id_produk, periode_bulan)
FULL JOIN silver_stock_value USING (id_produk, periode_bulan)
LEFT JOIN product_catalog USING (id_produk)
