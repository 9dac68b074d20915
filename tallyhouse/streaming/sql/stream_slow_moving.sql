SELECT features.*, is_slow_moving_kpi, kpi_reason
FROM silver_fitur_movement_bulanan AS features
JOIN slow_moving_kpi USING (id_produk, periode_bulan)
