SELECT
    id_produk,
    periode_bulan,
    count(*) AS frekuensi_transaksi,
    sum(quantity) AS total_qty_terjual_keluar,
    avg(quantity) AS rata2_qty_per_transaksi,
    max(quantity) AS max_qty_per_transaksi,
    (last_day(periode_bulan) + 1 - max(moved_on))::INT AS jeda_hari_dari_transaksi_terakhir
FROM done_move_lines
JOIN delivery_paths USING (move_id)
GROUP BY id_produk, periode_bulan
