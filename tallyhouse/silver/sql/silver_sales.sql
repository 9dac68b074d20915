SELECT
    as_integer(id) AS id_penjualan,
    name AS nomor_nota,
    as_time(date_order) AS tanggal_transaksi,
    as_number(amount_total) AS total_belanja,
    state AS status_transaksi
FROM sale_order
WHERE id <> '' AND tanggal_transaksi IS NOT NULL
