SELECT DISTINCT ON (id_penjualan)
    as_integer(id) AS id_penjualan,
    name AS nomor_nota,
    as_time(date_order) AS tanggal_transaksi,
    as_number(amount_total) AS total_belanja,
    state AS status_transaksi,
    as_time(write_date) AS updated_at
FROM sale_order
WHERE id_penjualan IS NOT NULL AND tanggal_transaksi IS NOT NULL
ORDER BY
    updated_at DESC NULLS LAST,
    status_transaksi DESC NULLS LAST,
    total_belanja DESC NULLS LAST,
    tanggal_transaksi DESC,
    nomor_nota DESC NULLS LAST
