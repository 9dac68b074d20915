SELECT
    as_integer(id) AS id_pembelian,
    name AS nomor_nota_beli,
    as_time(date_order) AS tanggal_transaksi,
    as_number(amount_total) AS total_belanja,
    state AS status_transaksi
FROM purchase_order
WHERE id <> '' AND tanggal_transaksi IS NOT NULL
